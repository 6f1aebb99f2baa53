"""Column expressions for title cleaning.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions (regex, translate, higher-order array functions), so the
whole cleaning chain runs inside one JVM projection with no Python UDF and no
shuffle.

The cleaning chain for a title is::

    lower -> strip_comments -> letters_only -> split on blanks ->
    fold_accents -> blank stop words and 1-character tokens -> join

which is the whole per-title cleaner: a
regex pass that keeps only letter runs, a transliteration of accented Latin
letters, and a per-language stop-word list.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup comment '<!--' (or '<!-') up to the nearest '-->', never crossing a
# newline. (?d) makes '.' stop only at '\n' (a carriage return may be inside),
# so a comment never spans lines.
COMMENT_PATTERN = r"(?d)<!--?.*?-->"

# Every maximal run of characters that are not letters (L*), letter numbers
# (Nl), other numbers (No) or '_' collapses to one blank. Digits 0-9 are Nd and
# therefore removed; superscripts and vulgar fractions are No and survive.
NON_LETTER_RUN = r"[^\p{L}\p{Nl}\p{No}_]+"

# Characters replaced by a blank before word counting (the Keras tokenizer's
# default filter set, plus tab and newline).
WORD_FILTER_CHARS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'

# Transliterations that are not a canonical decomposition: sharp s, the
# ligatures, the slashed o, the ordinal indicators, superscript digits and
# vulgar fractions, in this order.
SPECIAL_FOLDS = (
    ("ß", "ss"),
    ("æ", "ae"),
    ("œ", "oe"),
    ("ø", "o"),
    ("ª", "a"),
    ("º", "o"),
    ("¹", "1"),
    ("²", "2"),
    ("³", "3"),
    ("¼", "1/4"),
    ("½", "1/2"),
    ("¾", "3/4"),
)


def _canonical_latin_folds() -> tuple[str, str]:
    """(source, target) strings for ``translate``: every Latin letter with a
    canonical decomposition maps to the base letter of its NFD form.

    Derived from the Unicode database at import time rather than listed by
    hand, so it covers Latin-1, Latin Extended-A/B and Latin Extended
    Additional consistently.
    """
    src, dst = [], []
    for cp in range(0x80, 0x2000):
        ch = chr(cp)
        if not unicodedata.category(ch).startswith("L"):
            continue
        if "LATIN" not in unicodedata.name(ch, ""):
            continue
        decomposition = unicodedata.decomposition(ch)
        if not decomposition or decomposition.startswith("<"):
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


LATIN_FOLD_FROM, LATIN_FOLD_TO = _canonical_latin_folds()
_FOLDS = str.maketrans(dict(zip(LATIN_FOLD_FROM, LATIN_FOLD_TO, strict=True)) | dict(SPECIAL_FOLDS))


def strip_comments(c: Column) -> Column:
    """Remove markup comments, scanning left to right, never across '\\n'."""
    return F.regexp_replace(c, COMMENT_PATTERN, "")


def letters_only(c: Column) -> Column:
    """Replace every run of non-letter characters by a single blank."""
    return F.regexp_replace(c, NON_LETTER_RUN, " ")


def fold_accents(c: Column) -> Column:
    """Transliterate accented Latin letters to plain letters.

    Idempotent: folding the output again changes nothing.
    """
    out = F.translate(c, LATIN_FOLD_FROM, LATIN_FOLD_TO)
    for src, dst in SPECIAL_FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def fold_text(value: str) -> str:
    """What `fold_accents` makes of a text, for functions that work on Python strings."""
    return value.translate(_FOLDS)


def title_tokens(title: Column) -> Column:
    """Folded tokens of a raw title, before stop-word blanking.

    A null title is ''. Trailing blanks are dropped before splitting on single
    blanks, so a leading blank yields an empty first token and '' yields one
    empty token.
    """
    text = letters_only(strip_comments(F.lower(F.coalesce(title, F.lit("")))))
    return F.split(fold_accents(F.rtrim(text)), " ")


def blank_tokens(tokens: Column, language: Column, stop_words: dict[str, Iterable[str]],
                 language_codes: dict[str, str]) -> Column:
    """Blank stop words of the row's language and tokens shorter than 2.

    ``stop_words`` maps a stop-list code ('es', 'pt') to its words and
    ``language_codes`` maps a language value to that code. The word lists are
    inlined as literal sets; Catalyst turns each into a hash ``INSET``.
    """

    def is_stop(t: Column) -> Column:
        test = F.lit(False)
        for lang, code in language_codes.items():
            words = sorted(set(stop_words.get(code, ())))
            if words:
                test = F.when(language == F.lit(lang), t.isin(words)).otherwise(test)
        return test

    return F.transform(
        tokens,
        lambda t: F.when(is_stop(t) | (F.length(t) < 2), F.lit("")).otherwise(t),
    )


def words(text: Column) -> Column:
    """Word list used for counting and indexing: lower-case, filter characters
    to blanks, split on blanks, empty pieces dropped."""
    filtered = F.translate(F.lower(text), WORD_FILTER_CHARS, " " * len(WORD_FILTER_CHARS))
    return F.filter(F.split(filtered, " "), lambda w: w != F.lit(""))


def code_points(c: Column) -> Column:
    """Array of the single-code-point strings of ``c``."""
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)
