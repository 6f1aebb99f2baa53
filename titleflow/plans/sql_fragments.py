"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what each job returns in plain SQL over the same
tables; the tests compare every job with it.
"""

from __future__ import annotations

KEPT = "language IN ('spanish', 'portuguese')"


def fold(x: str) -> str:
    """Accent folding: canonical decompositions via strip_accents, then the
    transliterations that are not decompositions."""
    # Combining marks are not letters and stay unchanged; they are parked in
    # the private-use area while strip_accents runs.
    marks = "".join(chr(c) for c in range(0x300, 0x370))
    parked = "".join(chr(c) for c in range(0xE300, 0xE370))
    out = f"translate(strip_accents(translate({x}, '{marks}', '{parked}')), '{parked}', '{marks}')"
    for src, dst in (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("ª", "a"), ("º", "o"),
                     ("¹", "1"), ("²", "2"), ("³", "3"), ("¼", "1/4"), ("½", "1/2"), ("¾", "3/4")):
        out = f"replace({out}, '{src}', '{dst}')"
    return out


def letters(x: str) -> str:
    return f"regexp_replace({x}, '[^\\p{{L}}\\p{{Nl}}\\p{{No}}_]+', ' ', 'g')"


def comments(x: str) -> str:
    return f"regexp_replace({x}, '<!--?.*?-->', '', 'g')"


def tokens(title: str) -> str:
    """Folded tokens of a raw title (before stop-word blanking)."""
    return f"string_split({fold('rtrim(' + letters(comments('lower(coalesce(' + title + ', ' + chr(39) * 2 + '))')) + ')')}, ' ')"


STOP_WORDS = (
    "SELECT DISTINCT lang, " + fold("regexp_replace(line, '^\\s+|\\s+$', '', 'g')") + " AS word "
    "FROM stop_lines WHERE " + fold("regexp_replace(line, '^\\s+|\\s+$', '', 'g')") + " <> ''"
)

STOP_LISTS = (
    f"SELECT coalesce(list(word) FILTER (WHERE lang = 'es'), []) AS es, "
    f"coalesce(list(word) FILTER (WHERE lang = 'pt'), []) AS pt FROM ({STOP_WORDS})"
)


def clean_expr(title: str) -> str:
    return (
        f"array_to_string(list_transform({tokens(title)}, lambda t: CASE WHEN "
        f"list_contains(CASE WHEN language = 'spanish' THEN s.es ELSE s.pt END, t) OR length(t) < 2 "
        f"THEN '' ELSE t END), ' ')"
    )


CLEAN_TRAIN = (
    f"SELECT index, language, category, label_quality, title, listed_at, {clean_expr('title')} AS title_clean "
    f"FROM train_titles, ({STOP_LISTS}) s WHERE {KEPT}"
)

CLEAN_TEST = (
    f"SELECT id, language, listed_at, {clean_expr('title')} AS title_clean "
    f"FROM test_titles, ({STOP_LISTS}) s WHERE {KEPT}"
)

WORD_FILTER = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' + "\t\n"


def words(x: str) -> str:
    chars = WORD_FILTER.replace("'", "''")
    return f"list_filter(string_split(translate(lower({x}), '{chars}', '{' ' * len(WORD_FILTER)}'), ' '), lambda w: w <> '')"


OCCURRENCES = (
    f"SELECT index, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS pos "
    f"FROM (SELECT index, {words('title_clean')} AS w FROM ({CLEAN_TRAIN}))"
)

WORD_COUNTS = (
    f"SELECT word, count(*) AS n, min({{'i': index, 'p': pos}}).i AS first_index, "
    f"min({{'i': index, 'p': pos}}).p AS first_pos FROM ({OCCURRENCES}) GROUP BY word"
)

VOCABULARY = (
    f"SELECT word, n, row_number() OVER (ORDER BY n DESC, first_index, first_pos) AS word_index "
    f"FROM ({WORD_COUNTS})"
)

CLASSES = (
    f"SELECT (row_number() OVER (ORDER BY category) - 1)::INT AS class_idx, category, count AS rows FROM "
    f"(SELECT category, count(*) AS count FROM train_titles WHERE {KEPT} AND category IS NOT NULL GROUP BY category)"
)
