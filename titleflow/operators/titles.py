"""Row-level operators on title tables: language filter, cleaning, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titleflow.functions import text
from titleflow.sources.stopwords import stop_word_sets

# Language values a title must carry exactly to be kept, and the stop-word
# list code each one uses.
LANGUAGE_CODES = {"spanish": "es", "portuguese": "pt"}
KEPT_LANGUAGES = tuple(LANGUAGE_CODES)


def keep_languages(df: DataFrame) -> DataFrame:
    """Rows whose language is exactly 'spanish' or 'portuguese'; every other
    value (other case, surrounding blanks, null) is dropped for good."""
    return df.where(F.col("language").isin(*KEPT_LANGUAGES))


def language_code(c=None):
    c = F.col("language") if c is None else c
    out = None
    for lang, code in LANGUAGE_CODES.items():
        out = F.when(c == lang, F.lit(code)) if out is None else out.when(c == lang, F.lit(code))
    return out


def language_filter_counts(titles: DataFrame) -> DataFrame:
    """Rows per distinct language value (null as its own row) and whether the
    value is kept."""
    return (
        titles.groupBy("language").count()
        .select("language", F.col("count").alias("rows"),
                F.coalesce(F.col("language").isin(*KEPT_LANGUAGES), F.lit(False)).alias("kept"))
    )


def with_clean_title(df: DataFrame, stop_words: DataFrame, title: str = "title",
                     out: str = "title_clean") -> DataFrame:
    """Add the cleaned title: lower-case, comments and non-letters removed,
    accents folded, stop words of the row's language and 1-character tokens
    blanked, tokens joined with single blanks.

    Stop lists are written by people, so they are inlined as literal sets, which Spark looks up by hash; the whole
    cleaning is one projection.
    """
    blanked = text.blank_tokens(text.title_tokens(F.col(title)), F.col("language"), stop_word_sets(stop_words), LANGUAGE_CODES)
    return df.withColumn(out, F.array_join(blanked, " "))


def clean_titles(train: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(index, language, title_clean) for every kept train row, repeats kept."""
    kept = keep_languages(train.select("index", "title", "language"))
    return with_clean_title(kept, stop_words).select("index", "language", "title_clean")


def tokens_by_position(clean: DataFrame) -> DataFrame:
    """(index, pos, token) for every token of title_clean split on single
    blanks; empty tokens kept; '' gives one empty token."""
    return clean.select("index", F.posexplode(F.split(F.col("title_clean"), " ")).alias("pos", "token"))


def lemma_choice(lemmas: DataFrame) -> DataFrame:
    """One lemma per (lang, token): the smallest by code point."""
    return lemmas.groupBy("lang", "token").agg(F.min("lemma").alias("lemma"))


def lemma_conflicts(lemmas: DataFrame) -> DataFrame:
    """(lang, token) pairs with two or more distinct lemmas."""
    return (
        lemmas.groupBy("lang", "token")
        .agg(F.countDistinct("lemma").alias("lemmas"), F.min("lemma").alias("chosen"))
        .where(F.col("lemmas") >= 2)
    )


def lemmatize_tokens(train: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(index, pos, token, lemma) for the folded tokens of every kept train row.

    The lemma table has one row per (lang, token) after choosing the smallest
    lemma; it is joined on (lang, token), and Spark broadcasts it when its
    size estimate is below the broadcast threshold.
    """
    kept = keep_languages(train.select("index", "title", "language"))
    toks = kept.select(
        "index", language_code().alias("lang"),
        F.posexplode(text.title_tokens(F.col("title"))).alias("pos", "token"),
    )
    chosen = lemma_choice(lemmas)
    return (
        toks.join(chosen, ["lang", "token"], "left")
        .select("index", F.col("pos").cast("int").alias("pos"), "token",
                F.coalesce("lemma", "token").alias("lemma"))
    )


def preview(df: DataFrame, n: int = 5, key: str = "index") -> DataFrame:
    """The ``n`` rows with the smallest key (a top-n, not a full sort)."""
    return df.orderBy(key).limit(n)
