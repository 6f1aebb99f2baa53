"""Stop-word lists: raw one-word-per-line input to a clean, distinct word set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.functions.text import fold_accents


def stop_words(stop_lines: DataFrame) -> DataFrame:
    """(lang, word): each line stripped of surrounding white space (blanks and
    tabs) and accent-folded, case kept; empty lines dropped; distinct."""
    word = fold_accents(F.regexp_replace(F.col("line"), r"^[\s]+|[\s]+$", ""))
    return (
        stop_lines.select("lang", word.alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def read_stop_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw stop-word text files, one per language, as (lang, line) rows."""
    frames = [spark.read.text(path).select(F.lit(lang).alias("lang"), F.col("value").alias("line"))
              for lang, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stop_word_sets(words: DataFrame) -> dict[str, list[str]]:
    """The word table as {lang: words}."""
    out: dict[str, list[str]] = {}
    for r in words.select("lang", "word").collect():
        out.setdefault(r["lang"], []).append(r["word"])
    return out
