"""Shared building blocks of the jobs: tables and derived frames.

Every job function takes ``(spark, base)`` where ``base`` is the folder that
holds the ``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titleflow.operators import labels, titles, vocab
from titleflow.sources.stopwords import stop_words
from titleflow.sources.tables import read_table

SMOOTHING = 0.7
NUM_WORDS = 5000
SEQ_SIZE = 20
DIM = 24
VAL_SIZE = 0.3
SEED = 42


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def stops(spark: SparkSession, base: str) -> DataFrame:
    return stop_words(table(spark, base, "stop_lines"))


def clean_train(spark: SparkSession, base: str) -> DataFrame:
    """(index, language, title_clean) of kept train rows."""
    return titles.clean_titles(table(spark, base, "train_titles"), stops(spark, base))


def clean_test(spark: SparkSession, base: str) -> DataFrame:
    """(id, language, listed_at, title_clean) of kept test rows."""
    test = titles.keep_languages(table(spark, base, "test_titles"))
    return titles.with_clean_title(test, stops(spark, base)).select("id", "language", "listed_at", "title_clean")


def classes(spark: SparkSession, base: str) -> labels.Classes:
    return labels.class_dimension(table(spark, base, "train_titles"))


def vocabulary(spark: SparkSession, base: str):
    """Word index over all kept train rows and its size."""
    return vocab.vocabulary(clean_train(spark, base))
