"""Raw title ingestion: declared schema, quarantine, re-delivery removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.operators.titles import KEPT_LANGUAGES
from titleflow.sources.csv_files import read_numbered_csv

TITLE_COLUMNS = ("title", "language", "category", "label_quality")


def read_titles_csv(spark: SparkSession, paths: str | Sequence[str], labelled: bool = True, multiline: bool = True) -> DataFrame:
    """(row_no, title, language) and, if ``labelled``, (category, label_quality) of raw title files, plain or compressed.

    Columns are found by each file's own header, in any order; a file that lacks one raises. ``row_no`` counts the rows of all
    files from 0, files by name, and serves as the listings' key. Values keep their blanks and line breaks; null and empty ones are null. Turn
    ``multiline`` off for large files whose titles have no line breaks, so that several tasks share a file."""
    return read_numbered_csv(spark, paths, TITLE_COLUMNS if labelled else TITLE_COLUMNS[:2], multiline)


def quarantine_reason():
    """First failing test of a raw train row, or null when it is acceptable."""
    blank_title = F.col("title").isNull() | ~F.col("title").rlike(r"(?U)\S")
    return (
        F.when(F.col("index").isNull(), F.lit("index"))
        .when(~F.coalesce(F.col("language").isin(*KEPT_LANGUAGES), F.lit(False)), F.lit("language"))
        .when(blank_title, F.lit("title"))
        .when(F.col("category").isNull(), F.lit("category"))
    )


def ingest(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with status 'ok' or 'quarantine' and the
    reason; re-delivered exact copies collapse to one."""
    once = raw.distinct()
    reason = quarantine_reason()
    return once.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantine")))


def write_ingested(ingested: DataFrame, stage_dir: str, quarantine_dir: str) -> None:
    ingested.persist()
    ingested.where(F.col("status") == "ok").drop("status", "reason").write.mode("overwrite").parquet(stage_dir)
    ingested.where(F.col("status") == "quarantine").drop("status").write.mode("overwrite").parquet(quarantine_dir)
    ingested.unpersist()
