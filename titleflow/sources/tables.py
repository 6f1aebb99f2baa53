"""Declared schemas and readers for the title tables.

All readers take a base folder as an argument and read ``<base>/<name>.parquet``
with an explicit schema, so types never depend on inference and column pruning
and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "train_titles": T.StructType([
        T.StructField("index", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("label_quality", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "test_titles": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("index", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("p", T.DoubleType()),
    ]),
    "fit_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]),
    "epoch_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("val_f1", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "landed_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("expected_bytes", T.LongType()),
        T.StructField("written_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "stop_lines": T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "vector_lines": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "lemma_forms": T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "reposts": T.StructType([
        T.StructField("index", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "model_stops": T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("word", T.StringType()),
    ]),
    "vector_lines_300": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


ROW_TABLES = ("train_titles", "test_titles", "model_scores", "reposts")
"""Tables that grow with the data; the others are small."""


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read one table of the title data set with its declared schema.

    A growing table that lies in fewer parts than there are cores is dealt out to all of them if ``spread`` is set, so that cleaning doesn't
    run in one task. Tables of many files are read as they lie. Results don't depend on it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    rows = reader.parquet(table_path(base, name))
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(cores) if spread and name in ROW_TABLES and rows.rdd.getNumPartitions() < cores else rows


def arrived_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All that ``stream_table`` has to read so far, as a batch."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{table_path(base, name)}*")


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: the files ``<name>.parquet*`` in ``base``, or those in folders of that name,
    are picked up as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(base, name)}*")
