"""Raw word-vector text files (``.vec``, plain or compressed) as vector lines.

Each file is one source (e.g. 'pt', 'es'); its lines become rows
(source, line_no, line) with line_no counting from 1 in file order, the
layout the vector jobs read. File order is recovered without reading a file
in one task: the text source splits a file into blocks, rows of a block keep
their order, and blocks are ordered by their start offset, so
(source rank, block start, position in block) is the file order; the
distributed dense rank then turns it into line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.operators.rank import dense_number


def read_vector_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(source, line_no, line) for every line of the files, ``paths`` mapping
    source name to file path in read order (later sources override earlier
    ones downstream)."""
    frames = []
    for rank, (source, path) in enumerate(paths.items()):
        text = spark.read.text(path).select(
            F.lit(source).alias("source"), F.lit(rank).alias("__rank"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line"))
        frames.append(text)
    if not frames:
        return spark.createDataFrame([], "source string, line_no long, line string")
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    numbered, _ = dense_number(lines, [F.col("__rank"), F.col("__block"), F.col("__pos")], "__n")
    first = numbered.groupBy("source").agg(F.min("__n").alias("__first"))  # one row per file
    return (numbered.join(F.broadcast(first), "source")
            .select("source", (F.col("__n") - F.col("__first") + 1).alias("line_no"), "line"))
