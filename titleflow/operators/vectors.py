"""Word vectors: parse text lines, keep the last valid line per word, build
the embedding matrix, measure coverage, pool title vectors.

Files are read in a fixed order (pt, then es) and by line number inside a
file; "last line wins" is a ``max_by`` over (file rank, line_no) per word,
a partial aggregate with no window. The vocabulary x vector join is an
ordinary shuffle join (both sides grow with the data).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

DEFAULT_ORDER = ("pt", "es")

# Capped matrices (num_words rows x dim) up to this many cells are shipped to
# every pooling task; the cap is a parameter, not the data size.
MAX_POOL_MATRIX_CELLS = 50_000_000


def source_rank(order: Sequence[str] = DEFAULT_ORDER):
    out = None
    for i, src in enumerate(order):
        out = F.when(F.col("source") == src, F.lit(i)) if out is None else out.when(F.col("source") == src, F.lit(i))
    return out


#: A decimal number as float() reads it; Spark's cast also takes suffixes and hexadecimal digits.
NUMBER = r"[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|(?i:nan|inf|infinity))"


def parse_word_vectors(lines: DataFrame, dim: int) -> DataFrame:
    """(source, line_no, word, vec array<float>, ok) for each line whose
    fields after the word all parse as floats (at least one); ok when the
    vector has exactly ``dim`` values."""
    fields = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+")
    values = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1)))
    parsed = values.try_cast("array<float>")  # element-wise; a field that does not parse becomes null
    out = lines.select(
        "source", "line_no", F.element_at(fields, 1).alias("word"),
        F.when(F.col("line").rlike(rf"^\s*\S+(\s+{NUMBER})+\s*$"), parsed).alias("vec"),
    )
    return out.where(
        (F.col("word") != "") & F.col("vec").isNotNull()
        & F.forall("vec", lambda v: v.isNotNull())
    ).withColumn("ok", F.size("vec") == F.lit(dim))


def dedupe_vectors(parsed: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """(word, source, vec): per word the vector of its last valid line."""
    good = parsed.where("ok").withColumn("rank", source_rank(order))
    last = F.max_by(F.struct("source", "vec"), F.struct("rank", "line_no"))
    return good.groupBy("word").agg(last.alias("v")).select("word", "v.source", "v.vec")


def vector_counts_by_file(parsed: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per source in read order: valid lines, and distinct words with a valid
    vector over this source and all earlier ones."""
    good = parsed.where("ok").withColumn("rank", source_rank(order))
    lines = good.groupBy("source", "rank").agg(F.count(F.lit(1)).alias("lines"))
    first_seen = good.groupBy("word").agg(F.min("rank").alias("rank")).groupBy("rank").agg(
        F.count(F.lit(1)).alias("new_words"))
    ranks = F.broadcast(lines.join(first_seen, "rank", "left"))  # one row per source file
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
    return ranks.select(
        "source", "lines",
        F.sum(F.coalesce("new_words", F.lit(0))).over(running).cast("long").alias("words_after"),
        "rank",
    ).drop("rank")


def vector_file_headers(lines: DataFrame, parsed: DataFrame, dim: int) -> DataFrame:
    """Per source: declared count and dim from the header line, non-blank
    lines after it, good and bad vector lines, and whether they agree."""
    header = lines.groupBy("source").agg(F.min_by("line", "line_no").alias("header"),
                                         F.min("line_no").alias("header_no"))
    parts = F.split(F.regexp_replace(F.col("header"), r"^\s+|\s+$", ""), r"\s+")
    two_ints = (F.size(parts) == 2) & F.forall(parts, lambda x: x.rlike(r"^[+-]?[0-9]+$"))
    header = header.select(
        "source", "header_no",
        F.when(two_ints, F.element_at(parts, 1).try_cast("long")).alias("declared_count"),
        F.when(two_ints, F.element_at(parts, 2).try_cast("int")).alias("declared_dim"),
    )
    body = lines.join(F.broadcast(header.select("source", "header_no")), "source").where(
        (F.col("line_no") > F.col("header_no")) & (F.regexp_replace("line", r"\s+", "") != ""))
    counts = body.groupBy("source").agg(F.count(F.lit(1)).alias("vector_lines"))
    good = parsed.where("ok").groupBy("source").agg(F.count(F.lit(1)).alias("good"))
    out = header.join(counts, "source", "left").join(good, "source", "left")
    vl = F.coalesce("vector_lines", F.lit(0)).cast("long")
    gd = F.coalesce("good", F.lit(0)).cast("long")
    ok = F.coalesce((F.col("declared_count") == vl) & (F.col("declared_dim") == dim), F.lit(False))
    return out.select("source", "declared_count", "declared_dim", vl.alias("vector_lines"), gd.alias("good"),
                      (vl - gd).alias("bad"), ok.alias("ok"))


def embedding_matrix(vocab: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """(word_index, word, vec array<double>, matched): one row per vocabulary
    word plus row 0 (word null); rows without a vector are zeros."""
    zeros = F.array_repeat(F.lit(0.0), dim)
    joined = vocab.select("word", "word_index").join(vectors.select("word", "vec"), "word", "left")
    rows = joined.select(
        F.col("word_index").cast("int").alias("word_index"), "word",
        F.coalesce(F.transform("vec", lambda v: v.cast("double")), zeros).alias("vec"),
        F.col("vec").isNotNull().alias("matched"),
    )
    spark = vocab.sparkSession
    row0 = spark.range(1).select(F.lit(0).alias("word_index"), F.lit(None).cast("string").alias("word"),
                                 zeros.alias("vec"), F.lit(False).alias("matched"))
    return row0.unionByName(rows)


def embedding_coverage(matrix: DataFrame) -> DataFrame:
    """(words, matched, coverage) over the vocabulary rows (row 0 excluded)."""
    agg = matrix.where(F.col("word_index") > 0).agg(
        F.count(F.lit(1)).alias("words"), F.sum(F.col("matched").cast("long")).alias("matched"))
    return agg.select("words", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                      F.coalesce(F.try_divide("matched", "words"), F.lit(0.0)).cast("double").alias("coverage"))


def _collect_capped(matrix: DataFrame, num_words: int, dim: int) -> np.ndarray:
    if num_words * dim > MAX_POOL_MATRIX_CELLS:
        raise ValueError(f"capped matrix {num_words}x{dim} exceeds {MAX_POOL_MATRIX_CELLS} cells")
    out = np.zeros((num_words, dim), dtype=np.float64)
    for row in matrix.where(F.col("word_index") < num_words).select("word_index", "vec").collect():
        out[row[0]] = row[1]
    return out


def pool_title_vectors(padded: DataFrame, matrix: DataFrame, num_words: int, dim: int,
                       seq_col: str = "padded", keep: Sequence[str] = ("index",), how: str = "mean") -> DataFrame:
    """(keep..., vec): mean (``how='mean'``) or element-wise maximum
    (``how='max'``) of the matrix rows of each padded sequence (index 0 is a
    zero row). Sequences only hold indexes below num_words, so
    only that capped block of the matrix is shipped (once per executor, as a
    broadcast) and pooling is one narrow, vectorised pass without a shuffle.
    """
    if how not in ("mean", "max"):
        raise ValueError(f"pooling must be 'mean' or 'max', got {how!r}")
    spark = padded.sparkSession
    capped = spark.sparkContext.broadcast(_collect_capped(matrix, num_words, dim))
    keep = list(keep)
    schema = T.StructType([padded.schema[c] for c in keep] + [T.StructField("vec", T.ArrayType(T.DoubleType()))])

    def pool(batches):
        table = capped.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seqs = np.stack(pdf[seq_col].to_numpy()) if len(pdf) else np.zeros((0, 1), dtype=np.int64)
            rows = table[seqs.astype(np.int64)]
            pooled = rows.max(axis=1) if how == "max" else rows.mean(axis=1)
            out = pdf[keep].copy()
            out["vec"] = list(pooled)
            yield out

    return padded.select(*keep, seq_col).mapInPandas(pool, schema)
