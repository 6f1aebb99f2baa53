"""Class dimension, compact one-hot and smoothed labels, class weights.

Labels are never pivoted into one column per class: a row carries its
``class_idx`` plus two doubles, ``hot`` (its own class) and ``off`` (every
other class). At 20 M rows x 1,583 classes the dense form would be ~250 GB;
the compact form is 20 bytes a row and every metric below is computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titleflow.operators.rank import dense_number
from titleflow.operators.titles import keep_languages

# Class tables up to this many rows are broadcast to the joins that decode or
# attach classes; larger ones are shuffle-joined.
MAX_BROADCAST_CLASSES = 1_000_000

RELIABLE = "reliable"


def reliable_flag(df: DataFrame = None):
    """1 when label_quality is exactly 'reliable', else 0 (null included)."""
    return F.when(F.col("label_quality") == RELIABLE, F.lit(1)).otherwise(F.lit(0))


class Classes:
    """The class dimension: (class_idx, category, rows) and its size K."""

    def __init__(self, table: DataFrame, size: int):
        self.table = table
        self.size = size

    def for_join(self) -> DataFrame:
        small = self.table.select("class_idx", "category")
        return F.broadcast(small) if self.size <= MAX_BROADCAST_CLASSES else small


# Class dimensions up to this many categories are numbered on the driver and
# kept as a local table; larger ones are numbered by the distributed rank.
MAX_LOCAL_CLASSES = 200_000

CLASS_SCHEMA = "class_idx int, category string, rows long"


def class_dimension(train: DataFrame) -> Classes:
    """Distinct non-null categories of kept train rows, numbered from 0 in
    ascending code-point order, with the rows carrying each.

    The category counts are a map-side combined aggregate. A taxonomy of at
    most MAX_LOCAL_CLASSES categories (the usual case: about 1,600) is
    collected once, numbered and kept as a local table, so every later join
    broadcasts it without recomputing it; a larger one is numbered by the
    range-partitioned rank."""
    counts = (
        keep_languages(train.select("language", "category"))
        .where(F.col("category").isNotNull())
        .groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    )
    # Binary string order is code-point order for UTF-8.
    first = counts.orderBy("category").limit(MAX_LOCAL_CLASSES + 1).collect()
    if len(first) <= MAX_LOCAL_CLASSES:
        spark = train.sparkSession
        rows = [(i, r["category"], r["rows"]) for i, r in enumerate(first)]
        return Classes(spark.createDataFrame(rows, CLASS_SCHEMA), len(rows))
    numbered, size = dense_number(counts, [F.col("category").asc()], "class_idx", start=0)
    table = numbered.select(F.col("class_idx").cast("int").alias("class_idx"), "category", "rows")
    return Classes(table, size)


def check_smoothing(s: float) -> None:
    if s is None or not (0.0 <= s <= 1.0):
        raise ValueError(f"Invalid label smoothing factor: {s!r} (must be in [0, 1])")


def smooth_columns(k: int, s: float):
    """(hot, off) expressions for a row with class_idx, label_quality.

    Reliable rows keep their one-hot label (hot 1, off 0); other rows get
    hot = 1 - s + s/K and off = s/K; a null class has hot null and off as its
    reliability says.
    """
    check_smoothing(s)
    share = s / k if k else 0.0
    reliable = F.col("label_quality") == RELIABLE
    reliable = F.coalesce(reliable, F.lit(False))
    hot = (F.when(F.col("class_idx").isNull(), F.lit(None).cast("double"))
           .when(reliable, F.lit(1.0))
           .otherwise(F.lit(1 - s + share)))
    off = F.when(reliable, F.lit(0.0)).otherwise(F.lit(share))
    return hot.alias("hot"), off.alias("off")


def attach_classes(rows: DataFrame, classes: Classes) -> DataFrame:
    """Left-join class_idx onto rows by category (null category stays null)."""
    return rows.join(classes.for_join(), "category", "left")


def smooth_labels(train: DataFrame, classes: Classes, s: float = 0.7) -> DataFrame:
    """(index, class_idx, hot, off) for every kept train row, repeats kept."""
    check_smoothing(s)
    kept = keep_languages(train.select("index", "language", "category", "label_quality"))
    labelled = attach_classes(kept, classes)
    hot, off = smooth_columns(classes.size, s)
    return labelled.select("index", "class_idx", hot, off)


def one_hot_labels(train: DataFrame, classes: Classes) -> DataFrame:
    """(index, class_idx, y=1) long form; null category gives no row."""
    kept = keep_languages(train.select("index", "language", "category"))
    return (
        kept.where(F.col("category").isNotNull())
        .join(classes.for_join(), "category")
        .select("index", "class_idx", F.lit(1.0).alias("y"))
    )


def class_weights(rows: DataFrame, classes: Classes) -> DataFrame:
    """Balanced weights n / (k * n_c) over the classes present in ``rows``
    (rows with a non-null category; repeats counted)."""
    per_class = rows.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_c"))
    totals = per_class.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = (totals["n"] or 0), (totals["k"] or 0)
    return (
        per_class.join(classes.for_join(), "category")
        .select("class_idx", "category",
                (F.lit(float(n)) / (F.lit(float(k)) * F.col("n_c"))).alias("weight"))
    )


def reliable_share(train: DataFrame) -> DataFrame:
    """Rows, reliable rows and share per kept language plus an 'all' row."""
    kept = keep_languages(train.select("language", "label_quality"))
    flag = reliable_flag()
    per = kept.groupBy("language").agg(F.count(F.lit(1)).alias("rows"), F.sum(flag).alias("reliable"))
    overall = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum(flag).alias("reliable")) \
        .select(F.lit("all").alias("language"), "rows", "reliable")
    out = per.unionByName(overall).where(F.col("rows") > 0)
    return out.select("language", "rows", F.coalesce("reliable", F.lit(0)).cast("long").alias("reliable"),
                      (F.col("reliable") / F.col("rows")).alias("share"))


def language_category_mix(train: DataFrame) -> DataFrame:
    """Rows, reliable rows and language share per (language, category)."""
    kept = keep_languages(train.select("language", "category", "label_quality"))
    per = kept.groupBy("language", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(reliable_flag()).cast("long").alias("reliable"))
    lang_rows = kept.groupBy("language").agg(F.count(F.lit(1)).alias("lang_rows"))
    return (
        per.join(F.broadcast(lang_rows), "language")  # at most one row per kept language
        .select("language", "category", "rows", "reliable",
                (F.col("rows") / F.col("lang_rows")).alias("share"))
    )
