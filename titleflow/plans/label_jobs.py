"""Jobs over the labelled train rows: classes, labels, weights, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.operators import labels, sampling, titles
from titleflow.plans.common import SEED, SMOOTHING, VAL_SIZE, classes, table
from titleflow.plans.sql_fragments import CLASSES as _CLASSES
from titleflow.plans.sql_fragments import KEPT as _KEPT

RAW_COLUMNS = ["index", "title", "language", "category", "label_quality"]


def class_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Categories of kept train rows numbered from 0 in code-point order."""
    return classes(spark, base).table


def one_hot_labels(spark: SparkSession, base: str) -> DataFrame:
    """Long-form one-hot label of every kept train row with a category."""
    return labels.one_hot_labels(table(spark, base, "train_titles"), classes(spark, base))


def smooth_labels(spark: SparkSession, base: str) -> DataFrame:
    """Compact smoothed label (class_idx, hot, off) of every kept train row."""
    return labels.smooth_labels(table(spark, base, "train_titles"), classes(spark, base), SMOOTHING)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weights over the kept train rows with a category."""
    train = titles.keep_languages(table(spark, base, "train_titles").select("language", "category"))
    return labels.class_weights(train, classes(spark, base))


def reliable_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of reliably labelled kept rows per language and overall."""
    return labels.reliable_share(table(spark, base, "train_titles"))


def language_category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Rows, reliable rows and language share per (language, category)."""
    return labels.language_category_mix(table(spark, base, "train_titles"))


def hourly_listings(spark: SparkSession, base: str) -> DataFrame:
    """Kept train rows per UTC listing hour and language."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select("language", "label_quality", "listed_at"))
    hour = F.window("listed_at", "1 hour").start  # epoch-aligned, independent of the session time zone
    return kept.groupBy(hour.alias("hour"), "language").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(labels.reliable_flag()).cast("long").alias("reliable"))


def exact_sample(spark: SparkSession, base: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Exactly n train rows (before the language filter), seeded."""
    rows = table(spark, base, "train_titles").select(*RAW_COLUMNS)
    return sampling.exact_sample(rows, n, seed)


def exact_split(spark: SparkSession, base: str) -> DataFrame:
    """Kept train rows split into exactly sized val and train parts."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select(*RAW_COLUMNS))
    return sampling.exact_split(kept, VAL_SIZE, SEED).select("index", "part")


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first five kept train rows by index."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select(*RAW_COLUMNS))
    return titles.preview(kept, 5)


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    """Shape, per-column non-null counts and types of the raw train table."""
    t = table(spark, base, "train_titles")
    agg = t.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in t.columns])
    types = {f.name: f.dataType.simpleString() for f in t.schema}
    per_col = [F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"), F.col(c).alias("non_null"),
                        F.lit(types[c]).alias("type")) for c in t.columns]
    star = F.struct(F.lit("*").alias("column"), F.col("__rows").alias("rows"), F.col("__rows").alias("non_null"),
                    F.lit(None).cast("string").alias("type"))
    return agg.select(F.inline(F.array(*per_col, star)))


# Reference SQL (DuckDB) for the jobs above.
CLASS_DIMENSION_SQL = _CLASSES

ONE_HOT_LABELS_SQL = (
    f"SELECT t.index, c.class_idx, 1.0::DOUBLE AS y FROM train_titles t JOIN ({_CLASSES}) c "
    f"ON c.category = t.category WHERE t.{_KEPT}"
)

SMOOTH_LABELS_SQL = (
    f"WITH c AS ({_CLASSES}), k AS (SELECT count(*)::DOUBLE AS k FROM c) "
    f"SELECT t.index, c.class_idx, "
    f"CASE WHEN c.class_idx IS NULL THEN NULL WHEN t.label_quality = 'reliable' THEN 1.0 "
    f"ELSE 1 - 0.7 + 0.7 / k.k END AS hot, "
    f"CASE WHEN t.label_quality = 'reliable' THEN 0.0 ELSE 0.7 / k.k END AS off "
    f"FROM train_titles t CROSS JOIN k LEFT JOIN c ON c.category = t.category WHERE t.{_KEPT}"
)

CLASS_WEIGHTS_SQL = (
    f"WITH per AS (SELECT category, count(*) AS n_c FROM train_titles WHERE {_KEPT} AND category IS NOT NULL "
    f"GROUP BY category), tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM per) "
    f"SELECT c.class_idx, per.category, tot.n / (tot.k * per.n_c) AS weight FROM per CROSS JOIN tot "
    f"JOIN ({_CLASSES}) c ON c.category = per.category"
)

RELIABLE_SHARE_SQL = (
    f"SELECT coalesce(language, 'all') AS language, count(*) AS rows, "
    f"count(*) FILTER (WHERE label_quality = 'reliable') AS reliable, "
    f"count(*) FILTER (WHERE label_quality = 'reliable') / count(*) AS share "
    f"FROM train_titles WHERE {_KEPT} GROUP BY ROLLUP (language)"
)

LANGUAGE_CATEGORY_MIX_SQL = (
    f"SELECT language, category, count(*) AS rows, count(*) FILTER (WHERE label_quality = 'reliable') AS reliable, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY language) AS share "
    f"FROM train_titles WHERE {_KEPT} GROUP BY language, category"
)

HOURLY_LISTINGS_SQL = (
    f"SELECT date_trunc('hour', listed_at) AS hour, language, count(*) AS rows, "
    f"count(*) FILTER (WHERE label_quality = 'reliable') AS reliable "
    f"FROM train_titles WHERE {_KEPT} GROUP BY 1, 2"
)

PREVIEW_ROWS_SQL = (
    f"SELECT index, title, language, category, label_quality FROM train_titles WHERE {_KEPT} "
    f"ORDER BY index LIMIT 5"
)

PROFILE_TABLE_SQL = (
    "SELECT * FROM (VALUES "
    "('index', (SELECT count(*) FROM train_titles), (SELECT count(index) FROM train_titles), 'bigint'), "
    "('title', (SELECT count(*) FROM train_titles), (SELECT count(title) FROM train_titles), 'string'), "
    "('language', (SELECT count(*) FROM train_titles), (SELECT count(language) FROM train_titles), 'string'), "
    "('category', (SELECT count(*) FROM train_titles), (SELECT count(category) FROM train_titles), 'string'), "
    "('label_quality', (SELECT count(*) FROM train_titles), (SELECT count(label_quality) FROM train_titles), 'string'), "
    "('listed_at', (SELECT count(*) FROM train_titles), (SELECT count(listed_at) FROM train_titles), 'timestamp'), "
    "('*', (SELECT count(*) FROM train_titles), (SELECT count(*) FROM train_titles), NULL)"
    ') AS t("column", rows, non_null, type)'
)
