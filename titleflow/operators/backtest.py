"""How a title classifier does on listings newer than its training data, week by week.

The classifier is multinomial Naive Bayes over hashed words, whose model is nothing but counts. So a week's rows are first
scored by the counts of all earlier weeks and then add their own: one pass over a week does both, nothing is fitted again, and
later weeks can't change the result of an earlier one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titleflow.sources.scratch import scratch_path

FEATURES = 8192
"""Columns that words are hashed to."""
MAX_MODEL_CELLS = 50_000_000
"""Most counts (features x categories) that the driver and every task hold; more categories are refused."""
SMOOTHING = 0.05
SCORED_AT_ONCE = 500
WEEK, FIRST_MONDAY = 604_800, 345_600
"""Seconds in a week, and from 1970-01-01 to the Monday after it."""


def week_of(time: Column) -> Column:
    """The last Monday, 00:00 UTC, at or before a time."""
    return F.timestamp_seconds(F.floor((F.unix_seconds(time) - FIRST_MONDAY) / WEEK) * WEEK + FIRST_MONDAY)


class WordModel:
    """Counts of words by category, and of rows."""

    def __init__(self):
        self.categories: dict[str, int] = {}
        self.words, self.rows = np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.int64)

    def add(self, categories: list[str], features: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of (category, feature); feature ``FEATURES`` counts the category's rows."""
        for category in sorted(set(categories) - self.categories.keys()):
            self.categories[category] = len(self.categories)
        if len(self.categories) * FEATURES > MAX_MODEL_CELLS:
            raise ValueError(f"{len(self.categories)} categories exceed the model's bound of {MAX_MODEL_CELLS} counts")
        more = len(self.categories) - len(self.rows)
        self.words, self.rows = np.pad(self.words, ((0, 0), (0, more))), np.pad(self.rows, (0, more))
        at = np.array([self.categories[c] for c in categories], np.int64)
        is_rows = features == FEATURES
        np.add.at(self.rows, at[is_rows], counts[is_rows])
        np.add.at(self.words, (features[~is_rows], at[~is_rows]), counts[~is_rows])

    def log_chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each feature in each category, and of each category."""
        total = self.words.sum(0, dtype=np.float64) + SMOOTHING * FEATURES
        return (np.log(self.words + SMOOTHING) - np.log(total)).astype(np.float32), np.log(self.rows).astype(np.float32)

    def most_frequent(self) -> str:
        return min(self.categories, key=lambda c: (-self.rows[self.categories[c]], c))


def _score_and_count(shared) -> object:
    """A task's rows as counts by (category, feature), and what they show of the shared model as features below zero:
    -1 rows, -2 of a new category, -3 of the most frequent one, -4 predicted right."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        categories, chances, prior, frequent = shared.value
        counts: Counter = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_AT_ONCE):
                rows = batch.slice(start, SCORED_AT_ONCE)
                names, words = rows.column("category").to_pylist(), rows.column("features").to_pylist()
                counts.update((c, f) for c, own in zip(names, words) for f in (*own, FEATURES))
                if not categories:
                    continue
                scores = np.stack([chances[own].sum(0) if own else np.zeros_like(prior) for own in words]) + prior
                label = np.array([categories.get(c, -1) for c in names])
                counts.update({("", -1): len(names), ("", -2): int((label < 0).sum()), ("", -3): names.count(frequent),
                               ("", -4): int((scores.argmax(1) == label).sum())})
        keys = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                                          pa.array([counts[k] for k in keys], pa.int64())], names=["category", "feature", "n"])

    return run


def weekly_accuracy(rows: DataFrame) -> DataFrame:
    """(week, train_rows, rows, new_rows, baseline, accuracy) for each week of ``rows`` (listed_at, category, words) but the first.

    ``train_rows`` are those of all earlier weeks, ``new_rows`` those of the week whose category none of them has, and ``baseline``
    the share of the week with their most frequent category. Rows without a category or a time aren't allowed. Rows are written once, by week, and each
    week is read once."""
    spark = rows.sparkSession
    path = scratch_path(spark, "weeks")
    features = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))
    rows.select(F.unix_seconds(week_of(F.col("listed_at"))).alias("week"), "category", features.alias("features")).write.partitionBy("week").parquet(path)
    by_week = spark.read.schema("category string, features array<int>, week bigint").parquet(path)
    model, out = WordModel(), []
    for week in sorted(r[0] for r in by_week.select("week").distinct().collect()):
        known = len(model.categories) > 0
        shared = spark.sparkContext.broadcast((model.categories, *model.log_chances(), model.most_frequent() if known else None))
        found = by_week.where(F.col("week") == week).select("category", "features").mapInArrow(
            _score_and_count(shared), "category string, feature int, n bigint").groupBy("category", "feature").agg(F.sum("n").alias("n")).toArrow()
        shared.unpersist()
        feature, n = found["feature"].to_numpy(), found["n"].to_numpy()
        shown = feature < 0
        if known:
            seen = dict(zip(feature[shown].tolist(), n[shown].tolist()))
            out.append((week, int(model.rows.sum()), seen[-1], seen[-2], seen[-3] / seen[-1], seen[-4] / seen[-1]))
        names = found["category"].to_pylist()
        model.add([names[i] for i in np.flatnonzero(~shown)], feature[~shown], n[~shown])
    table = spark.createDataFrame(out, "week bigint, train_rows bigint, rows bigint, new_rows bigint, baseline double, accuracy double")
    return table.withColumn("week", F.timestamp_seconds("week"))
