"""Exact, seeded sampling and splitting without a global sort.

Each row gets a 64-bit hash of (seed, its columns). The first ``n`` rows in
hash order are chosen. Rather than ``orderBy(h).limit(n)`` (which funnels
``n`` rows into one task), the cut is found with histograms: count rows per
16-bit hash prefix (at most 65,536 counts reach the driver), find the bucket
that crosses ``n``, and refine inside that bucket on the next 16 bits until
the boundary group is small. Rows below the boundary are taken by a filter;
only the small boundary group is ordered. Exact copies hash alike and are
interchangeable, so any of them may fill the last places. A boundary group
that stays large after all 64 bits consists of copies (one hot repeated
row); it is numbered by the range-partitioned rank with a per-row tiebreaker,
so its copies spread over many tasks instead of one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from titleflow.operators.rank import dense_number

# The boundary group is ordered inside one task only when it has at most this
# many rows; otherwise the histogram is refined further.
MAX_BOUNDARY_ROWS = 1_000_000
_H = "__h"


def _hash(df: DataFrame, seed: int, salt: str, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(c) for c in cols])


def _bits(h: Column, shift: int) -> Column:
    """16 hash bits starting at ``shift`` as an unsigned bucket 0..65535."""
    return F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(0xFFFF))


def _cut(hashed: DataFrame, n: int) -> tuple[Column, Column, int, int]:
    """Find (below, boundary, remaining, group): rows with ``below`` true are
    all in the first n; ``remaining`` more rows are taken from the
    ``boundary`` group of ``group`` rows. The order used is the unsigned
    64-bit value of the hash."""
    below = F.lit(False)
    within = F.lit(True)
    remaining = n
    prefix: list[tuple[int, int]] = []
    for shift in (48, 32, 16, 0):
        counts = (hashed.where(within).groupBy(_bits(F.col(_H), shift).alias("b")).count()
                  .collect())  # at most 65,536 rows
        counts.sort(key=lambda r: r["b"])
        running, crossing, group = 0, None, 0
        for row in counts:
            if running + row["count"] >= remaining:
                crossing, group = row["b"], row["count"]
                break
            running += row["count"]
        if crossing is None:  # fewer rows than asked: everything in scope is taken
            return below | within, F.lit(False), 0, 0
        level = _bits(F.col(_H), shift)
        below = below | (within & (level < crossing))
        within = within & (level == crossing)
        remaining -= running
        prefix.append((shift, crossing))
        if group <= MAX_BOUNDARY_ROWS or remaining == group:
            break
    return below, within, remaining, group


def _numbered_boundary(hashed: DataFrame, boundary: Column, cols: Sequence[str], group: int,
                       name: str) -> DataFrame:
    """Boundary rows numbered 0.. in (hash, columns) order. A small group is
    numbered in one window; a large one (copies of one row) by the
    range-partitioned rank, with a per-row tiebreaker spreading the copies."""
    edge = hashed.where(boundary)
    if group <= MAX_BOUNDARY_ROWS:
        # the boundary group is bounded by MAX_BOUNDARY_ROWS
        rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*_order_cols(cols))) - 1
        return edge.withColumn(name, rank)
    edge = edge.withColumn("__tie", F.monotonically_increasing_id())
    numbered, _ = dense_number(edge, _order_cols(cols) + [F.col("__tie")], name)
    return numbered.drop("__tie")


def _order_cols(cols: Sequence[str]) -> list[Column]:
    return [F.col(_H)] + [F.col(c) for c in cols]


def exact_sample(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``n`` rows without replacement; the same seed gives the same
    rows. Raises ValueError when ``n`` exceeds the row count."""
    cols = list(cols or df.columns)
    total = df.count()
    if n > total:
        raise ValueError(f"cannot sample {n} rows from {total}")
    if n <= 0:
        return df.limit(0)
    hashed = df.withColumn(_H, _hash(df, seed, "sample", cols))
    below, boundary, remaining, group = _cut(hashed, n)
    taken = hashed.where(below)
    if remaining:
        edge = _numbered_boundary(hashed, boundary, cols, group, "__pos")
        taken = taken.unionByName(edge.where(F.col("__pos") < remaining).drop("__pos"))
    return taken.drop(_H)


def exact_split(df: DataFrame, val_size: float, seed: int, cols: Sequence[str] | None = None,
                part: str = "part") -> DataFrame:
    """Every row with ``part`` 'val' for exactly ceil(val_size * m) rows and
    'train' for the rest; disjoint and complete, repeatable for the seed."""
    if not 0.0 <= val_size <= 1.0:
        raise ValueError(f"val_size must be in [0, 1], got {val_size}")
    cols = list(cols or df.columns)
    m = df.count()
    n_val = math.ceil(val_size * m - 1e-9) if m else 0
    hashed = df.withColumn(_H, _hash(df, seed, "split", cols))
    if n_val == 0:
        return hashed.drop(_H).withColumn(part, F.lit("train"))
    below, boundary, remaining, group = _cut(hashed, n_val)
    plain = hashed.where(~boundary).withColumn(part, F.when(below, F.lit("val")).otherwise(F.lit("train")))
    if not remaining:
        return plain.drop(_H)
    edge = _numbered_boundary(hashed, boundary, cols, group, "__pos")
    edge = edge.withColumn(part, F.when(F.col("__pos") < remaining, F.lit("val")).otherwise(F.lit("train")))
    return plain.unionByName(edge.drop("__pos")).drop(_H)
