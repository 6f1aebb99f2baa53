"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id; models never learn from them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def class_shares(rows: DataFrame, label: str, bound: int) -> dict:
    """The share of each class's rows that leaves about ``bound`` of them at most. Collects one count per class."""
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return {value: min(1.0, bound / n) for value, n in counts}


def bounded_per_class(rows: DataFrame, label: str, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each class at most, chosen by a hash of the key. Rows without a class are left out."""
    return sampled(rows, label, key, class_shares(rows, label, bound))


def sampled(rows: DataFrame, label: str, key: str, shares: dict) -> DataFrame:
    """The given share of each class's rows, chosen by a hash of the key. Rows without a class are left out."""
    rows = rows.where(F.col(label).isNotNull())
    if not shares:
        return rows
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000)
