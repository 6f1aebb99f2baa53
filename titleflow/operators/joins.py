"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 10_000


def joined_by_weight(rows: DataFrame, side: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """``rows`` with the columns of ``side``, which has one row per key and in ``weight`` the number of rows with that key.

    Keys that hold more than one in ``HEAVY_KEYS`` of all rows are joined by broadcast; there can be no more than ``HEAVY_KEYS``
    of them. A shuffle joins the others, so no task gets more than a small share. Keys aren't null. Pass saved tables."""
    total = side.agg(F.sum(weight)).first()[0] or 0
    is_heavy = F.col(weight) * HEAVY_KEYS > total
    heavy, light = side.where(is_heavy).drop(weight), side.where(~is_heavy).drop(weight)
    out = rows.join(F.broadcast(heavy), keys)
    if light.limit(1).count():
        out = out.unionByName(rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(light, keys))
    return out
