"""Column expressions over whole texts, evaluated by Spark without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of a text between runs of the separators, a Java character class."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def gram_hashes(words: Column, k: int) -> Column:
    """A 64-bit hash of each run of ``k`` words, by start; empty for shorter texts. ``words`` is bound by ``let``.

    Takes single elements: ``slice`` copies the whole array every time."""
    return F.when(F.size(words) >= k, F.transform(
        F.sequence(F.lit(0), F.size(words) - k), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(k))))
    ).otherwise(F.array().cast("array<bigint>"))


def covered(starts: Column, length: Column | int) -> Column:
    """How many positions the runs of ``length`` cover that begin at the given distinct starts."""
    length = F.lit(length)
    return let(F.sort_array(starts), lambda s: F.aggregate(
        F.transform(s, lambda p, i: F.least(length, F.coalesce(F.get(s, i + 1) - p, length))),
        F.lit(0).cast("bigint"), lambda total, x: total + x))
