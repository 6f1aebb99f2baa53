"""Groups of documents whose sets of word shingles are nearly equal.

Sets that may be similar are brought together by banded minimum hashes; with the number of bands used here, a pair
at the wanted similarity is missed once in 10^9 pairs, and nothing is capped. Among the sets brought together, an R-tree over
group-count vectors bounds each overlap, and pairs within the bound are compared exactly. Equal sets are collapsed before,
and a set is compared with no one it is already connected to, so large groups of copies stay cheap.

Words are runs of non-blank characters with A-Z lower-cased. Texts shorter than a shingle count as one shingle. Null
texts, and texts without words, have no shingles and link with nothing. Repeated rows are copies like any others.

Ids must be unique per text. Of different texts under one id, only one is compared with others and at most one is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.operators.components import connected_components
from titleflow.llm.count_tree import spanning_links
from titleflow.llm.tables import small_side, table
from titleflow.llm.words import blocks, mix
from titleflow.sources.scratch import saved

ROWS_PER_BAND = 3
MISSED = 1e-9
GROUP_SHINGLES = 4_000_000
"""Most shingles that one task compares at a time; larger groups are compared block by block."""


def _odd_factors(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [w for doc in split for w in doc]
    hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    factors, end = _odd_factors(words, 1), 0
    for doc in split:
        start, end = end, end + len(doc)
        own = hashes[start:end]
        n = min(words, len(own))
        if not n:
            yield own
            continue
        grams = sum(own[i:len(own) - n + 1 + i] * factors[i] for i in range(n)) + np.uint64(n)
        yield np.unique(mix(grams))


def band_count(percent: int) -> int:
    """Bands so that two sets of the given similarity share none of them with probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def band_keys(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, made of the smallest values of the set under several orders."""
    factors = _odd_factors(bands * ROWS_PER_BAND, 2)
    lows = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 4096):
        lows = np.minimum(lows, (hashes[at:at + 4096] * factors[:, None]).min(1))
    rows = (lows.reshape(bands, ROWS_PER_BAND) * _odd_factors(ROWS_PER_BAND, 3)).sum(1, dtype=np.uint64)
    return mix(rows + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _set_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, set_a, set_b, keys): the set's size, two sums that tell it from others, and its band keys."""
    bands = band_count(percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            sets = list(shingle_sets(texts, words))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([band_keys(s, bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n", "set_a", "set_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _hash_rows(docs: DataFrame, words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())],
                names=["id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(rows, "id bigint, hashes binary")


def _links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the smallest documents of different, similar sets."""
    keyed = sets.select("id", "n", F.explode("keys").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    met = saved(keyed.join(pivots, "key").select("pivot", "id", "n").distinct(), "meeting-sets")
    parts = met.groupBy("pivot").agg(F.ceil(F.sum("n") * 2 / GROUP_SHINGLES).cast("int").alias("parts"))
    wanted = small_side(saved(met.select(F.col("id").alias("wanted")).distinct(), "wanted-sets"), 2_000_000)
    hashes = _hash_rows(docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi").dropDuplicates(["doc_id"]), words)
    # A group of several parts is compared part by part: each member goes to every pair of parts that holds its own.
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("other")
    placed = met.join(parts, "pivot").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "pivot", "id", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        found = spanning_links([np.frombuffer(h, np.uint64) for h in group["hashes"]], percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    return placed.join(hashes, "id").groupBy("pivot", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``: the size of the document's set, and the smallest
    document that links of at least ``percent`` similarity reach from it, itself included."""
    rows = saved(_set_rows(docs, words, percent), "shingle-sets")
    name = ["n", "set_a", "set_b"]
    sets = saved(rows.where("n > 0").groupBy(*name).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "distinct-sets")
    groups = connected_components(_links(docs, sets, words, percent))
    known = sets.join(groups, F.col("id") == F.col("node"), "left").where("copies > 1 or node is not null").select(
        *name, F.coalesce("component", "id").alias("component"))
    return rows.join(known, name, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Rows without an id stay."""
    grouped = saved(group_near_duplicates(docs, words, percent), "near-duplicates")
    extra = grouped.where("component_id != doc_id").select("doc_id").distinct()
    left = docs.join(small_side(saved(extra, "extra-copies"), 2_000_000), "doc_id", "left_anti").select(*docs.columns)
    repeated = grouped.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = small_side(saved(repeated, "repeated-ids"), 2_000_000)
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return group_near_duplicates(table(spark, folder, "documents"), words=3, percent=90)
