"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

Components are turned into whole numbers first, so codebooks and distances are exact and don't depend on how
the rows are spread over tasks. Codebooks start as the parts of the first vectors by id, and each round moves the entries to
the middle of the parts nearest to them.

The nearest entry is found by slicing: the entries' coordinates are sorted in each dimension, and for each place in that order
a bit mask tells which entries come before it. The entries whose coordinate lies within a radius are the difference of two masks, and
those within it in all dimensions are the masks' intersection. The first radius is about the distance between entries; the
nearest entry found in it gives the radius that can't miss the true one.

Vectors that are null, or that hold null or non-finite components, are left out; an empty table gives no codes. Repeated rows
are coded each, and count each in the codebooks. A codebook has fewer entries if there are fewer ids. All vectors must have the same
length, a multiple of the number of parts, and no component beyond ``LARGEST``; otherwise the job fails and says so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.tables import table
from titleflow.operators.joins import joined_by_weight
from titleflow.sources.scratch import saved

UNITS = 1024
"""A component is counted in units of one part in this many, rounded down."""
LARGEST = 2.0 ** 17
"""Largest size of a component, so that sums of squares fit 64 bits."""
ENTRIES = 256
ROWS = 4096
"""Vectors read at a time."""
CELLS = 4_000_000
"""Most differences of components held at a time."""


class Codebook:
    """The entries of one part, with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        before = np.zeros((entries.shape[1], len(entries) + 1, (len(entries) + 63) // 64 * 64), dtype=np.uint8)
        for dimension, ranks in enumerate(order.T):
            for place, entry in enumerate(ranks):
                before[dimension, place + 1:, entry] = 1
        self.before = np.packbits(before, axis=2, bitorder="little").view(np.uint64)
        apart = np.abs(entries[:, None] - entries[None]).max(2)
        apart[np.arange(len(entries)), np.arange(len(entries))] = apart.max(initial=0)
        self.radius = int(np.median(apart.min(1))) if len(entries) > 1 else 0

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries that differ from each part by at most its radius in every dimension."""
        masks = np.full((len(parts), self.before.shape[2]), np.iinfo(np.uint64).max, dtype=np.uint64)
        for dimension, prefix in enumerate(self.before):
            x, coordinates = parts[:, dimension], self.sorted[:, dimension]
            masks &= prefix[np.searchsorted(coordinates, x + radius, "right")] ^ prefix[np.searchsorted(coordinates, x - radius, "left")]
        return masks

    def _nearest_of(self, parts: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry in each mask, the lowest of equals, and its squared distance; the largest distance for empty masks."""
        row, entry = np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little"))
        away = parts[row] - self.entries[entry]
        squared = np.einsum("ij,ij->i", away, away)
        best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), dtype=np.int64)
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
        if len(first):
            best[row[first]] = np.minimum.reduceat(squared, first)
            hit = np.flatnonzero(squared == best[row])
            code[row[hit][::-1]] = entry[hit][::-1]
        return code, best

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance."""
        step = max(1, CELLS // self.entries.size)
        found = [self._nearest(parts[at:at + step]) for at in range(0, len(parts), step)]
        return np.concatenate([code for code, _ in found]), np.concatenate([squared for _, squared in found])

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, squared = self._nearest_of(parts, self.within(parts, np.full(len(parts), self.radius)))
        missed = squared == np.iinfo(np.int64).max
        away = parts[missed] - self.entries[0]
        squared[missed] = np.einsum("ij,ij->i", away, away)
        reach = np.ceil(np.sqrt(squared.astype(np.float64))).astype(np.int64) + 1
        again = missed | (reach > self.radius)
        code[again], squared[again] = self._nearest_of(parts[again], self.within(parts[again], reach[again]))
        return code, squared


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as whole numbers."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            vectors = np.stack(rows.column("vector").to_numpy(zero_copy_only=False))
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST:.0f}")
            yield rows, np.floor(vectors * UNITS).astype(np.int64)


def _move(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry in the middle of the parts nearest to it; entries without parts stay."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(books), books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in shared.value]
        total = np.zeros((len(codebooks), len(codebooks[0].entries), width + 1), dtype=np.int64)
        for _, whole in whole_vectors(batches):
            for part, book in enumerate(codebooks):
                own = whole[:, part * width:(part + 1) * width]
                np.add.at(total[part], book.nearest(own)[0], np.append(own, np.ones((len(own), 1), np.int64), axis=1))
        part, entry = np.nonzero(total[:, :, -1])
        values = pa.array(list(total[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), values], names=["part", "entry", "sums"])

    moved = vectors.mapInArrow(sums, "part int, entry int, sums array<bigint>").groupBy("part", "entry").agg(
        F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width + 1))).alias("sums"))
    books = [book.copy() for book in books]
    for part, entry, total in moved.collect():  # one row per entry
        books[part][entry] = [x // total[-1] for x in total[:-1]]
    return books


def fit_codebooks(vectors: DataFrame, parts: int = 4, rounds: int = 4) -> list[np.ndarray]:
    """One codebook per part of the vectors (id, vector): at most ``ENTRIES`` rows of whole numbers each."""
    ids = vectors.select("id").where("id is not null").distinct().orderBy("id").limit(ENTRIES)
    first = vectors.join(F.broadcast(ids), "id").groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").toArrow()
    if not len(first):
        return []
    start = np.floor(np.array(first["vector"].to_pylist()) * UNITS).astype(np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = np.split(start, parts, axis=1)
    for _ in range(rounds):
        books = _move(vectors, books)
    return books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1)).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(id, code, error) and the other columns but the vector: two hex digits per part, and the squared distances to the entries used."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    others = [name for name in vectors.columns if name != "vector"]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in shared.value]
        for rows, whole in whole_vectors(batches):
            found = [book.nearest(part) for book, part in zip(codebooks, np.split(whole, len(codebooks), axis=1), strict=True)]
            code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                *(rows.column(name) for name in others), pa.array([c.tobytes().hex() for c in code], pa.string()),
                pa.array(sum(squared for _, squared in found), pa.int64())], names=[*others, "code", "error"])

    return vectors.mapInArrow(codes, vectors.select(*others).schema.add("code", "string").add("error", "long"))


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) per row with a complete vector; ``label_error`` sums the errors
    of all rows with the same label, those without a label together."""
    values = F.col(vector).cast("array<double>")
    complete = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = rows.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), values.alias("vector")).where(complete & (F.size(vector) > 0))
    books = fit_codebooks(kept.select("id", "vector"))
    if not books:
        return kept.select(F.col("id").alias("vec_id"), F.lit("").alias("code"), *(F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")),
                           F.lit("").alias("codebooks_sha256"))
    coded = saved(encode_vectors(kept, books), "vector-codes").withColumn("unlabelled", F.col("label").isNull()).withColumn(
        "label", F.coalesce("label", F.lit(0).cast(kept.schema["label"].dataType)))
    sums = coded.groupBy("label", "unlabelled").agg(F.sum("error").alias("label_error"), F.count("*").alias("weight"))
    return joined_by_weight(coded, saved(sums, "label-errors"), ["label", "unlabelled"], "weight").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of the embeddings."""
    return compress_vectors(table(spark, folder, "embeddings"))
