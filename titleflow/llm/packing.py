"""Packing tokenized documents into sequences of bounded length.

Documents longer than a sequence fill whole ones; what is left of them, and the other documents, are grouped by length.
Over the length histogram of the whole corpus, column generation finds the patterns of lengths that fill sequences best.
Each task applies the patterns, in the corpus's proportions, to its own documents in their order. The few documents beyond whole
patterns are cut to fill the gaps, and a task's last tokens go to sequences whose lengths are powers of two. So no
sequence needs padding, most documents stay in one piece, and no token is shuffled.

Null and empty texts count as documents of the end token alone. Repeated rows are packed as often as they occur; an empty
table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.cutting_stock import fill_patterns
from titleflow.llm.tables import table
from titleflow.llm.tokens import token_rows, tokenizer_json
from titleflow.sources.scratch import saved

CAPACITY = 4096
STEP = 32
"""Lengths are counted in steps of so many tokens, rounded up."""
END_ID = 2
BLOCK_TOKENS = 4_000_000
"""Documents are packed in blocks of about so many tokens, which bounds a task's memory."""

Piece = tuple[int, int, int]  # document's position in the block, start, length


def pack_block(lengths: list[int], patterns: list[tuple[np.ndarray, float]], capacity: int, step: int) -> list[list[Piece]]:
    """The sequences of a block of documents. ``patterns``: pieces of 1, 2, ... steps, and its times per document."""
    full: list[list[Piece]] = []
    ranked: dict[int, list[Piece]] = defaultdict(list)
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(doc, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            ranked[-(-(n - whole) // step)].append((doc, whole, n - whole))
    docs, open_ = sum(map(len, ranked.values())), []
    for pattern, share in patterns:
        parts = [(int(i) + 1, int(pattern[i])) for i in np.flatnonzero(pattern)]
        for _ in range(min(int(share * docs), *(len(ranked[i]) // k for i, k in parts))):
            open_.append([ranked[i].pop() for i, k in parts for _ in range(k)])
    spare = [p for i in sorted(ranked, reverse=True) for p in ranked[i]]
    gap = sum(capacity - sum(p[2] for p in s) for s in open_)
    loose = sum(p[2] for p in spare)
    while open_ and loose < gap:
        last = open_.pop()
        used = sum(p[2] for p in last)
        spare, loose, gap = spare + last, loose + used, gap - (capacity - used)

    def take(room: int) -> list[Piece]:
        taken = []
        while room:
            doc, start, n = spare.pop()
            cut = min(n, room)
            taken.append((doc, start, cut))
            room -= cut
            if n > cut:
                spare.append((doc, start + cut, n - cut))
        return taken

    for sequence in open_:
        sequence += take(capacity - sum(p[2] for p in sequence))
    rest = loose - gap
    while rest:
        size = min(capacity, 1 << (rest.bit_length() - 1)) if rest < capacity else capacity
        open_.append(take(size))
        rest -= size
    return full + open_


def length_patterns(tokens: DataFrame, capacity: int, step: int) -> list[tuple[np.ndarray, float]]:
    """The best patterns over all documents' lengths, with their times per document."""
    left = F.col("n") % capacity
    counts = tokens.where(left > 0).groupBy(F.ceil(left / step).cast("int").alias("steps")).count().collect()
    if not counts:
        return []
    sizes, demand = np.array(sorted(counts)).T
    out = []
    for pattern, times in fill_patterns(sizes, demand, capacity // step):
        wide = np.zeros(capacity // step, dtype=int)
        wide[sizes - 1] = pattern
        out.append((wide, times / demand.sum()))
    return sorted(out, key=lambda p: -p[1])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, step: int = STEP, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start and length in the document's ids, doc_tokens, sequence_id, offset, and ids, the piece's
    own as little-endian 32-bit numbers. ``tokenizer`` is the content of a tokenizer file."""
    tokens = saved(token_rows(docs, tokenizer, end_id), "tokens")
    patterns = length_patterns(tokens, capacity, step)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            ids = [np.frombuffer(x, dtype=f"<u{len(x) // n}") for _, n, x in held]
            out: list[tuple] = []
            for sequence in pack_block([n for _, n, _ in held], patterns, capacity, step):
                offset = 0
                for doc, start, n in sequence:
                    out.append((held[doc][0], start, n, held[doc][1], next_id, offset, ids[doc][start:start + n].astype("<u4").tobytes()))
                    offset += n
                next_id += 1
                if len(out) >= 2000:
                    yield batch_of(out)
                    out = []
            yield batch_of(out)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids")), strict=True):
                held.append(row)
                size += row[1]
                if size >= BLOCK_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = list(zip(*out, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return tokens.mapInArrow(rows, ", ".join(f"{n} bigint" for n in names[:-1]) + ", ids binary")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
