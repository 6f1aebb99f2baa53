"""Helpers for tasks that work through whole texts word by word in Arrow batches."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
"""Texts are taken in blocks of about so many bytes, which bounds a task's memory."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def return_memory() -> None:
    """Give memory that earlier tasks have freed back to the system; workers live on between stages and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with few enough bytes of text, and their texts; a null text is empty."""
    return_memory()
    for batch in batches:
        texts = batch.column(text).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
            start, done = end, ends[end - 1]


class WordMemory(dict):
    """What ``compute`` returns for a word. The first ``size`` words stay, as frequent words come early; others are
    kept for the block in hand only."""

    def __init__(self, compute: Callable[[list], Iterable], size: int = 200_000):
        super().__init__()
        self.compute, self.size, self.passing = compute, size, []

    def learn(self, words: Iterable) -> None:
        """Make sure that all the words can be looked up."""
        for word in self.passing:
            del self[word]
        new = [w for w in words if w not in self]
        for word, value in zip(new, self.compute(new) if new else (), strict=True):
            self[word] = value
        self.passing = new[max(0, self.size - (len(self) - len(new))):]
