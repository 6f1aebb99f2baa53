"""Token ids of whole texts by a public tokenizer file, word by word.

Tokens never span white space, so a text's ids are those of its words in a row, and most words have been seen before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titleflow.llm.words import WordMemory, blocks

#: Marks behind an ASCII letter at a word's end are tokens of their own for a tokenizer that splits letters from marks.
END_MARKS = re.compile(rb"(?<=[A-Za-z])([.,;:!?]+)(?![^\x20\x09-\x0D])")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, which is sent to the executors. By default, word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> tuple[WordMemory, np.dtype, list[bytes] | None]:
    """The ids of each word as little-endian bytes, two an id where that is enough, and their type. Kept between a
    worker's tasks. The last is None for a tokenizer that heeds case; else its special tokens in lower case, for only in these does case matter."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    apart = [model.encode(w, add_special_tokens=False).ids for w in ("one", "two", "3")]
    if model.encode("one  two\n3 ", add_special_tokens=False).ids != sum(apart, []):
        raise ValueError("this tokenizer's tokens depend on white space, so texts can't be encoded word by word")
    kind = np.dtype("<u2" if model.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(words: list[bytes]) -> list[bytes]:
        out = []
        for at in range(0, len(words), 1_000):
            part = words[at:at + 1_000]
            found = model.encode([w.decode("utf-8", "replace") for w in part], is_pretokenized=True, add_special_tokens=False)
            ids, owner = np.array(found.ids, dtype=kind), np.array(found.word_ids, dtype=np.float64)
            ends = np.searchsorted(owner, np.arange(len(part) + 1))
            out += [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return out

    special = [t.content.lower().encode() for t in model.get_added_tokens_decoder().values()]
    same = model.encode("HELLO World", add_special_tokens=False).ids == model.encode("hello world", add_special_tokens=False).ids
    return WordMemory(encode, 300_000), kind, special if same else None


def encode_texts(texts: list[str], tokenizer: str) -> Iterator[bytes]:
    memory, _, special = word_ids(tokenizer)

    def plain(text: bytes) -> bytes:
        low = text if special is None else text.lower()
        return text if any(s in low for s in special or ()) else low

    split = [END_MARKS.sub(rb" \1", plain(t.encode("utf-8", "replace"))).split() for t in texts]
    memory.learn({w for words in split for w in words})
    for words in split:
        yield b"".join(map(memory.__getitem__, words))


def token_rows(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, n, ids) per document: its token ids and ``end_id`` behind them. A null text has the latter only."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, kind, _ = word_ids(tokenizer)
        end = np.array([end_id], dtype=kind).tobytes()
        for batch, texts in blocks(batches):
            ids = [x + end for x in encode_texts(texts, tokenizer)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) // kind.itemsize for x in ids], pa.int64()),
                pa.array(ids, pa.binary())], names=["doc_id", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n bigint, ids binary")
