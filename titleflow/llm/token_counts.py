"""Counting a unigram tokenizer's tokens without making them.

An Aho-Corasick automaton lists the vocabulary's pieces inside a word. A dynamic program over the word keeps the best score
and its number of pieces for each end. As in the tokenizer, of equally good ways the one whose last piece is
longest wins, and characters outside the vocabulary cost ten below the lowest score and count one token per byte.

Words begin at blanks, which belong to the word behind them; other white space is part of the word. Null and empty texts
have no tokens. Rows are counted one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from titleflow.llm.tables import table
from titleflow.llm.words import WordMemory, blocks

BLANK = "▁"
UNKNOWN_COST = 10.0


def scored_pieces(path: str | None = None) -> str:
    """The pieces and scores of a sentencepiece file as JSON; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return json.dumps([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())])


def marked_words(text: str) -> list[str]:
    """The words of a text, each with the mark of the blank before it; the text's start counts as one."""
    return [BLANK + w for w in text.replace(BLANK, " ").removeprefix(" ").split(" ")] if text else []


@lru_cache(maxsize=1)
def word_counts(pieces: str) -> WordMemory:
    """The number of tokens of each word. Kept between a worker's tasks."""
    import ahocorasick

    scored = json.loads(pieces)
    automaton, lone = ahocorasick.Automaton(), {p for p, _ in scored if len(p) == 1}
    for piece, score in scored:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in scored) - UNKNOWN_COST

    def count(word: str) -> int:
        best, number = [0.0], [0]
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, found in automaton.iter(word):
            ends[end].append(found)
        for end, found in enumerate(ends):
            top = None
            for length, score in sorted(found, reverse=True):
                start = end + 1 - length
                total = score + best[start]
                if top is None or total > top:
                    top, pieces_so_far = total, number[start] + 1
            if word[end] not in lone and (top is None or unknown + best[end] > top):
                top, pieces_so_far = unknown + best[end], number[end] + len(word[end].encode("utf-8", "replace"))
            best.append(top)
            number.append(pieces_so_far)
        return number[-1]

    return WordMemory(lambda words: map(count, words))


def count_tokens(docs: DataFrame, pieces: str) -> DataFrame:
    """(doc_id, n_chars, n_tokens) per row of ``docs``. ``pieces`` is a JSON list of pieces and scores."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_counts(pieces)
        for batch, texts in blocks(batches):
            split = [marked_words(t) for t in texts]
            memory.learn({w for words in split for w in words})
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([sum(map(memory.__getitem__, words)) for words in split], pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_chars bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document takes."""
    return count_tokens(table(spark, folder, "documents"), scored_pieces())
