"""Language identification with unigram pieces, summed over every way to segment a word.

The pieces come from a public vocabulary. Each language has its own piece probabilities, learned by expectation
maximisation from labelled texts. A word's probability in a language is the sum over all its segmentations, which a
forward pass computes; a text's is the product over its words. The predicted language is the most likely one, and the score its share.

The score is close to 1 for any text of some length, so two more measures tell whether the text is in that language at all. ``agreement``
is the share of its letters in words that no other language makes likelier: about half in a mixture of two languages. ``shortfall`` is how
much lower the mean log probability of a letter is than in the texts learned from: high in languages that were not learned, and in noise.

Words are runs of letters, lower-cased. A null text, or one without a letter, is ``und`` with score 0, and so is every
text when no labelled text exists. Ties go to the language first in the alphabet. Rows are judged one by one.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.samples import bounded_per_class, is_held_out
from titleflow.llm.tables import table
from titleflow.llm.words import WordMemory, blocks
from titleflow.sources.scratch import saved

DOCUMENTS_PER_LANGUAGE = 2000
"""The models are fitted on about so many texts of each language at most."""
WORD_CHARS = 32
"""Longer runs of letters, as in scripts without blanks, are scored one by one. The models are fitted on parts of them of this length."""
ROUNDS = 4
RARE = 1e-7
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters from a sentencepiece file; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(START) or "a"))


def _keys(codes: np.ndarray) -> np.ndarray:
    """One number per row of character codes."""
    key = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        key = (key + column) * FACTOR
        key ^= key >> np.uint64(32)
    return key


class Segmenter:
    """Sums over all segmentations of words into known pieces."""

    def __init__(self, pieces: list[str]):
        keys = np.array([_keys(_codes([p]))[0] for p in pieces], np.uint64)
        self.rank = np.argsort(keys)
        self.keys, self.unknown = keys[self.rank], len(pieces)
        self.longest = max(map(len, pieces))

    def piece_of(self, codes: np.ndarray) -> np.ndarray:
        keys = _keys(codes)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], self.unknown)

    def forward(self, codes: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], dict[tuple[int, int], np.ndarray]]:
        """Summed probability of each prefix, per word and language, and the piece between each start and end."""
        total, pieces = [np.ones((len(codes), weights.shape[1]))], {}
        for end in range(1, codes.shape[1] + 1):
            reach = 0
            for start in range(max(0, end - self.longest), end):
                pieces[start, end] = found = self.piece_of(codes[:, start:end])
                chance = weights[found]
                if end - start == 1:
                    chance = np.maximum(chance, RARE)
                reach = reach + total[start] * chance
            total.append(reach)
        return total, pieces

    def long_chances(self, word: str, weights: np.ndarray) -> np.ndarray:
        """Log of the summed probability of a word of any length, per language.

        Looks up the pieces at all places at once. The sums are brought back to one at each step, as they would become too small for a number."""
        codes = _codes([START + word])[0]
        size, chances = len(codes), []
        for length in range(1, min(self.longest, len(codes)) + 1):
            chance = weights[self.piece_of(np.lib.stride_tricks.sliding_window_view(codes, length))]
            chances.append(np.maximum(chance, RARE) if length == 1 else chance)
        total, scale = np.zeros((size + 1, weights.shape[1])), np.zeros(weights.shape[1])
        total[0] = 1
        for end in range(1, size + 1):
            reach = sum(total[end - n] * chances[n - 1][end - n] for n in range(1, min(len(chances), end) + 1))
            total[end] = 1
            total[max(0, end - len(chances)):end] /= reach
            scale += np.log(reach)
        return scale

    def piece_counts(self, codes: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, given one language's probabilities (a column)."""
        ahead, pieces = self.forward(codes, weights)
        behind = [np.ones((len(codes), 1))] * (codes.shape[1] + 1)
        counts = np.zeros(self.unknown + 1)
        for start in range(codes.shape[1] - 1, -1, -1):
            behind[start] = 0
            for end in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
                chance = weights[pieces[start, end]]
                if end - start == 1:
                    chance = np.maximum(chance, RARE)
                behind[start] = behind[start] + chance * behind[end]
                use = (ahead[start] * chance * behind[end] / ahead[-1])[:, 0] * times
                counts += np.bincount(pieces[start, end], use, minlength=self.unknown + 1)
        return counts[:-1]


def _codes(words: list[str]) -> np.ndarray:
    """Character codes of words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Positions and codes of the words, with the start mark, for each length."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    for at in groups.values():
        for k in range(0, len(at), 20_000):
            yield at[k:k + 20_000], _codes([START + words[i] for i in at[k:k + 20_000]])


def text_words(text: str) -> list[str]:
    """The runs of letters. The pattern also takes numbers such as fractions, which aren't letters."""
    words = LETTERS.findall(text.lower())
    if not all(map(str.isalpha, words)):
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


@lru_cache(maxsize=1)
def _segmenter(pieces: tuple[str, ...]) -> Segmenter:
    return Segmenter(list(pieces))


def learn_languages(docs: DataFrame, pieces: list[str], per_language: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray, dict[str, float]]:
    """(languages, probabilities by piece and language, mean log probability of a letter by language) from the texts and ``lang``
    of ``docs``.

    The driver holds the probabilities: one number per piece and language."""
    pieces = tuple(pieces)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
                counts.setdefault(lang, Counter()).update(
                    w[i:i + WORD_CHARS] for w in text_words(text) for i in range(0, len(w), WORD_CHARS))
            rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "word", "n"), r, strict=True)) for r in rows], schema=pa.schema(
                [("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    sample = bounded_per_class(docs.select("doc_id", "text", "lang").where("text is not null"), "lang", "doc_id", per_language)
    words = saved(sample.mapInArrow(count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n")), "language-words")
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    column = {lang: i for i, lang in enumerate(languages)}
    weights = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    weights[-1] = 0
    for _ in range(ROUNDS if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            model, counts = _segmenter(pieces), np.zeros((len(pieces), len(languages)))
            for batch in batches:
                frame = batch.to_pandas()
                for lang, own in frame.groupby("lang"):
                    k, times = column[lang], own["n"].to_numpy()
                    for at, codes in _by_length(own["word"].tolist()):
                        counts[:, k] += model.piece_counts(codes, times[at], weights[:, k:k + 1])
            piece, lang = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(counts[piece, lang])],
                                             names=["piece", "lang", "n"])

        expected = words.mapInArrow(expect, "piece bigint, lang bigint, n double").groupBy("piece", "lang").agg(F.sum("n"))
        counts = np.full((len(pieces), len(languages)), 0.01)
        for piece, lang, n in expected.collect():
            counts[piece, lang] += n
        weights = np.vstack([counts / counts.sum(0), np.zeros(len(languages))])

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _segmenter(pieces)
        for batch in batches:
            for lang, own in batch.to_pandas().groupby("lang"):
                k, times, chance, letters = column[lang], own["n"].to_numpy(), 0.0, 0
                for at, codes in _by_length(own["word"].tolist()):
                    chance += float(times[at] @ np.log(model.forward(codes, weights[:, k:k + 1])[0][-1][:, 0]))
                    letters += int(times[at].sum()) * codes.shape[1]
                yield pa.RecordBatch.from_pydict({"lang": [lang], "chance": [chance], "letters": [letters]})

    usual = words.mapInArrow(chances, "lang string, chance double, letters bigint").groupBy("lang").agg(F.sum("chance") / F.sum("letters"))
    return languages, weights, dict(usual.collect())


def identify_languages(docs: DataFrame, languages: list[str], weights: np.ndarray, pieces: list[str]) -> DataFrame:
    """(doc_id, lang_pred, score, agreement, chance) per row of ``docs``; ``chance`` is the mean log probability of a letter."""
    pieces = tuple(pieces)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compute(words: list[str]) -> list[bytes]:
            out = np.empty((len(words), len(languages)), np.float32)
            short = [i for i, w in enumerate(words) if len(w) <= WORD_CHARS]
            for at, codes in _by_length([words[i] for i in short]):
                out[[short[i] for i in at]] = np.log(model.forward(codes, weights)[0][-1])
            for i, word in enumerate(words):
                if len(word) > WORD_CHARS:
                    out[i] = model.long_chances(word, weights)
            return [row.tobytes() for row in out]

        model, memory = _segmenter(pieces), WordMemory(compute)
        for batch, texts in blocks(batches):
            split = [text_words(t) for t in texts]
            seen: dict[str, int] = {}
            at = np.array([seen.setdefault(w, len(seen)) for words in split for w in words], np.int64)
            memory.learn(seen)
            scores = np.frombuffer(b"".join(map(memory.__getitem__, seen)), np.float32).reshape(-1, max(1, len(languages)))
            favoured, letters = scores.max(1, initial=-np.inf), np.array([len(w) + 1 for w in seen], np.int64)
            ends, names, measures = np.cumsum([0] + [len(w) for w in split]), [], []
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                if start == end or not languages:
                    names.append("und")
                    measures.append((0.0, 0.0, None))
                    continue
                own = at[start:end]
                total, size = scores[own].sum(0, dtype=np.float64), letters[own]
                best = int(total.argmax())
                names.append(languages[best])
                measures.append((float(1 / np.exp(total - total[best]).sum()),
                                 float(size @ (scores[own, best] >= favoured[own]) / size.sum()), float(total[best] / size.sum())))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(names, pa.string()), *(pa.array([m[i] for m in measures], pa.float64()) for i in range(3))],
                names=["doc_id", "lang_pred", "score", "agreement", "chance"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, lang_pred string, score double, agreement double, chance double")


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, agreement, shortfall), learned from the labelled documents that aren't held out."""
    pieces = vocabulary_pieces()
    languages, weights, usual = learn_languages(docs.where(~is_held_out(F.col("doc_id"))), pieces)
    expected = F.lit(0.0)
    for lang, chance in usual.items():
        expected = F.when(F.col("lang_pred") == lang, chance).otherwise(expected)
    return identify_languages(docs, languages, weights, pieces).select(
        "doc_id", "lang_pred", "score", "agreement", (expected - F.col("chance")).alias("shortfall"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    found = predict_languages(table(spark, folder, "documents"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
