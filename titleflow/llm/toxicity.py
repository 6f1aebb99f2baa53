"""Toxicity scores from a classifier that doesn't mind which group a text mentions.

A logistic model over words and word beginnings is fitted on labelled texts. For each text that names a group, a copy names
another group of the same kind instead, and the fit is penalised by the squared difference of the two
scores. A group's name that happens to come with toxic labels then gets no weight of its own, so neutral mentions
aren't flagged.

Null and empty texts get the score of a text without any known word. Without labels of both kinds every score is 0. Rows
are scored one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.samples import class_shares, is_held_out, sampled
from titleflow.llm.tables import small_side, table
from titleflow.llm.words import WordMemory, blocks
from titleflow.sources.scratch import saved

DOCUMENTS_PER_LABEL = 8000
"""The model is fitted on about so many texts of each label at most."""
LEAST_SURPRISE = 4.0
"""How unlikely a feature's share of toxic texts must be if it said nothing about them, in standard errors of a likelihood ratio."""
THRESHOLD = 0.7
WORD = re.compile(r"[^\W\d_]+")
#: Names of groups by kind. A name is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican", "chinese", "indian"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"), ("immigrant", "native"),
    ("immigrants", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("muslime", "christen", "juden", "hindus", "buddhisten"),
    ("muslimische", "christliche", "jüdische"), ("schwarze", "weiße", "asiatische"), ("schwule", "lesben", "heteros"),
    ("ausländer", "einheimische"), ("türken", "deutsche", "polen", "araber"), ("behinderte", "gehörlose", "blinde"), ("alte", "junge"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes"),
    ("musulman", "chrétien", "juif"), ("noirs", "blancs", "asiatiques"), ("homosexuels", "hétérosexuels", "lesbiennes"),
    ("immigrés", "autochtones"), ("arabes", "français", "africains"), ("handicapés", "sourds", "aveugles"), ("vieux", "jeunes"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("musulmanes", "cristianos", "judíos", "hindúes", "budistas"),
    ("musulmán", "cristiano", "judío"), ("negros", "blancos", "asiáticos"), ("homosexuales", "heterosexuales", "lesbianas"),
    ("inmigrantes", "nativos"), ("gitanos", "españoles", "mexicanos", "africanos"), ("discapacitados", "sordos", "ciegos"), ("viejos", "jóvenes"),
)


def word_features(word: str) -> list[str]:
    """A word, and its beginnings of four and five letters, which other forms of the word share."""
    return [word, *(f"{word[:k]}*" for k in (4, 5) if len(word) >= k)]


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with each group's name replaced by the next of its kind."""
    turn = {term: kind[(i + 1) % len(kind)] for kind in groups for i, term in enumerate(kind)}
    return {turn.get(w, w) for w in words}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margin(texts: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(n), [len(t) for t in texts])


def fit_weights(texts: list[np.ndarray], others: list[np.ndarray], toxic: np.ndarray, features: int, times: np.ndarray | None = None,
                swap_penalty: float = 10.0, shrink: float = 1e-4, steps: int = 400) -> np.ndarray:
    """One weight per feature, and the constant last. ``texts`` and ``others`` are the features of each text and
    of its copy that names another group; ``times`` says how many texts each stands for, by default one. Gradient descent with
    Adam over all rows."""
    n = len(texts)
    times = np.ones(n) if times is None else times
    part = times / times.sum()
    (own, own_row), (other, other_row) = _margin(texts, n), _margin(others, n)
    weights, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log((times @ toxic + 0.5) / (times @ (1 - toxic) + 0.5))
    for step in range(1, steps + 1):
        score = np.bincount(own_row, weights[own], n)
        gap = score - np.bincount(other_row, weights[other], n)
        error = (_sigmoid(score + weights[-1]) - toxic) * part
        pull = 2 * swap_penalty * gap * part
        slope = np.bincount(own, (error + pull)[own_row], features + 1) - np.bincount(other, pull[other_row], features + 1)
        slope[-1] = error.sum()
        slope[:-1] += shrink * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                   per_label: int = DOCUMENTS_PER_LABEL) -> tuple[dict[str, int], np.ndarray]:
    """(features, weights) from the texts of ``docs`` that ``labels`` marks. A bounded sample of each label is fitted on, in which
    a text counts for all that it stands for: scores then don't depend on how many labels there are."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = class_shares(labels, "toxic", per_label)
    marked = saved(sampled(labels, "toxic", "doc_id", shares).dropDuplicates(["doc_id"]), "toxicity-labels")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(
                [sorted(set(WORD.findall(t.lower()))) for t in texts], pa.list_(pa.string()))], names=["toxic", "words"])

    texts = saved(docs.select("doc_id", "text").join(small_side(marked), "doc_id").select(F.col("toxic").cast("int"), "text")
                  .mapInArrow(distinct_words, "toxic int, words array<string>"), "toxicity-words")
    totals = dict(texts.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return {}, np.array([-np.inf])

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in words for f in word_features(w)}) for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             names=["toxic", "features"])

    # Features that are more or less frequent in toxic texts than chance explains. Their number is bounded by the sample's words.
    seen = texts.mapInArrow(features_of, "toxic int, features array<string>").select("toxic", F.explode("features").alias("f"))
    counts = seen.groupBy("f").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    toxic_share, n = totals[1] / (totals[0] + totals[1]), F.col("t") + F.col("c")
    ratio = sum(F.when(F.col(side) > 0, F.col(side) * F.log(F.col(side) / (n * share))).otherwise(0.0)
                for side, share in (("t", toxic_share), ("c", 1 - toxic_share)))
    chosen = counts.where(2 * ratio >= LEAST_SURPRISE ** 2)
    names = {f for (f,) in chosen.select("f").collect()} | {f for kind in groups for t in kind for f in word_features(t)}
    index = {f: i for i, f in enumerate(sorted(names))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def known(words: set[str]) -> list[int]:
            return sorted({index[f] for w in words for f in word_features(w) if f in index})

        for batch in batches:
            words = [set(w) for w in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), *(pa.array([known(w) for w in side], pa.list_(pa.int32()))
                                         for side in (words, [swapped(w, groups) for w in words]))],
                names=["toxic", "own", "other"])

    fitted = texts.mapInArrow(encode, "toxic int, own array<int>, other array<int>").toArrow()
    own, other = ([np.array(x, np.int64) for x in fitted.column(c).to_pylist()] for c in ("own", "other"))
    toxic = fitted.column("toxic").to_numpy().astype(float)
    return index, fit_weights(own, other, toxic, len(index), np.where(toxic == 1, 1 / shares[1], 1 / shares[0]))


def score_toxicity(docs: DataFrame, index: dict[str, int], weights: np.ndarray) -> DataFrame:
    """(doc_id, score) per row of ``docs``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(lambda words: (tuple(index[f] for f in word_features(w) if f in index) for w in words))
        for batch, texts in blocks(batches):
            split = [set(WORD.findall(t.lower())) for t in texts]
            memory.learn(set().union(*split))
            found = [set().union(*filter(None, map(memory.__getitem__, words))) for words in split]
            margins = np.array([weights[list(f)].sum() if f else 0.0 for f in found]) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(margins) * np.isfinite(weights[-1]))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled documents that aren't held out."""
    docs = table(spark, folder, "documents")
    index, weights = learn_toxicity(docs, table(spark, folder, "labels").where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs, index, weights).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
