"""Cleaning with a language model's tables: its own stop words go first, then each token becomes its lemma.

A lemma list can have millions of entries, far more than a literal set takes. Up to a checked size it is sent to every executor and
titles are cleaned where they are. A longer list is joined with the distinct tokens' occurrences, which shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titleflow.functions import text
from titleflow.operators.titles import LANGUAGE_CODES, keep_languages, language_code, lemma_choice
from titleflow.sources.stopwords import stop_word_sets

MAX_SHARED_LEMMAS = 1_000_000
"""Most entries of a lemma list that every executor holds."""


def model_tokens(title: Column, language: Column, model_stops: dict[str, list[str]]) -> Column:
    """A title's tokens without the model's stop words of its language; accents count. The others are folded."""
    plain = F.split(F.rtrim(text.letters_only(text.strip_comments(F.lower(F.coalesce(title, F.lit("")))))), " ")

    def without(words: list[str]) -> Column:
        return F.filter(plain, lambda t: ~t.isin(words)) if words else plain

    kept = plain
    for name, code in LANGUAGE_CODES.items():
        kept = F.when(language == name, without(model_stops.get(code, []))).otherwise(kept)
    return F.transform(kept, lambda t: F.trim(text.fold_accents(t)))


def _with_shared_lemmas(rows: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``tokens`` with each token replaced by its lemma, from a list that every executor holds."""
    known: dict[str, dict[str, str]] = {}
    for lang, token, lemma in lemmas.select("lang", "token", "lemma").toLocalIterator():
        known.setdefault(lang, {})[token] = lemma
    shared = rows.sparkSession.sparkContext.broadcast(known)
    others = [c for c in rows.columns if c != "tokens"]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [[own.get(t, t) for t in row] for own, row in zip(
                [shared.value.get(lang, {}) for lang in batch.column("lang").to_pylist()], batch.column("tokens").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(tokens, pa.list_(pa.string()))], names=[*others, "tokens"])

    return rows.select(*others, "tokens").mapInArrow(replace, rows.select(*others, "tokens").schema)


def _with_joined_lemmas(rows: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``tokens`` with each token replaced by its lemma, from a list of any length. Equal titles are looked up once."""
    titles = rows.select("lang", "tokens").distinct()
    found = titles.select("lang", "tokens", F.posexplode("tokens").alias("at", "token")).join(lemmas, ["lang", "token"], "left").groupBy(
        "lang", "tokens").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("lemma", "token").alias("token")))).alias("new"))
    return rows.join(found, ["lang", "tokens"], "left").withColumn(
        "tokens", F.coalesce("new.token", F.array().cast("array<string>"))).drop("new")


def clean_lemmatized(titles: DataFrame, stop_words: DataFrame, lemmas: DataFrame, model_stops: DataFrame) -> DataFrame:
    """(index, language, title_clean) for every kept row of ``titles``, repeats kept.

    In this order: the model's stop words are removed and leave no gap, accents are folded, each token becomes its lemma (the smallest if there are
    several), and stop words and single characters become empty. A null title, or one of nothing but the model's stop words, is ''.
    Without lemmas and model stop words the result is that of ``clean_titles``."""
    kept = keep_languages(titles.select("index", "title", "language"))
    rows = kept.select("index", "language", language_code().alias("lang"),
                       model_tokens(F.col("title"), F.col("language"), stop_word_sets(model_stops.distinct())).alias("tokens"))
    chosen = lemma_choice(lemmas)
    shared = lemmas.limit(MAX_SHARED_LEMMAS + 1).count() <= MAX_SHARED_LEMMAS
    rows = (_with_shared_lemmas if shared else _with_joined_lemmas)(rows, chosen)
    blanked = text.blank_tokens(F.col("tokens"), F.col("language"), stop_word_sets(stop_words), LANGUAGE_CODES)
    return rows.select("index", "language", F.array_join(blanked, " ").alias("title_clean"))
