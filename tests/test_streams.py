"""Streaming jobs against their batch counterparts, and approximate jobs
against exact answers, on the table copy with odd rows and on sf0.01."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_compare import norm
from titleflow.functions.text import words
from titleflow.operators import history, vocab
from titleflow.plans import common, text_jobs, vocab_jobs
from titleflow.streaming import jobs as streams


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_stream_clean_titles_equals_batch(spark, base):
    got = streams.stream_clean_titles(spark, base)
    assert _rows(got) == _rows(text_jobs.clean_titles(spark, base).select(*got.columns))
    again = streams.stream_clean_titles(spark, base)  # resumes from its checkpoint: nothing twice
    assert again.count() == got.count()


def test_stream_epoch_monitor_equals_batch(spark, base):
    got = streams.stream_epoch_monitor(spark, base)
    h = history.epoch_history(common.table(spark, base, "epoch_log"))
    want = history.run_summary(h).select("run_id", F.col("epochs").cast("long").alias("epochs"),
                                          "best_epoch", "stop_epoch")
    assert _rows(got) == _rows(want, got.columns)


def test_stream_new_words_equals_batch(spark, base):
    got = streams.stream_new_words(spark, base)
    voc, _ = vocab.vocabulary(common.clean_train(spark, base))
    known = vocab.top_words(voc, common.NUM_WORDS).select("word")
    occ = common.clean_test(spark, base).select("language", "listed_at",
                                                F.explode(words(F.col("title_clean"))).alias("word"))
    want = occ.join(known, "word", "left_anti").groupBy("language", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("listed_at").alias("first_listed"))
    assert _rows(got) == _rows(want, got.columns)


def test_stream_category_counts_within_late_row_allowance(spark, base):
    got = {(r["window_start"], r["category"]): r["rows"] for r in streams.stream_category_counts(spark, base).collect()}
    kept = common.table(spark, base, "train_titles").where(
        F.col("language").isin("spanish", "portuguese") & F.col("category").isNotNull())
    exact = {(r["w"], r["category"]): r["n"] for r in kept.groupBy(
        F.window("listed_at", "1 hour").start.alias("w"), "category").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) <= set(exact)
    assert all(got[k] <= exact[k] for k in got)
    assert sum(got.values()) >= 0.95 * sum(exact.values())


def test_approximate_words_and_lengths(spark, base):
    clean = common.clean_train(spark, base)
    occ = clean.select("language", F.explode(words(F.col("title_clean"))).alias("word"))
    exact = {r["language"]: r["n"] for r in occ.groupBy("language").agg(F.countDistinct("word").alias("n")).collect()}
    est = {r["language"]: r["words"] for r in vocab_jobs.approx_distinct_words(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    counts = vocab.word_counts(clean)
    total = counts.agg(F.sum("n")).first()[0]
    true = {r["word"]: r["n"] for r in counts.collect()}
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    top = vocab_jobs.approx_top_words(spark, base).collect()
    assert len(top) == min(100, len(true))
    for r in top:
        assert abs(r["n_est"] - true[r["word"]]) <= 0.001 * total
        assert true[r["word"]] >= hundredth - 0.002 * total

    kept = common.table(spark, base, "train_titles").where(
        F.col("language").isin("spanish", "portuguese") & F.col("title").isNotNull())
    lengths = {}
    for r in kept.select("language", F.length("title").alias("c")).collect():
        lengths.setdefault(r["language"], []).append(r["c"])
    for r in vocab_jobs.approx_title_length_quantiles(spark, base).collect():
        xs = lengths[r["language"]]
        assert r["chars"] in set(xs)
        smaller = sum(1 for x in xs if x < r["chars"])
        assert abs(smaller - r["q"] * len(xs)) <= 0.01 * len(xs) + 1
