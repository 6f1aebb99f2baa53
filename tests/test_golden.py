"""Hand-derived golden values for the core operators, on small inline rows.

Each case also carries odd rows (nulls, blanks, repeats, markup that spans a
line break) next to the ordinary ones. Every title, word list, vector line
and score here is made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from titleflow.functions import text
from titleflow.operators import history, labels, sampling, titles, vectors, vocab
from titleflow.sources.stopwords import stop_words

STOP_WORDS = ["de", "para", "con", "el", "la"]


def _stop_lines(spark):
    rows = [(lang, w) for lang in ("es", "pt") for w in STOP_WORDS]
    rows += [("es", "  DE\t"), ("pt", ""), ("pt", "de")]  # padded, blank and repeated lines
    return stop_words(spark.createDataFrame(rows, "lang string, line string"))


CLEAN_CASES = [
    ("Tênis <!-- promo -->Nike 42 Preto", "tenis nike preto"),
    ("Cadeira de Praia", "cadeira  praia"),
    ("¡Oferta! Mesa x 2", " oferta mesa "),
    ("", ""),
    ("123!!", ""),
    ("de", ""),
    (None, ""),
    ("Straße œuvre Ñandú_x", "strasse oeuvre nandu_x"),
    ("A<!-- l1\n l2 -->B casa", "    casa"),
    ("m² pantalla ½", "m2 pantalla 1/2"),
]


@pytest.mark.parametrize("language", ["spanish", "portuguese"])
def test_clean_title_golden(spark, language):
    rows = [(i, t, language) for i, (t, _) in enumerate(CLEAN_CASES)]
    df = spark.createDataFrame(rows, "index long, title string, language string")
    out = titles.with_clean_title(df, _stop_lines(spark)).orderBy("index").collect()
    assert [r["title_clean"] for r in out] == [want for _, want in CLEAN_CASES]


def test_clean_titles_drops_other_languages(spark):
    rows = [(0, "casa", "spanish", "A", "reliable"), (1, "casa", "Spanish", "A", "reliable"),
            (2, "casa", "portuguese ", "A", None), (3, "casa", None, "A", None),
            (4, "casa", "english", "A", None), (5, "casa", "portuguese", None, "")]
    df = spark.createDataFrame(rows, "index long, title string, language string, category string, "
                                     "label_quality string")
    kept = titles.keep_languages(df).select("index").orderBy("index").collect()
    assert [r[0] for r in kept] == [0, 5]


def test_comment_does_not_cross_newline_but_crosses_carriage_return(spark):
    df = spark.createDataFrame([("a<!-- x\ny -->b",), ("a<!-- x\ry -->b",), ("a<!- x -->b",)], "t string")
    out = [r[0] for r in df.select(text.strip_comments(F.col("t"))).collect()]
    assert out == ["a<!-- x\ny -->b", "ab", "ab"]


def test_vocabulary_ties_and_cap(spark):
    df = spark.createDataFrame([(0, "b a"), (1, "a c"), (2, "c")], "index long, title_clean string")
    table, size = vocab.vocabulary(df)
    got = {r["word"]: (r["word_index"], r["n"]) for r in table.collect()}
    assert size == 3
    assert got == {"a": (1, 2), "c": (2, 2), "b": (3, 1)}
    seq = vocab.texts_to_sequences(df, table, num_words=3).orderBy("index").collect()
    assert [list(r["seq"]) for r in seq] == [[1], [1, 2], [2]]


def test_texts_to_sequences_keeps_copies_and_empty_rows(spark):
    df = spark.createDataFrame([(0, "a b"), (0, "a b"), (1, ""), (2, "zz")], "index long, title_clean string")
    table, _ = vocab.vocabulary(spark.createDataFrame([(9, "a b a")], "index long, title_clean string"))
    seq = vocab.texts_to_sequences(df, table, num_words=10).orderBy("index").collect()
    assert [(r["index"], list(r["seq"])) for r in seq] == [(0, [1, 2]), (0, [1, 2]), (1, []), (2, [])]


def test_pad_sequences(spark):
    df = spark.createDataFrame([([],), ([1, 2],), ([1, 2, 3, 4, 5, 6, 7],)], "s array<int>")
    out = [list(r[0]) for r in df.select(vocab.pad_sequences(F.col("s"), 5)).collect()]
    assert out == [[0, 0, 0, 0, 0], [0, 0, 0, 1, 2], [3, 4, 5, 6, 7]]


def _classes(spark, cats):
    rows = [(i, c, "spanish") for i, c in enumerate(cats)]
    return labels.class_dimension(spark.createDataFrame(rows, "index long, category string, language string"))


def test_smooth_labels(spark):
    cls = _classes(spark, ["A", "B", "C", "D"])
    train = spark.createDataFrame(
        [(0, "spanish", "B", "reliable"), (1, "spanish", "C", "unreliable"), (2, "spanish", None, None)],
        "index long, language string, category string, label_quality string")
    got = {r["index"]: r for r in labels.smooth_labels(train, cls, 0.7).collect()}
    assert (got[0]["class_idx"], got[0]["hot"], got[0]["off"]) == (1, 1.0, 0.0)
    assert got[1]["class_idx"] == 2
    assert got[1]["hot"] == pytest.approx(0.475) and got[1]["off"] == pytest.approx(0.175)
    assert got[2]["class_idx"] is None and got[2]["off"] == pytest.approx(0.175)
    with pytest.raises(ValueError):
        labels.smooth_labels(train, cls, 1.1)


def test_class_weights(spark):
    rows = spark.createDataFrame([(0, "A", "spanish"), (1, "A", "spanish"), (2, "A", "spanish"),
                                  (3, "B", "spanish"), (4, None, "spanish")],
                                 "index long, category string, language string")
    cls = labels.class_dimension(rows)
    got = {r["category"]: r["weight"] for r in labels.class_weights(rows, cls).collect()}
    assert got["A"] == pytest.approx(4 / 6) and got["B"] == pytest.approx(2.0)


def test_exact_split_sizes(spark):
    df = spark.range(10).withColumnRenamed("id", "index")
    parts = sampling.exact_split(df, 0.3, 42)
    rows = parts.collect()
    assert sorted(r["index"] for r in rows) == list(range(10))
    assert sum(r["part"] == "val" for r in rows) == 3
    again = sorted((r["index"], r["part"]) for r in sampling.exact_split(df, 0.3, 42).collect())
    assert again == sorted((r["index"], r["part"]) for r in rows)


def test_exact_split_with_many_copies(spark):
    # one row repeated far more often than all others together
    df = spark.createDataFrame([(1, "x")] * 400 + [(i, "y") for i in range(2, 40)], "index long, t string")
    rows = sampling.exact_split(df, 0.3, 7).collect()
    assert len(rows) == 438
    assert sum(r["part"] == "val" for r in rows) == math.ceil(0.3 * 438)


def test_exact_sample(spark):
    df = spark.range(1000).withColumnRenamed("id", "index")
    got = [r["index"] for r in sampling.exact_sample(df, 137, 42).collect()]
    assert len(got) == 137 and len(set(got)) == 137
    assert sorted(got) == sorted(r["index"] for r in sampling.exact_sample(df, 137, 42).collect())
    with pytest.raises(ValueError):
        sampling.exact_sample(df, 1001, 42)


def test_word_vectors_last_valid_wins(spark):
    lines = spark.createDataFrame(
        [("pt", 1, "2 3"), ("pt", 2, "casa 1 2 3"), ("pt", 3, "rota 1 x 3"), ("pt", 4, "casa 4 5 6"),
         ("pt", 5, "   "), ("pt", 6, "mesa 1 2")],
        "source string, line_no long, line string")
    parsed = vectors.parse_word_vectors(lines, 3)
    best = {r["word"]: list(r["vec"]) for r in vectors.dedupe_vectors(parsed).collect()}
    assert best == {"casa": [4.0, 5.0, 6.0]}
    vocab_df = spark.createDataFrame([("casa", 1), ("mesa", 2)], "word string, word_index int")
    vec = vectors.dedupe_vectors(parsed)
    matrix = {r["word_index"]: list(r["vec"]) for r in vectors.embedding_matrix(vocab_df, vec, 3).collect()}
    assert matrix == {0: [0.0] * 3, 1: [4.0, 5.0, 6.0], 2: [0.0] * 3}
    cov = vectors.embedding_coverage(vectors.embedding_matrix(vocab_df, vec, 3)).first()
    assert cov["coverage"] == pytest.approx(0.5)


def _history(spark, f1s):
    rows = [(1, e, 1.0, 1.0, v) for e, v in enumerate(f1s)]
    return spark.createDataFrame(rows, "run_id long, epoch int, loss double, val_loss double, val_f1 double")


def test_early_stop_and_best_epoch(spark):
    h = _history(spark, [0.1, 0.3, 0.2, 0.25, 0.29, 0.5])
    assert history.early_stop(h).first()["stop_epoch"] == 4
    assert history.best_epoch(h).first()["best_epoch"] == 1
    h2 = _history(spark, [0.1, 0.2, 0.2, 0.3, float("nan")])
    assert history.early_stop(h2).first()["stop_epoch"] is None
    assert history.best_epoch(h2).first()["best_epoch"] == 3


def test_epoch_history_latest_wins(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, 0, 1.0, 1.0, 0.1, t0), (1, 1, 0.9, 0.9, 0.2, t0 + dt.timedelta(hours=1)),
            (1, 1, 0.8, 0.8, 0.3, t0 + dt.timedelta(hours=3)),  # restart re-logs epoch 1
            (1, 1, 0.8, 0.8, 0.3, t0 + dt.timedelta(hours=3))]  # exact repeat
    log = spark.createDataFrame(rows, "run_id long, epoch int, loss double, val_loss double, val_f1 double, "
                                      "logged_at timestamp")
    got = {r["epoch"]: r["val_f1"] for r in history.epoch_history(log).collect()}
    assert got == {0: 0.1, 1: 0.3}


def test_exact_cut_through_a_hot_repeated_row(spark, monkeypatch):
    # a boundary group larger than the in-task bound forces the distributed numbering
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 10)
    df = spark.createDataFrame([(7, "hot")] * 300 + [(i, "x") for i in range(100, 120)], "index long, t string")
    for n in (5, 150, 299):
        got = sampling.exact_sample(df, n, 3).collect()
        assert len(got) == n
    rows = sampling.exact_split(df, 0.5, 3).collect()
    assert len(rows) == 320 and sum(r["part"] == "val" for r in rows) == 160


def test_restore_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("hot", 2501), ("none", 0)], "k string, c long")
    got = vocab.restore_copies(df, "c", chunk=100).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"a": 3, "b": 1, "hot": 2501}
