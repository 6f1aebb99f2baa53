"""Cleaning with model stop words and lemmas. The words are made up for the test."""

from __future__ import annotations

from titleflow.operators import lemmas, titles


def test_order_of_steps(spark, monkeypatch):
    rows = [(1, "¡MÁS más mas <!-- x --> Lápices 3 y Mesas!", "spanish"), (1, "¡MÁS más mas <!-- x --> Lápices 3 y Mesas!", "spanish"),
            (2, None, "portuguese"), (3, "mais", "portuguese"), (4, " mais  lápices q", "portuguese"), (5, "x", "english"), (6, "ofertas", "spanish")]
    train = spark.createDataFrame(rows, "index long, title string, language string")
    stops = spark.createDataFrame([("es", "oferta"), ("es", "mas"), ("pt", "qq")], "lang string, word string")
    known = spark.createDataFrame([("es", "lapices", "lapiz"), ("es", "lapices", "lapizz"), ("es", "mesas", "m"), ("es", "ofertas", "oferta"), ("pt", "q", "qa")],
                                  "lang string, token string, lemma string")
    own = spark.createDataFrame([("es", "más"), ("es", "más"), ("pt", "mais")], "lang string, word string")
    want = [(1, "  lapiz  "), (1, "  lapiz  "), (2, ""), (3, ""), (4, " lapices qa"), (6, "")]
    for shared in (100, 0):  # the list is held by every executor, or joined
        monkeypatch.setattr(lemmas, "MAX_SHARED_LEMMAS", shared)
        got = lemmas.clean_lemmatized(train, stops, known, own).collect()
        assert sorted((r["index"], r["title_clean"]) for r in got) == want
        plain = lemmas.clean_lemmatized(train, stops, known.limit(0), own.limit(0)).collect()
        assert sorted(map(tuple, plain)) == sorted(map(tuple, titles.clean_titles(train, stops).collect()))
