"""Costly steps of the title models are done once for each row."""

import pytest

from titleflow.operators import vocab


@pytest.fixture
def scored(spark):
    """(predictions for 50 test titles, how many rows were scored for them so far)."""
    count = spark.sparkContext.accumulator(0)

    def score(batches):
        for pdf in batches:
            count.add(len(pdf))
            yield pdf.assign(category="C" + (pdf["id"] % 3).astype(str), split="test", index=pdf["id"])

    rows = spark.range(0, 50, 1, 4).mapInPandas(score, "id long, category string, split string, index long")
    return rows, lambda: count.value


def test_words_are_counted_without_sorting_their_occurrences(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    rows = spark.createDataFrame([(None, "b a"), (3, "a a"), (3, "x a"), (-5, "c a b"), (least, "d c"), (most, "e e")], "index long, title_clean string")
    counts = vocab.word_counts(rows)
    assert {tuple(r) for r in counts.collect()} == {("a", 5, None, 1), ("b", 2, None, 0), ("c", 2, least, 1), ("d", 1, least, 0), ("e", 2, most, 0), ("x", 1, 3, 0)}
    assert "SortAggregate" not in counts._jdf.queryExecution().toString()


def test_each_different_word_is_looked_up_once(spark):
    rows = spark.createDataFrame([(1, "b a b"), (2, ""), (3, None), (4, "z a")], "index long, title_clean string").coalesce(1)
    words = spark.createDataFrame([("a", 1), ("b", 2), ("c", 9)], "word string, word_index int")
    assert [tuple(r) for r in vocab.texts_to_sequences(rows, words, 5).orderBy("index").collect()] == [(1, [2, 1, 2]), (2, []), (3, []), (4, [1])]
