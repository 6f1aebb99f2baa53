"""A word index that grows with each day's titles."""

import os
import tempfile
from datetime import UTC, datetime, timedelta

import pytest

from oracle_compare import diff, duck, duck_rows, spark_rows
from titleflow.plans.growing_jobs import GROW_VOCABULARY_SQL, grow_vocabulary

COLUMNS = ["day", "word", "change", "n", "word_index"]
TITLES = "index bigint, title string, language string, listed_at timestamp"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_the_plain_version(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    found = spark_rows(grow_vocabulary(spark, base), COLUMNS)
    assert found and diff(found, duck_rows(duck(base), GROW_VOCABULARY_SQL, COLUMNS)) == ([], [])


def test_landings_one_by_one(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([("es", "de")], "lang string, line string").write.parquet(f"{base}/stop_lines.parquet")

    def land(day, *titles):
        at = datetime(2026, 3, 1, 12, tzinfo=UTC) + timedelta(days=day)
        rows = [(100 - day, t, "spanish", at) for t in titles]
        spark.createDataFrame(rows, TITLES).coalesce(1).write.mode("append").parquet(f"{base}/train_titles.parquet")
        found = grow_vocabulary(spark, base, num_words=3).collect()
        return {(r["day"].day, r["word"], r["change"], r["n"], r["word_index"]) for r in found}

    first = land(0, "mesa mesa silla", "silla mesa cama")
    assert first == {(1, "mesa", "enter", 3, 1), (1, "silla", "enter", 2, 2)}
    second = land(1, "cama cama cama")
    assert second - first == {(2, "cama", "enter", 4, 1), (2, "silla", "leave", 2, 3)} and first <= second
    assert land(1, "silla silla silla silla") == second  # a day that is counted already
    third = land(3, None, "silla silla")
    assert third - second == {(4, "silla", "enter", 4, 1), (4, "mesa", "leave", 3, 3)} and second <= third
