"""Restarts, changed inputs, strict parsing and files that arrive later. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from titleflow.operators import runs, titles, vectors
from titleflow.session import checkpoint_root, shared_root
from titleflow.sources import stage
from titleflow.sources.tables import SCHEMAS
from titleflow.streaming import jobs as streams


def test_large_stop_lists_keep_titles_on_their_rows(spark):
    rows = spark.createDataFrame([(i, f"casa azul w{'abcdefghij'[i % 10]}x", "spanish") for i in range(200)], "index long, title string, language string")
    stops = spark.range(210_000).select(F.lit("es").alias("lang"), F.concat(F.lit("q"), F.col("id").cast("string")).alias("word")).union(
        spark.createDataFrame([("es", "azul")], "lang string, word string"))
    got = {r["index"]: r["title_clean"] for r in titles.clean_titles(rows, stops).collect()}
    assert got == {i: f"casa  w{'abcdefghij'[i % 10]}x" for i in range(200)}


def test_outputs_are_found_again_in_another_session(spark):
    # Spark's own checkpoint folder is new in each session, the shared root isn't.
    assert checkpoint_root(spark).removeprefix("file:").startswith(shared_root(spark).removeprefix("file:"))
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_input_state_follows_the_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a.parquet")
    before = stage.input_state(spark, str(tmp_path))
    assert before == stage.input_state(spark, str(tmp_path))
    spark.range(4).write.parquet(f"{tmp_path}/b.parquet")
    assert before != stage.input_state(spark, str(tmp_path))


def test_only_decimal_numbers_are_vector_values(spark):
    lines = ["a 1 -2.5e-3", "b 3d 1", "c 1.5f 1", "d 0x1p3 1", "e .5 2.", "f", "g nan 1"]
    rows = spark.createDataFrame([("pt", i, line) for i, line in enumerate(lines)], "source string, line_no long, line string")
    assert sorted(r["word"] for r in vectors.parse_word_vectors(rows, 2).collect()) == ["a", "e", "g"]


def test_text_behind_a_parameter_object_is_invalid(spark):
    texts = ['{"sample": 5}', '{"sample": 5} xyz', '{"sample": 5', None, " {} ", '{"a": {"b": 1}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "run_id long, params string")
    got = {r["run_id"]: (r["ok"], r["sample"]) for r in runs.params_json(rows).collect()}
    assert got == {0: (True, 5), 1: (False, None), 2: (False, None), 3: (False, None), 4: (True, None), 5: (True, None)}


@pytest.mark.parametrize("folder", [False, True])
def test_streams_take_files_as_they_arrive(spark, tmp_path, folder):
    def land(name: str, part: int, rows: list[tuple]) -> None:
        out = tmp_path / f"{name}.parquet" / f"part-{part}.parquet" if folder else tmp_path / f"{name}.parquet{'' if part == 0 else f'.{part}'}"
        out.parent.mkdir(exist_ok=True)
        spark.createDataFrame(rows, SCHEMAS[name]).toPandas().to_parquet(out, coerce_timestamps="us")

    from datetime import datetime, timedelta

    start, out = datetime(2024, 1, 1), str(tmp_path / "out")
    def titles_at(*hours: int) -> list[tuple]:
        return [(h, "casa", "spanish", "A", "reliable", start + timedelta(hours=h)) for h in hours]

    def counts() -> dict:
        got = streams.stream_category_counts(spark, str(tmp_path), out).collect()
        assert len({r["window_start"] for r in got}) == len(got)
        return {(r["window_start"] - start) // timedelta(hours=1): r["rows"] for r in got}

    land("train_titles", 0, titles_at(0, 1, 1, 50))
    assert counts() == {0: 1, 1: 2, 50: 1}
    land("train_titles", 1, titles_at(50, 51, 120))
    assert counts() == {0: 1, 1: 2, 50: 2, 51: 1, 120: 1}
