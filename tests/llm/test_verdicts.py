"""Preference pairs from judges' verdicts. All conversations here are made up for the tests."""

import os

import duckdb
import pytest

from titleflow.llm.verdicts import PREFERENCE_PAIRS_SQL, compare_answers, preference_pairs

TURNS = "array<struct<role:string,content:string>>"
SCHEMA = f"pair_id bigint, chosen {TURNS}, rejected {TURNS}, shared int, texts string"
ASK = ("user", "Which one?")


def said(*texts):
    return [ASK, *(("assistant" if i % 2 == 0 else "user", t) for i, t in enumerate(texts))]


def pairs(spark, *verdicts):
    rows = [(i + 1, c, r, 7, "x") for i, (c, r) in enumerate(verdicts)]
    found = compare_answers(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r["pair_id"], [tuple(t) for t in r["prompt"] + r["chosen"]], [tuple(t) for t in r["rejected"]], r["votes"], r["against"])
                  for r in found)


def test_the_majority_decides_whatever_the_order(spark):
    a, b = said("This."), said("That.")
    assert pairs(spark, (b, a), (a, b), (a, b)) == [(1, a, b[1:], 2, 1)]
    assert pairs(spark, (a, b), (b, a)) == []


def test_long_conversations_stay_whole(spark):
    turns = [str(i) for i in range(600)]
    a, b = said(*turns, "End."), said(*turns, "Stop.", "Why?")
    assert pairs(spark, (a, b)) == [(1, a, b[-2:], 1, 0)]


def test_incomplete_verdicts_do_not_count(spark):
    a, b = said("This."), said("That.")
    odd = [(None, a), (a, None), (a, a), (a, [ASK]), (a, [("user", "Other"), *b[1:]]), ([], []), (a, [ASK, None]),
           (a, [ASK, ("assistant", None)]), (a, [ASK, (None, "That.")]), (a, [ASK, ("user", "That.")])]
    assert pairs(spark, *odd) == []
    assert pairs(spark) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_the_plain_version(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW preferences AS SELECT * FROM read_parquet('{base}/preferences.parquet')")
    wanted = con.sql(PREFERENCE_PAIRS_SQL)
    found = [r.asDict(recursive=True) for r in preference_pairs(spark, base).collect()]
    rows = [dict(zip(wanted.columns, r, strict=True)) for r in wanted.fetchall()]
    assert rows and sorted(found, key=lambda r: r["pair_id"]) == sorted(rows, key=lambda r: r["pair_id"])
