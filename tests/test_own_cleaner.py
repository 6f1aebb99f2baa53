"""Cleaning by functions that the caller passes."""

import pytest

from titleflow.operators.own_cleaner import clean_with
from titleflow.plans.text_jobs import keep_numbers, keep_numbers_folded

ROWS = [(1, "spanish", " Batería AA-9 (x2)"), (2, "portuguese", "Pilhão 1,5V!"), (3, "spanish", None), (4, "spanish", "¡!"),
        (5, "Spanish", "other"), (6, None, "other"), (2, "portuguese", "Pilhão 1,5V!"), (7, "portuguese", "½ Ø10")]


def cleaned(spark, cleaners):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "index bigint, language string, title string, title_clean string")
    return sorted((r["index"], r["title_clean"]) for r in clean_with(rows, cleaners).collect())


def test_numbers_stay(spark):
    assert cleaned(spark, {"spanish": keep_numbers, "portuguese": keep_numbers_folded}) == [
        (1, "batería aa 9 x2"), (2, "pilhao 1 5v"), (2, "pilhao 1 5v"), (3, ""), (4, ""), (7, "o10")]


def test_any_function_will_do(spark):
    assert cleaned(spark, {"Spanish": lambda t: f" {t}  ", "portuguese": lambda t: None}) == [(2, ""), (2, ""), (5, " other  "), (7, "")]


def test_errors_reach_the_caller(spark):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        cleaned(spark, {"spanish": lambda t: str(1 / 0)})
