"""The weekly backtest against a plain version, and metrics given by the caller. Listings and scores are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from titleflow.operators import backtest, own_metrics
from titleflow.plans import eval_jobs

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_weeks_equal_a_plain_version(spark):
    rng, rows = random.Random(2), []
    for week, categories in enumerate(("AB", "AB", "ABC", "C", "ACD")):
        for _ in range(80):
            c = rng.choice(categories)
            at = MONDAY + dt.timedelta(weeks=week + (week > 2), seconds=rng.choice([0, 604_799, rng.randrange(604_800)]))
            rows.append((at, c, [rng.choice([c, c.lower() * 2, "common", "x"]) for _ in range(rng.randrange(5))]))
    spark_rows = lambda part: spark.createDataFrame(part, "listed_at timestamp, category string, words array<string>").repartition(3)
    got = [tuple(r) for r in backtest.weekly_accuracy(spark_rows(rows)).orderBy("week").collect()]
    assert len(got) == 4
    slots = lambda ws: [w for w in ws]
    seen: dict = {}
    for at, c, ws in rows:
        seen.setdefault((at - MONDAY) // dt.timedelta(weeks=1), []).append((c, slots(ws)))
    weeks, before = sorted(seen), []
    for row, week in zip(got, weeks[1:]):
        before += seen[weeks[weeks.index(week) - 1]]
        n, words = Counter(c for c, _ in before), {c: Counter(w for k, ws in before if k == c for w in ws) for c, _ in before}
        top = min(n, key=lambda c: (-n[c], c))

        def score(c, ws):
            total = sum(words[c].values()) + backtest.SMOOTHING * backtest.FEATURES
            return math.log(n[c]) + sum(math.log((words[c][w] + backtest.SMOOTHING) / total) for w in ws)

        right = sum(max(sorted(n), key=lambda c: score(c, ws)) == c0 for c0, ws in seen[week])
        size = len(seen[week])
        assert row[1:4] == (len(before), size, sum(c not in n for c, _ in seen[week]))
        assert row[4] == sum(c == top for c, _ in seen[week]) / size and row[5] == pytest.approx(right / size, abs=2 / size)
    # Later weeks change nothing.
    earlier = [r for r in rows if r[0] < MONDAY + dt.timedelta(weeks=3)]
    assert [tuple(r) for r in backtest.weekly_accuracy(spark_rows(earlier)).orderBy("week").collect()] == got[:2]
    assert backtest.weekly_accuracy(spark_rows(rows[:1])).count() == 0 and backtest.weekly_accuracy(spark_rows(rows).limit(0)).count() == 0


def test_own_metrics_equal_the_built_in_ones(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    found = {r["metric"]: r for r in eval_jobs.own_metrics(spark, base).collect()}
    assert found["f1"]["value"] == pytest.approx(eval_jobs.threshold_prf(spark, base).first()["f1"], abs=1e-9)
    predicted = eval_jobs.argmax_predictions(spark, base).where("true_idx is not null").select("true_idx", "class_idx").collect()
    n, right = len(predicted), sum(a == b for a, b in predicted)
    true, own = Counter(a for a, _ in predicted), Counter(b for _, b in predicted)
    chance = sum(true[c] * own[c] for c in true) / n ** 2
    assert found["kappa"]["rows"] == found["top3"]["rows"] == n
    assert found["kappa"]["value"] == pytest.approx((right / n - chance) / (1 - chance))
    assert right / n <= found["top3"]["value"] <= 1


def test_any_metric_can_be_passed(spark, monkeypatch):
    monkeypatch.setattr(own_metrics, "FAN_IN", 2)
    rows = spark.createDataFrame([(i % 3 if i % 5 else None, 1.0 if i % 5 else None, 0.0, [(0, 0.2), (2, 0.2)]) for i in range(100)],
                                 "class_idx int, hot double, off double, scored array<struct<class_idx:int,p:double>>")
    metrics = {"seen": own_metrics.Metric(lambda s: Counter(s.label.tolist()), lambda a, b: a + b, lambda c: (c.total(), c[-1])),
               "top3": eval_jobs.TOP_3, "best": own_metrics.Metric(lambda s: np.bincount(s.best(), minlength=3), lambda a, b: a + b, lambda n: (n.sum(), n[0]))}
    got = {r["metric"]: (r["rows"], r["value"]) for r in own_metrics.own_metrics(rows.repartition(9), 3, metrics).collect()}
    assert got == {"seen": (100, 20.0), "top3": (80, 1.0), "best": (100, 100.0)}
    assert {tuple(r)[1:] for r in own_metrics.own_metrics(rows.limit(0), 3, metrics).collect()} == {(0, 0.0)}
