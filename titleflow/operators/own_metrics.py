"""Metrics that the caller defines, over all evaluated rows at once.

A metric is three functions: ``count`` turns some rows into a partial result, ``merge`` combines two of these, and ``finish`` turns the
last one into the number of rows used and the value. Tasks count their own rows; partial results are merged in levels, so neither
a task nor the driver ever gets those of all tasks. A partial result is anything that can be pickled.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 32


class Scored(NamedTuple):
    """Some evaluated rows. The last three have one element per scored class of a row, in any order."""

    classes: int
    """Number of classes. Those without a score have p 0."""
    label: np.ndarray
    """Each row's class, -1 without one."""
    hot: np.ndarray
    """How much each row's label counts for its class; 0 without one."""
    off: np.ndarray
    """How much it counts for every other class."""
    row: np.ndarray
    class_idx: np.ndarray
    p: np.ndarray

    def best(self) -> np.ndarray:
        """Each row's most likely class, the smallest of equals."""
        order = np.lexsort((self.class_idx, -self.p, self.row))
        first = order[np.searchsorted(self.row[order], np.arange(len(self.label)))]
        best = self.class_idx[first].copy()
        for i in np.flatnonzero(self.p[first] <= 0):  # classes without a score are as likely, or likelier
            taken = set(self.class_idx[(self.row == i) & (self.p < 0)].tolist())
            free = next((c for c in range(self.classes) if c not in taken), None)
            best[i] = best[i] if free is None else free
        return best


class Metric(NamedTuple):
    count: Callable[[Scored], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple[int, float]]


def own_metrics(rows: DataFrame, classes: int, metrics: dict[str, Metric]) -> DataFrame:
    """(metric, rows, value) of each metric over ``rows`` (class_idx, hot, off, scored), where ``scored`` lists each row's (class_idx, p).

    Without rows, both numbers are 0."""
    spark = rows.sparkSession
    flat = rows.select(F.coalesce("class_idx", F.lit(-1)).alias("label"), F.coalesce("hot", F.lit(0.0)).alias("hot"), "off",
                       F.col("scored.class_idx").alias("ids"), F.col("scored.p").alias("p"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[str, Any] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            owner = np.repeat(np.arange(len(pdf)), pdf["ids"].map(len).to_numpy())
            part = Scored(classes, *(pdf[c].to_numpy() for c in ("label", "hot", "off")), owner,
                          np.concatenate(pdf["ids"].to_numpy()).astype(np.int64), np.concatenate(pdf["p"].to_numpy()).astype(np.float64))
            for name, metric in metrics.items():
                state = metric.count(part)
                states[name] = metric.merge(states[name], state) if name in states else state
        yield pd.DataFrame({"metric": list(states), "state": [pickle.dumps(s) for s in states.values()]}, columns=["metric", "state"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        name = group["metric"].iloc[0]
        whole = reduce(metrics[name].merge, map(pickle.loads, group["state"]))
        return pd.DataFrame({"metric": [name], "slot": [int(group["slot"].iloc[0])], "state": [pickle.dumps(whole)]})

    tasks = flat.rdd.getNumPartitions()
    parts = flat.mapInPandas(count, "metric string, state binary").withColumn("slot", F.spark_partition_id())
    while True:
        parts = parts.withColumn("slot", F.floor(F.col("slot") / FAN_IN).cast("int")).select("metric", "slot", "state")
        parts = parts.groupBy("metric", "slot").applyInPandas(merge, "metric string, slot int, state binary")
        tasks = -(-tasks // FAN_IN)
        if tasks <= 1:
            break
    states = {r["metric"]: metrics[r["metric"]].finish(pickle.loads(r["state"])) for r in parts.collect()}
    found = [(name, *(states.get(name) or (0, 0.0))) for name in metrics]
    return spark.createDataFrame([(name, int(n), float(value)) for name, n, value in found], "metric string, rows bigint, value double")
