"""Training-run history: latest value per epoch, best epoch, early stop.

All windows are partitioned by run, so a window task holds one run's epochs
(tens of rows), never the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PATIENCE = 3


def _f1_rank(c):
    """val_f1 as an order key where NaN and null are lowest."""
    return F.when(F.isnan(c) | c.isNull(), F.lit(float("-inf"))).otherwise(c)


def epoch_history(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the row with the latest logged_at; on a
    tie the larger val_f1 (NaN lowest). Exact repeats collapse."""
    order = F.struct(F.col("logged_at"), _f1_rank(F.col("val_f1")).alias("f1_key"))
    row = F.struct("loss", "val_loss", "val_f1", "logged_at")
    return (
        log.groupBy("run_id", "epoch")
        .agg(F.max_by(row, order).alias("r"))
        .select("run_id", "epoch", "r.loss", "r.val_loss", "r.val_f1", "r.logged_at")
    )


def _valid_f1(c="val_f1"):
    return F.when(~F.isnan(F.col(c)) & F.col(c).isNotNull(), F.col(c))


def with_improvement(history: DataFrame) -> DataFrame:
    """Adds ``improved``: val_f1 is valid and strictly above every earlier
    valid value of the run."""
    w_prev = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.max(_valid_f1()).over(w_prev)
    improved = _valid_f1().isNotNull() & (prev_best.isNull() | (_valid_f1() > prev_best))
    return history.withColumn("improved", F.coalesce(improved, F.lit(False)))


def early_stop(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """(run_id, stop_epoch): first epoch e with e - (last improving epoch at or
    before e, -1 if none) >= patience; null when the run never stops."""
    w_upto = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    marked = with_improvement(history).withColumn(
        "last_improved",
        F.coalesce(F.last(F.when(F.col("improved"), F.col("epoch")), ignorenulls=True).over(w_upto), F.lit(-1)))
    stops = F.when(F.col("epoch") - F.col("last_improved") >= patience, F.col("epoch"))
    return marked.groupBy("run_id").agg(F.min(stops).cast("int").alias("stop_epoch"))


def best_epoch(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """(run_id, best_epoch, best_f1): among epochs up to the stop epoch, the
    first one with the highest valid val_f1."""
    stops = early_stop(history, patience)
    upto = history.join(stops, "run_id").where(
        F.col("stop_epoch").isNull() | (F.col("epoch") <= F.col("stop_epoch")))
    best = F.max_by(F.struct("epoch", "f1"), F.struct(F.col("f1"), -F.col("epoch")))
    valid = upto.select("run_id", "epoch", _valid_f1().alias("f1"))
    per = valid.where(F.col("f1").isNotNull()).groupBy("run_id").agg(best.alias("b"))
    runs = history.select("run_id").distinct()
    return runs.join(per, "run_id", "left").select(
        "run_id", F.col("b.epoch").cast("int").alias("best_epoch"), F.col("b.f1").alias("best_f1"))


def loss_series(history: DataFrame) -> DataFrame:
    """Long form (run_id, epoch, series, value) for 'loss' and 'val_loss',
    without each run's first epoch."""
    first = F.min("epoch").over(Window.partitionBy("run_id"))
    later = history.withColumn("first_epoch", first).where(F.col("epoch") > F.col("first_epoch"))
    return later.select("run_id", "epoch", "loss", "val_loss").unpivot(
        ["run_id", "epoch"], ["loss", "val_loss"], "series", "value")


def run_restarts(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with epochs logged more than once with differing values."""
    distinct = log.distinct()
    relogged = distinct.groupBy("run_id", "epoch").count().where(F.col("count") >= 2)
    per = relogged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("relogged"), F.min("epoch").cast("int").alias("first_relogged"))
    return per.join(runs.select("run_id", "status"), "run_id", "left")


def run_summary(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """(run_id, epochs, best_epoch, stop_epoch) over a clean history."""
    epochs = history.groupBy("run_id").agg(F.countDistinct("epoch").alias("epochs"))
    return (epochs.join(best_epoch(history, patience).select("run_id", "best_epoch"), "run_id", "left")
            .join(early_stop(history, patience), "run_id", "left"))
