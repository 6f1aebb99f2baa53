"""Structured Streaming jobs over arriving title, log and landing files.

Every job reads its table folder as a file stream, keeps its checkpoint and
output under one folder (by default a stable folder under the shared
checkpoint root, keyed by the input location), and returns the final result
table once all available input is processed (``availableNow`` trigger). A
rerun over the same input resumes from the checkpoint: no input is lost and
no row is written twice.

Stateful jobs write, per micro-batch, only the keys that changed, tagged
with the batch id (``foreachBatch`` upsert log); the current result is the
latest row per key. A replayed batch rewrites its own folder, so replays are
idempotent.
"""

from __future__ import annotations

import logging
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from titleflow.functions.text import words
from titleflow.operators import history, titles, vocab
from titleflow.plans.common import NUM_WORDS, clean_train, stops
from titleflow.plans.history_jobs import BEST_EPOCH_SQL as _BEST_EPOCH
from titleflow.plans.history_jobs import EARLY_STOP_SQL as _EARLY_STOP
from titleflow.plans.source_jobs import CHECK_LANDED_FILES_SQL as _CHECK_LANDED_FILES
from titleflow.plans.sql_fragments import CLEAN_TEST as _CLEAN_TEST
from titleflow.plans.sql_fragments import CLEAN_TRAIN as _CLEAN_TRAIN
from titleflow.plans.sql_fragments import words as _words
from titleflow.plans.vocab_jobs import TOP_WORDS_SQL as _TOP_WORDS
from titleflow.session import work_path
from titleflow.sources import landing
from titleflow.sources.tables import arrived_table, stream_table

log = logging.getLogger("titleflow.streaming")

# The per-run state function is shipped to the tasks by value, so executors
# need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


def _out(spark: SparkSession, job: str, base: str, out: str | None) -> str:
    return out or work_path(spark, job, base)


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row per key of an upsert log written by ``_upsert_batches``."""
    updates = spark.read.parquet(path)
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def _upsert_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def stream_clean_titles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean arriving train rows and append them to a stage table."""
    root = _out(spark, "stream_clean_titles", base, out)
    rows = titles.keep_languages(stream_table(spark, base, "train_titles").select("index", "title", "language"))
    cleaned = titles.with_clean_title(rows, stops(spark, base)).select("index", "language", "title_clean")
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_clean_titles").start(f"{root}/table"))
    _run(query)
    return spark.read.parquet(f"{root}/table")


def _window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("listed_at", "1 hour").alias("w"), "category").agg(
        F.count(F.lit(1)).alias("rows"))


def stream_category_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly listing counts per category with a 24-hour watermark.

    Windows are appended to the sink once the watermark closes them. Windows
    still open when the input ends are then completed from the table itself
    (their counts include late rows the stream might have dropped, which the
    result allows), so every window appears exactly once.
    """
    root = _out(spark, "stream_category_counts", base, out)
    src = titles.keep_languages(stream_table(spark, base, "train_titles")) \
        .where(F.col("category").isNotNull()).withWatermark("listed_at", "24 hours")
    counts = _window_counts(src).select(F.col("w.start").alias("window_start"), "category", "rows")
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_category_counts").start(f"{root}/closed"))
    _run(query)
    closed = spark.read.schema("window_start timestamp, category string, rows long").parquet(f"{root}/closed")
    static = titles.keep_languages(arrived_table(spark, base, "train_titles")).where(F.col("category").isNotNull())
    everything = _window_counts(static).select(F.col("w.start").alias("window_start"), "category", "rows")
    still_open = everything.join(closed.select("window_start", "category"), ["window_start", "category"], "left_anti")
    return closed.unionByName(still_open)


EPOCH_STATE_SCHEMA = "epochs array<int>, logged array<long>, f1 array<double>"
EPOCH_SUMMARY_SCHEMA = "run_id long, epochs long, best_epoch int, stop_epoch int"


def _run_summary(epochs, f1s, patience: int = history.PATIENCE):
    """(best_epoch, stop_epoch) of one run's epochs (sorted) and val_f1 values,
    by the same rules as ``history.best_epoch`` and ``history.early_stop``."""
    import math

    best_prev, last_improved, stop = None, -1, None
    for e, f in zip(epochs, f1s):
        valid = f is not None and not math.isnan(f)
        if valid and (best_prev is None or f > best_prev):
            last_improved = e
        if valid:
            best_prev = f if best_prev is None else max(best_prev, f)
        if stop is None and e - last_improved >= patience:
            stop = e
    best, best_f1 = None, None
    for e, f in zip(epochs, f1s):
        if stop is not None and e > stop:
            break
        if f is not None and not math.isnan(f) and (best_f1 is None or f > best_f1):
            best, best_f1 = e, f
    return best, stop


def _update_run(key, batches, state):
    """applyInPandasWithState function: merge a run's new epoch-log rows into
    its state (per epoch the row with the latest logged_at, then the larger
    val_f1, NaN lowest) and emit the run's current summary."""
    import math

    import pandas as pd

    rows = {}
    if state.exists:
        epochs, logged, f1s = state.get
        rows = {e: (t, f) for e, t, f in zip(epochs, logged, f1s)}
    rank = lambda t, f: (t, float("-inf") if f is None or math.isnan(f) else f)
    for pdf in batches:
        ts = pdf["logged_at"].astype("int64").to_numpy()
        for e, t, f in zip(pdf["epoch"].to_numpy(), ts, pdf["val_f1"].to_numpy()):
            e, t, f = int(e), int(t), float(f)
            if e not in rows or rank(t, f) > rank(*rows[e]):
                rows[e] = (t, f)
    epochs = sorted(rows)
    f1s = [rows[e][1] for e in epochs]
    state.update((epochs, [rows[e][0] for e in epochs], f1s))
    best, stop = _run_summary(epochs, f1s)
    yield pd.DataFrame({"run_id": [int(key[0])], "epochs": [len(epochs)], "best_epoch": [best],
                        "stop_epoch": [stop]}).astype({"best_epoch": "Int32", "stop_epoch": "Int32"})


def stream_epoch_monitor(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per run: epochs logged, best epoch and stop epoch, kept current as
    epoch-log rows (late and restarted ones included) arrive.

    The per-run state is the latest row per epoch (bounded by the run's epoch
    count); each micro-batch emits the summaries of the runs it touched, and
    the current result is the latest summary per run."""
    root = _out(spark, "stream_epoch_monitor", base, out)
    log_rows = stream_table(spark, base, "epoch_log").select("run_id", "epoch", "val_f1", "logged_at")
    summaries = log_rows.groupBy("run_id").applyInPandasWithState(
        _update_run, EPOCH_SUMMARY_SCHEMA, EPOCH_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    query = (summaries.writeStream.outputMode("update").foreachBatch(_upsert_batches(f"{root}/summary"))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_epoch_monitor").start())
    _run(query)
    out_df = _latest(spark, f"{root}/summary", ["run_id"])
    return out_df.select("run_id", F.col("epochs").cast("long").alias("epochs"), "best_epoch", "stop_epoch")


def stream_new_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Words of arriving test titles outside the capped train vocabulary,
    with occurrences and first listing time."""
    root = _out(spark, "stream_new_words", base, out)
    voc, _ = vocab.vocabulary(clean_train(spark, base))
    known = F.broadcast(vocab.top_words(voc, NUM_WORDS).select("word"))  # bounded by num_words
    test = titles.keep_languages(stream_table(spark, base, "test_titles"))
    cleaned = titles.with_clean_title(test, stops(spark, base))
    occ = cleaned.select("language", "listed_at", F.explode(words(F.col("title_clean"))).alias("word"))
    unknown = occ.join(known, "word", "left_anti")
    agg = unknown.groupBy("language", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("listed_at").alias("first_listed"))
    query = (agg.writeStream.outputMode("update").foreachBatch(_upsert_batches(f"{root}/updates"))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_new_words").start())
    _run(query)
    return _latest(spark, f"{root}/updates", ["language", "word"]).select("language", "word", "n", "first_listed")


def stream_landed_check(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Size verdict per landed path as landing records arrive; a later
    landing replaces an earlier verdict, and each new mismatch is alerted."""
    root = _out(spark, "stream_landed_check", base, out)
    src = stream_table(spark, base, "landed_files")
    latest = src.groupBy("path").agg(F.max_by(F.struct("expected_bytes", "written_bytes", "landed_at"),
                                              F.struct("landed_at", "written_bytes")).alias("r")) \
        .select("path", "r.expected_bytes", "r.written_bytes", "r.landed_at")

    def update(batch: DataFrame, batch_id: int) -> None:
        _upsert_batches(f"{root}/verdicts")(batch, batch_id)
        for r in landing.size_mismatches(batch).select("path").toLocalIterator():
            log.warning("landing mismatch in batch %d: %s", batch_id, r["path"])

    query = (latest.writeStream.outputMode("update").foreachBatch(update)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_landed_check").start())
    _run(query)
    return landing.size_mismatches(_latest(spark, f"{root}/verdicts", ["path"]))


def stream_score_test_titles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Predict a category for each arriving test title with the fixed model
    fitted in batch, appending predictions to a table."""
    from titleflow.plans.model_jobs import trained_classifier

    root = _out(spark, "stream_score_test_titles", base, out)
    clf, cls = trained_classifier(spark, base)
    test = titles.keep_languages(stream_table(spark, base, "test_titles"))
    cleaned = titles.with_clean_title(test, stops(spark, base)).select("id", "title_clean")
    scored = clf.predict(cleaned, ("id",)).join(cls.for_join(), "class_idx").select("id", "category", "p")
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .queryName("stream_score_test_titles").start(f"{root}/table"))
    _run(query)
    return spark.read.parquet(f"{root}/table")


# Reference SQL (DuckDB) for the final result of the streams whose result is
# fixed once all input is processed.
STREAM_CLEAN_TITLES_SQL = f"SELECT index, language, title_clean FROM ({_CLEAN_TRAIN})"

STREAM_LANDED_CHECK_SQL = _CHECK_LANDED_FILES

STREAM_EPOCH_MONITOR_SQL = (
    f"SELECT e.run_id, e.epochs, b.best_epoch, s.stop_epoch FROM "
    f"(SELECT run_id, count(DISTINCT epoch) AS epochs FROM epoch_log GROUP BY run_id) e "
    f"LEFT JOIN ({_BEST_EPOCH}) b USING (run_id) LEFT JOIN ({_EARLY_STOP}) s USING (run_id)"
)

STREAM_NEW_WORDS_SQL = (
    f"WITH o AS (SELECT language, listed_at, unnest({_words('title_clean')}) AS word FROM ({_CLEAN_TEST})) "
    f"SELECT language, word, count(*) AS n, min(listed_at) AS first_listed FROM o "
    f"WHERE word NOT IN (SELECT word FROM ({_TOP_WORDS})) GROUP BY language, word"
)
