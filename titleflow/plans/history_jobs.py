"""Jobs over registered runs and their epoch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titleflow.operators import history, runs
from titleflow.plans.common import classes, table
from titleflow.plans.sql_fragments import CLASSES as _CLASSES


def epoch_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per run and epoch, the latest logged value winning."""
    return history.epoch_history(table(spark, base, "epoch_log"))


def best_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Per run the kept epoch: first highest val_f1 up to the stop."""
    return history.best_epoch(epoch_history(spark, base))


def early_stop(spark: SparkSession, base: str) -> DataFrame:
    """Per run the epoch at which three epochs brought no improvement."""
    return history.early_stop(epoch_history(spark, base))


def loss_series(spark: SparkSession, base: str) -> DataFrame:
    """Long-form loss and val_loss per run and epoch, first epoch left out."""
    return history.loss_series(epoch_history(spark, base))


def run_restarts(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose log shows epochs re-logged with different values."""
    return history.run_restarts(table(spark, base, "epoch_log"), table(spark, base, "fit_runs"))


def params_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed parameters of every registered run."""
    return runs.params_json(table(spark, base, "fit_runs"))


def check_run_params(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose parameters cannot work with the data, with the reasons."""
    k = classes(spark, base).size
    n = table(spark, base, "train_titles").count()
    return runs.run_param_problems(params_json(spark, base), k, n)


def stage_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stage key (hash of the canonical parameter JSON) of every run."""
    return runs.stage_keys(table(spark, base, "fit_runs"))


def run_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Best validation F1 per model kind and smoothing value."""
    return runs.run_leaderboard(params_json(spark, base), table(spark, base, "fit_runs"), best_epoch(spark, base))


# Reference SQL (DuckDB) for the jobs above.
EPOCH_HISTORY_SQL = (
    "SELECT run_id, epoch, loss, val_loss, val_f1, logged_at FROM (SELECT *, row_number() OVER ("
    "PARTITION BY run_id, epoch ORDER BY logged_at DESC, "
    "CASE WHEN val_f1::VARCHAR LIKE '%nan%' OR val_f1 IS NULL THEN '-infinity'::DOUBLE ELSE val_f1 END DESC) AS rn "
    "FROM epoch_log) WHERE rn = 1"
)

_IMPROVE = (
    f"WITH h AS ({EPOCH_HISTORY_SQL}), v AS (SELECT *, CASE WHEN val_f1::VARCHAR NOT LIKE '%nan%' THEN val_f1 END AS f FROM h), "
    "p AS (SELECT *, max(f) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM v), "
    "i AS (SELECT *, coalesce(f IS NOT NULL AND (prev IS NULL OR f > prev), false) AS improved FROM p), "
    "l AS (SELECT *, coalesce(max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS last_imp FROM i), "
    "s AS (SELECT run_id, min(CASE WHEN epoch - last_imp >= 3 THEN epoch END)::INT AS stop_epoch FROM l GROUP BY run_id) "
)

EARLY_STOP_SQL = _IMPROVE + "SELECT run_id, stop_epoch FROM s"

BEST_EPOCH_SQL = _IMPROVE + (
    ", u AS (SELECT v.* FROM v JOIN s USING (run_id) WHERE s.stop_epoch IS NULL OR v.epoch <= s.stop_epoch) "
    ", b AS (SELECT run_id, arg_min(epoch, -f * 1e6 + epoch * 1e-9) AS e FROM u WHERE f IS NOT NULL GROUP BY run_id), "
    "bb AS (SELECT u.run_id, min(u.epoch) AS best_epoch FROM u JOIN (SELECT run_id, max(f) AS mf FROM u GROUP BY run_id) m "
    "ON m.run_id = u.run_id AND u.f = m.mf GROUP BY u.run_id) "
    "SELECT r.run_id, bb.best_epoch::INT AS best_epoch, (SELECT max(f) FROM u WHERE u.run_id = r.run_id) AS best_f1 "
    "FROM (SELECT DISTINCT run_id FROM h) r LEFT JOIN bb USING (run_id)"
)

LOSS_SERIES_SQL = (
    f"WITH h AS ({EPOCH_HISTORY_SQL}), l AS (SELECT * FROM h WHERE epoch > (SELECT min(epoch) FROM h h2 WHERE h2.run_id = h.run_id)) "
    "SELECT run_id, epoch, 'loss' AS series, loss AS value FROM l UNION ALL "
    "SELECT run_id, epoch, 'val_loss', val_loss FROM l"
)

RUN_RESTARTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM epoch_log), r AS (SELECT run_id, epoch FROM d GROUP BY run_id, epoch "
    "HAVING count(*) >= 2) SELECT r.run_id, count(*) AS relogged, min(epoch)::INT AS first_relogged, "
    "any_value(f.status) AS status FROM r LEFT JOIN fit_runs f USING (run_id) GROUP BY r.run_id"
)

_PARAM_TYPES = (("sample", "BIGINT"), ("val_size", "DOUBLE"), ("seed", "INT"), ("smoothing", "DOUBLE"),
                ("seq_size", "INT"), ("num_words", "INT"), ("embedding", "VARCHAR"), ("batch_size", "INT"),
                ("epochs", "INT"), ("learning_rate", "DOUBLE"), ("output_size", "INT"))

PARAMS_JSON_SQL = (
    "WITH v AS (SELECT run_id, coalesce(json_valid(params), false) AS valid, params FROM fit_runs), "
    "w AS (SELECT run_id, CASE WHEN valid THEN params END AS pj FROM v), "
    "o AS (SELECT run_id, pj, coalesce(json_type(pj) = 'OBJECT', false) AS ok FROM w) "
    "SELECT run_id, ok, "
    + ", ".join(f"TRY_CAST(CASE WHEN ok THEN pj END->>'$.{name}' AS {t}) AS {name}" for name, t in _PARAM_TYPES)
    + " FROM o"
)

CHECK_RUN_PARAMS_SQL = (
    f"WITH p AS ({PARAMS_JSON_SQL}), k AS (SELECT count(*) AS k FROM ({_CLASSES})), "
    "n AS (SELECT count(*) AS n FROM train_titles), "
    "f AS (SELECT run_id, array_to_string(list_filter(["
    "CASE WHEN NOT ok THEN 'params' END, "
    "CASE WHEN output_size IS DISTINCT FROM k THEN 'output_size' END, "
    "CASE WHEN smoothing IS NULL OR smoothing < 0 OR smoothing > 1 THEN 'smoothing' END, "
    "CASE WHEN sample > n THEN 'sample' END], lambda x: x IS NOT NULL), ',') AS problems FROM p, k, n) "
    "SELECT run_id, problems FROM f WHERE problems <> ''"
)

RUN_LEADERBOARD_SQL = (
    f"WITH p AS ({PARAMS_JSON_SQL}), b AS ({BEST_EPOCH_SQL}), "
    "j AS (SELECT p.run_id, p.smoothing, f.model, b.best_f1 FROM p JOIN fit_runs f USING (run_id) "
    "LEFT JOIN b USING (run_id) WHERE p.ok) "
    "SELECT model, smoothing, count(*) AS runs, count(best_f1) AS with_best, max(best_f1) AS max_f1, "
    "avg(best_f1) AS mean_f1, arg_max(run_id, (best_f1, -run_id)) FILTER (WHERE best_f1 IS NOT NULL) AS best_run "
    "FROM j GROUP BY model, smoothing"
)

# Flat parameter objects: each "key": value pair is taken with its value's
# source text, the pairs are sorted by key and joined without blanks.
_PAIR = '"(?:[^"\\\\]|\\\\.)*"\\s*:\\s*(?:"(?:[^"\\\\]|\\\\.)*"|[^,}\\s]+)'

STAGE_KEYS_SQL = (
    "WITH o AS (SELECT run_id, params FROM fit_runs WHERE coalesce(json_valid(params), false)), "
    "ob AS (SELECT run_id, params FROM o WHERE json_type(params) = 'OBJECT'), "
    f"p AS (SELECT run_id, unnest(regexp_extract_all(params, '{_PAIR}')) AS m FROM ob), "
    "kv AS (SELECT run_id, regexp_extract(m, '^(\"(?:[^\"\\\\]|\\\\.)*\")', 1) AS k, "
    "regexp_extract(m, '^\"(?:[^\"\\\\]|\\\\.)*\"\\s*:\\s*(.*)$', 1) AS val FROM p), "
    "c AS (SELECT run_id, '{' || string_agg(k || ':' || val, ',' ORDER BY k) || '}' AS canon FROM kv GROUP BY run_id) "
    "SELECT ob.run_id, sha256(coalesce(c.canon, '{}')) AS key FROM ob LEFT JOIN c USING (run_id)"
)
