"""Jobs that score a model's validation outputs against the labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from titleflow.operators import evaluate, label_errors
from titleflow.operators.own_metrics import Metric, Scored
from titleflow.operators.own_metrics import own_metrics as score_rows
from titleflow.plans.common import SMOOTHING, classes, table
from titleflow.plans.sql_fragments import CLASSES as _CLASSES
from titleflow.session import work_path
from titleflow.plans.sql_fragments import KEPT as _KEPT


def _evaluated(spark: SparkSession, base: str):
    cls = classes(spark, base)
    ev = evaluate.evaluated_rows(table(spark, base, "train_titles"), table(spark, base, "model_scores"),
                                 cls, SMOOTHING)
    return ev, cls


def argmax_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class, its name and probability per evaluated row."""
    ev, cls = _evaluated(spark, base)
    return evaluate.argmax_predictions(ev, cls)


def threshold_prf(spark: SparkSession, base: str) -> DataFrame:
    """Thresholded micro precision, recall and F1."""
    return evaluate.threshold_prf(_evaluated(spark, base)[0])


def cross_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Mean categorical cross-entropy against the smoothed labels."""
    return evaluate.cross_entropy(_evaluated(spark, base)[0])


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of rows whose predicted class is the label's arg-max class."""
    return evaluate.accuracy(_evaluated(spark, base)[0])


def batch_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Loss, accuracy and F1 per 50-row batch, weighted by batch size."""
    return evaluate.batch_metrics(_evaluated(spark, base)[0], 50)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1, support and summary rows."""
    ev, cls = _evaluated(spark, base)
    return evaluate.classification_report(ev, cls)


def confusion_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent (true, predicted) category confusions."""
    ev, cls = _evaluated(spark, base)
    return evaluate.confusion_pairs(ev, cls, 100)


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Mean confidence and accuracy in ten bins of the top probability."""
    return evaluate.score_calibration(_evaluated(spark, base)[0])


def metrics_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and thresholded F1 per language and per label quality."""
    return evaluate.metrics_by_segment(_evaluated(spark, base)[0])


def _count_f1(s: Scored) -> np.ndarray:
    """Rows, and the thresholded counts over all classes: those with a score come one by one, the others count alike."""
    r = lambda x: np.round(np.clip(x, 0.0, 1.0))
    y = np.where(s.class_idx == s.label[s.row], s.hot[s.row], s.off[s.row])
    labelled = s.label >= 0
    pos = np.where(labelled, r(s.hot), 0) + (s.classes - labelled) * r(s.off)
    return np.array([len(s.label), r(y * s.p).sum(), pos.sum(), r(s.p).sum()])


def _count_kappa(s: Scored) -> np.ndarray:
    """Rows with a label by class, rows predicted by class, and rows predicted right."""
    known = s.label >= 0
    label, best = s.label[known], s.best()[known]
    return np.concatenate([np.bincount(label, minlength=s.classes), np.bincount(best, minlength=s.classes), [(label == best).sum()]])


def _finish_kappa(counts: np.ndarray) -> tuple[int, float]:
    labelled, predicted = counts[:-1].reshape(2, -1)
    n = int(labelled.sum())
    if not n:
        return 0, 0.0
    agreed, chance = counts[-1] / n, float((labelled / n) @ (predicted / n))
    return n, (agreed - chance) / (1 - chance) if chance < 1 else 0.0


def _count_top_3(s: Scored) -> np.ndarray:
    """Rows with a label, and those whose label is among the three likeliest classes, the smallest of equals first."""
    n = len(s.label)
    label, own = s.label[s.row], np.zeros(n)
    is_own = s.class_idx == label
    own[s.row[is_own]] = s.p[is_own]
    smaller, p = s.class_idx < label, own[s.row]
    ahead = np.bincount(s.row, (s.p > p) | ((s.p == p) & smaller & (p > 0)), n)
    # With p 0, the smaller classes without a higher p come first too.
    ahead += np.where(own == 0, s.label - np.bincount(s.row, smaller & (s.p > 0), n), 0)
    known = s.label >= 0
    return np.array([known.sum(), (ahead[known] < 3).sum()])


F1 = Metric(_count_f1, np.add, lambda c: (int(c[0]), evaluate.f1_of(*c[1:])))
KAPPA = Metric(_count_kappa, np.add, _finish_kappa)
TOP_3 = Metric(_count_top_3, np.add, lambda c: (int(c[0]), c[1] / c[0] if c[0] else 0.0))


def own_metrics(spark: SparkSession, base: str, metrics: dict[str, Metric] | None = None) -> DataFrame:
    """(metric, rows, value) of the caller's metrics over all evaluated rows; by default F1, Cohen's kappa and how often the label is
    among the three likeliest classes."""
    cls = classes(spark, base)
    rows = evaluate.labelled_rows(table(spark, base, "train_titles"), cls, SMOOTHING).join(
        evaluate.scored_rows(table(spark, base, "model_scores"), cls), "index")
    return score_rows(rows, cls.size, metrics or {"f1": F1, "kappa": KAPPA, "top3": TOP_3})


def find_label_errors(spark: SparkSession, base: str) -> DataFrame:
    """Labels not marked reliable that the model's scores contradict, with the likelier category."""
    return label_errors.label_errors(table(spark, base, "train_titles"), table(spark, base, "model_scores"), classes(spark, base))


def evaluate_model_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Metrics table (loss, accuracy, precision, recall, f1). The metrics
    table and the per-class report are written under ``out`` (by default a
    folder of the shared checkpoint root keyed by the input); the metrics are
    read back from what was written."""
    out = out or work_path(spark, "evaluate_model_scores", base)
    ev, cls = _evaluated(spark, base)
    ev = ev.persist()
    try:
        evaluate.metrics_table(ev).write.mode("overwrite").parquet(f"{out}/metrics")
        evaluate.classification_report(ev, cls).write.mode("overwrite").parquet(f"{out}/report")
    finally:
        ev.unpersist()
    return spark.read.parquet(f"{out}/metrics")


# Reference SQL (DuckDB) for the jobs above. It expands every evaluated row
# over all K classes (the dense form the jobs avoid), which is feasible at
# test scale and states the definitions directly.
_GRID = (
    f"WITH c AS ({_CLASSES}), kk AS (SELECT count(*)::DOUBLE AS k FROM c), "
    f"lab AS (SELECT DISTINCT ON (t.index) t.index, t.language, t.label_quality, c.class_idx AS true_idx, "
    f"CASE WHEN c.class_idx IS NULL THEN NULL WHEN t.label_quality = 'reliable' THEN 1.0 ELSE 1 - 0.7 + 0.7 / kk.k END AS hot, "
    f"CASE WHEN t.label_quality = 'reliable' THEN 0.0 ELSE 0.7 / kk.k END AS off "
    f"FROM train_titles t CROSS JOIN kk LEFT JOIN c ON c.category = t.category WHERE t.{_KEPT}), "
    f"sc AS (SELECT s.index, c.class_idx, s.p FROM (SELECT DISTINCT * FROM model_scores) s JOIN c USING (category)), "
    f"ev AS (SELECT * FROM lab WHERE index IN (SELECT index FROM sc)), "
    f"g AS (SELECT ev.*, c.class_idx, coalesce(sc.p, 0.0) AS p, "
    f"CASE WHEN c.class_idx = ev.true_idx THEN ev.hot ELSE ev.off END AS y "
    f"FROM ev CROSS JOIN c LEFT JOIN sc ON sc.index = ev.index AND sc.class_idx = c.class_idx), "
    f"tot AS (SELECT index, sum(p) AS sp FROM g GROUP BY index), "
    f"per AS (SELECT g.index, any_value(language) AS language, any_value(label_quality) AS label_quality, "
    f"any_value(true_idx) AS true_idx, "
    f"arg_max(class_idx, p * 1e6 - class_idx * 1e-9) AS pred_idx_approx, "
    f"max(p) AS pred_p, "
    f"arg_max(class_idx, y * 1e6 - class_idx * 1e-9) AS label_idx_approx, "
    f"sum(round_even(least(greatest(y * p, 0), 1), 0)) AS tp, sum(round_even(least(greatest(y, 0), 1), 0)) AS pos, "
    f"sum(round_even(least(greatest(p, 0), 1), 0)) AS pp, "
    f"-sum(y * ln(least(greatest(p / tot.sp, 1e-7), 1 - 1e-7))) AS loss "
    f"FROM g JOIN tot USING (index) GROUP BY g.index), "
    f"best AS (SELECT index, min(class_idx) FILTER (WHERE p = mp) AS pred_idx, "
    f"min(class_idx) FILTER (WHERE y = my) AS label_idx FROM "
    f"(SELECT index, class_idx, p, y, max(p) OVER (PARTITION BY index) AS mp, max(y) OVER (PARTITION BY index) AS my FROM g) "
    f"GROUP BY index), "
    f"e AS (SELECT per.*, best.pred_idx, best.label_idx, (best.pred_idx = best.label_idx)::INT AS correct "
    f"FROM per JOIN best USING (index)) "
)

ARGMAX_PREDICTIONS_SQL = _GRID + (
    f"SELECT e.index, e.pred_idx::INT AS class_idx, c.category, e.pred_p AS p, e.true_idx::INT AS true_idx "
    f"FROM e JOIN c ON c.class_idx = e.pred_idx"
)

THRESHOLD_PRF_SQL = _GRID + (
    "SELECT tp::BIGINT AS tp, pos::BIGINT AS pos, pp::BIGINT AS pp, precision, recall, "
    "2 * precision * recall / (precision + recall + 1e-7) AS f1 FROM "
    "(SELECT *, tp / (pp + 1e-7) AS precision, tp / (pos + 1e-7) AS recall FROM "
    "(SELECT sum(tp) AS tp, sum(pos) AS pos, sum(pp) AS pp FROM e))"
)

CROSS_ENTROPY_SQL = _GRID + "SELECT count(*) AS rows, avg(loss) AS loss FROM e"

ACCURACY_SQL = _GRID + "SELECT count(*) AS rows, sum(correct)::BIGINT AS correct, sum(correct) / count(*) AS accuracy FROM e"

BATCH_METRICS_SQL = _GRID + (
    ", b AS (SELECT (row_number() OVER (ORDER BY index) - 1) // 50 AS batch, * FROM e), "
    "pb AS (SELECT batch, count(*) AS rows, avg(loss) AS loss, avg(correct) AS accuracy, "
    "sum(tp) / (sum(pp) + 1e-7) AS pr, sum(tp) / (sum(pos) + 1e-7) AS rc FROM b GROUP BY batch), "
    "w AS (SELECT sum(loss * rows) / sum(rows) AS loss, sum(accuracy * rows) / sum(rows) AS accuracy, "
    "sum(2 * pr * rc / (pr + rc + 1e-7) * rows) / sum(rows) AS f1 FROM pb) "
    "SELECT 'loss' AS metric, loss AS value FROM w UNION ALL SELECT 'accuracy', accuracy FROM w "
    "UNION ALL SELECT 'f1', f1 FROM w"
)

CLASSIFICATION_REPORT_SQL = _GRID + (
    ", k AS (SELECT * FROM e WHERE true_idx IS NOT NULL), "
    "cls AS (SELECT true_idx AS cl FROM k UNION SELECT pred_idx FROM k), "
    "pc AS (SELECT cl, (SELECT count(*) FROM k WHERE true_idx = cl) AS support, "
    "(SELECT count(*) FROM k WHERE pred_idx = cl) AS predicted, "
    "(SELECT count(*) FROM k WHERE pred_idx = cl AND true_idx = cl) AS correct FROM cls), "
    "m AS (SELECT cl, support, correct, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision, "
    "CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall FROM pc), "
    "f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m) "
    "SELECT c.category AS label, precision, recall, f1, support::BIGINT AS support FROM f JOIN c ON c.class_idx = f.cl "
    "UNION ALL SELECT 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support), sum(correct) / sum(support), "
    "sum(support)::BIGINT FROM f "
    "UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f "
    "UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support), "
    "sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f"
)

CONFUSION_PAIRS_SQL = _GRID + (
    "SELECT ct.category AS true_category, cp.category AS predicted_category, count(*) AS rows "
    "FROM e JOIN c ct ON ct.class_idx = e.true_idx JOIN c cp ON cp.class_idx = e.pred_idx "
    "WHERE e.true_idx <> e.pred_idx GROUP BY 1, 2 ORDER BY rows DESC, 1, 2 LIMIT 100"
)

SCORE_CALIBRATION_SQL = _GRID + (
    "SELECT least(9, floor(pred_p * 10))::INT AS bin, count(*) AS rows, avg(pred_p) AS mean_p, "
    "avg((pred_idx = true_idx)::DOUBLE) AS accuracy FROM e WHERE true_idx IS NOT NULL GROUP BY 1"
)

METRICS_BY_SEGMENT_SQL = _GRID + (
    ", s AS (SELECT 'language' AS dimension, language AS segment, * FROM e UNION ALL "
    "SELECT 'quality', CASE WHEN label_quality = 'reliable' THEN 'reliable' ELSE 'other' END, * FROM e) "
    "SELECT dimension, segment, count(*) AS rows, avg(correct) AS accuracy, "
    "2 * (sum(tp) / (sum(pp) + 1e-7)) * (sum(tp) / (sum(pos) + 1e-7)) / "
    "((sum(tp) / (sum(pp) + 1e-7)) + (sum(tp) / (sum(pos) + 1e-7)) + 1e-7) AS f1 FROM s GROUP BY 1, 2"
)

EVALUATE_MODEL_SCORES_SQL = _GRID + (
    ", a AS (SELECT avg(loss) AS loss, avg(correct) AS accuracy, sum(tp) / (sum(pp) + 1e-7) AS precision, "
    "sum(tp) / (sum(pos) + 1e-7) AS recall FROM e) "
    "SELECT 'loss' AS metric, loss AS value FROM a UNION ALL SELECT 'accuracy', accuracy FROM a "
    "UNION ALL SELECT 'precision', precision FROM a UNION ALL SELECT 'recall', recall FROM a "
    "UNION ALL SELECT 'f1', 2 * precision * recall / (precision + recall + 1e-7) FROM a"
)

FIND_LABEL_ERRORS_SQL = (
    f"WITH c AS ({_CLASSES}), r AS (SELECT DISTINCT ON (index) index, c.class_idx AS label, label_quality, t.category FROM train_titles t "
    f"JOIN c USING (category) WHERE {_KEPT}), "
    "s AS (SELECT DISTINCT m.index, c.class_idx, c.category, m.p FROM model_scores m JOIN c USING (category)), "
    "e AS (SELECT r.*, coalesce((SELECT max(p) FROM s WHERE s.index = r.index AND s.class_idx = r.label), 0) AS p_label "
    "FROM r WHERE index IN (SELECT index FROM s)), "
    "t AS (SELECT label AS class_idx, avg(p_label) AS threshold FROM e GROUP BY label), "
    "k AS (SELECT DISTINCT ON (index) s.* FROM s JOIN t USING (class_idx) WHERE p >= threshold - 1e-12 ORDER BY index, p DESC, class_idx) "
    "SELECT e.index, e.category, e.p_label, k.category AS likely_category, k.p AS p_likely FROM e JOIN k USING (index) "
    "WHERE k.class_idx <> e.label AND e.label_quality IS DISTINCT FROM 'reliable'"
)
