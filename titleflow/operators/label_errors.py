"""Labels that a model's scores contradict.

How confident a model is depends on the class. So each class gets its own threshold: the mean probability that the model
gives it on rows labelled as it. A class is likely for a row if it reaches that threshold there, and the label is doubtful if another
class is the likeliest of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titleflow.operators.labels import Classes, attach_classes
from titleflow.operators.titles import keep_languages

TOLERANCE = 1e-12
"""By how much a probability may miss the threshold, as sums of the same numbers can differ in the last digits."""


def label_errors(train: DataFrame, scores: DataFrame, classes: Classes) -> DataFrame:
    """(index, category, p_label, likely_category, p_likely) of rows not marked reliable whose likely class isn't their label.

    ``scores`` has (index, category, p); unscored classes have p 0, and rows without any scored class or without a label take no part.
    Ties go to the smallest class. Reliable rows count in the thresholds but are never listed."""
    kept = keep_languages(train.select("index", "language", "category", "label_quality")).where("category is not null")
    rows = attach_classes(kept.dropDuplicates(["index"]), classes).select("index", "label_quality", F.col("class_idx").alias("label"))
    inside = scores.select("index", "category", "p").distinct().join(classes.for_join(), "category").select("index", "class_idx", "p")
    scored = inside.join(rows, "index")
    own = F.when(F.col("class_idx") == F.col("label"), F.col("p"))
    labelled = scored.groupBy("index", "label").agg(F.coalesce(F.max(own), F.lit(0.0)).alias("p_label"))
    thresholds = labelled.groupBy("label").agg(F.avg("p_label").alias("threshold")).select(F.col("label").alias("class_idx"), "threshold")
    # One row per class, like the class table.
    likely = scored.join(F.broadcast(thresholds), "class_idx", "left").groupBy("index", "label", "label_quality").agg(
        F.coalesce(F.max(own), F.lit(0.0)).alias("p_label"),
        F.max(F.when(F.col("p") >= F.col("threshold") - TOLERANCE, F.struct("p", (-F.col("class_idx")).alias("nearest")))).alias("likely"))
    doubtful = likely.where(~F.col("label_quality").eqNullSafe("reliable") & (F.col("label") != -F.col("likely.nearest")))
    names = classes.for_join()
    return doubtful.select("index", "label", "p_label", (-F.col("likely.nearest")).alias("class_idx"), F.col("likely.p").alias("p_likely")).join(
        names.select("class_idx", F.col("category").alias("likely_category")), "class_idx").join(
        names.select(F.col("class_idx").alias("label"), "category"), "label").select(
        "index", "category", "p_label", "likely_category", "p_likely")
