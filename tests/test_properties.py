"""Properties that must hold whatever the physical layout: results that do
not depend on the number of shuffle partitions, and plans that keep the work
in the JVM, push filters to the scan and broadcast only bounded tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle_compare import norm
from titleflow.operators import labels
from titleflow.plans import common, label_jobs, text_jobs, vocab_jobs


def _rows(df):
    return sorted(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


@pytest.fixture()
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_results_do_not_depend_on_partition_count(spark, odd):
    jobs = {
        "vocabulary": vocab_jobs.vocabulary_table,
        "pad_sequences": vocab_jobs.pad_sequences,
        "exact_split": label_jobs.exact_split,
        "class_dimension": label_jobs.class_dimension,
    }
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in (1, 8, 64):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            results[n] = {name: _rows(job(spark, odd)) for name, job in jobs.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in jobs:
        assert results[1][name] == results[8][name] == results[64][name], name


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm_and_filters_at_the_scan(spark, odd):
    df = text_jobs.clean_titles(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [In(language, [portuguese,spanish])]" in formatted
    assert "ReadSchema: struct<index:bigint,title:string,language:string>" in formatted


def test_sequences_need_no_shuffle_of_titles(spark, odd):
    plan = _plan(vocab_jobs.texts_to_sequences(spark, odd))
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_labels_never_expand_rows_by_classes(spark, odd):
    train = common.table(spark, odd, "train_titles")
    cls = labels.class_dimension(train)
    kept = train.where(F.col("language").isin("spanish", "portuguese")).count()
    assert labels.smooth_labels(train, cls, 0.7).count() == kept
