"""Intermediate tables and the batches in which their rows reach Python."""

import pyarrow as pa
from pyspark.sql import functions as F

from titleflow.sources.scratch import BATCH_BYTES, saved


def batch_sizes(spark, rows):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, rows, 1, 1).select(F.repeat(F.concat(F.lit("x"), "id"), 2000).alias("text"))
    found = saved(texts.mapInArrow(sizes, "rows bigint, size bigint"), "sizes").collect()
    assert sum(r["rows"] for r in found) == rows
    return [r["size"] for r in found]


def test_long_texts_reach_python_in_small_batches(spark):
    assert max(batch_sizes(spark, 3000)) < 5_000_000
    assert spark.conf.get(BATCH_BYTES, None) is None


def test_the_sessions_own_batch_size_stays(spark):
    spark.conf.set(BATCH_BYTES, "1m")
    try:
        assert max(batch_sizes(spark, 1000)) < 1_500_000
        assert spark.conf.get(BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(BATCH_BYTES)
