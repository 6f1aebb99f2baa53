"""Dense row numbering in a global order without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned on the order key and sorted inside each
partition; each row gets (partition id, position in partition); the lineage is
cut with ``checkpoint()`` so both passes see the same assignment (also after a
lost executor); the per-partition counts (one row per partition) give each
partition its offset; the final number is offset + position. Two scans of the
checkpointed rows, one shuffle, no task holds more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titleflow.session import checkpoint_root

_PID = "__rank_pid"
_MID = "__rank_mid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_number(df: DataFrame, order: Sequence[Column], name: str, start: int = 0,
                 partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order over the rows (break ties with a key);
    rows that compare equal get consecutive numbers in an unspecified order.
    Returns the numbered frame and the row count.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = dict(
        (r[0], r[1]) for r in ranged.groupBy(_PID).count().collect()
    )  # one row per partition: bounded by the partition count
    offsets, total = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        return ranged.drop(_PID, _MID).withColumn(name, F.lit(start).cast("long")), 0
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PID) + 1)
    in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = ranged.withColumn(name, offset_of + in_partition + F.lit(start)).drop(_PID, _MID)
    return numbered, total
