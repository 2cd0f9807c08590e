"""Row numbers within groups, without sending a whole group to one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts every group in
a single task, so one hot group (a search for the most-covered ticker over a
long range) is sorted whole by one task. Here the rows are range-partitioned
on (g, o) instead: Spark samples the range bounds, so a hot group spans as
many partitions as its size needs, and each partition is sorted locally.
After the local sort, ``monotonically_increasing_id`` numbers the rows of a
partition in order; a small table with one row per (partition, group) gives
where each group starts in each partition and how many rows earlier
partitions hold, which turns local positions into row numbers. The tagged
rows are checkpointed, so both uses see the same partition ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_numbers(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within each group by ``order``.

    ``order`` should make rows of a group distinct; ties are numbered in an
    arbitrary order, as with ``row_number``. Null group values form a group.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = laid.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    spans = tagged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_start"),
                                                    F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_pid").alias("_span_pid"),
                         "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    same = [tagged["_pid"] == spans["_span_pid"]] + [tagged[c].eqNullSafe(spans[f"_g_{c}"]) for c in group_cols]
    joined = tagged.join(spans, reduce(lambda a, b: a & b, same))
    number = (F.col("_offset") + F.col("_mid") - F.col("_start") + 1).cast("int")
    return joined.select(*df.columns, number.alias(name))
