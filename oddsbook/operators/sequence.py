"""Number rows 1, 2, ... within groups, in order, without a per-group task.

``row_number()`` over ``Window.partitionBy(group)`` sorts each whole group in
one task; one hot group (an event folder holding a third of the feed) then
becomes one straggler.  Here the rows are range-partitioned on
``(group, order)``, which splits a hot group over many partitions, and each
row's number is its position inside its partition plus the row count of the
group's earlier partitions.  Those counts form a small table (at most one
row per group and partition) that is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.session import stage


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: 1, 2, ... per group, in ``order_cols`` order.

    Rows equal in every group and order column get distinct consecutive
    numbers in an arbitrary order among themselves.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols + order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Staged, so that both uses below see the same partition of each row.
    tagged = stage(ordered
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    counts = tagged.groupBy(*group_cols, "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*group_cols, "_part", "_first", "_before")
    numbered = tagged.join(offsets, group_cols + ["_part"], "inner")
    return (numbered
            .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_row", "_first", "_before"))


def prior_max_within_groups(df: DataFrame, group_cols: list[str], order_col: str,
                            value_col: str, name: str = "prior_max",
                            num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows of the same group
    with a strictly smaller ``order_col`` (null if none).

    Rows are range-partitioned on ``(group, order)`` so a hot group is split
    over many partitions.  Inside each (group, partition) slice a running
    maximum is taken; the maxima of the group's earlier slices come from a
    small table of one row per group and partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols + [order_col]]
    tagged = stage(df.repartitionByRange(n, *keys)
                   .withColumn("_part", F.spark_partition_id()), "slices")
    local = Window.partitionBy(*group_cols, "_part").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("_local", F.max(value_col).over(local))
    slices = tagged.groupBy(*group_cols, "_part").agg(F.max(value_col).alias("_slice_max"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_before", F.max("_slice_max").over(earlier))
               .select(*group_cols, "_part", "_before"))
    joined = with_local.join(offsets, group_cols + ["_part"], "inner")
    return (joined.withColumn(name, F.greatest("_local", "_before"))
            .drop("_part", "_local", "_before"))
