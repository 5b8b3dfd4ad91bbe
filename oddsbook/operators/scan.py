"""Running maxima and sums within groups, without a per-group task.

A window function sorts each whole group in one task, so a runner that holds a
third of all ticks becomes one straggler.  Here rows are range-partitioned on
``(group, order)``, which splits such a group into slices in order.  Windows run
inside the slices, and a small table with one row per group and slice carries
the totals from slice to slice.  Groups that are known to be small need none of
this and are swept whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.session import stage


@dataclass
class Scan:
    """A running value: ``how`` is "max" or "sum" over ``value``, up to and
    including the row itself, or of the rows after it if ``later``.  With
    ``excluding`` the row itself is left out of an earlier total; with ``ties``
    all rows are included that are equal to it in all order columns."""

    how: str
    value: str | Column
    later: bool = False
    excluding: bool = False
    ties: bool = False

    def total(self, value: str | Column) -> Column:
        return F.max(value) if self.how == "max" else F.sum(value)

    def join(self, a: Column, b: Column) -> Column:
        """Two totals as one; null is nothing."""
        return F.greatest(a, b) if self.how == "max" else F.coalesce(a + b, a, b)

    def rows_before(self, window: Window, order: list[str]) -> Window:
        columns = [F.col(c).desc() if self.later else F.col(c).asc() for c in order]
        return window.orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)

    def rows_counted(self, window: Window, order: list[str]) -> Window:
        before = self.rows_before(window, order)
        if self.ties:
            return before.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return before if self.later or self.excluding else before.rowsBetween(Window.unboundedPreceding, 0)


def scan_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], small_groups: bool = False,
                       **scans: Scan) -> DataFrame:
    """``df`` with one column for each of ``scans``, in ``order_cols`` order.

    Rows that are equal in all order columns come in any order.  Null groups
    are groups of their own; a total over no rows or only nulls is null.  With
    ``small_groups`` no group is split over tasks, so a ``df`` that is already
    partitioned by group columns is not shuffled.
    """
    whole = Window.partitionBy(*group_cols)
    if small_groups:
        return df.select("*", *[s.total(s.value).over(s.rows_counted(whole, order_cols)).alias(n)
                                for n, s in scans.items()])
    keys = [F.col(c) for c in group_cols + order_cols]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Staged, so that both uses below see the same slice of each row.
    tagged = stage(df.select("*", *[F.col(s.value).alias(f"_{n}") if isinstance(s.value, str) else s.value.alias(f"_{n}")
                                    for n, s in scans.items()])
                   .repartitionByRange(parts, *keys).withColumn("_slice", F.spark_partition_id()), "slices")
    own = Window.partitionBy(*group_cols, "_slice")
    slices = tagged.groupBy(*group_cols, "_slice").agg(*[s.total(f"_{n}").alias(f"_{n}") for n, s in scans.items()])
    carried = slices.select(*[F.col(c).alias(f"_at_{c}") for c in [*group_cols, "_slice"]],
                            *[s.total(f"_{n}").over(s.rows_before(whole, ["_slice"])).alias(f"_carried_{n}")
                              for n, s in scans.items()])
    same = None
    for c in [*group_cols, "_slice"]:
        equal = F.col(c).eqNullSafe(F.col(f"_at_{c}"))
        same = equal if same is None else same & equal
    inside = tagged.select("*", *[
        s.total(f"_{n}").over(s.rows_counted(own, order_cols)).alias(f"_inside_{n}")
        for n, s in scans.items()])
    return inside.join(carried, same).select(
        *df.columns, *[s.join(F.col(f"_inside_{n}"), F.col(f"_carried_{n}")).alias(n) for n, s in scans.items()])
