"""Joins and connected groups that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group is hot if it holds more than one row in so many; there can be no
# more hot groups than this, which bounds what is broadcast.
HOT_SHARE = 1000


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left join of ``groups`` (one row per ``key``, ``size`` rows each) to ``rows``.

    The few hot groups are broadcast.  The rest joins by shuffle, where rows
    of hot groups are spread by the column ``spread`` instead of their key.
    ``groups`` is read three times: pass a stored table.  Null keys get nulls.
    """
    values = [c for c in groups.columns if c not in (key, size)]
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.filter(F.col(size) * HOT_SHARE > total)
    cold = groups.filter(F.col(size) * HOT_SHARE <= total)
    found = rows.join(F.broadcast(hot.select(key, *[F.col(c).alias(f"_hot_{c}") for c in values],
                                             F.lit(True).alias("_hot"))), key, "left")
    cold = cold.select(F.struct(F.col(key), F.lit(None).cast(rows.schema[spread].dataType).alias("_own"))
                       .alias("_at"), *[F.col(c).alias(f"_cold_{c}") for c in values])
    place = F.struct(F.col(key), F.when(F.col("_hot") | F.col(key).isNull(), F.col(spread)).alias("_own"))
    joined = found.withColumn("_at", place).join(
        cold.withColumnRenamed("_at", "_cold_at"), F.col("_at").eqNullSafe(F.col("_cold_at")), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_hot_{c}", f"_cold_{c}").alias(c) for c in values])


def deal(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Deal neighbourhoods into blocks in which every outside member meets all
    members.  ``asking`` marks the outside members to be compared."""
    sizes = rows.groupBy("leader").agg(
        F.ceil(F.sum(weight) / limit).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("outside"), weight)) / limit).alias("outer_blocks"))
    rows = rows.join(sizes, "leader").withColumn("place", F.xxhash64("node"))
    first = F.lit(0).cast("bigint")
    everyone = rows.withColumn("i", F.pmod("place", "blocks")).withColumn(
        "j", F.explode(F.sequence(first, F.col("outer_blocks") - 1))).withColumn("asking", F.lit(False))
    asking = rows.filter("outside").withColumn("j", F.pmod("place", "outer_blocks")).withColumn(
        "i", F.explode(F.sequence(first, F.col("blocks") - 1))).withColumn("asking", F.lit(True))
    return everyone.unionByName(asking.select(everyone.columns)).drop("place", "blocks", "outer_blocks")
