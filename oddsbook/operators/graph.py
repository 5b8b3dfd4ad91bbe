"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Each step links the neighbours
of a node to the smallest of them, which keeps components connected and
turns every one into a star around its smallest node.  The number of steps
grows with the logarithm of the graph's size, also on long chains.  Every
pair of steps is written to the shared work folder, so plans stay short and
a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.session import new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.groupBy("high").agg(F.min("low").alias("least"))
    around = around.select("high", F.least("high", "least").alias("least"))
    return (both.filter(F.col("low") > F.col("high")).join(around, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").filter(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)`` where
    component is the smallest node of its component.

    Edges to nodes that are not listed still connect; edges with a null end
    do not.
    """
    spark = nodes.sparkSession
    folder = new_run_dir(spark, "components")

    def store(step: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        step.write.parquet(f"{folder}/{name}")
        stored = spark.read.schema(step.schema).parquet(f"{folder}/{name}")
        mark = stored.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return stored, tuple(mark)

    now, mark = store(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct(), "edges")
    step, before = 0, None
    while mark != before and mark[0]:
        before, step = mark, step + 1
        now, mark = store(_small_star(_large_star(now)), f"step-{step}")
    # In a star, every node but the smallest has one edge, to the smallest.
    return (nodes.select("node").distinct()
            .join(now.select(F.col("high").alias("node"), "low"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))
