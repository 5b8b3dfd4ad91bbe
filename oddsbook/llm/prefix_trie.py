"""Prefix trie of conversations: where they begin alike, and what sharing saves.

Every distinct run of first turns is a node.  Identical conversations are
collapsed into one weighted sequence before anything else, so a conversation
that is repeated a million times is walked once.  Sequences that another one
continues are taken out by an anti join; the rest are the leaves.  All counts
are then sums over the prefixes of the weighted sequences.

A node's name is a digest of sums over its turns, where each turn adds hashes
of its position, role and text.  A conversation's prefixes are thus all named
by one running sum, and no text leaves the first step.

Sums over subtrees need no walk either.  A sequence adds its words from the
node on, once for each of its conversations.  The words that a tree stores once
are counted by the sequence with the node's smallest conversation id, which
stays the smallest further down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.llm.groups import attach
from oddsbook.operators.sequence import number_within_groups
from oddsbook.session import stage

WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class PrefixTrie:
    """``nodes``: one row per node, see ``build``.  ``ends``: ``(node, conv_id)``
    of every conversation, at the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``(conv_id, position, role, text)`` with positions 1, 2, ... by turn.

    A null turn comes first, equal turns are ordered by role and text, and a
    repeated row is a turn of its own.  A null role or text is empty.  Rows
    without a conversation id are left out.
    """
    own = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (number_within_groups(own, ["conv_id"], ["turn", "role", "text"], "position")
            .select("conv_id", "position", "role", "text"))


def _hash(seed: int) -> Column:
    """Forty bits, so that the sum over millions of turns fits a long."""
    return F.shiftright(F.xxhash64(F.lit(seed), "position", "role", "text"), 24)


def _paths(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, before, words, last)``: every prefix of every
    conversation, the words before and up to its end, and whether it is whole."""
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rows = (turns.select("conv_id", F.col("position").cast("bigint").alias("position"), _hash(1).alias("one"),
                         _hash(2).alias("two"), F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("own"))
            .unionByName(conversations.select("conv_id").distinct().select(
                "conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("position", "one", "two", "own")])))
    name = F.concat_ws(",", "position", F.sum("one").over(so_far), F.sum("two").over(so_far))
    words = F.sum("own").over(so_far)
    following = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position"))
    return rows.select("conv_id", F.col("position").alias("depth"), F.unhex(F.md5(name)).alias("node"),
                       (words - F.col("own")).alias("before"), words.alias("words"), following.isNull().alias("last"))


def build(conversations: DataFrame, turns: DataFrame) -> PrefixTrie:
    """The trie of ``conversations(conv_id)`` with ``turns`` as ``number_turns``
    gives them; conversations without turns end at the root.

    Columns of ``nodes``: node; conv_id, the smallest conversation that passes;
    depth, its number of turns; parent_conv_id, the same of its parent (null for
    the root); n_convs, conversations that pass; n_children; n_leaves, nodes
    without children at or below it; saved_tokens, the words that need not be
    stored again if all nodes at and below it are stored once.  Without
    conversations there are no nodes.
    """
    paths = stage(_paths(conversations, turns), "prefixes")
    ends = paths.filter("last").select("node", "conv_id")
    sequences = stage(paths.filter("last").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("words").alias("total")), "sequences")

    prefixes = stage(paths.join(sequences.select("conv_id", "weight", "total"), "conv_id"), "weighted-prefixes")
    continued = prefixes.filter("not last").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    firsts = stage(prefixes.groupBy("node").agg(F.min("conv_id").alias("first"), F.count("*").alias("size")), "firsts")
    along = Window.partitionBy("conv_id").orderBy("depth")
    walked = (attach(prefixes, firsts, "node", "size", "conv_id")
              .withColumn("parent", F.lag("node").over(along))
              .withColumn("parent_first", F.lag("first").over(along))
              .withColumn("owned", F.col("first") == F.col("conv_id"))
              .withColumn("owned_before", F.min(F.when(F.col("owned"), F.col("before"))).over(
                  Window.partitionBy("conv_id")))
              .join(leaves, "conv_id", "left"))
    stored = F.col("total") - F.greatest("before", F.coalesce("owned_before", "total"))
    zero = F.lit(0).cast("bigint")
    passing = F.struct(
        "node", F.col("conv_id").alias("first"), "depth", F.when(F.col("owned"), F.col("parent_first")).alias("parent_first"),
        "weight", zero.alias("child"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        (F.col("weight") * (F.col("total") - F.col("before")) - stored).alias("saved"))
    # A node counts as a child once, where its own smallest conversation passes.
    child = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_first"), zero.alias("weight"), (zero + 1).alias("child"),
        F.lit(0).alias("leaf"), zero.alias("saved"))
    nodes = (walked.select(F.inline(F.when(F.col("owned") & F.col("parent").isNotNull(), F.array(passing, child))
                                    .otherwise(F.array(passing))))
             .groupBy("node").agg(
                 F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_first").alias("parent_conv_id"),
                 F.sum("weight").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
                 F.sum("saved").alias("saved_tokens")))
    return PrefixTrie(nodes, ends)
