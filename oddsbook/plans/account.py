"""One account over all settled bets: its balance and its falls.

All entries form one sequence in time.  ``operators.scan`` cuts it into slices
that many tasks add up, so that no task sees the whole account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.operators.scan import Scan, scan_within_groups
from oddsbook.plans.dashboard import COMMITTED_CTE
from oddsbook.sources.tables import open_repository, read_table

MONEY = "decimal(38,4)"


def statement(bets: DataFrame, instances: DataFrame) -> DataFrame:
    """The account's entries, each with the balance after it and its drawdown.

    A won or lost bet takes its stake when it is placed; a won one also pays
    stake x rate at the instance's ``end_time``.  At equal times stakes come
    before payouts, then smaller ``bet_id`` first.  ``drawdown`` is how far the
    balance lies below its highest so far, or below 0 if it never was above.
    Bets without a time or a result have no entries.  Exact decimals.
    """
    ends = (instances.filter(F.col("result").isin("WINNER", "LOSER"))
            .select("instance_id", "result", "end_time").dropDuplicates(["instance_id"]))
    settled = bets.filter(F.col("placed_at").isNotNull()).join(ends, "instance_id")

    def entry(name: str, ts: str, amount: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), F.col(ts).alias("ts"), amount.cast("decimal(30,4)").alias("amount"))

    paid = F.when(F.col("result") == "WINNER", entry("payout", "end_time", F.col("stake") * F.col("rate")))
    entries = (settled.select("bet_id", F.explode(F.array_compact(F.array(
        entry("stake", "placed_at", -F.col("stake")), paid))).alias("e")).select("bet_id", "e.*")
        .withColumn("is_payout", F.col("entry") == "payout"))
    order = ["ts", "is_payout", "bet_id"]
    balances = scan_within_groups(entries, [], order, balance=Scan("sum", "amount"))
    highs = scan_within_groups(balances, [], order, high=Scan("max", "balance"))
    return highs.select("bet_id", "entry", "ts", "amount", F.col("balance").cast(MONEY).alias("balance"),
                        (F.greatest("high", F.lit(0).cast(MONEY)) - F.col("balance")).cast(MONEY).alias("drawdown"))


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Capital needed and risk taken by the bets of ``<root>/bets``, entry by entry."""
    return statement(read_table(spark, root, "bets"), open_repository(spark, root).instances())


# --- the answer as a DuckDB statement ------------------------------------

ACCOUNT_STATEMENT_SQL = COMMITTED_CTE + """
, ends AS (SELECT DISTINCT instance_id, result, end_time FROM mi WHERE result IN ('WINNER', 'LOSER')),
settled AS (SELECT * FROM bets JOIN ends USING (instance_id) WHERE placed_at IS NOT NULL),
entries AS (
    SELECT bet_id, 'stake' AS entry, placed_at AS ts, CAST(-stake AS DECIMAL(30, 4)) AS amount FROM settled
    UNION ALL
    SELECT bet_id, 'payout', end_time, CAST(stake * rate AS DECIMAL(30, 4)) FROM settled WHERE result = 'WINNER'
),
balances AS (SELECT *, sum(amount) OVER (ORDER BY ts, entry DESC, bet_id) AS balance FROM entries)
SELECT bet_id, entry, ts, amount, balance,
       greatest(0, max(balance) OVER (ORDER BY ts, entry DESC, bet_id)) - balance AS drawdown
FROM balances
"""
