"""Settlement of back bets against runner results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(bets: DataFrame, instances: DataFrame) -> DataFrame:
    """One row per bet with the runner's result, payout and profit.

    A winner returns stake x rate (profit = payout - stake); a loser pays 0
    (profit = -stake); any other or unknown result leaves both null.  Exact
    decimal arithmetic: DECIMAL(18,2) x DECIMAL(10,2) gives DECIMAL(29,4).
    """
    results = instances.select("instance_id", "result").dropDuplicates(["instance_id"])
    joined = bets.join(results, "instance_id", "left")
    stake = F.col("stake")
    rate = F.col("rate")
    payout = (F.when(F.col("result") == "WINNER", stake * rate)
              .when(F.col("result") == "LOSER", F.lit(0).cast("decimal(29,4)"))
              .cast("decimal(29,4)"))
    return (joined
            .withColumn("payout", payout)
            .withColumn("profit", (F.col("payout") - stake).cast("decimal(30,4)"))
            .select("bet_id", "instance_id", "stake", "rate", "result", "payout", "profit"))
