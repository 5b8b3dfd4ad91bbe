"""The account's balance, worked out by hand and against settled profits."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from oddsbook.plans import account, dashboard
from oddsbook.sources.tables import read_table

START = datetime(2020, 1, 1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_stakes_and_payouts_at_the_same_second(spark):
    instances = spark.createDataFrame(
        [("won", "WINNER", at(5)), ("won", "WINNER", at(5)), ("lost", "LOSER", at(7)), ("open", "ACTIVE", at(5))],
        "instance_id string, result string, end_time timestamp_ntz")
    bets = spark.createDataFrame(
        [(1, "won", Decimal(10), Decimal("2.50"), at(1)), (2, "lost", Decimal(4), Decimal(3), at(5)),
         (3, "open", Decimal(9), Decimal(3), at(2)), (4, "won", Decimal(9), Decimal(3), None),
         (5, "lost", Decimal(6), Decimal(3), at(6)), (6, "none", Decimal(6), Decimal(3), at(6))],
        "bet_id bigint, instance_id string, stake decimal(18,2), rate decimal(10,2), placed_at timestamp_ntz")
    got = [(r.bet_id, r.entry, int(r.amount), int(r.balance), int(r.drawdown))
           for r in account.statement(bets, instances).orderBy("ts", F.desc("entry")).collect()]
    assert got == [(1, "stake", -10, -10, 10), (2, "stake", -4, -14, 14), (1, "payout", 25, 11, 0),
                   (5, "stake", -6, 5, 6)]


def test_last_balance_is_the_total_profit(spark, sf001):
    rows = account.account_statement(spark, sf001)
    last = rows.orderBy(F.desc("ts"), "entry", F.desc("bet_id")).first()
    timed = read_table(spark, sf001, "bets").filter("placed_at is not null").select("bet_id")
    profit = dashboard.settle_bets(spark, sf001).join(timed, "bet_id").agg(F.sum("profit")).first()[0]
    assert last.balance == profit
    assert not rows.filter("drawdown < 0").count()
