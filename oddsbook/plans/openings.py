"""When to bet: what waiting would have brought, and when a whole market pays.

Both jobs sweep rates in time order.  The sweeps split a heavily traded runner
or market over many tasks (``operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsbook.functions.columns import micros_since_epoch
from oddsbook.operators.peaks import DEFAULT_CAP
from oddsbook.operators.scan import Scan, scan_within_groups
from oddsbook.session import TASK_ROWS, stage
from oddsbook.sources.tables import Repository, open_repository, read_table

# Books are added up as whole numbers, so that sums do not depend on the order
# in which runners' rates change: this many units are a book of 1.
BOOK_UNITS = 10 ** 15
# A book this close to 1 counts as 1.
BOOK_TOLERANCE = 1e-9


def bet_or_wait(bets: DataFrame, rates: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """Every bet with the market's rate at its time and the best rate after it.

    ``rate_then`` is the lowest rate of the latest second up to the bet,
    ``best_later_rate`` the highest rate below ``cap`` in any later second,
    first offered at ``best_later_ts``, and ``wait_pays`` whether it beats the
    bet's own rate.  Without such seconds they are null, and false; a bet
    without a time has nulls only.
    """
    ticks = rates.join(bets.select("instance_id").distinct(), "instance_id", "left_semi").select(
        "instance_id", "ts", F.lit(False).alias("is_bet"), F.col("rate").alias("tick"))
    timed = bets.filter(F.col("placed_at").isNotNull()).select(
        "instance_id", F.col("placed_at").alias("ts"), F.lit(True).alias("is_bet"), "bet_id", "rate")
    latest = F.when(~F.col("is_bet"), F.struct("ts", (-F.col("tick")).alias("neg")))
    best = F.when(F.col("tick") < cap, F.struct("tick", (-micros_since_epoch("ts")).alias("neg"), "ts"))
    # At equal times ticks come first: they count as then, not as later.
    swept = scan_within_groups(ticks.unionByName(timed, allowMissingColumns=True), ["instance_id"], ["ts", "is_bet"],
                               then=Scan("max", latest), later=Scan("max", best, later=True)).filter("is_bet")
    known = swept.select(
        "bet_id", "instance_id", "rate", (-F.col("then.neg")).alias("rate_then"),
        F.col("later.tick").alias("best_later_rate"), F.col("later.ts").alias("best_later_ts"),
        F.coalesce(F.col("later.tick") > F.col("rate").cast("double"), F.lit(False)).alias("wait_pays"))
    untimed = bets.filter(F.col("placed_at").isNull()).select("bet_id", "instance_id", "rate")
    return known.unionByName(untimed, allowMissingColumns=True)


def bet_wait_value(spark: SparkSession, root: str, cap: float = DEFAULT_CAP) -> DataFrame:
    """For every bet of ``<root>/bets``: would waiting have brought a better rate?"""
    return bet_or_wait(read_table(spark, root, "bets"), open_repository(spark, root).rates(), cap)


def underround(repo: Repository) -> DataFrame:
    """Periods in which backing every runner of a market returned more than the stakes.

    The book of a second is the sum of 1 / rate over all runners of the market,
    each at the lowest rate of its latest second.  One row per longest run of
    seconds with a book below 1: its first second, the market's next second
    after it (null if none) and its smallest book.  Markets with a runner that
    never traded have none.
    """
    market, runner = ["event_id", "market_id"], ["event_id", "instance_id"]
    rates = repo.rates()
    traded = stage(rates.groupBy(*runner).agg(F.count("*").alias("ticks")), "traded")
    listed = repo.instances().select(*market, "instance_id").distinct()
    markets = (listed.join(traded, runner, "left").groupBy(*market).agg(
        F.count("*").alias("runners"), F.count("ticks").alias("traded"), F.sum("ticks").alias("ticks"))
        .filter("traded = runners").drop("traded"))
    # Every runner with its market's numbers of runners and ticks.
    runners = stage(listed.join(markets, market), "runners")
    small, large = runners.filter(F.col("ticks") <= TASK_ROWS), runners.filter(F.col("ticks") > TASK_ROWS)
    # Runners with more ticks than a small market has are kept out of its sweep.
    # They are few: at most one for every TASK_ROWS rates.
    busy = traded.filter(F.col("ticks") > TASK_ROWS)
    quiet = rates if busy.isEmpty() else rates.join(F.broadcast(busy), runner, "left_anti")
    windows = _underround_windows(quiet, small, small_markets=True)
    if large.isEmpty():
        return windows
    return windows.unionByName(
        _underround_windows(rates.join(large, runner, "left_semi"), large, small_markets=False))


def _underround_windows(rates: DataFrame, runners: DataFrame, small_markets: bool) -> DataFrame:
    """The windows of the markets of ``runners``.

    Rates of small markets are dealt out by runner and then by market, and
    sorted once each time.  Other markets are split over tasks.
    """
    market, runner = ["event_id", "market_id"], ["event_id", "instance_id"]
    if small_markets:
        # Runners grow with the data, so they are merged in, not broadcast.
        rates, runners = rates.repartition(*runner), runners.hint("merge")
    lowest = Window.partitionBy(*runner, "ts").orderBy(F.col("rate").asc_nulls_last())
    ticks = (rates.select(*runner, "ts", "rate", F.row_number().over(lowest).alias("place")).filter("place = 1")
             .select(*runner, "ts", F.round(F.lit(float(BOOK_UNITS)) / F.col("rate")).cast("bigint").alias("part")))
    # Each tick changes the book by the difference to the runner's last rate.
    changes = (scan_within_groups(ticks, runner, ["ts"], small_markets,
                                  last=Scan("max", F.struct("ts", "part"), excluding=True))
               .join(runners, runner)
               .select(*market, "runners", "ts", F.col("last").isNull().cast("int").alias("started"),
                       (F.col("part") - F.coalesce("last.part", F.lit(0))).alias("change")))
    if small_markets:
        changes = changes.repartition(*market)
    # Runners that change in the same second share its book.
    books = (scan_within_groups(changes, market, ["ts"], small_markets, book=Scan("sum", "change", ties=True),
                                priced=Scan("sum", "started", ties=True))
             .filter("priced = runners")
             .withColumn("above", (F.col("book") >= BOOK_UNITS * (1 - BOOK_TOLERANCE)).cast("int"))
             .select(*market, "ts", "book", "above"))
    # Rows between the same two books of 1 or more form one window; the second
    # of the next such book ends it.
    window = F.col("window") - F.col("above")
    return (scan_within_groups(books, market, ["ts"], small_markets, window=Scan("sum", "above"))
            .groupBy(*market, window.alias("window")).agg(
                F.min(F.when(F.col("above") == 0, F.col("ts"))).alias("start_ts"),
                F.min(F.when(F.col("above") == 1, F.col("ts"))).alias("end_ts"),
                (F.min(F.when(F.col("above") == 0, F.col("book"))) / BOOK_UNITS).alias("lowest_book"))
            .filter("start_ts is not null").drop("window"))


def underround_windows(spark: SparkSession, root: str) -> DataFrame:
    """The repository's periods with a book below 1, market by market."""
    return underround(open_repository(spark, root))


# --- the answers as DuckDB statements ------------------------------------

COMMITTED_RATES_CTE = """
WITH rates AS (
    SELECT r.* FROM instance_rate r
    WHERE EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = r.event_id AND e.load_id = r.load_id)
)"""

BET_WAIT_VALUE_SQL = COMMITTED_RATES_CTE + f"""
, later AS (
    SELECT b.bet_id, max(r.rate) AS rate FROM bets b JOIN rates r
      ON r.instance_id = b.instance_id AND r.ts > b.placed_at AND r.rate < {DEFAULT_CAP}
    GROUP BY b.bet_id
),
moment AS (
    SELECT b.bet_id, max(r.ts) AS ts FROM bets b JOIN rates r
      ON r.instance_id = b.instance_id AND r.ts <= b.placed_at
    GROUP BY b.bet_id
)
SELECT b.bet_id, b.instance_id, b.rate,
       (SELECT min(r.rate) FROM rates r WHERE r.instance_id = b.instance_id AND r.ts = m.ts) AS rate_then,
       l.rate AS best_later_rate,
       (SELECT min(r.ts) FROM rates r
        WHERE r.instance_id = b.instance_id AND r.ts > b.placed_at AND r.rate = l.rate) AS best_later_ts,
       CASE WHEN b.placed_at IS NOT NULL THEN coalesce(l.rate > CAST(b.rate AS DOUBLE), false) END AS wait_pays
FROM bets b LEFT JOIN later l USING (bet_id) LEFT JOIN moment m USING (bet_id)
"""

# Every second of every market against every runner's rates up to it.
UNDERROUND_WINDOWS_SQL = COMMITTED_RATES_CTE + f"""
, runners AS (
    SELECT DISTINCT m.event_id, m.market_id, m.instance_id FROM market_instance m
    WHERE EXISTS (SELECT 1 FROM match_event e WHERE e.event_id = m.event_id AND e.load_id = m.load_id)
),
ticks AS (SELECT event_id, instance_id, ts, min(rate) AS rate FROM rates GROUP BY ALL),
seconds AS (SELECT DISTINCT event_id, market_id, ts FROM ticks JOIN runners USING (event_id, instance_id)),
priced AS (
    SELECT s.event_id, s.market_id, s.ts, r.instance_id, t.rate
    FROM seconds s JOIN runners r USING (event_id, market_id)
    ASOF LEFT JOIN ticks t ON t.event_id = r.event_id AND t.instance_id = r.instance_id AND t.ts <= s.ts
),
books AS (
    SELECT event_id, market_id, ts, sum(1 / rate) AS book FROM priced
    GROUP BY ALL HAVING count(*) = count(rate)
),
marked AS (
    SELECT *, book < 1 - {BOOK_TOLERANCE} AS below, lead(ts) OVER w AS next_ts,
           row_number() OVER w - row_number() OVER (
               PARTITION BY event_id, market_id, book < 1 - {BOOK_TOLERANCE} ORDER BY ts) AS run
    FROM books WINDOW w AS (PARTITION BY event_id, market_id ORDER BY ts)
)
SELECT event_id, market_id, min(ts) AS start_ts, arg_max_null(next_ts, ts) AS end_ts, min(book) AS lowest_book
FROM marked WHERE below GROUP BY event_id, market_id, run
"""
