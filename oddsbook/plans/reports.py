"""Reports over the committed repository: coverage, pricing and bets.

Every job reads committed rows only (instance and rate rows whose
``(event_id, load_id)`` has an event row).  Rate rows are aggregated per
instance before they meet instance or event attributes, so the large table
is reduced by partial aggregation before any join shuffles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsbook.functions.columns import micros_since_epoch
from oddsbook.operators.peaks import DEFAULT_CAP
from oddsbook.operators.pricing import minute_bars, pre_start_rates
from oddsbook.plans.dashboard import COMMITTED_CTE
from oddsbook.operators.pricing import rates_as_of as _rates_as_of
from oddsbook.operators.settlement import settle
from oddsbook.sources.tables import Repository, open_repository, read_table

# Default moment for as-of snapshots and form lines: the first day of the
# last season in the sample repository (events span 2016 to 2019).
DEFAULT_AS_OF = "2019-01-01 00:00:00"

# Runner name of the draw in match-odds markets; not a team.
DRAW = "The Draw"


def _repo(spark: SparkSession, root) -> Repository:
    return root if isinstance(root, Repository) else open_repository(spark, root)


def _count() -> F.Column:
    return F.count(F.lit(1))


def _per_instance_rates(repo: Repository) -> DataFrame:
    """Rate rows per instance: count, min, max, first and last ts."""
    return repo.rates().groupBy("event_id", "instance_id").agg(
        _count().alias("rate_rows"), F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def runner_records(spark: SparkSession, root) -> DataFrame:
    """Win, loss, removed and unsettled counts per runner name (match odds)."""
    inst = _repo(spark, root).instances().filter(
        (F.lower("market_type") == "match_odds") & F.col("instance_name").isNotNull())
    res = F.col("result")
    return inst.groupBy("instance_name").agg(
        _count().alias("markets"),
        F.count_if(res == "WINNER").alias("wins"),
        F.count_if(res == "LOSER").alias("losses"),
        F.count_if(res == "REMOVED").alias("removed"),
        F.count_if(~F.coalesce(res.isin("WINNER", "LOSER", "REMOVED"), F.lit(False))).alias("unsettled"))


def _priced_runners(repo: Repository) -> DataFrame:
    """Committed instances with their start rate (null if unpriced)."""
    inst = repo.instances()
    starts = pre_start_rates(repo.rates(), inst).select("event_id", "instance_id", "start_rate")
    return inst.join(starts, ["event_id", "instance_id"], "left")


def favourite_win_share(spark: SparkSession, root) -> DataFrame:
    """How often the pre-start favourite (lowest start rate) wins, per market type."""
    runners = _priced_runners(_repo(spark, root))
    market = Window.partitionBy("market_id")
    marked = (runners
              .withColumn("_min", F.min("start_rate").over(market))
              .withColumn("_fav", F.col("start_rate") == F.col("_min")))
    markets = marked.groupBy("market_id").agg(
        F.min("market_type").alias("market_type"),
        _count().alias("runners"),
        F.count("start_rate").alias("priced"),
        F.count_if(F.col("result") == "WINNER").alias("winners"),
        F.count_if(F.col("_fav")).alias("favourites"),
        F.count_if(F.col("_fav") & (F.col("result") == "WINNER")).alias("favourite_won"))
    counting = markets.filter(
        (F.col("winners") == 1) & (F.col("priced") == F.col("runners")) & (F.col("favourites") == 1))
    return (counting.groupBy("market_type").agg(
        _count().alias("markets"),
        F.sum("favourite_won").cast("long").alias("favourite_wins"))
        .withColumn("win_share", F.col("favourite_wins") / F.col("markets")))


def market_overround(spark: SparkSession, root) -> DataFrame:
    """Book percentage of each fully priced market at its scheduled start."""
    runners = _priced_runners(_repo(spark, root))
    markets = runners.groupBy("market_id").agg(
        F.min("event_id").alias("event_id"),
        F.min("market_type").alias("market_type"),
        _count().alias("runner_count"),
        F.count("start_rate").alias("_priced"),
        (F.sum(F.lit(1.0) / F.col("start_rate")) * 100).alias("book_percentage"))
    return (markets.filter(F.col("_priced") == F.col("runner_count"))
            .select("market_id", "event_id", "market_type", "runner_count", "book_percentage"))


def rate_bars_per_minute(spark: SparkSession, root) -> DataFrame:
    """Open, high, low, close per instance and minute."""
    return minute_bars(_repo(spark, root).rates())


def pre_match_drift(spark: SparkSession, root) -> DataFrame:
    """First traded rate against last pre-start rate, per instance."""
    repo = _repo(spark, root)
    inst = repo.instances()
    pre = pre_start_rates(repo.rates(), inst)
    attrs = inst.select("event_id", "instance_id", "market_type", "result").dropDuplicates(
        ["event_id", "instance_id"])
    return (pre.join(attrs, ["event_id", "instance_id"])
            .select("instance_id", "market_type", "result", "first_rate", "start_rate",
                    (F.col("start_rate") / F.col("first_rate") - 1).alias("drift"),
                    "pre_ticks"))


def winner_peak_summary(spark: SparkSession, root, cap: float = DEFAULT_CAP) -> DataFrame:
    """Per market type, the best rates winners offered below the cap."""
    repo = _repo(spark, root)
    peaks = (repo.rates().filter(F.col("rate") < F.lit(cap))
             .groupBy("event_id", "instance_id").agg(F.max("rate").alias("peak")))
    winners = (repo.instances().filter(F.col("result") == "WINNER")
               .select("event_id", "instance_id", "market_type"))
    return (winners.join(peaks, ["event_id", "instance_id"])
            .groupBy("market_type").agg(
                _count().alias("winners"), F.avg("peak").alias("mean_peak"),
                F.max("peak").alias("max_peak"), F.min("peak").alias("min_peak")))


def market_type_summary(spark: SparkSession, root) -> DataFrame:
    """Events, markets, runners, rate rows and rate range per market type."""
    repo = _repo(spark, root)
    per_inst = _per_instance_rates(repo)
    inst = repo.instances().join(per_inst, ["event_id", "instance_id"], "left")
    return inst.groupBy("market_type").agg(
        F.countDistinct("event_id").alias("events"),
        F.countDistinct("market_id").alias("markets"),
        _count().alias("instances"),
        F.coalesce(F.sum("rate_rows"), F.lit(0)).cast("long").alias("rate_rows"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"))


def event_summary(spark: SparkSession, root) -> DataFrame:
    """One overview row per committed event."""
    repo = _repo(spark, root)
    per_inst = _per_instance_rates(repo)
    inst = repo.instances().join(per_inst, ["event_id", "instance_id"], "left")
    children = inst.groupBy("event_id", "load_id").agg(
        F.countDistinct("market_id").alias("markets"),
        _count().alias("instances"),
        F.count_if(F.col("result") == "WINNER").alias("winners"))
    rates = repo.rates().groupBy("event_id", "load_id").agg(
        _count().alias("rate_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    ev = repo.events().select("event_id", "event_name", "event_date", "load_id")
    zero = F.lit(0).cast("long")
    return (ev.join(children, ["event_id", "load_id"], "left")
            .join(rates, ["event_id", "load_id"], "left")
            .select("event_id", "event_name", "event_date",
                    F.coalesce("markets", zero).alias("markets"),
                    F.coalesce("instances", zero).alias("instances"),
                    F.coalesce("winners", zero).alias("winners"),
                    F.coalesce("rate_rows", zero).alias("rate_rows"),
                    "first_ts", "last_ts"))


def daily_tick_volume(spark: SparkSession, root) -> DataFrame:
    """Committed rate rows, instances and events per calendar day (UTC)."""
    rates = _repo(spark, root).rates()
    return (rates.withColumn("day", F.to_date("ts"))
            .groupBy("day").agg(
                _count().alias("rate_rows"),
                F.countDistinct("instance_id").alias("instances"),
                F.countDistinct("event_id").alias("events")))


def country_summary(spark: SparkSession, root) -> DataFrame:
    """Events, markets and committed rate rows per event country."""
    repo = _repo(spark, root)
    ev = repo.events().select("event_id", "load_id", "country_code")
    markets = (repo.instances().select("event_id", "load_id", "market_id").distinct()
               .join(ev, ["event_id", "load_id"]))
    rates = (repo.rates().groupBy("event_id", "load_id").agg(_count().alias("n"))
             .join(ev, ["event_id", "load_id"]))
    # Null is a group of its own: group on (is null, value).
    def grouped(df: DataFrame, *aggs) -> DataFrame:
        return df.groupBy(F.col("country_code").isNull().alias("_null"), "country_code").agg(*aggs)

    events = grouped(ev, _count().alias("events"))
    mk = grouped(markets, F.countDistinct("market_id").alias("markets"))
    rr = grouped(rates, F.sum("n").alias("rate_rows"))
    keys = ["_null", "country_code"]
    zero = F.lit(0).cast("long")
    out = (events.join(mk, [events[k].eqNullSafe(mk[k]) for k in keys], "left")
           .select(events["_null"], events["country_code"], "events", "markets"))
    out = (out.join(rr, [out[k].eqNullSafe(rr[k]) for k in keys], "left")
           .select(out["country_code"], "events", "markets", "rate_rows"))
    return out.select("country_code", "events",
                      F.coalesce("markets", zero).alias("markets"),
                      F.coalesce(F.col("rate_rows").cast("long"), zero).alias("rate_rows"))


def open_bet_exposure(spark: SparkSession, root) -> DataFrame:
    """Liability of bets on runners not yet settled, per instance."""
    repo = _repo(spark, root)
    open_inst = (repo.instances()
                 .filter(~F.coalesce(F.col("result").isin("WINNER", "LOSER", "REMOVED"), F.lit(False)))
                 .select("instance_id", "event_id", "result")
                 .dropDuplicates(["instance_id"]))
    bets = read_table(spark, root, "bets").select("instance_id", "stake", "rate")
    return (bets.join(open_inst, "instance_id")
            .groupBy("instance_id", "event_id", "result").agg(
                _count().alias("bets"),
                F.sum("stake").cast("decimal(28,2)").alias("total_stake"),
                F.sum(F.col("stake") * (F.col("rate") - 1)).cast("decimal(38,4)").alias("potential_profit")))


def settled_profit_by_month(spark: SparkSession, root) -> DataFrame:
    """Totals of settled bets per month of the event date."""
    repo = _repo(spark, root)
    inst = repo.instances()
    bets = read_table(spark, root, "bets").select("bet_id", "instance_id", "stake", "rate")
    settled = settle(bets, inst).filter(F.col("payout").isNotNull())
    dates = inst.select("instance_id", "event_date").dropDuplicates(["instance_id"])
    return (settled.join(dates, "instance_id", "left")
            .withColumn("month", F.trunc(F.to_date("event_date"), "MM"))
            .groupBy("month").agg(
                _count().alias("bets"),
                F.sum("stake").cast("decimal(28,2)").alias("total_stake"),
                F.sum("payout").cast("decimal(38,4)").alias("total_payout"),
                F.sum(F.col("payout") - F.col("stake")).cast("decimal(38,4)").alias("total_profit")))


def rate_calibration(spark: SparkSession, root) -> DataFrame:
    """Win share per band of implied probability at the scheduled start."""
    runners = _priced_runners(_repo(spark, root)).filter(
        F.col("start_rate").isNotNull() & F.col("result").isin("WINNER", "LOSER"))
    p = F.lit(1.0) / F.col("start_rate")
    band = F.least(F.floor(p * 20) / 20, F.lit(0.95))
    return (runners.withColumn("p", p).withColumn("band", band.cast("double"))
            .groupBy("band").agg(
                _count().alias("instances"),
                F.count_if(F.col("result") == "WINNER").alias("winners"),
                F.avg("p").alias("mean_implied"))
            .withColumn("win_share", F.col("winners") / F.col("instances"))
            .select("band", "instances", "winners", "win_share", "mean_implied"))


def tick_gaps(spark: SparkSession, root) -> DataFrame:
    """Longest pause between consecutive distinct tick seconds, per instance.

    Rows are first reduced to distinct seconds, so the window's group for an
    instance is bounded by the length of its market in seconds, not by how
    heavily it traded.
    """
    seconds = _repo(spark, root).rates().select("instance_id", "ts").distinct()
    w = Window.partitionBy("instance_id").orderBy("ts")
    gaps = (seconds.withColumn("_next", F.lead("ts").over(w))
            .withColumn("_gap", F.timestamp_diff("SECOND", F.col("ts"), F.col("_next"))))
    return (gaps.groupBy("instance_id").agg(
        _count().alias("distinct_seconds"),
        F.max("_gap").alias("max_gap_seconds"),
        F.max(F.struct(F.col("_gap"), (-micros_since_epoch("ts")).alias("_neg"),
                       F.col("ts"))).alias("_best"))
        .filter(F.col("distinct_seconds") >= 2)
        .select("instance_id", "distinct_seconds",
                F.col("max_gap_seconds").cast("long"), F.col("_best.ts").alias("gap_start")))


def in_play_share(spark: SparkSession, root) -> DataFrame:
    """Share of rate rows at or after the scheduled start, per market type."""
    repo = _repo(spark, root)
    inst = (repo.instances().filter(F.col("market_time").isNotNull())
            .select("event_id", "instance_id", "market_type", "market_time"))
    rates = repo.rates().select("event_id", "instance_id", "ts")
    joined = rates.join(inst, ["event_id", "instance_id"])
    return (joined.groupBy("market_type").agg(
        _count().alias("rate_rows"),
        F.count_if(F.col("ts") >= F.col("market_time")).alias("in_play_rows"))
        .withColumn("in_play_share", F.col("in_play_rows") / F.col("rate_rows")))


def rates_as_of(spark: SparkSession, root, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Every runner's latest committed rate at or before ``at``."""
    repo = _repo(spark, root)
    snap = _rates_as_of(repo.rates(), at)
    attrs = repo.instances().select("event_id", "instance_id", "market_type").dropDuplicates(
        ["event_id", "instance_id"])
    return (snap.join(attrs, ["event_id", "instance_id"])
            .select("instance_id", "event_id", "market_type", "as_of_ts", "rate"))


def team_recent_form(spark: SparkSession, root, before: str = DEFAULT_AS_OF) -> DataFrame:
    """Each team's last five settled match-odds results before a date.

    The top five per team are picked with ``row_number() <= 5``, which Spark
    limits per partition before the shuffle.
    """
    inst = _repo(spark, root).instances().filter(
        (F.lower("market_type") == "match_odds") & F.col("result").isin("WINNER", "LOSER")
        & (F.col("instance_name") != DRAW)
        & (F.col("event_date") < F.lit(before).cast("timestamp_ntz")))
    rows = inst.select(F.col("instance_name").alias("team"), "event_date", "market_id",
                       F.when(F.col("result") == "WINNER", "W").otherwise("L").alias("r"))
    totals = rows.groupBy("team").agg(_count().alias("played"),
                                      F.max("event_date").alias("last_date"))
    newest = Window.partitionBy("team").orderBy(F.col("event_date").desc(), F.col("market_id").desc())
    recent = (rows.withColumn("k", F.row_number().over(newest)).filter(F.col("k") <= 5)
              .groupBy("team").agg(F.sort_array(F.collect_list(F.struct("k", "r"))).alias("_last")))
    form = F.array_join(F.transform("_last", lambda x: x["r"]), "")
    return (totals.join(recent, "team")
            .select("team", "played", "last_date", form.alias("form")))


# Width of the time buckets of the liquidity profile, in minutes.
PROFILE_BUCKET_MINUTES = 15


def market_liquidity_profile(spark: SparkSession, root,
                             bucket_minutes: int = PROFILE_BUCKET_MINUTES) -> DataFrame:
    """Trading intensity around the scheduled start, per market type.

    Every committed rate row of an instance with a scheduled start falls in
    the bucket ``floor(minutes from market_time / bucket) * bucket`` (negative
    before the start).  Per market type and bucket: rate rows, distinct
    instances and distinct markets that traded.  Thin markets show up as
    low counts close to the start.
    """
    repo = _repo(spark, root)
    inst = (repo.instances().filter(F.col("market_time").isNotNull())
            .select("event_id", "instance_id", "market_id", "market_type", "market_time")
            .dropDuplicates(["event_id", "instance_id"]))
    rows = repo.rates().select("event_id", "instance_id", "ts").join(
        inst, ["event_id", "instance_id"])
    seconds = F.timestamp_diff("SECOND", F.col("market_time"), F.col("ts"))
    bucket = (F.floor(seconds / F.lit(60 * bucket_minutes)) * bucket_minutes).cast("int")
    return (rows.withColumn("offset_minutes", bucket)
            .groupBy("market_type", "offset_minutes").agg(
                _count().alias("rate_rows"),
                F.countDistinct("instance_id").alias("instances"),
                F.countDistinct("market_id").alias("markets")))


# --- the answers as DuckDB statements ------------------------------------
# The same reports written directly over the repository tables.  Start
# rates are found per second first (lowest rate of each second), then the
# latest second not after the scheduled start.


_STARTS_CTE = COMMITTED_CTE + """
, per_second AS (
    SELECT ir.event_id, ir.instance_id, ir.ts, min(ir.rate) AS low, count(*) AS n
    FROM ir JOIN mi ON mi.event_id = ir.event_id AND mi.instance_id = ir.instance_id
    WHERE mi.market_time IS NOT NULL AND ir.ts <= mi.market_time
    GROUP BY ALL
),
pre AS (
    SELECT event_id, instance_id, arg_min(low, ts) AS first_rate, arg_max(low, ts) AS start_rate,
           sum(n) AS pre_ticks
    FROM per_second GROUP BY ALL
),
runners AS (
    SELECT mi.*, pre.start_rate FROM mi LEFT JOIN pre USING (event_id, instance_id)
)
"""

RUNNER_RECORDS_SQL = COMMITTED_CTE + """
SELECT instance_name, count(*) AS markets,
       count(*) FILTER (WHERE result = 'WINNER') AS wins,
       count(*) FILTER (WHERE result = 'LOSER') AS losses,
       count(*) FILTER (WHERE result = 'REMOVED') AS removed,
       count(*) FILTER (WHERE result IS NULL OR result NOT IN ('WINNER', 'LOSER', 'REMOVED')) AS unsettled
FROM mi WHERE lower(market_type) = 'match_odds' AND instance_name IS NOT NULL
GROUP BY instance_name
"""

FAVOURITE_WIN_SHARE_SQL = _STARTS_CTE + """
, markets AS (
    SELECT market_id, min(market_type) AS market_type, count(*) AS n, count(start_rate) AS priced,
           count(*) FILTER (WHERE result = 'WINNER') AS winners, min(start_rate) AS low
    FROM runners GROUP BY market_id
),
favs AS (
    SELECT r.market_id, count(*) AS nfav, bool_or(coalesce(r.result = 'WINNER', false)) AS won
    FROM runners r JOIN markets m USING (market_id)
    WHERE r.start_rate = m.low GROUP BY r.market_id
)
SELECT m.market_type, count(*) AS markets, count(*) FILTER (WHERE f.won) AS favourite_wins,
       (count(*) FILTER (WHERE f.won)) / count(*) AS win_share
FROM markets m JOIN favs f USING (market_id)
WHERE m.winners = 1 AND m.priced = m.n AND f.nfav = 1
GROUP BY m.market_type
"""

MARKET_OVERROUND_SQL = _STARTS_CTE + """
SELECT market_id, min(event_id) AS event_id, min(market_type) AS market_type,
       count(*) AS runner_count, 100 * sum(1.0 / start_rate) AS book_percentage
FROM runners GROUP BY market_id HAVING count(start_rate) = count(*)
"""

RATE_BARS_PER_MINUTE_SQL = COMMITTED_CTE + """
, secs AS (
    SELECT instance_id, date_trunc('minute', ts) AS minute, ts, min(rate) AS low_at, count(*) AS n,
           max(rate) AS high_at
    FROM ir GROUP BY ALL
)
SELECT instance_id, minute, arg_min(low_at, ts) AS open, max(high_at) AS high, min(low_at) AS low,
       arg_max(low_at, ts) AS close, sum(n) AS tick_count
FROM secs GROUP BY ALL
"""

PRE_MATCH_DRIFT_SQL = _STARTS_CTE + """
SELECT pre.instance_id, mi.market_type, mi.result, pre.first_rate, pre.start_rate,
       pre.start_rate / pre.first_rate - 1 AS drift, pre.pre_ticks
FROM pre JOIN mi USING (event_id, instance_id)
"""

WINNER_PEAK_SUMMARY_SQL = COMMITTED_CTE + f"""
, peaks AS (
    SELECT mi.market_type, max(ir.rate) AS peak
    FROM mi JOIN ir ON ir.event_id = mi.event_id AND ir.instance_id = mi.instance_id
    WHERE mi.result = 'WINNER' AND ir.rate < {DEFAULT_CAP}
    GROUP BY mi.event_id, mi.instance_id, mi.market_type
)
SELECT market_type, count(*) AS winners, avg(peak) AS mean_peak, max(peak) AS max_peak,
       min(peak) AS min_peak
FROM peaks GROUP BY market_type
"""

MARKET_TYPE_SUMMARY_SQL = COMMITTED_CTE + """
SELECT mi.market_type, count(DISTINCT mi.event_id) AS events, count(DISTINCT mi.market_id) AS markets,
       count(*) AS instances, coalesce(sum(r.n), 0) AS rate_rows, min(r.lo) AS min_rate,
       max(r.hi) AS max_rate
FROM mi LEFT JOIN (
    SELECT event_id, instance_id, count(*) AS n, min(rate) AS lo, max(rate) AS hi FROM ir GROUP BY ALL
) r USING (event_id, instance_id)
GROUP BY mi.market_type
"""

EVENT_SUMMARY_SQL = """
SELECT e.event_id, e.event_name, e.event_date,
       (SELECT count(DISTINCT market_id) FROM market_instance m
        WHERE m.event_id = e.event_id AND m.load_id = e.load_id) AS markets,
       (SELECT count(*) FROM market_instance m
        WHERE m.event_id = e.event_id AND m.load_id = e.load_id) AS instances,
       (SELECT count(*) FROM market_instance m
        WHERE m.event_id = e.event_id AND m.load_id = e.load_id AND m.result = 'WINNER') AS winners,
       (SELECT count(*) FROM instance_rate r
        WHERE r.event_id = e.event_id AND r.load_id = e.load_id) AS rate_rows,
       (SELECT min(ts) FROM instance_rate r
        WHERE r.event_id = e.event_id AND r.load_id = e.load_id) AS first_ts,
       (SELECT max(ts) FROM instance_rate r
        WHERE r.event_id = e.event_id AND r.load_id = e.load_id) AS last_ts
FROM match_event e
"""

DAILY_TICK_VOLUME_SQL = COMMITTED_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS rate_rows, count(DISTINCT instance_id) AS instances,
       count(DISTINCT event_id) AS events
FROM ir GROUP BY ALL
"""

COUNTRY_SUMMARY_SQL = COMMITTED_CTE + """
SELECT e.country_code, count(*) AS events,
       coalesce((SELECT count(DISTINCT mi.market_id) FROM mi JOIN match_event e2
                 ON e2.event_id = mi.event_id AND e2.load_id = mi.load_id
                 WHERE e2.country_code IS NOT DISTINCT FROM e.country_code), 0) AS markets,
       coalesce((SELECT count(*) FROM ir JOIN match_event e3
                 ON e3.event_id = ir.event_id AND e3.load_id = ir.load_id
                 WHERE e3.country_code IS NOT DISTINCT FROM e.country_code), 0) AS rate_rows
FROM match_event e GROUP BY e.country_code
"""

OPEN_BET_EXPOSURE_SQL = COMMITTED_CTE + """
SELECT b.instance_id, mi.event_id, mi.result, count(*) AS bets,
       CAST(sum(b.stake) AS DECIMAL(28, 2)) AS total_stake,
       CAST(sum(b.stake * (b.rate - 1)) AS DECIMAL(38, 4)) AS potential_profit
FROM bets b JOIN mi ON mi.instance_id = b.instance_id
WHERE mi.result IS NULL OR mi.result NOT IN ('WINNER', 'LOSER', 'REMOVED')
GROUP BY ALL
"""

SETTLED_PROFIT_BY_MONTH_SQL = COMMITTED_CTE + """
, settled AS (
    SELECT b.stake, mi.event_date,
           CASE WHEN mi.result = 'WINNER' THEN b.stake * b.rate ELSE 0 END AS payout
    FROM bets b JOIN mi ON mi.instance_id = b.instance_id
    WHERE mi.result IN ('WINNER', 'LOSER')
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS bets,
       CAST(sum(stake) AS DECIMAL(28, 2)) AS total_stake,
       CAST(sum(payout) AS DECIMAL(38, 4)) AS total_payout,
       CAST(sum(payout - stake) AS DECIMAL(38, 4)) AS total_profit
FROM settled GROUP BY ALL
"""

RATE_CALIBRATION_SQL = _STARTS_CTE + """
, priced AS (
    SELECT result, 1.0 / start_rate AS p FROM runners
    WHERE start_rate IS NOT NULL AND result IN ('WINNER', 'LOSER')
)
SELECT least(floor(p * 20) / 20, 0.95) AS band, count(*) AS instances,
       count(*) FILTER (WHERE result = 'WINNER') AS winners,
       (count(*) FILTER (WHERE result = 'WINNER')) / count(*) AS win_share,
       avg(p) AS mean_implied
FROM priced GROUP BY ALL
"""

TICK_GAPS_SQL = COMMITTED_CTE + """
, secs AS (SELECT DISTINCT instance_id, ts FROM ir),
gaps AS (
    SELECT instance_id, ts,
           date_diff('second', ts, lead(ts) OVER (PARTITION BY instance_id ORDER BY ts)) AS gap
    FROM secs
)
SELECT instance_id, count(*) AS distinct_seconds, max(gap) AS max_gap_seconds,
       (SELECT min(g2.ts) FROM gaps g2 WHERE g2.instance_id = g.instance_id
          AND g2.gap = max(g.gap)) AS gap_start
FROM gaps g GROUP BY instance_id HAVING count(*) >= 2
"""

IN_PLAY_SHARE_SQL = COMMITTED_CTE + """
SELECT mi.market_type, count(*) AS rate_rows,
       count(*) FILTER (WHERE ir.ts >= mi.market_time) AS in_play_rows,
       (count(*) FILTER (WHERE ir.ts >= mi.market_time)) / count(*) AS in_play_share
FROM ir JOIN mi ON mi.event_id = ir.event_id AND mi.instance_id = ir.instance_id
WHERE mi.market_time IS NOT NULL
GROUP BY mi.market_type
"""

RATES_AS_OF_SQL = COMMITTED_CTE + f"""
, secs AS (
    SELECT event_id, instance_id, ts, min(rate) AS low FROM ir
    WHERE ts <= TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY ALL
)
SELECT s.instance_id, s.event_id, mi.market_type, max(s.ts) AS as_of_ts, arg_max(s.low, s.ts) AS rate
FROM secs s JOIN mi USING (event_id, instance_id)
GROUP BY s.instance_id, s.event_id, mi.market_type
"""

TEAM_RECENT_FORM_SQL = COMMITTED_CTE + f"""
, games AS (
    SELECT instance_name AS team, event_date, market_id,
           CASE WHEN result = 'WINNER' THEN 'W' ELSE 'L' END AS r
    FROM mi
    WHERE lower(market_type) = 'match_odds' AND result IN ('WINNER', 'LOSER')
      AND instance_name <> '{DRAW}' AND event_date < TIMESTAMP '{DEFAULT_AS_OF}'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY event_date DESC, market_id DESC) AS k
    FROM games
)
SELECT team, count(*) AS played, max(event_date) AS last_date,
       string_agg(r, '' ORDER BY k) FILTER (WHERE k <= 5) AS form
FROM ranked GROUP BY team
"""

MARKET_LIQUIDITY_PROFILE_SQL = COMMITTED_CTE + f"""
SELECT mi.market_type,
       CAST(floor(date_diff('second', mi.market_time, ir.ts) / {60 * PROFILE_BUCKET_MINUTES})
            * {PROFILE_BUCKET_MINUTES} AS INTEGER) AS offset_minutes,
       count(*) AS rate_rows, count(DISTINCT ir.instance_id) AS instances,
       count(DISTINCT mi.market_id) AS markets
FROM ir JOIN mi ON mi.event_id = ir.event_id AND mi.instance_id = ir.instance_id
WHERE mi.market_time IS NOT NULL
GROUP BY ALL
"""
