"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight of 1970-01-01 as a zone-less timestamp: feed times are UTC wall
# clock, so arithmetic from this origin never depends on the session zone.
EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ_SQL)

# A trailing zone designator in ISO text: 'Z' or an offset such as +02:00.
ISO_ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_of(path) -> Column:
    """Event folder of a landed path: the text before the first '/'."""
    return F.substring_index(_col(path), "/", 1)


def file_of(path) -> Column:
    """File name of a landed path: everything after the first '/'."""
    p = _col(path)
    slash = F.instr(p, "/")
    return F.when(slash > 0, F.substr(p, slash + 1))


def instance_key(market_id, runner_id) -> Column:
    """Instance key '<market id>_<runner id>'; null if either part is null."""
    return F.concat(_col(market_id), F.lit("_"), _col(runner_id).cast("string"))


def epoch_ms_to_second(pt) -> Column:
    """Epoch milliseconds to a UTC timestamp floored to the whole second."""
    p = _col(pt)
    seconds = F.floor(p / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def micros_since_epoch(ts) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def iso_to_utc_second(text) -> Column:
    """ISO-8601 text to a UTC timestamp floored to the second; null if invalid.

    Text without a zone designator is read as UTC, and a date alone as its
    midnight, so the result never depends on the session time zone.  Text
    without a date is invalid.
    """
    t = F.trim(_col(text))
    zoned = (F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.concat(t, F.lit("T00:00:00Z")))
             .when(t.rlike(r"^[0-9]{4}-") & t.rlike(ISO_ZONE_SUFFIX), t)
             .when(t.rlike(r"^[0-9]{4}-"), F.concat(t, F.lit("Z"))))
    instant = F.try_to_timestamp(zoned)
    micros = F.unix_micros(instant)
    seconds = F.floor(micros / F.lit(1000000)).cast("long")
    return F.when(instant.isNotNull(), F.timestamp_add("SECOND", seconds, epoch_ntz()))


def matches_team(event_name, team: str) -> Column:
    """True if the event name starts or ends with the team, ignoring case.

    The team is literal text: '%' and '_' are ordinary characters.  Accents
    and white space are significant.
    """
    name = F.lower(_col(event_name))
    needle = F.lower(F.lit(team))
    return name.startswith(needle) | name.endswith(needle)


def team_side(event_name, team: str) -> Column:
    """'home', 'away' or 'both' for where the team appears in the name."""
    name = F.lower(_col(event_name))
    needle = F.lower(F.lit(team))
    home = name.startswith(needle)
    away = name.endswith(needle)
    return (F.when(home & away, F.lit("both"))
            .when(home, F.lit("home"))
            .when(away, F.lit("away")))


def display_date(ts) -> Column:
    """Date as two-digit day, English month name, comma and year."""
    return F.date_format(_col(ts), "dd MMMM, yyyy")


def outcome(result) -> Column:
    """'winning' for an exact 'WINNER' result, otherwise 'losing'."""
    return F.when(_col(result) == F.lit("WINNER"), F.lit("winning")).otherwise(F.lit("losing"))


def rate_text(rate) -> Column:
    """A rate as the shortest decimal text that reads back as the same double."""
    return _col(rate).cast("string")
