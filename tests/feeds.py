"""Small feeds written by the tests, and a sequential replay to check against.

All team names, ids and prices here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

# File 100/1.10: a tick before the definition, tied peaks, a tick for a
# runner no definition names, a rate over the cap, and a later definition
# that renames a runner and changes the open date.
FILE_100_110 = [
    '{"pt":1704067200000,"mc":[{"id":"1.10","rc":[{"id":1,"ltp":9.0}]}]}',
    '{"pt":1704067201000,"mc":[{"id":"1.10","marketDefinition":{"eventId":"100","eventName":"Alpha v Beta","eventTypeId":"1","countryCode":"GB","openDate":"2024-01-02T15:00:00.000Z","regulators":["R1"],"bettingType":"ODDS","marketType":"MATCH_ODDS","marketTime":"2024-01-02T15:00:00.000Z","betDelay":0,"runners":[{"id":1,"name":"Alpha","status":"ACTIVE"},{"id":2,"name":"Beta","status":"ACTIVE"},{"id":3,"name":"The Draw","status":"ACTIVE"}]},"rc":[{"id":1,"ltp":2.0}]}]}',
    '{"pt":1704067202100,"mc":[{"id":"1.10","rc":[{"id":1,"ltp":2.5},{"id":2,"ltp":4.0},{"id":99,"ltp":7.0}]}]}',
    '{"pt":1704067202900,"mc":[{"id":"1.10","rc":[{"id":1,"ltp":2.5},{"id":2,"ltp":4.5}]}]}',
    '{"pt":1704067203000,"mc":[{"id":"1.10","rc":[{"id":1,"ltp":2.5},{"id":2,"ltp":500}]}]}',
    '{"pt":1704067209000,"mc":[{"id":"1.10","marketDefinition":{"eventId":"100","eventName":"Renamed","eventTypeId":"1","countryCode":"GB","openDate":"2024-01-09T15:00:00.000Z","regulators":["R1"],"bettingType":"ODDS","marketType":"MATCH_ODDS","betDelay":5,"runners":[{"id":1,"name":"Alpha FC","status":"WINNER"},{"id":2,"name":"Beta","status":"LOSER"},{"id":3,"name":"The Draw","status":"LOSER"}]}}]}',
]

# File 100/1.11: a tick at the same pt as the definition but on an earlier
# line, and a market without a type.
FILE_100_111 = [
    '{"pt":1704067201000,"mc":[{"id":"1.11","rc":[{"id":7,"ltp":3.0}]}]}',
    '{"pt":1704067201000,"mc":[{"id":"1.11","marketDefinition":{"eventId":"100","eventName":"Loses the tie","eventTypeId":"1","openDate":"2024-01-02T15:00:00.000Z","regulators":["R1"],"bettingType":"ODDS","betDelay":0,"runners":[{"id":7,"name":"Over","status":"ACTIVE"}]},"rc":[{"id":7,"ltp":1000.0}]}]}',
]

# File 200/1.20: lines out of time order; the first definition in replay
# order has no country.
FILE_200_120 = [
    '{"pt":1704153605000,"mc":[{"id":"1.20","marketDefinition":{"eventId":"200","eventName":"Gamma v Alpha","eventTypeId":"1","countryCode":"US","openDate":"2024-01-03T18:30:00.000Z","regulators":["R1"],"bettingType":"ODDS","marketType":"MATCH_ODDS","betDelay":5,"runners":[{"id":4,"name":"Gamma","status":"WINNER"},{"id":1,"name":"Alpha","status":"REMOVED"}]}}]}',
    '{"pt":1704153600000,"mc":[{"id":"1.20","marketDefinition":{"eventId":"200","eventName":"Gamma v Alpha","eventTypeId":"1","openDate":"2024-01-03T18:30:00.000Z","regulators":["R1"],"bettingType":"ODDS","marketType":"MATCH_ODDS","marketTime":"2024-01-03T18:30:00.000Z","betDelay":0,"runners":[{"id":4,"name":"Gamma","status":"ACTIVE"},{"id":1,"name":"Alpha","status":"ACTIVE"}]},"rc":[{"id":4,"ltp":1.5},{"id":1,"ltp":3.0}]}]}',
]

# File 300/1.30: an unknown extra key, which is ignored.
FILE_300_130 = [
    '{"pt":1704240000000,"extra":"ignored","mc":[{"id":"1.30","marketDefinition":{"eventId":"300","eventName":"Alpha Youth v Gamma","eventTypeId":"1","countryCode":"GB","openDate":"2024-01-04T12:00:00.000Z","regulators":["R1","R2"],"bettingType":"ODDS","marketType":"MATCH_ODDS","marketTime":"2024-01-04T12:00:00.000Z","betDelay":0,"runners":[{"id":5,"name":"Alpha Youth","status":"ACTIVE"},{"id":4,"name":"Gamma","status":"ACTIVE"}]},"rc":[{"id":5,"ltp":6.0}]}]}',
]

GOLDEN_FILES = {
    "100/1.10": FILE_100_110,
    "100/1.11": FILE_100_111,
    "200/1.20": FILE_200_120,
    "300/1.30": FILE_300_130,
}


def lines_rows(files: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    return [(path, i, value) for path, values in files.items()
            for i, value in enumerate(values, start=1)]


def lines_frame(spark, files: dict[str, list[str]]):
    return spark.createDataFrame(lines_rows(files), "path string, line_no bigint, value string")


def write_tables(spark, root: str, files: dict[str, list[str]]) -> None:
    """Write a feed as ``<root>/feed_lines.parquet``."""
    lines_frame(spark, files).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "feed_lines.parquet"))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def second(pt: int) -> datetime:
    return datetime.fromtimestamp(pt // 1000, tz=timezone.utc).replace(tzinfo=None)


def replay(rows: list[tuple[str, int, str]]) -> dict:
    """Sequential fold of valid messages, one event folder after another.

    Returns instance states, admitted rate rows and orphan ticks, computed
    by walking each folder's messages in replay order.
    """
    folders: dict[str, list] = {}
    for path, line_no, value in rows:
        try:
            msg = json.loads(value)
        except (ValueError, TypeError):
            continue
        if not isinstance(msg, dict) or type(msg.get("pt")) is not int:
            continue
        mc = msg.get("mc")
        if not isinstance(mc, list):
            continue
        if any(not isinstance(c, dict) or c.get("id") is None for c in mc):
            continue
        bad = False
        for c in mc:
            for e in c.get("rc") or []:
                if e.get("id") is None or e.get("ltp") is None:
                    bad = True
        if bad:
            continue
        folder, file_name = path.split("/", 1)
        folders.setdefault(folder, []).append((msg["pt"], file_name, line_no, path, msg))
    instances, rates, orphans = {}, set(), []
    for folder, msgs in folders.items():
        msgs.sort(key=lambda m: (m[0], m[1].encode("utf-8"), m[2]))
        for pt, _file, line_no, path, msg in msgs:
            for change in msg["mc"]:
                market = change["id"]
                md = change.get("marketDefinition")
                if md is not None and md.get("eventId") == folder:
                    for runner in md.get("runners") or []:
                        key = (folder, f"{market}_{runner['id']}")
                        state = instances.get(key)
                        if state is None:
                            instances[key] = {
                                "name": runner.get("name"),
                                "market_type": md.get("marketType", "None"),
                                "result": runner.get("status"),
                                "first": pt, "last": pt,
                            }
                        else:
                            state["result"] = runner.get("status")
                            state["last"] = pt
                for pos, entry in enumerate(change.get("rc") or []):
                    key = (folder, f"{market}_{entry['id']}")
                    if key in instances:
                        rates.add((folder, key[1], second(pt), float(entry["ltp"])))
                    else:
                        orphans.append((folder, path, line_no, pos, key[1], pt, float(entry["ltp"])))
    return {"instances": instances, "rates": rates, "orphans": orphans}
