"""Variants of the golden feed: junk, compression, broken lines, copies."""

import bz2
import io
import os
import tarfile

from oddsbook.operators.parse import REJECT_REASONS
from oddsbook.plans import ingest
from oddsbook.sources.archives import MEMBER_PREFIX, read_archives, read_landed_files
from oddsbook.sources.tables import Repository
from tests.feeds import GOLDEN_FILES, lines_frame, lines_rows, write_tables


def _rates(fold):
    return sorted((r.event_id, r.instance_id, r.ts, r.rate) for r in fold.rates.collect())


def _instances(fold):
    return sorted(tuple(r) for r in fold.instances.collect())


def test_broken_lines_are_rejected_with_reasons(spark):
    # Made-up broken lines, one per reason, plus blanks that are not rejects.
    broken = {
        "100/1.12": [
            '{"pt":1704067201000,"mc":[{"id":"1.12","rc":[{"id":1,"ltp":',
            '[1, 2, 3]',
            '{"mc":[]}',
            '{"pt":"1704067201000","mc":[]}',
            '{"pt":1704067201000.5,"mc":[]}',
            '{"pt":1704067201000}',
            '{"pt":1704067201000,"mc":{"id":"1.12"}}',
            '{"pt":1704067201000,"mc":[{"rc":[]}]}',
            '{"pt":1704067201000,"mc":[{"id":"1.12","rc":[{"ltp":2.0}]}]}',
            '{"pt":1704067201000,"mc":[{"id":"1.12","rc":[{"id":1}]}]}',
            '',
            '   ',
            '{"pt":1704067201000,"mc":[]}',
        ]
    }
    files = dict(GOLDEN_FILES, **broken)
    fold = ingest.FeedFold(lines_frame(spark, files))
    reasons = [r.reason for r in fold.rejects.orderBy("line_no").collect()]
    assert reasons == ["malformed", "malformed", "missing_pt", "missing_pt", "missing_pt",
                       "missing_mc", "missing_mc", "missing_id", "missing_id", "missing_ltp"]
    assert set(reasons) == set(REJECT_REASONS)
    # The good heartbeat counts as a message; the golden tables are unchanged.
    base = ingest.FeedFold(lines_frame(spark, GOLDEN_FILES))
    assert _rates(fold) == _rates(base)
    counts = {r.event_id: r.message_count for r in fold.message_counts.collect()}
    assert counts["100"] == 9


def test_copied_file_changes_only_counts(spark):
    files = dict(GOLDEN_FILES, **{"200/copy": GOLDEN_FILES["200/1.20"]})
    fold = ingest.FeedFold(lines_frame(spark, files))
    base = ingest.FeedFold(lines_frame(spark, GOLDEN_FILES))
    assert _rates(fold) == _rates(base)
    assert _instances(fold) == _instances(base)
    counts = {r.event_id: r.message_count for r in fold.message_counts.collect()}
    assert counts["200"] == 4


def test_copy_of_a_file_admits_a_tick_that_now_follows_its_definition(spark):
    files = dict(GOLDEN_FILES, **{"100/copy": GOLDEN_FILES["100/1.11"]})
    rates = _rates(ingest.FeedFold(lines_frame(spark, files)))
    base = _rates(ingest.FeedFold(lines_frame(spark, GOLDEN_FILES)))
    assert len(rates) == len(base) + 1
    assert [r for r in rates if r not in base][0][1:] == ("1.11_7", base[0][2].__class__(
        2024, 1, 1, 0, 0, 1), 3.0)


def test_folder_with_only_ticks_orphans_everything(spark):
    files = dict(GOLDEN_FILES, **{"400/1.40": [
        '{"pt":1704067300000,"mc":[{"id":"1.40","rc":[{"id":8,"ltp":2.0},{"id":9,"ltp":3.0}]}]}']})
    fold = ingest.FeedFold(lines_frame(spark, files))
    assert "400" not in {r.event_id for r in fold.events.collect()}
    assert len([r for r in fold.orphans.collect() if r.event_id == "400"]) == 2


def test_repeated_lines_collapse_in_rates_but_not_in_orphans(spark):
    rows = lines_rows(GOLDEN_FILES)
    rows += [r for r in rows if r[0] == "100/1.10"]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    fold = ingest.FeedFold(df)
    base = ingest.FeedFold(lines_frame(spark, GOLDEN_FILES))
    assert _rates(fold) == _rates(base)
    assert fold.orphans.count() == base.orphans.count() + 2


def _write_landed(root, files, compress=False, final_newline=True):
    for path, values in files.items():
        target = os.path.join(root, path + (".bz2" if compress else ""))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        text = "\n".join(values) + ("\n" if final_newline else "")
        data = text.encode("utf-8")
        with open(target, "wb") as fh:
            fh.write(bz2.compress(data) if compress else data)


def _sorted_lines(df):
    return sorted(tuple(r) for r in df.select("path", "line_no", "value").collect())


def test_plain_and_bz2_landed_files_give_the_same_lines(spark, scratch):
    plain = os.path.join(scratch, "plain")
    packed = os.path.join(scratch, "packed")
    cut = os.path.join(scratch, "cut")
    _write_landed(plain, GOLDEN_FILES)
    _write_landed(packed, GOLDEN_FILES, compress=True)
    _write_landed(cut, GOLDEN_FILES, final_newline=False)
    expected = sorted(lines_rows(GOLDEN_FILES))
    assert _sorted_lines(read_landed_files(spark, plain)) == expected
    assert _sorted_lines(read_landed_files(spark, packed)) == expected
    # A last line without a newline is kept.
    assert _sorted_lines(read_landed_files(spark, cut)) == expected


def _add(tar, name, data):
    info = tarfile.TarInfo(name)
    info.size = len(data)
    tar.addfile(info, io.BytesIO(data))


def test_archives_give_the_same_lines_and_skip_junk(spark, scratch):
    for batch, paths in enumerate([["100/1.10", "100/1.11"], ["200/1.20", "300/1.30"]]):
        folder = os.path.join(scratch, f"batch{batch}")
        os.makedirs(folder)
        with tarfile.open(os.path.join(folder, "part.tar"), "w") as tar:
            _add(tar, ".DS_Store", b"junk")
            _add(tar, MEMBER_PREFIX + "100/.DS_Store", b"junk")
            _add(tar, MEMBER_PREFIX + "100/empty.bz2", b"")
            for path in paths:
                text = "\n".join(GOLDEN_FILES[path])  # no final newline
                _add(tar, f"{MEMBER_PREFIX}{path}.bz2", bz2.compress(text.encode("utf-8")))
    got = _sorted_lines(read_archives(spark, scratch))
    assert got == sorted(lines_rows(GOLDEN_FILES))


def test_merged_sources_fold_like_one_feed(spark, scratch):
    from oddsbook.sources.archives import merge_feeds

    landed = os.path.join(scratch, "landed")
    _write_landed(landed, {k: v for k, v in GOLDEN_FILES.items() if k.startswith("100/")},
                  compress=True)
    rest = lines_frame(spark, {k: v for k, v in GOLDEN_FILES.items() if not k.startswith("100/")})
    merged = merge_feeds(read_landed_files(spark, landed), rest)
    assert _rates(ingest.FeedFold(merged)) == _rates(ingest.FeedFold(lines_frame(spark, GOLDEN_FILES)))


def test_reload_and_retry_leave_committed_rows_unchanged(spark, scratch):
    src = os.path.join(scratch, "src")
    write_tables(spark, src, GOLDEN_FILES)
    target = os.path.join(scratch, "repo")
    repo = Repository(spark, [target], write_root=target)
    lines = ingest.read_feed_lines(spark, src)

    # A failed attempt: child rows written, event rows never written.
    failed = ingest.FeedFold(lines)
    repo.append("market_instance", failed.instances.withColumn("load_id", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(7).cast("long")))
    assert repo.instances().count() == 0

    first = ingest.load_feed(lines, repo)
    assert first.count() == 3

    def committed():
        return (sorted(tuple(r) for r in repo.instances().drop("load_id").collect()),
                sorted(tuple(r) for r in repo.rates().drop("load_id").collect()),
                sorted(tuple(r) for r in repo.events().drop("load_id").collect()))

    before = committed()
    second = ingest.load_feed(lines, repo)
    assert second.count() == 0
    assert committed() == before
    assert len(before[0]) == 8 and len(before[1]) == 10 and len(before[2]) == 3


def test_text_after_the_object_is_malformed(spark):
    from oddsbook.operators.parse import classify_lines

    good = '{"pt":2,"mc":[]}'
    rows = [("1/a", i, v) for i, v in enumerate([good, good + "garbage", good + good, good + "," + good, good + " "])]
    got = {r.line_no: r.reason for r in classify_lines(
        spark.createDataFrame(rows, "path string, line_no bigint, value string")).collect()}
    assert got == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: None}


def test_dates_do_not_depend_on_the_session_zone(spark):
    from oddsbook.functions.columns import iso_to_utc_second

    rows = spark.createDataFrame([("2024-01-02",), ("12:30:00Z",), ("2024-01-02T03:04:05.600Z",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = [r[0] for r in rows.select(iso_to_utc_second("t").cast("string")).collect()]
            assert got == ["2024-01-02 00:00:00", None, "2024-01-02 03:04:05"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
