"""Input that once lost rows, stopped a report or took very long. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from loglens.functions.text import words
from loglens.plans import access_log as al
from loglens.plans import populations, visitors
from loglens.sources.files import read_table
from loglens.streaming.jobs import drain_and_stop
from loglens.plans.streams import read_archive, spool_to_archive


def _log(spark, lines):
    return al.parse_log(spark.createDataFrame([(line,) for line in lines], "value string"))


def _line(host, second, endpoint="/a", status=200, size="10"):
    return f'{host} - - [01/Jun/2025:10:{second // 60:02d}:{second % 60:02d} +0000] "GET {endpoint} HTTP/1.0" {status} {size}'


def test_a_file_with_an_old_date_is_not_skipped(spark, tmp_path):
    spool, out, checkpoint = (str(tmp_path / name) for name in ("spool", "out", "checkpoint"))
    os.mkdir(spool)
    for name, age in (("new.txt", 0), ("old.txt", 30 * 86400)):
        with open(os.path.join(spool, name), "w") as file:
            file.write(f"{name}\n")
        os.utime(file.name, (time.time() - age,) * 2)
        drain_and_stop(spool_to_archive(spark, spool, out, checkpoint, trigger="1 second"))
    assert sorted(row["value"] for row in read_archive(spark, out).collect()) == ["new.txt", "old.txt"]


def test_sizes_that_overflow_cost_only_their_own_group(spark):
    lines = [_line("h", 0, "/big", size=str(2**63 - 1))] * 2 + [_line("h", 1, "/b", size="5")]
    totals = {row["endpoint"]: row["total_bytes"] for row in al.top_endpoints_by_bytes(_log(spark, lines), 5).collect()}
    assert totals == {"/big": None, "/b": 5}


def test_long_damaged_lines_take_no_time(spark):
    endless = '"GET /' + "a" * 50_000
    separators = "ñ" * 50_000 + "a"
    frame = spark.createDataFrame([(endless, separators)], "request string, text string")
    start = time.time()
    row = frame.select(al.lf.request_parts("request").alias("r"), F.size(words("text")).alias("n")).first()
    assert row["r"] is None and row["n"] == 50_001
    assert time.time() - start < 10


def test_request_without_protocol(spark):
    row = _log(spark, ['h - - [x] "GET /only" 200 7']).first()
    assert (row["method"], row["endpoint"], row["protocol"], row["status"], row["content_size"]) == ("GET", "/only", "", 200, 7)


def test_probing_hosts(spark):
    log = _log(spark, [_line("a", 0, "/x", 404), _line("a", 1, "/x", 404), _line("a", 2, "/y", 404), _line("a", 3),
                       _line("b", 0, "/x", 404), _line("c", 0)])
    assert [tuple(row) for row in al.probing_hosts(log).collect()] == [("a", 2, 3, 4), ("b", 1, 1, 1)]


def test_request_bursts_cross_full_hours(spark):
    lines = [_line("a", 0), _line("a", 5), _line("a", 61), _line("b", 3595), _line("b", 3599)]
    lines.append(_line("b", 3595).replace(":10:59:55", ":11:00:30"))
    lines.append(_line("b", 3595).replace(":10:59:55", ":11:00:56"))
    rows = [tuple(row) for row in al.request_bursts(_log(spark, lines)).collect()]
    day = dt.datetime(2025, 6, 1)
    assert rows == [("b", 3, day.replace(hour=10, minute=59, second=55), 4), ("a", 2, day.replace(hour=10), 3)]


def test_requests_per_user_and_ip(spark):
    lines = spark.createDataFrame([("i - u x",), ("i - u y",), ("j - u",), ("k",)], "value string")
    assert {tuple(row) for row in visitors.requests_per_user_and_ip(lines).collect()} == {
        (None, "k", 1), ("u", "i", 2), ("u", "j", 1)}


def test_population_filter_agrees_with_sql(spark, sf):
    zips = read_table(spark, sf, "zips")
    one, two = populations.over_population(zips, 10000), populations.over_population_sql(spark, zips, 10000)
    assert one.count() > 0 and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
