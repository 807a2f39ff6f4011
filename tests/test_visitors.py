"""Visitor jobs on hand-built web-log lines, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.plans import visitors as vs

# Made-up web-log lines for the test.
LINES = [
    (1, '10.0.0.1 - 7 [01/Jun/2025:00:00:01 +0100] "GET /a.html HTTP/1.0" 200 5 "-" "A B"'),
    (2, '10.0.0.2 - 7 [01/Jun/2025:23:59:59 +0100] "GET /b.jpg HTTP/1.0" 200 5 "x.html" "A B"'),
    (3, '10.0.0.1 - 7 [02/Jun/2025:00:00:01 +0100] "GET /a.html HTTP/1.0" 200 5 "-" "A B"'),
    (4, '10.0.0.3  - 8 [02/Jun/2025:00:00:01 +0100] "GET /c.html HTTP/1.0" 200 5'),
    (5, "10.0.0.4"),
    (6, ""),
    (7, '10.0.0.5 - guest [02/Foo/2025:00:00:01 +0100] "GET /d HTTP/1.0" 200 5\t'),
    (8, '10.0.0.6 - - [03/Jun/2025:00:00:01 +0100] "GET /e.JPG HTTP/1.0" 200 5'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_id long, value string")


def test_fields_follow_single_space_splitting(lines):
    got = {r["line_id"]: (r["ip"], r["user_id"]) for r in vs.html_visitors(lines).collect()}
    # line 4 has a doubled space, so field 2 is '-'
    assert got == {1: ("10.0.0.1", "7"), 2: ("10.0.0.2", "7"), 3: ("10.0.0.1", "7"), 4: ("10.0.0.3", "-")}


def test_requests_and_top_users(lines):
    got = {r["user_id"]: r["requests"] for r in vs.requests_per_user(lines).collect()}
    assert got == {"7": 3, "-": 2, "guest": 1, None: 2}
    top = [tuple(r) for r in vs.top_users(lines, 3).collect()]
    assert top == [("7", 3), ("-", 2), (None, 2)]


def test_ip_lists(lines):
    got = {r["user_id"]: r["ips"] for r in vs.ips_per_user(lines).collect()}
    assert got["7"] == ["10.0.0.1", "10.0.0.1", "10.0.0.2"]
    assert got[None] == ["", "10.0.0.4"]
    distinct = {r["user_id"]: (r["ips"], r["ip_count"]) for r in vs.distinct_ips_per_user(lines).collect()}
    assert distinct["7"] == (["10.0.0.1", "10.0.0.2"], 2)


def test_daily_requests_skip_lines_without_a_date(spark, lines):
    from loglens.session import use_log_clock

    use_log_clock(spark)
    got = sorted(tuple(r) for r in vs.user_daily_requests(lines).collect() if r["user_id"] is not None)
    assert got == [("-", dt.date(2025, 6, 2), 1), ("-", dt.date(2025, 6, 3), 1),
                   ("7", dt.date(2025, 6, 1), 2), ("7", dt.date(2025, 6, 2), 1)]


def test_visits_join_and_accounts_without_visits(spark, lines):
    accounts = spark.createDataFrame(
        [("7", "Kira", "Q"), ("7", "Kira", "Q"), ("9", None, "Z")], "user_id string, first_name string, last_name string")
    got = sorted(tuple(r) for r in vs.visits_with_names(lines, accounts).collect())
    assert got == [("7", 3, "Kira", "Q"), ("7", 3, "Kira", "Q")]
    missing = [tuple(r) for r in vs.visitors_without_account(lines, accounts).collect()]
    assert missing == [("-", 2), ("guest", 1)]
