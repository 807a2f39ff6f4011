"""Visits, returning users, broken links, league tables and running costs, worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loglens.plans import campaigns, football, journeys
from loglens.session import  use_log_clock


def _line(user, when, page="/a", status=200, tail=' "-" "A B"'):
    return f'10.0.0.1 - {user} [{when:%d/%b/%Y:%H:%M:%S} +0100] "GET {page} HTTP/1.0" {status} 5{tail}'


def _lines(spark, values):
    use_log_clock(spark)
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def _rows(df):
    return [tuple(row) for row in df.collect()]


NOON = dt.datetime(2025, 6, 1, 12)  # a Sunday


@pytest.mark.parametrize("gap", [60, 1800])
def test_sessions_match_a_plain_loop(spark, gap):
    rng = random.Random(gap)
    moments = [(rng.choice("uv"), NOON + dt.timedelta(seconds=rng.choice([0, 1, gap, gap + 1]) * rng.randrange(40)), f"/{i}") for i in range(120)]
    values = [_line(*moment) for moment in moments] + ["", _line("-", NOON), '10.0.0.1 - u [99/Foo/2025] "GET /x"']
    expected = []
    for user in "uv":
        last = None
        for when, _, page in sorted((when, i, page) for i, (who, when, page) in enumerate(moments) if who == user):
            if last is None or (when - last).total_seconds() > gap:
                expected.append([user, when, when, 0, page, page])
            expected[-1][2], expected[-1][5] = when, page
            expected[-1][3] += 1
            last = when
    assert sorted(_rows(journeys.sessions(_lines(spark, values), gap))) == sorted(map(tuple, expected))


def test_weekly_retention(spark):
    day = dt.timedelta(days=1)
    visits = [("u", NOON), ("u", NOON), ("u", NOON + day), ("u", NOON + 15 * day), ("v", NOON - 6 * day), ("w", NOON + day), ("-", NOON)]
    rows = _rows(journeys.weekly_retention(_lines(spark, [_line(*visit) for visit in visits])))
    first, second = dt.date(2025, 5, 26), dt.date(2025, 6, 2)
    assert sorted(rows) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 3, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_broken_links(spark):
    link, later = ' "http://x.example/a b" "A"', NOON + dt.timedelta(hours=1)
    values = [_line("u", later, "/gone", 404, link), _line("v", NOON, "/gone", 404, link), _line("v", NOON, "/there", 200, link),
              _line("v", NOON, "/gone", 404), _line("v", NOON, "/gone", 404, ""), _line("v", NOON, "/gone", 404, ' "" "A"'),
              _line("v", NOON, "/gone", 404, ' "open'), _line("v", NOON, "/gone", 500, ' "y" "A"')]
    assert _rows(journeys.broken_links(_lines(spark, values))) == [("http://x.example/a b", "/gone", 2, later)]
    assert _rows(journeys.broken_links(_lines(spark, values), 500)) == [("y", "/gone", 1, NOON)]


def test_league_table(spark):
    rows = [("1", "79", "A", "B", "2", "0"), ("1", "79", "A", "B", "2", "0"), ("2", "79", "B", "C", "1", "1"), ("3", "79", "C", "A", "3", "1"),
            ("4", "79", "C", "B", "", None), ("5", None, "A", "B", "9", "0"), ("6", "80", "B", "A", "0", "0")]
    matches = spark.createDataFrame(rows, "match_id string, season string, home_team string, away_team string, home_goals string, away_goals string")
    assert sorted(_rows(football.league_table(matches))) == [
        ("79", 1, "C", 2, 1, 1, 0, 4, 2, 4), ("79", 2, "A", 2, 1, 0, 1, 3, 3, 3), ("79", 3, "B", 2, 0, 1, 1, 1, 3, 1),
        ("80", 1, "A", 1, 0, 1, 0, 0, 0, 1), ("80", 2, "B", 1, 0, 1, 0, 0, 0, 1)]
    assert {row["points"] for row in football.league_table(matches, 2).where("season = '79'").collect()} == {3, 2, 1}


def test_spend_to_date(spark):
    rows = [("C1", "2025-06-02", "1", " 4"), ("C1", "2025-06-01", "1", "3"), ("C1", "2025-06-01", " 1", "n/a"), ("C1", "2025-06-03", "0", "9"),
            (None, "2025-06-01", "1", "5"), ("C1", None, "1", "7")]
    events = spark.createDataFrame(rows, "campaign string, day string, action string, cpc string")
    assert set(_rows(campaigns.spend_to_date(events))) == {
        ("C1", "2025-06-01", 2, 3, 3), ("C1", "2025-06-02", 1, 4, 7), ("C1", "2025-06-03", 0, 0, 7), (None, "2025-06-01", 1, 5, 5)}
