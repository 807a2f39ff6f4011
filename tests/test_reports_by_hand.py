"""Reports on a few rows with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.plans import access_log as al
from loglens.plans import campaigns, football, populations, prose, visitors
from loglens.session import use_log_clock

LOG_LINES = [
    'a - - [01/Jun/2025:10:00:00 -0400] "GET /x HTTP/1.0" 200 100',
    'a - - [01/Jun/2025:10:59:59 -0400] "GET /y HTTP/1.0" 404 -',
    'b - - [02/Jun/2025:23:00:00 -0400] "get /x HTTP/1.1" 200 50',
    'b - - [02/Jun/2025:10:00:00 -0400] "GET /y" 404 150',
    'a - - [02/Foo/2025:10:00:00 -0400] "POST /z HTTP/1.0" 500 7',
    "",
]


def _rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def log(spark):
    use_log_clock(spark)
    return al.parse_log(spark.createDataFrame([(line,) for line in LOG_LINES], "value string")).cache()


def test_counts_by_protocol_status_and_method(log):
    assert dict(_rows(al.protocol_counts(log))) == {"HTTP/1.0": 3, "HTTP/1.1": 1, "": 2}
    assert _rows(al.status_counts(log)) == [(200, 2), (404, 2), (500, 1), (None, 1)]
    assert _rows(al.method_counts(log)) == [("GET", 3), ("", 1), ("POST", 1), ("get", 1)]


def test_top_endpoints_and_hosts_break_ties_by_name(log):
    assert _rows(al.top_endpoints_by_bytes(log, 3)) == [("/x", 150), ("/y", 150), ("/z", 7)]
    assert _rows(al.top_endpoints_by_hits(log, 2)) == [("/x", 2), ("/y", 2)]
    assert _rows(al.top_hosts(log, 2)) == [("a", 3), ("b", 2)]


def test_days_and_hours(log):
    assert _rows(al.bytes_by_day(log)) == [("2025/06/02", 200), ("2025/06/01", 100), (None, 7)]
    assert _rows(al.top_hours(log, 2)) == [(10, 250), (23, 50)]
    assert _rows(al.status_by_day_of_one(log)) == [("2025/06/01", 1), ("2025/06/02", 1)]
    assert _rows(al.status_by_day_of_one(log, 500)) == [(None, 1)]
    assert _rows(al.hourly_traffic_by_day(log)) == [
        ("2025/06/01", 10, 2, 100), ("2025/06/02", 10, 1, 150), ("2025/06/02", 23, 1, 50)]
    assert _rows(al.daily_unique_hosts(log)) == [("2025/06/01", 1), ("2025/06/02", 1)]
    assert _rows(al.error_share_by_day(log)) == [("2025/06/01", 2, 1, 0, 0.5), ("2025/06/02", 2, 1, 0, 0.5)]


def test_parse_quality_counts_each_unreadable_field(spark):
    lines = spark.createDataFrame([(line,) for line in LOG_LINES], "value string")
    assert al.parse_quality(lines).first().asDict() == {
        "lines": 6, "blank_lines": 1, "no_host": 1, "no_request": 1, "no_status": 1, "no_size": 2, "no_datetime": 2}


def test_repeated_and_late_lines(spark):
    rows = [(1, "access_2025-06-02.log", LOG_LINES[0]), (2, "access_2025-06-02.log", LOG_LINES[2]),
            (3, "access_2025-06-03.log", LOG_LINES[0]), (4, "access_2025-06-03.log", "")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    assert set(_rows(al.dedup_lines(lines))) == {(LOG_LINES[0], 1, 2), (LOG_LINES[2], 2, 1), ("", 4, 1)}
    assert sorted(_rows(al.late_arrivals(lines))) == [
        ("access_2025-06-02.log", dt.date(2025, 6, 2), 2, 1), ("access_2025-06-03.log", dt.date(2025, 6, 3), 2, 1)]


def test_names_per_postal_code(spark):
    accounts = spark.createDataFrame(
        [("02", "Ana", "B"), ("02", "Ana", "B"), ("02", None, "A"), ("01", "Cy", None), (None, "Di", "D"), ("03", "Ed", "E")],
        "postal_code string, first_name string, last_name string")
    assert dict(_rows(visitors.names_per_postal_code(accounts))) == {
        "02": ["A,", "B,Ana", "B,Ana"], "01": [",Cy"], None: ["D,Di"], "03": ["E,Ed"]}
    assert set(_rows(visitors.name_counts_per_postal_code(accounts))) == {
        ("02", "A,", 1), ("02", "B,Ana", 2), ("01", ",Cy", 1), (None, "D,Di", 1), ("03", "E,Ed", 1)}
    assert _rows(visitors.lowest_postal_codes(accounts, 2)) == [("01", [",Cy"]), ("02", ["A,", "B,Ana", "B,Ana"])]


def test_campaign_filters_and_clicks(spark):
    rows = [("surf", "1", "5", "USA"), ("surf", " 1", " 4", "usa"), ("surf", "0", "9", "USA "), ("windsurf", "yes", "3", None),
            ("surf wax", "1", "n/a", "Chile")]
    events = spark.createDataFrame(rows, "keyword string, action string, cpc string, country string")
    assert _rows(campaigns.events_in_country(events)) == [rows[0]]
    assert _rows(campaigns.events_in_country(events, "Chile")) == [rows[4]]
    assert {row[0] for row in _rows(campaigns.events_with_keyword(events))} == {"surf", "surf wax"}
    assert {row[0] for row in _rows(campaigns.events_with_keyword(events, ".*surf"))} == {"surf", "windsurf"}
    assert set(_rows(campaigns.clicks_by_keyword(events))) == {("surf", 3, 2, 9), ("windsurf", 1, 0, 0), ("surf wax", 1, 1, 0)}


def test_populations(spark):
    rows = [("ASH", 10, "WI"), ("ASH", 20, "OR"), ("ASH", None, "WI"), ("ELM", 20, "OR"), ("OAK", 40, "NV"), ("FIR", None, "UT")]
    zips = spark.createDataFrame(rows, "city string, pop long, state string")
    assert set(_rows(populations.over_population(zips, 10))) == {rows[1], rows[3], rows[4]}
    assert _rows(populations.cities_with_many(zips, 2)) == [("ASH",)]
    assert _rows(populations.cities_with_many(zips, 3)) == []
    assert _rows(populations.population_of_state(zips)) == [(10,)]
    assert _rows(populations.population_of_state(zips, "OR")) == [(40,)]
    assert _rows(populations.population_of_state(zips, "ZZ")) == [(None,)]
    assert _rows(populations.most_populous_states(zips, 3)) == [("NV",), ("OR",), ("WI",)]


def test_football(spark):
    rows = [("1979-80", "Norte", "Real Sur", "1", "2"), ("1979-80", "Este", "Real Sur", "0", "3"), ("1980-81", "Norte", "Real Sur", "1", "4"),
            ("1980-81", "Real Sur", "Este", "", None), (None, "Este", "Norte", "2", "2")]
    matches = spark.createDataFrame(rows, "season string, home_team string, away_team string, home_goals string, away_goals string")
    assert _rows(football.best_away_season(matches, "Real Sur")) == [(5,)]
    assert _rows(football.best_away_season(matches)) == [(5,)]  # the team with the most matches
    assert _rows(football.best_away_season(matches, "Nobody")) == []
    assert dict(_rows(football.seasons_per_team(matches, ["Real Sur", "Nobody"]))) == {"Real Sur": 2, "Nobody": 0}
    assert dict(_rows(football.seasons_per_team(matches))) == {"Real Sur": 2, "Norte": 2, "Este": 2}
    assert len(_rows(football.matches_of_team(matches, "Este"))) == 3
    goals = {row[:2]: row[2:] for row in _rows(football.goals_per_team_season(matches))}
    assert goals["Real Sur", "1980-81"] == (2, 4, 1) and goals["Este", "1979-80"] == (1, 0, 3)
    assert _rows(football.summary_per_season(matches)) == [("1979-80", 2, 3, 6), ("1980-81", 2, 3, 5), (None, 1, 2, 4)]


def test_prose(spark):
    lines = spark.createDataFrame([(1, 1, "The cat, the cat"), (1, 2, ""), (1, 3, ""), (2, 1, "ñu the")], "doc_id long, line_no int, value string")
    assert _rows(prose.top_words(lines, 2)) == [("cat", 2), ("the", 2)]
    assert dict(_rows(prose.line_value_counts(lines))) == {"The cat, the cat": 1, "": 2, "ñu the": 1}
    assert sorted(_rows(prose.line_lengths(lines))) == [(1, 1, 16), (1, 2, 0), (1, 3, 0), (2, 1, 6)]
