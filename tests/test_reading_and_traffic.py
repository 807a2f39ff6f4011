"""Related articles, reading paths, networks, response sizes and nearest codes against plain Python. All log lines are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.plans import populations, prose, reading, traffic, visitors
from tests.compare import assert_same_rows

LINES = "line_id long, value string"


def _line(user, page, seconds=0, ip="10.0.0.1"):
    at = dt.datetime(2025, 6, 1) + dt.timedelta(seconds=seconds)
    return f'{ip} - {user} [{at:%d/%b/%Y:%H:%M:%S} +0100] "GET {page} HTTP/1.0" 200 5 "-" "A B"'


@pytest.mark.parametrize("sizes", [(1000, 4000), (5, 7)])
def test_shared_readers_match_a_count_of_pairs_in_blocks_of_any_size(spark, sizes):
    draw = random.Random(1)
    reads = {(f"a{draw.randrange(40)}", f"u{draw.randrange(30)}") for _ in range(300)} | {(f"a{i}", "reads all") for i in range(40)}
    articles = defaultdict(list)
    for article, user in reads:
        articles[user].append(article)
    expected = Counter(pair for own in articles.values() for pair in itertools.permutations(own, 2))
    found = reading.shared_readers(spark.createDataFrame(sorted(reads), "article string, user_id string"), *sizes).collect()
    assert len(found) == len(expected) and {(row[0], row[1]): row[2] for row in found} == expected


@pytest.mark.parametrize("sizes", [(1000, 4000), (5, 7)])
def test_a_reader_of_all_articles_makes_no_row_for_each_pair(spark, sizes):
    reads = [(f"a{i:03d}", "reads all") for i in range(120)] + [(f"a{i:03d}", f"u{i % 7}") for i in range(0, 120, 3)]
    frame = spark.createDataFrame(reads, "article string, user_id string")
    blocks = max(120 // sizes[0], math.isqrt(len(reads) // sizes[1])) + 2
    found = reading.shared_readers(frame, *sizes, k=2).collect()
    assert len(found) <= 120 * 2 * blocks < 120 * 119
    readers = defaultdict(set)
    for article, user in reads:
        readers[article].add(user)
    for article in readers:
        ranked = sorted((-len(readers[article] & readers[other]), other) for other in readers if other != article)
        assert sorted((-row[2], row[1]) for row in found if row[0] == article)[:2] == ranked[:2]


def test_related_articles_leave_out_anonymous_users_and_mentions_elsewhere(spark):
    rows = [_line(user, f"/KBDOC-{n}.html") for user, n in [("1", 1), ("1", 2), ("2", 1), ("2", 2), ("2", 3), ("-", 4), ("-", 1), ("3", 5)]]
    rows += [_line("1", "/x.html").replace('"-"', '"/KBDOC-9"'), "", "KBDOC"]
    found = reading.related_articles(spark.createDataFrame(list(enumerate(rows)), LINES), k=1).collect()
    assert sorted(map(tuple, found)) == [("/KBDOC-1.html", 1, "/KBDOC-2.html", 2, 2), ("/KBDOC-2.html", 1, "/KBDOC-1.html", 2, 2),
                                         ("/KBDOC-3.html", 1, "/KBDOC-1.html", 1, 1)]


def test_reading_paths_match_all_subsequences(spark):
    draw = random.Random(2)
    visits = [(f"u{draw.randrange(20)}", f"/{draw.choice('abcdef')}.html", draw.randrange(50)) for _ in range(160)]
    first: dict = defaultdict(dict)
    for number, (user, page, at) in enumerate(visits):
        first[user][page] = min(first[user].get(page, (at, number)), (at, number))
    counts = Counter(" ".join(path) for pages in first.values() for n in range(1, len(pages) + 1)
                     for path in itertools.combinations(sorted(pages, key=pages.get), n))
    lines = spark.createDataFrame([(n, _line(*visit)) for n, visit in enumerate(visits)], LINES)
    found = {row["path"]: row["users"] for row in reading.reading_paths(lines, percent=35).collect()}
    assert found == {path: n for path, n in counts.items() if 100 * n >= 35 * len(first)} and max(path.count(" ") for path in found) > 0


def test_networks_are_reported_at_the_width_where_they_stand_out(spark):
    ips = ["10.1.2.3"] * 30 + [f"10.1.7.{i}" for i in range(12)] + [f"10.2.{i}.1" for i in range(15)] + [f"{i}.0.0.1" for i in range(20, 60)]
    ips += ["10.1.2.03", "256.1.1.1", "host.example", "1.2.3", ""]
    found = traffic.busy_networks(spark.createDataFrame([(i, f"{ip} - 1") for i, ip in enumerate(ips)], LINES), percent=10).collect()
    assert sorted(map(tuple, found)) == [("10.1.2.3/32", 30, 30), ("10.1.7.0/24", 12, 12), ("10.2.0.0/16", 15, 15)]
    assert traffic.busy_networks(spark.createDataFrame([], LINES)).count() == 0


def test_response_sizes_stay_within_the_promised_error(spark):
    draw = random.Random(3)
    rows = [(page, dt.datetime(2025, 6, day), int(draw.paretovariate(0.7) * 100))
            for page, n in (("/a", 30_000), ("", 50), ("/once", 1)) for _ in range(n) for day in [draw.randrange(1, 5)]]
    rows += [("/a", None, 5), ("/a", dt.datetime(2025, 6, 1), None)]
    summaries = traffic.size_summaries(spark.createDataFrame(rows, "endpoint string, datetime timestamp, content_size long")).cache()
    ranges = [(traffic.sizes_by_day(summaries), None), (traffic.sizes_over_days(summaries), (1, 4)),
              (traffic.sizes_over_days(summaries, "2025/06/02", "2025/06/03"), (2, 3))]
    for found, days in ranges:
        for row in found.collect():
            first, last = days or (int(row["day"][-2:]),) * 2
            sizes = [size for page, at, size in rows if page == row["endpoint"] and at and size is not None and first <= at.day <= last]
            assert row["responses"] == len(sizes) and row["p50"] <= row["p90"] <= row["p99"]
            for name, share in traffic.SHARES.items():
                assert row[name] in sizes
                assert sum(size < row[name] for size in sizes) / len(sizes) <= share + 0.005
                assert sum(size <= row[name] for size in sizes) / len(sizes) >= share - 0.005


def test_hours_stand_out_against_the_same_hour_of_other_weeks(spark):
    log = [(dt.datetime(2025, 6, 2, hour) + dt.timedelta(weeks=week), n) for week in range(9) for hour in range(24)
           for n in range(0 if (week, hour) == (4, 9) else 90 if (week, hour) == (6, 20) else 2 * hour)]
    found = traffic.unusual_hours(spark.createDataFrame([(at,) for at, _ in log], "datetime timestamp")).collect()
    assert sorted(map(tuple, found)) == [("2025/06/30", 9, 0, 18.0), ("2025/07/14", 20, 90, 40.0)]


def test_nearest_codes_match_a_comparison_of_all(spark):
    draw = random.Random(4)
    places = [(draw.gauss(-70, 0.5), draw.gauss(40, 0.5)) for _ in range(120)] + [(179.99, 0.0), (-179.99, 0.1), (0.0, 90.0), (90.0, -90.0)]
    places += [(10.0, 10.0)] * 9
    rows = [(f"{i:03d}", list(place)) for i, place in enumerate(places)]
    odd = [("x1", None), ("x2", [1.0]), ("x3", [math.nan, 1.0]), ("x4", [181.0, 1.0]), ("x5", [None, 1.0]), ("x6", [1.0, 2.0, 3.0])]
    found = defaultdict(list)
    for row in populations.nearest_codes(spark.createDataFrame(rows + odd, "zip_id string, loc array<double>"), k=4).collect():
        found[row["zip_id"]].append((row["position"], row["neighbour"], row["km"]))

    def km(a, b):
        (x, y), (u, v) = (map(math.radians, place) for place in (a, b))
        half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(half))), 6)

    assert set(found) == {code for code, _ in rows}
    for code, place in rows:
        nearest = sorted((km(place, other), name) for name, other in rows if name != code)[:4]
        assert [(name, pytest.approx(distance, abs=2e-6)) for distance, name in nearest] == [(name, far) for _, name, far in sorted(found[code])]


def test_pseudonyms_are_stable_and_keep_counts(spark):
    lines = spark.createDataFrame([(i, _line(user, "/a", i, ip)) for i, (user, ip) in enumerate(
        [("7", "10.0.0.1"), ("7", "10.0.0.2"), ("-", "10.0.0.1"), ("007", "7")])] + [(9, ""), (10, "x")], "line_id long, value string")
    first, again, other = ([row.asDict() for row in visitors.pseudonymised_log(lines, secret).orderBy("line_id").collect()] for secret in ("a", "a", "b"))
    assert first == again and len(first) == 6
    names = [row["visitor"] for row in first]
    assert names[0] == names[1] != names[3] and names[2] == "-" and names[4:] == [None, None] and first[4]["address"] == ""
    assert not {row["address"] for row in first} - {""} & {row["address"] for row in other}
    assert first[3]["visitor"] != first[3]["address"] and "value" not in first[0]


def test_search_index_matches_sql_and_reads_part_of_itself(spark, sf, tmp_path):
    index = prose.prose_search_index(spark, sf, str(tmp_path / "index"))
    assert_same_rows(index.withColumn("weight", F.round("weight", 9)), sf, prose.SEARCH_INDEX_SQL)
    word = index.first()["word"]
    found = prose.look_up(index, word.upper())
    assert found.count() == found.first()["documents"]
    assert "PushedFilters: [IsNotNull(word), EqualTo(word," in found._jdf.queryExecution().executedPlan().toString()
