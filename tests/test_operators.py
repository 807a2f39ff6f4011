"""Generic operators against brute-force Python versions, with a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loglens.operators.relational import (
    count_if,
    count_rows,
    describe_schema,
    distinct_list_per_key,
    key_by,
    sorted_list_per_key,
    top_k,
    value_counts,
)


def skewed_pairs(n=3000, seed=7):
    """Rows where key 'hot' holds a third of all rows; NULL keys and values included."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None, "d"])
        value = rng.choice(["10.0.0.1", "10.0.0.2", "", None, "192.0.2.9"])
        rows.append((key, value))
    return rows


def test_sorted_list_per_key_matches_brute_force(spark):
    rows = skewed_pairs()
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: r["vs"] for r in sorted_list_per_key(df, ["k"], "v", "vs").collect()}
    want = defaultdict(list)
    for k, v in rows:
        want[k].append(v)
    assert set(got) == set(want)
    for k, values in want.items():
        nulls = [v for v in values if v is None]
        assert got[k] == nulls + sorted(v for v in values if v is not None)
    assert len(got["hot"]) == 1000


def test_distinct_list_per_key_matches_brute_force(spark):
    rows = skewed_pairs()
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: r["vs"] for r in distinct_list_per_key(df, ["k"], "v", "vs").collect()}
    want: dict = {}
    for k, v in rows:
        values = want.setdefault(k, set())
        if v is not None:
            values.add(v)
    assert got == {k: sorted(v) for k, v in want.items()}


def test_top_k_breaks_ties_on_the_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n long")
    got = [tuple(r) for r in top_k(df, [F.desc("n"), F.asc("k")], 3).collect()]
    assert got == [("c", 7), ("a", 5), ("b", 5)]


def test_counts_and_value_counts(spark):
    rows = skewed_pairs(300)
    df = spark.createDataFrame(rows, "k string, v string")
    assert count_rows(df).first()["lines"] == 300
    assert count_if(df, F.col("k") == "hot", "hot").first()["hot"] == 100
    got = {(r["k"], r["v"]): r["occurrences"] for r in value_counts(df).collect()}
    assert got == dict(Counter(rows))


def test_key_by_and_describe(spark):
    df = spark.createDataFrame([("1", "x", 3)], "id string, name string, n int")
    keyed = key_by(df, "name", "record").first()
    assert keyed["name"] == "x" and tuple(keyed["record"]) == ("1", "x", 3)
    described = [tuple(r) for r in describe_schema(spark, df).collect()]
    assert described == [(1, "id", "string"), (2, "name", "string"), (3, "n", "int")]
