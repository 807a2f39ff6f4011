"""Approximate jobs against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from loglens.plans import access_log as al


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_daily_unique_hosts_estimate_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r["day"]: r["hosts"] for r in al.log_daily_unique_hosts(spark, data_dir).collect()}
    approx = al.log_daily_unique_hosts_approx(spark, data_dir).collect()
    assert [r["day"] for r in approx] == sorted(exact)
    for r in approx:
        assert abs(r["hosts_estimate"] - exact[r["day"]]) <= math.ceil(0.05 * exact[r["day"]])


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("k", [1, 10])
def test_endpoint_heavy_hitters(spark, request, folder, k):
    data_dir = request.getfixturevalue(folder)
    log = al.log_table(spark, data_dir)
    total = log.count()
    exact = {r["endpoint"]: r["requests"]
             for r in log.groupBy("endpoint").count().withColumnRenamed("count", "requests").collect()}
    got = al.log_endpoint_hits_approx_top(spark, data_dir, k).collect()
    assert len(got) <= k
    estimates = [(r["endpoint"], r["requests_estimate"]) for r in got]
    assert estimates == sorted(estimates, key=lambda e: (-e[1], e[0]))
    for endpoint, estimate in estimates:
        assert abs(estimate - exact[endpoint]) <= 0.01 * total
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    returned = {e for e, _ in estimates}
    for endpoint, n in exact.items():
        if n >= kth + 0.02 * total:
            assert endpoint in returned


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_daily_sketches_merge_into_range_estimates(spark, request, folder):
    from pyspark.sql import functions as F

    data_dir = request.getfixturevalue(folder)
    log = al.log_table(spark, data_dir).where(F.col("datetime").isNotNull())
    sketches = al.daily_host_sketches(log).cache()
    days = sorted(r["day"] for r in sketches.select("day").collect())
    first, last = days[0], days[len(days) // 2]
    for lo, hi in [(None, None), (first, last)]:
        chosen = log.withColumn("day", F.date_format("datetime", "yyyy/MM/dd"))
        if lo is not None:
            chosen = chosen.where((F.col("day") >= lo) & (F.col("day") <= hi))
        exact = chosen.select("host").distinct().count()
        estimate = al.distinct_hosts_over(sketches, lo, hi).first()["hosts_estimate"]
        assert abs(estimate - exact) <= math.ceil(0.05 * exact)
