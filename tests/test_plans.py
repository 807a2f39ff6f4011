"""Physical plans have the shape that scales: pruned scans, pushed filters,
partial aggregation, top-k without a full sort, and no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from loglens.plans import access_log as al
from loglens.plans import campaigns as cp
from loglens.plans import visitors as vs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [al.log_top_endpoints_by_bytes, al.log_top_endpoints_by_hits,
                                 al.log_top_hosts, al.log_top_hours, al.log_top_404_endpoints,
                                 vs.web_top_users])
def test_top_k_is_a_bounded_merge(spark, sf, job):
    text = plan(job(spark, sf))
    assert "TakeOrderedAndProject" in text
    assert "partial_" in text


@pytest.mark.parametrize("job", [al.log_status_counts, al.log_bytes_by_day, al.log_hourly_traffic_by_day,
                                 vs.web_requests_per_user, vs.account_visits, cp.campaign_clicks_by_keyword])
def test_reports_stay_in_the_jvm(spark, sf, job):
    df = job(spark, sf)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert "EvalPython" not in text
    assert "* HashAggregate" in text  # "*" marks operators compiled by whole-stage codegen


def test_only_the_udf_job_runs_python(spark, sf):
    assert "ArrowEvalPython" in plan(al.log_parse_time_udf(spark, sf))


def test_scan_reads_only_the_needed_columns(spark, sf):
    text = plan(al.log_status_counts(spark, sf))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("value:string" in line for line in read)
    assert not any("arrived_at" in line or "file_name" in line for line in read)


def test_equality_filter_reaches_the_parquet_scan(spark, sf):
    text = plan(cp.campaign_usa_events(spark, sf))
    assert "EqualTo(country,USA)" in text


def test_lists_are_built_from_counted_pairs(spark, sf):
    text = plan(vs.web_ips_per_user(spark, sf))
    # (user, ip) pairs are counted map-side before the first shuffle
    assert text.count("HashAggregate") >= 2
    assert "partial_count" in text


def test_visits_are_aggregated_before_the_join(spark, sf):
    text = plan(vs.account_visits(spark, sf))
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    assert "partial_count" in text[join_at:]


def simple_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_lowest_postal_codes_are_chosen_before_lists_are_built(spark, sf):
    text = simple_plan(vs.first_postal_codes(spark, sf, k=5))
    assert "TakeOrderedAndProject(limit=5" in text
    assert "BroadcastExchange" in text
    # the name lists are aggregated above the semi-join that keeps the k codes
    assert 0 <= text.find("collect_list") < text.find("LeftSemi")


def test_account_ids_are_deduplicated_before_the_anti_join(spark, sf):
    text = simple_plan(vs.web_visitors_without_account(spark, sf))
    anti = text.find("LeftAnti")
    assert anti >= 0
    assert text[anti:].count("HashAggregate(keys=[user_id") >= 2
