"""Where traffic stands out: busy networks, unusual hours, and how large responses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logfields as lf
from loglens.plans.access_log import PARSED_LOG_SQL, log_table
from loglens.plans.visitors import WEB_TABLE, client_ip
from loglens.session import fresh_path
from loglens.sources.files import read_table, scan_parquet, sink_parquet

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Size of the sketches. Their error in rank is about 0.15 %, well below the promised 0.5 %.
SKETCH_SIZE = 2000


def busy_networks(lines: DataFrame, percent: float = 1) -> DataFrame:
    """Networks that send at least `percent` of the requests, each at the width where it stands out.

    Single addresses are judged first, then networks of 24, 16 and 8 bits. What a reported network sends counts no longer
    for those around it (`own_requests`), but stays in `requests`. Lines without a full IPv4 address are left out.
    Requests are counted per address first, so each width only adds up the rows of the one below.
    """
    ip = client_ip()
    level = (lines.where(ip.rlike(ADDRESS)).groupBy(ip.alias("prefix")).agg(F.count(F.lit(1)).alias("requests"))
             .withColumn("own_requests", F.col("requests")).checkpoint())
    total = level.agg(F.sum("requests")).first()[0] or 0
    reported = []
    for width in (32, 24, 16, 8):
        stands_out = 100 * F.col("own_requests") >= F.lit(percent) * F.lit(total)
        network = F.concat("prefix", F.lit(".0" * (4 - width // 8)), F.lit(f"/{width}"))
        reported.append(level.where(stands_out & (F.col("own_requests") > 0)).select(network.alias("network"), "requests", "own_requests"))
        level = (level.groupBy(F.regexp_replace("prefix", r"\.[0-9]+$", "").alias("prefix"))
                 .agg(F.sum("requests").alias("requests"), F.sum(F.when(stands_out, 0).otherwise(F.col("own_requests"))).alias("own_requests")))
    first, *others = reported
    for rows in others:
        first = first.unionByName(rows)
    return first


def unusual_hours(log: DataFrame, factor: float = 8) -> DataFrame:
    """Hours with far more or fewer requests than the same hour of the week usually has.

    Every hour of a day with traffic is compared with the median of that weekday and hour, in units of the median distance
    from it (at least 1). Medians keep a single attack or outage from moving what is usual. Only hourly counts are
    compared, one row an hour.
    """
    dated = log.where(F.col("datetime").isNotNull())
    counts = dated.groupBy(F.to_date("datetime").alias("date"), F.hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # A day brings 24 rows of its own, so that hours without a line count as 0.
    hours = (counts.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
             .select("date", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .select("date", "hour", F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0)).alias("requests"),
                     F.dayofweek("date").alias("weekday")))
    week = ["weekday", "hour"]
    usual = hours.join(hours.groupBy(*week).agg(F.median("requests").alias("usual")), week)
    distance = F.abs(F.col("requests") - F.col("usual"))
    spread = usual.groupBy(*week).agg(F.greatest(F.median(distance), F.lit(1.0)).alias("spread"))
    return (usual.join(spread, week).where(distance > F.lit(factor) * F.col("spread"))
            .select(lf.day_text("date").alias("day"), "hour", "requests", "usual"))


def size_summaries(log: DataFrame) -> DataFrame:
    """One row per endpoint and day: the number of responses and a mergeable sketch of their sizes, of bounded length."""
    sized = log.where(F.col("datetime").isNotNull() & F.col("content_size").isNotNull())
    return (sized.groupBy("endpoint", lf.day_text("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"), F.kll_sketch_agg_bigint("content_size", SKETCH_SIZE).alias("sizes")))


def _percentiles(summaries: DataFrame) -> DataFrame:
    return summaries.select("endpoint", "day", "responses", *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(share)).alias(name) for name, share in SHARES.items()])


def sizes_by_day(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of response sizes for every endpoint and day."""
    return _percentiles(summaries)


def sizes_over_days(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """The same over any range of days (yyyy/MM/dd, both included), from the stored summaries alone; `day` is null."""
    if first_day:
        summaries = summaries.where(F.col("day") >= first_day)
    if last_day:
        summaries = summaries.where(F.col("day") <= last_day)
    return _percentiles(summaries.groupBy("endpoint").agg(
        F.lit(None).cast("string").alias("day"), F.sum("responses").alias("responses"), F.kll_merge_agg_bigint("sizes").alias("sizes")))


# --- jobs over a data folder -----------------------------------------------

def web_busy_networks(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    return busy_networks(read_table(spark, data_dir, WEB_TABLE), percent)


def log_unusual_hours(spark: SparkSession, data_dir: str, factor: float = 8) -> DataFrame:
    return unusual_hours(log_table(spark, data_dir), factor)


def log_response_sizes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the summaries of the access log, and read off each day and the whole log."""
    out = out or fresh_path(spark, "response-sizes")
    sink_parquet(size_summaries(log_table(spark, data_dir)), out)
    summaries = scan_parquet(spark, out)
    return sizes_by_day(summaries).unionByName(sizes_over_days(summaries))


# --- the same results stated in SQL (DuckDB dialect) ------------

BUSY_NETWORKS_SQL = f"""
WITH a AS (
  SELECT string_split(ip, '.') AS p, count(*) AS n FROM (SELECT string_split(value, ' ')[1] AS ip FROM web_lines)
  WHERE regexp_matches(ip, '{ADDRESS}') GROUP BY ip
), t AS (SELECT sum(n) AS total FROM a
), l32 AS (SELECT p, n AS requests, n AS own, 100 * n >= total AS out FROM a, t
), l24 AS (SELECT p[:3] AS p, sum(requests) AS requests, sum(CASE WHEN out THEN 0 ELSE own END) AS own,
                  100 * sum(CASE WHEN out THEN 0 ELSE own END) >= any_value(total) AS out FROM l32, t GROUP BY p[:3]
), l16 AS (SELECT p[:2] AS p, sum(requests) AS requests, sum(CASE WHEN out THEN 0 ELSE own END) AS own,
                  100 * sum(CASE WHEN out THEN 0 ELSE own END) >= any_value(total) AS out FROM l24, t GROUP BY p[:2]
), l8 AS (SELECT p[:1] AS p, sum(requests) AS requests, sum(CASE WHEN out THEN 0 ELSE own END) AS own,
                 100 * sum(CASE WHEN out THEN 0 ELSE own END) >= any_value(total) AS out FROM l16, t GROUP BY p[:1])
SELECT array_to_string(p, '.') || '/32' AS network, CAST(requests AS BIGINT) AS requests, CAST(own AS BIGINT) AS own_requests FROM l32 WHERE out
UNION ALL SELECT array_to_string(p, '.') || '.0/24', CAST(requests AS BIGINT), CAST(own AS BIGINT) FROM l24 WHERE out
UNION ALL SELECT array_to_string(p, '.') || '.0.0/16', CAST(requests AS BIGINT), CAST(own AS BIGINT) FROM l16 WHERE out
UNION ALL SELECT array_to_string(p, '.') || '.0.0.0/8', CAST(requests AS BIGINT), CAST(own AS BIGINT) FROM l8 WHERE out"""

UNUSUAL_HOURS_SQL = PARSED_LOG_SQL + """
, counts AS (SELECT CAST(datetime AS DATE) AS date, hour(datetime) AS hour, count(*) AS n FROM log WHERE datetime IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT d.date, h.hour, coalesce(n, 0) AS requests
  FROM (SELECT DISTINCT date FROM counts) d CROSS JOIN (SELECT unnest(range(24)) AS hour) h LEFT JOIN counts c ON c.date = d.date AND c.hour = h.hour
), medians AS (SELECT *, median(requests) OVER (PARTITION BY dayofweek(date), hour) AS usual FROM hours
), spreads AS (SELECT *, greatest(median(abs(requests - usual)) OVER (PARTITION BY dayofweek(date), hour), 1) AS spread FROM medians)
SELECT strftime(date, '%Y/%m/%d') AS day, CAST(hour AS INTEGER) AS hour, requests, CAST(usual AS DOUBLE) AS usual
FROM spreads WHERE abs(requests - usual) > 8 * spread"""
