"""Web-server access-log jobs: parse, store and report on traffic.

The raw input is one Common Log Format line per row (`value`). `parse_log`
turns it into host, method, endpoint, protocol, status, content_size and
datetime without dropping any line. Each report takes a parsed log, so it can
be served from the stored Parquet copy written by `log_etl` or computed
straight from raw lines (Catalyst then evaluates only the fields the report
needs).

"Traffic" is requests for the endpoint-hits reports and bytes for the day and
hour reports. Every ranking breaks ties on the group key, so cuts are stable.
Aggregations are hash aggregates with map-side combining, which is what keeps
a hot host or endpoint (one relay can send a tenth of all lines) from
overloading a single reducer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import logfields as lf
from loglens.functions.pydate import parse_log_date_text
from loglens.operators.relational import apply_udf, top_k
from loglens.session import use_log_clock
from loglens.sources.files import read_table, scan_parquet, scan_text, sink_parquet

LINES_TABLE = "access_lines"
SKETCH_GROUPS = 32

# Schema of a parsed access log, in column order.
LOG_SCHEMA = ("host string, method string, endpoint string, protocol string, "
              "status int, content_size bigint, datetime timestamp")


def parse_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each line to the seven log fields; one output row per input row.

    The request pattern is matched once per line: its five groups come out of
    one rewrite into an array, and the fields are read from that array.
    """
    staged = lines.select(*keep, "value", lf.request_parts("value").alias("_request"))
    return staged.select(
        *keep,
        lf.host("value").alias("host"),
        *lf.fields_from_parts("_request"),
        lf.log_datetime("value").alias("datetime"),
    )


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed access log of a data folder's `access_lines` table."""
    use_log_clock(spark)
    return parse_log(read_table(spark, data_dir, LINES_TABLE))


# --- parse and store -------------------------------------------------------

def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its line_id and parsed fields."""
    use_log_clock(spark)
    return parse_log(read_table(spark, data_dir, LINES_TABLE), keep=("line_id",))


def log_etl(spark: SparkSession, source: str, target: str,
            partition_by_day: bool = False) -> DataFrame:
    """Raw log files to Parquet, returning the stored copy for the reports.

    Reads every line of every file under `source`, parses it, writes Parquet
    to the new folder `target` (failing if it exists) and reads it back, so
    later reports start from columnar data instead of re-parsing text. With
    `partition_by_day` the copy is laid out in `day=yyyy-MM-dd` folders so
    day filters prune whole folders.
    """
    use_log_clock(spark)
    parsed = parse_log(scan_text(spark, source))
    if partition_by_day:
        # Rebalance on the day so each day folder gets a few well-sized files
        # instead of one file per input task; adaptive execution splits a hot
        # day over several tasks and merges small ones.
        parsed = parsed.withColumn("day", F.to_date("datetime")).hint("rebalance", "day")
        sink_parquet(parsed, target, partition_by=("day",))
        return scan_parquet(spark, target).drop("day")
    sink_parquet(parsed, target)
    return scan_parquet(spark, target)


# --- reports over a parsed log -----------------------------------------------

def protocol_counts(log: DataFrame) -> DataFrame:
    """Requests per protocol as written, the empty protocol included; unordered."""
    return log.groupBy("protocol").agg(F.count(F.lit(1)).alias("requests"))


def status_counts(log: DataFrame) -> DataFrame:
    """Requests per status (NULL for lines without one), most common first."""
    return (log.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), F.asc_nulls_last("status")))


def method_counts(log: DataFrame) -> DataFrame:
    """Requests per method as written (case kept, '' included), most common first."""
    return (log.groupBy("method").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), F.asc("method")))


def top_endpoints_by_bytes(log: DataFrame, k: int = 5) -> DataFrame:
    """The k endpoints with the largest total bytes (not the largest single response)."""
    totals = log.groupBy("endpoint").agg(F.try_sum("content_size").alias("total_bytes"))
    return top_k(totals, [F.desc_nulls_last("total_bytes"), F.asc("endpoint")], k)


def top_endpoints_by_hits(log: DataFrame, k: int = 5) -> DataFrame:
    """The k most requested endpoints."""
    hits = log.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(hits, [F.desc("requests"), F.asc("endpoint")], k)


def bytes_by_day(log: DataFrame) -> DataFrame:
    """Total bytes per log day (yyyy/MM/dd), busiest first; undated lines form a NULL day."""
    return (log.groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.try_sum("content_size").alias("total_bytes"))
            .orderBy(F.desc_nulls_last("total_bytes"), F.asc_nulls_last("day")))


def top_hosts(log: DataFrame, k: int = 5) -> DataFrame:
    """The k hosts with the most requests; case and '' are kept as written."""
    hits = log.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(hits, [F.desc("requests"), F.asc("host")], k)


def top_hours(log: DataFrame, k: int = 5) -> DataFrame:
    """The k hours of the day (0-23, pooled over all days) with the most bytes."""
    totals = (log.groupBy(F.hour("datetime").alias("hour"))
              .agg(F.try_sum("content_size").alias("total_bytes")))
    return top_k(totals, [F.desc_nulls_last("total_bytes"), F.asc_nulls_last("hour")], k)


def status_by_day_of_one(log: DataFrame, status: int = 404) -> DataFrame:
    """Lines with one status per log day, oldest first; empty days are absent."""
    return (log.where(F.col("status") == F.lit(status))
            .groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.asc_nulls_last("day")))


def parse_quality(lines: DataFrame) -> DataFrame:
    """One row counting all lines and the lines each field could not be read from."""
    log = parse_log(lines, keep=("value",))
    return log.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").rlike(r"\A\s*\z")).cast("bigint").alias("blank_lines"),
        F.count_if(F.col("host") == "").cast("bigint").alias("no_host"),
        F.count_if(F.col("method") == "").cast("bigint").alias("no_request"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("no_status"),
        F.count_if(F.col("content_size").isNull()).cast("bigint").alias("no_size"),
        F.count_if(F.col("datetime").isNull()).cast("bigint").alias("no_datetime"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text with its first line_id and copy count."""
    return lines.groupBy("value").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per delivered day file: its lines and those whose log day is earlier."""
    file_day = F.try_to_date(
        F.regexp_extract("file_name", r"access_(\d{4}-\d{2}-\d{2})\.log", 1), "yyyy-MM-dd")
    dated = lines.select("file_name", file_day.alias("file_day"),
                         F.to_date(lf.log_datetime("value")).alias("log_day"))
    return dated.groupBy("file_name", "file_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("log_day") < F.col("file_day")).cast("bigint").alias("late_lines"),
    )


def daily_unique_hosts(log: DataFrame) -> DataFrame:
    """Exact number of distinct hosts per log day, oldest first."""
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.count_distinct("host").alias("hosts"))
            .orderBy("day"))


def daily_unique_hosts_approx(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch per day: memory per day is bounded by 2^lg_config_k
    registers whatever the number of hosts, and small days stay exact.

    With lg_config_k=14 the relative standard error is below 1%, so a 5% error
    bound holds by a wide margin. The sketches merge across tasks and could be
    stored per day and unioned for weekly or monthly rollups.
    """
    sketch = F.hll_sketch_agg("host", lg_config_k)
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).alias("hosts_estimate"))
            .orderBy("day"))


def daily_host_sketches(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One serialized HLL sketch of the hosts of each log day (binary, a few KB).

    Stored once, the sketches answer distinct-host questions over any set of
    days by merging, without reading the log again.
    """
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.hll_sketch_agg("host", lg_config_k).alias("hosts_sketch")))


def distinct_hosts_over(sketches: DataFrame, first_day: str | None = None,
                        last_day: str | None = None) -> DataFrame:
    """Estimated distinct hosts over the days in [first_day, last_day] (yyyy/MM/dd)."""
    chosen = sketches
    if first_day is not None:
        chosen = chosen.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        chosen = chosen.where(F.col("day") <= F.lit(last_day))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("hosts_sketch")).alias("hosts_estimate"))


def top_status_endpoints(log: DataFrame, k: int = 10, status: int = 404) -> DataFrame:
    """The k endpoints that most often answered with one status (404 by default)."""
    hits = (log.where(F.col("status") == F.lit(status))
            .groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests")))
    return top_k(hits, [F.desc("requests"), F.asc("endpoint")], k)


def hourly_traffic_by_day(log: DataFrame) -> DataFrame:
    """Requests and bytes for every (day, hour) that has lines."""
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"), F.hour("datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.try_sum("content_size").alias("total_bytes"))
            .orderBy("day", "hour"))


def status_by_day(log: DataFrame) -> DataFrame:
    """Requests per (day, status), NULL status last within a day."""
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.asc("day"), F.asc_nulls_last("status")))


def traffic_per_window(log: DataFrame, every: str = "10 minutes") -> DataFrame:
    """Requests and bytes per tumbling window of log time (epoch-aligned), oldest first.

    The batch counterpart of the streaming window totals: run over the stored
    log, it gives the same rows the stream holds once every line has arrived.
    """
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(F.window("datetime", every).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.try_sum("content_size").alias("total_bytes"))
            .select(F.col("w.start").alias("window_start"), "requests", "total_bytes")
            .orderBy("window_start"))


def error_share_by_day(log: DataFrame) -> DataFrame:
    """Requests, client errors (4xx), server errors (5xx) and their share per log day."""
    status = F.col("status")
    errors = F.count_if(status >= 400).cast("bigint")
    return (log.where(F.col("datetime").isNotNull())
            .groupBy(lf.day_text("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if((status >= 400) & (status < 500)).cast("bigint").alias("client_errors"),
                 F.count_if(status >= 500).cast("bigint").alias("server_errors"),
                 errors.alias("errors"))
            .select("day", "requests", "client_errors", "server_errors",
                    F.round(F.col("errors") / F.col("requests"), 6).alias("error_share"))
            .orderBy("day"))


def probing_hosts(log: DataFrame, status: int = 404) -> DataFrame:
    """Hosts by the number of different endpoints they asked for that answered with one status.

    Hosts that try many missing pages look for weak spots. Requests are first counted per host and endpoint.
    """
    hits = log.groupBy("host", "endpoint").agg(
        F.count_if(F.col("status") == status).alias("not_found"), F.count(F.lit(1)).alias("requests"))
    return (hits.groupBy("host").agg(F.count_if(F.col("not_found") > 0).alias("missing_endpoints"),
                                     F.sum("not_found").alias("not_found"), F.sum("requests").alias("requests"))
            .where("not_found > 0").orderBy(F.desc("missing_endpoints"), F.desc("not_found"), F.asc("host")))


def request_bursts(log: DataFrame, span: int = 60) -> DataFrame:
    """Per host, the most requests within any `span` seconds, and when they first began.

    Requests are counted per second first. Seconds are then summed in stretches of time, each with the
    `span` seconds after it, so that the busiest host is spread over many tasks.
    """
    stretch = max(3600, span)
    seconds = (log.where(F.col("datetime").isNotNull()).groupBy("host", F.unix_seconds("datetime").alias("second"))
               .agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("second") / stretch)
    placed = seconds.select("host", "second", "n", own.alias("own"), F.explode(
        F.array_distinct(F.array(own, F.floor((F.col("second") - span + 1) / stretch)))).alias("part"))
    ahead = Window.partitionBy("host", "part").orderBy("second").rangeBetween(0, span - 1)
    bursts = placed.withColumn("burst", F.sum("n").over(ahead)).where("part = own")
    return (bursts.groupBy("host").agg(F.max(F.struct("burst", (-F.col("second")).alias("start"))).alias("top"), F.sum("n").alias("requests"))
            .select("host", F.col("top.burst").alias("burst_requests"),
                    F.timestamp_seconds(-F.col("top.start")).alias("burst_start"), "requests")
            .orderBy(F.desc("burst_requests"), F.asc("host")))


def endpoint_hits_approx_top(log: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Heavy-hitter sketch of endpoint hits: memory bounded by `tracked` items.

    Each task builds a frequent-items sketch. The sketches merge in groups
    first, so that the last step gets a fixed number of them however many
    tasks there are. The count error is at most a small fraction of all lines
    (about 3.5 / `tracked` for each of the two merges).
    """
    grouped = log.select("endpoint", (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
    sketches = grouped.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(endpoint, {int(tracked)})").alias("sketch"))
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("endpoint"), F.col("count").alias("requests_estimate"))
            .orderBy(F.desc("requests_estimate"), F.asc("endpoint")))


# --- log date parsing with a caller-supplied Python function ----------------

def parse_time_with_udf(lines: DataFrame, fn: Callable = parse_log_date_text,
                        return_type: str = "timestamp") -> DataFrame:
    """Each line's datetime computed by a Python function on its date text."""
    dated = lines.select("line_id", lf.log_date_text("value").alias("date_text"))
    return apply_udf(dated, "date_text", fn, return_type, name="datetime", keep=("line_id",))


# --- jobs over a data folder -----------------------------------------------

def log_probing_hosts(spark: SparkSession, data_dir: str, status: int = 404) -> DataFrame:
    return probing_hosts(log_table(spark, data_dir), status)


def log_request_bursts(spark: SparkSession, data_dir: str, span: int = 60) -> DataFrame:
    return request_bursts(log_table(spark, data_dir), span)


def log_protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_counts(log_table(spark, data_dir))


def log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(log_table(spark, data_dir))


def log_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return method_counts(log_table(spark, data_dir))


def log_top_endpoints_by_bytes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_endpoints_by_bytes(log_table(spark, data_dir), k)


def log_top_endpoints_by_hits(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_endpoints_by_hits(log_table(spark, data_dir), k)


def log_bytes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bytes_by_day(log_table(spark, data_dir))


def log_top_hosts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_hosts(log_table(spark, data_dir), k)


def log_top_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_hours(log_table(spark, data_dir), k)


def log_404_by_day(spark: SparkSession, data_dir: str, status: int = 404) -> DataFrame:
    return status_by_day_of_one(log_table(spark, data_dir), status)


def log_parse_time_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    use_log_clock(spark)
    return parse_time_with_udf(read_table(spark, data_dir, LINES_TABLE))


def log_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    use_log_clock(spark)
    return parse_quality(read_table(spark, data_dir, LINES_TABLE))


def access_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_lines(read_table(spark, data_dir, LINES_TABLE))


def log_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_log_clock(spark)
    return late_arrivals(read_table(spark, data_dir, LINES_TABLE))


def log_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_unique_hosts(log_table(spark, data_dir))


def log_daily_unique_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_unique_hosts_approx(log_table(spark, data_dir))


def log_top_404_endpoints(spark: SparkSession, data_dir: str, k: int = 10,
                          status: int = 404) -> DataFrame:
    return top_status_endpoints(log_table(spark, data_dir), k, status)


def log_hourly_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic_by_day(log_table(spark, data_dir))


def log_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_by_day(log_table(spark, data_dir))


def log_traffic_by_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_per_window(log_table(spark, data_dir), "10 minutes")


def log_unique_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts over the whole log, merged from daily sketches."""
    return distinct_hosts_over(daily_host_sketches(log_table(spark, data_dir)))


def log_error_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_share_by_day(log_table(spark, data_dir))


def log_endpoint_hits_approx_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return endpoint_hits_approx_top(log_table(spark, data_dir), k)


# --- the same results stated in SQL (DuckDB dialect), over the raw `access_lines` table ------------
# Each statement states a report's result independently of the Spark plan; the
# tests run it in DuckDB and compare the rows.

_REQUEST = r'"(\S+)\s(\S+)\s*(\S*)"\s*(\S*)\s*(\S*)'
_LOG_DATE = r"(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2})"

PARSED_LOG_SQL = f"""
WITH raw AS (
  SELECT line_id, file_name, value,
         regexp_extract(value, '{_REQUEST}', 4) AS status_text,
         regexp_extract(value, '{_REQUEST}', 5) AS size_text
  FROM access_lines
), log AS (
  SELECT line_id, file_name, value,
         regexp_extract(value, '^(\\S+)\\s', 1) AS host,
         regexp_extract(value, '{_REQUEST}', 1) AS method,
         regexp_extract(value, '{_REQUEST}', 2) AS endpoint,
         regexp_extract(value, '{_REQUEST}', 3) AS protocol,
         CASE WHEN regexp_full_match(status_text, '[0-9]{{3}}') THEN CAST(status_text AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS content_size,
         try_strptime(regexp_extract(value, '{_LOG_DATE}', 1), '%d/%b/%Y:%H:%M:%S') AS datetime
  FROM raw
)
"""

ACCESS_LOG_PARSE_SQL = PARSED_LOG_SQL + """
SELECT line_id, host, method, endpoint, protocol, status, content_size, datetime FROM log"""

PARSED_LOG_ROWS_SQL = PARSED_LOG_SQL + """
SELECT host, method, endpoint, protocol, status, content_size, datetime FROM log"""

PROTOCOL_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT protocol, count(*) AS requests FROM log GROUP BY protocol"""

STATUS_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT status, count(*) AS requests FROM log GROUP BY status
ORDER BY requests DESC, status ASC NULLS LAST"""

METHOD_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT method, count(*) AS requests FROM log GROUP BY method ORDER BY requests DESC, method"""

TOP_ENDPOINTS_BY_BYTES_SQL = PARSED_LOG_SQL + """
SELECT endpoint, CAST(sum(content_size) AS BIGINT) AS total_bytes FROM log GROUP BY endpoint
ORDER BY total_bytes DESC NULLS LAST, endpoint LIMIT 5"""

TOP_ENDPOINTS_BY_HITS_SQL = PARSED_LOG_SQL + """
SELECT endpoint, count(*) AS requests FROM log GROUP BY endpoint
ORDER BY requests DESC, endpoint LIMIT 5"""

BYTES_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM log GROUP BY day ORDER BY total_bytes DESC NULLS LAST, day ASC NULLS LAST"""

TOP_HOSTS_SQL = PARSED_LOG_SQL + """
SELECT host, count(*) AS requests FROM log GROUP BY host ORDER BY requests DESC, host LIMIT 5"""

TOP_HOURS_SQL = PARSED_LOG_SQL + """
SELECT CAST(hour(datetime) AS INTEGER) AS hour, CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM log GROUP BY 1 ORDER BY total_bytes DESC NULLS LAST, hour ASC NULLS LAST LIMIT 5"""

NOT_FOUND_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, count(*) AS requests FROM log WHERE status = 404
GROUP BY day ORDER BY day ASC NULLS LAST"""

PARSE_TIME_SQL = PARSED_LOG_SQL + """
SELECT line_id, datetime FROM log"""

PARSE_QUALITY_SQL = PARSED_LOG_SQL + """
SELECT count(*) AS lines,
       CAST(count_if(regexp_full_match(value, '\\s*')) AS BIGINT) AS blank_lines,
       CAST(count_if(host = '') AS BIGINT) AS no_host,
       CAST(count_if(method = '') AS BIGINT) AS no_request,
       CAST(count_if(status IS NULL) AS BIGINT) AS no_status,
       CAST(count_if(content_size IS NULL) AS BIGINT) AS no_size,
       CAST(count_if(datetime IS NULL) AS BIGINT) AS no_datetime
FROM log"""

DEDUP_LINES_SQL = """
SELECT value, min(line_id) AS first_line_id, count(*) AS copies FROM access_lines GROUP BY value"""

LATE_ARRIVALS_SQL = PARSED_LOG_SQL + """
, dated AS (
  SELECT file_name,
         CAST(try_strptime(regexp_extract(file_name, 'access_(\\d{4}-\\d{2}-\\d{2})\\.log', 1), '%Y-%m-%d') AS DATE) AS file_day,
         CAST(datetime AS DATE) AS log_day
  FROM log)
SELECT file_name, file_day, count(*) AS lines, CAST(count_if(log_day < file_day) AS BIGINT) AS late_lines
FROM dated GROUP BY file_name, file_day"""

DAILY_UNIQUE_HOSTS_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, count(DISTINCT host) AS hosts FROM log
WHERE datetime IS NOT NULL GROUP BY day ORDER BY day"""

TOP_404_ENDPOINTS_SQL = PARSED_LOG_SQL + """
SELECT endpoint, count(*) AS requests FROM log WHERE status = 404 GROUP BY endpoint
ORDER BY requests DESC, endpoint LIMIT 10"""

HOURLY_TRAFFIC_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM log WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY day, hour"""

STATUS_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, status, count(*) AS requests
FROM log WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY day, status ASC NULLS LAST"""

WINDOW_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT time_bucket(INTERVAL 10 minute, datetime) AS window_start, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS total_bytes
FROM log WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY window_start"""

ERROR_SHARE_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, count(*) AS requests,
       CAST(count_if(status >= 400 AND status < 500) AS BIGINT) AS client_errors,
       CAST(count_if(status >= 500) AS BIGINT) AS server_errors,
       round(CAST(count_if(status >= 400) AS DOUBLE) / count(*), 6) AS error_share
FROM log WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY day"""

STATUS_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT status, count(*) AS requests FROM log GROUP BY status"""
