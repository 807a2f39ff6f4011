"""What web users do over time: visits, returning users, and links that led nowhere.

Lines without a date, and those of anonymous users ('-' or no user id), belong to no visit and no user.
Requests are combined per user and span of time before anything is ordered, so a user who makes a third of
all requests costs no more than the time that the log covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import logfields as lf
from loglens.plans.access_log import PARSED_LOG_SQL, parse_log
from loglens.plans.visitors import WEB_TABLE, user_id
from loglens.session import use_log_clock
from loglens.sources.files import read_table


def known_visits(lines: DataFrame) -> DataFrame:
    """line_id, user_id, endpoint and datetime of the dated lines of users with an id."""
    named = lines.withColumn("user_id", user_id()).where("user_id <> '-'")
    return (parse_log(named, keep=("line_id", "user_id")).where(F.col("datetime").isNotNull())
            .select("line_id", "user_id", "endpoint", "datetime"))


def request_spans(lines: DataFrame, gap: int = 1800) -> DataFrame:
    """First and last request and number of requests of each user in each span of `gap` seconds.

    Requests within one span always belong to one visit, so visits can be made from spans alone.
    """
    line = F.struct("datetime", "line_id", "endpoint")
    return (known_visits(lines).groupBy("user_id", F.floor(F.unix_seconds("datetime") / gap).alias("span"))
            .agg(F.min(line).alias("first"), F.max(line).alias("last"), F.count(F.lit(1)).alias("n")))


def sessions(lines: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's requests cut into visits wherever more than `gap` seconds pass without one."""
    return sessions_from_spans(request_spans(lines, gap), gap)


def sessions_from_spans(spans: DataFrame, gap: int = 1800) -> DataFrame:
    """Visits from the spans of each user, put in order."""
    in_order = Window.partitionBy("user_id").orderBy("span")
    pause = F.unix_seconds("first.datetime") - F.unix_seconds(F.lag("last.datetime").over(in_order))
    numbered = (spans.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"))
            .select("user_id", F.col("first.datetime").alias("session_start"), F.col("last.datetime").alias("session_end"),
                    "requests", F.col("first.endpoint").alias("entry_page"), F.col("last.endpoint").alias("exit_page")))


def weekly_retention(lines: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many were active in it and in each later week.

    Weeks are named by their Monday. A week without any user of the cohort has no row.
    """
    weeks = known_visits(lines).select("user_id", F.trunc("datetime", "week").alias("week")).distinct()
    users = weeks.groupBy("user_id").agg(F.collect_list("week").alias("weeks"))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone is active in the first week.
    everyone = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", everyone)
            .select("cohort_week", "weeks_after", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("share")))


def broken_links(lines: DataFrame, status: int = 404) -> DataFrame:
    """Links that led to a page answered with `status`, with the page that holds them, most used first."""
    missed = parse_log(lines.withColumn("referrer", lf.referrer()), keep=("referrer",)).where(
        (F.col("status") == status) & ~F.col("referrer").isin("", "-"))
    return (missed.groupBy("referrer", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"), F.max("datetime").alias("last_seen"))
            .orderBy(F.desc("requests"), "referrer", "endpoint"))


# --- jobs over a data folder -----------------------------------------------

def _web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_log_clock(spark)
    return read_table(spark, data_dir, WEB_TABLE)


def web_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    return sessions(_web_lines(spark, data_dir), gap)


def web_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(_web_lines(spark, data_dir))


def web_broken_links(spark: SparkSession, data_dir: str, status: int = 404) -> DataFrame:
    return broken_links(_web_lines(spark, data_dir), status)


# --- the visits stated in SQL (DuckDB dialect), over the raw `web_lines` table ------------

WEB_SESSIONS_SQL = PARSED_LOG_SQL.replace("FROM access_lines", "FROM web_lines") + """
, visits AS (
  SELECT string_split(rtrim(value, ' '), ' ')[3] AS user_id, datetime, line_id, endpoint FROM log WHERE datetime IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN datetime - lag(datetime) OVER by_user <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM visits WHERE user_id <> '-'
  WINDOW by_user AS (PARTITION BY user_id ORDER BY datetime, line_id NULLS FIRST, endpoint)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY datetime, line_id NULLS FIRST, endpoint ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests,
       first(endpoint ORDER BY datetime, line_id NULLS FIRST, endpoint) AS entry_page,
       last(endpoint ORDER BY datetime, line_id NULLS FIRST, endpoint) AS exit_page
FROM numbered GROUP BY user_id, session"""
