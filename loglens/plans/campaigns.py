"""Ad-campaign jobs over tab-separated ad events.

The file has nine fields per line: keyword, campaign, day, time_of_day, site,
action, cpc, country and placement. The loading schema declares action and
cpc as INT; a value that is not a 32-bit integer (after surrounding spaces)
becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.numbers import padded_int
from loglens.functions.text import full_match
from loglens.operators.relational import describe_schema
from loglens.session import fresh_path
from loglens.sources.files import read_table, scan_delimited_typed, sink_delimited

CAMPAIGNS_TABLE = "campaigns"

# Declared schema of an ad-event file, in file order.
CAMPAIGN_SCHEMA = ("keyword string, campaign string, day string, time_of_day string, site string, "
                   "action int, cpc int, country string, placement string")

# Columns kept by the export, in their stored order (country is dropped).
EXPORT_COLUMNS = ("campaign", "day", "time_of_day", "keyword", "site", "placement", "action", "cpc")
EXPORT_SCHEMA = ("campaign string, day string, time_of_day string, keyword string, site string, "
                 "placement string, action int, cpc int")


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ad events with the declared schema; invalid integers become NULL."""
    return scan_delimited_typed(spark, path, CAMPAIGN_SCHEMA, "\t")


def export_campaigns(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Store the reordered columns of every event as tab-separated text; read it back."""
    sink_delimited(events.select(*EXPORT_COLUMNS), target, "\t")
    return scan_delimited_typed(spark, target, EXPORT_SCHEMA, "\t")


def events_in_country(events: DataFrame, country: str = "USA") -> DataFrame:
    """Events whose country equals the value exactly."""
    return events.where(F.col("country") == F.lit(country))


def events_with_keyword(events: DataFrame, pattern: str = "surf.*") -> DataFrame:
    """Events whose whole keyword matches the regular expression."""
    return events.where(full_match("keyword", pattern))


def clicks_by_keyword(events: DataFrame) -> DataFrame:
    """Events, clicks (action 1) and summed cost of clicks per keyword as written."""
    action = padded_int("action")
    cpc = padded_int("cpc")
    return events.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(action == 1).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(action == 1, cpc)), F.lit(0)).cast("bigint").alias("click_cost"),
    )


def spend_to_date(events: DataFrame) -> DataFrame:
    """Clicks and their cost per campaign and day, and the campaign's cost up to that day; undated events are left out."""
    clicked = padded_int("action") == 1
    days = events.where(F.col("day").isNotNull()).groupBy("campaign", "day").agg(
        F.count_if(clicked).alias("clicks"),
        F.coalesce(F.sum(F.when(clicked, padded_int("cpc"))), F.lit(0)).cast("bigint").alias("click_cost"))
    return days.withColumn("cost_to_date", F.sum("click_cost").over(Window.partitionBy("campaign").orderBy("day")))


# --- jobs --------------------------------------------------------------------

def campaigns_scan_typed(spark: SparkSession, path: str) -> DataFrame:
    return read_campaigns(spark, path)


def describe_campaigns_schema(spark: SparkSession, path: str) -> DataFrame:
    return describe_schema(spark, read_campaigns(spark, path))


def campaign_export(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "campaign-export")
    return export_campaigns(spark, read_campaigns(spark, path), target)


def campaign_usa_events(spark: SparkSession, data_dir: str, country: str = "USA") -> DataFrame:
    return events_in_country(read_table(spark, data_dir, CAMPAIGNS_TABLE), country)


def campaign_surf_keywords(spark: SparkSession, data_dir: str, pattern: str = "surf.*") -> DataFrame:
    return events_with_keyword(read_table(spark, data_dir, CAMPAIGNS_TABLE), pattern)


def campaign_spend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_to_date(read_table(spark, data_dir, CAMPAIGNS_TABLE))


def campaign_clicks_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_by_keyword(read_table(spark, data_dir, CAMPAIGNS_TABLE))


# --- the same results stated in SQL (DuckDB dialect), over the `campaigns` table ---------------------

_INT = "CASE WHEN regexp_full_match({c}, ' *-?[0-9]+ *') THEN TRY_CAST(trim({c}) AS INTEGER) END"

TYPED_CAMPAIGNS_SQL = f"""
WITH lines AS (
  SELECT string_split(concat_ws(chr(9), coalesce(keyword, ''), coalesce(campaign, ''), coalesce(day, ''),
           coalesce(time_of_day, ''), coalesce(site, ''), coalesce(action, ''), coalesce(cpc, ''),
           coalesce(country, ''), coalesce(placement, '')), chr(9)) AS f
  FROM campaigns),
typed AS (
  SELECT nullif(f[1], '') AS keyword, nullif(f[2], '') AS campaign, nullif(f[3], '') AS day,
         nullif(f[4], '') AS time_of_day, nullif(f[5], '') AS site,
         {_INT.format(c="f[6]")} AS action, {_INT.format(c="f[7]")} AS cpc,
         nullif(f[8], '') AS country, nullif(f[9], '') AS placement
  FROM lines)
"""

CAMPAIGNS_SCAN_SQL = TYPED_CAMPAIGNS_SQL + "SELECT * FROM typed"

CAMPAIGN_EXPORT_SQL = TYPED_CAMPAIGNS_SQL + """
SELECT campaign, day, time_of_day, keyword, site, placement, action, cpc FROM typed"""

CAMPAIGN_SCHEMA_SQL = """
SELECT CAST(position AS INTEGER) AS position, col_name, data_type FROM (VALUES
  (1, 'keyword', 'string'), (2, 'campaign', 'string'), (3, 'day', 'string'), (4, 'time_of_day', 'string'),
  (5, 'site', 'string'), (6, 'action', 'int'), (7, 'cpc', 'int'), (8, 'country', 'string'),
  (9, 'placement', 'string')) t(position, col_name, data_type)"""

USA_EVENTS_SQL = "SELECT * FROM campaigns WHERE country = 'USA'"

SURF_KEYWORDS_SQL = "SELECT * FROM campaigns WHERE regexp_full_match(keyword, 'surf.*')"

CLICKS_BY_KEYWORD_SQL = f"""
WITH typed AS (SELECT keyword, {_INT.format(c="action")} AS action, {_INT.format(c="cpc")} AS cpc FROM campaigns)
SELECT keyword, count(*) AS events, CAST(count_if(action = 1) AS BIGINT) AS clicks,
       CAST(coalesce(sum(CASE WHEN action = 1 THEN cpc END), 0) AS BIGINT) AS click_cost
FROM typed GROUP BY keyword"""
