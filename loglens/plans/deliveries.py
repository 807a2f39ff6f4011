"""Load delivered log files into a request store: every line once, unreadable lines set aside, a receipt for each file.

Each load writes its own folder under `store`, `quarantine` and, last of all, `receipts`. Readers keep the
loads that have a receipt, so one that was broken off leaves nothing behind and can be run again.

The store has a folder for each log day. Equal lines have equal dates, so a load is compared with its own days only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.access_log import LINES_TABLE, LOG_SCHEMA, PARSED_LOG_SQL, parse_log
from loglens.session import fresh_path, use_log_clock
from loglens.sources.files import read_table

STORE_SCHEMA = f"line_id bigint, file_name string, {LOG_SCHEMA}, digest string, day date"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, value string"
RECEIPT_SCHEMA = "file_name string, lines bigint, loaded bigint, repeated bigint, rejected bigint"

_UNREADABLE = "coalesce(host, '') = '' OR coalesce(method, '') = '' OR status IS NULL OR datetime IS NULL"


def _part(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, load string").parquet(f"{folder}/{name}")
    except AnalysisException:  # nothing was loaded yet
        return spark.createDataFrame([], f"{schema}, load string")


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    """For every loaded file, its lines and how many were loaded, repeated or rejected."""
    return _part(spark, folder, "receipts", RECEIPT_SCHEMA).drop("load")


def _finished(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    loads = _part(spark, folder, "receipts", RECEIPT_SCHEMA).select("load").distinct()
    return _part(spark, folder, name, schema).join(loads, "load", "left_semi").drop("load")


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed requests, each distinct line once."""
    return _finished(spark, folder, "store", STORE_SCHEMA)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines without a host, request, status or date, as they were delivered."""
    return _finished(spark, folder, "quarantine", QUARANTINE_SCHEMA)


def load_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Load the files in `lines` (line_id, file_name, value) that have no receipt yet; return all receipts.

    Of equal lines, the one with the smallest line_id is stored, unless an earlier load has stored one. Files are
    taken as complete: lines that arrive for a file after its load are left out. One load runs at a time.
    """
    spark = lines.sparkSession
    use_log_clock(spark)
    known = receipts(spark, folder).select(F.col("file_name").alias("known"))
    new = lines.join(known, F.col("file_name").eqNullSafe(F.col("known")), "left_anti")
    if new.isEmpty():
        return receipts(spark, folder)
    load = uuid.uuid4().hex
    store, quarantine = (f"{folder}/{name}/load={load}" for name in ("store", "quarantine"))

    staged = fresh_path(spark, "parsed-delivery")
    parse_log(new, keep=("line_id", "file_name", "value")).withColumn("day", F.to_date("datetime")).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    parsed.where(_UNREADABLE).select("line_id", "file_name", "value").write.parquet(quarantine)
    readable = parsed.where(f"NOT ({_UNREADABLE})").withColumn("digest", F.sha2("value", 256)).drop("value")
    # Copies are combined before the shuffle, however many there are.
    first = (readable.groupBy("day", "digest")
             .agg(F.min(F.struct(*[c for c in readable.columns if c not in ("day", "digest")])).alias("line")))
    days = [row["day"] for row in readable.select("day").distinct().collect()]
    known = stored_requests(spark, folder).where(F.col("day").isin(days)).select("day", "digest")
    (first.join(known, ["day", "digest"], "left_anti").select("line.*", "digest", "day").hint("rebalance", "day")
     .write.partitionBy("day").parquet(store))

    def per_file(rows: DataFrame, name: str) -> DataFrame:
        counts = {c: F.count(F.lit(1)) if c == name else F.lit(0).cast("bigint") for c in ("lines", "loaded", "rejected")}
        return rows.groupBy("file_name").agg(*[count.alias(c) for c, count in counts.items()])

    counted = (per_file(parsed, "lines").unionByName(per_file(spark.read.schema(STORE_SCHEMA).parquet(store), "loaded"))
               .unionByName(per_file(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine), "rejected")))
    (counted.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("lines", "loaded", "rejected")])
     .select("file_name", "lines", "loaded", (F.col("lines") - F.col("loaded") - F.col("rejected")).alias("repeated"), "rejected")
     .write.parquet(f"{folder}/receipts/load={load}"))
    return receipts(spark, folder)


def access_log_delivery_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, LINES_TABLE).select("line_id", "file_name", "value")
    return load_deliveries(lines, folder or fresh_path(spark, "deliveries"))


# --- the receipts stated in SQL (DuckDB dialect), over the raw `access_lines` table ------------

DELIVERY_RECEIPTS_SQL = PARSED_LOG_SQL + """
, judged AS (
  SELECT line_id, file_name, value,
         coalesce(host, '') = '' OR coalesce(method, '') = '' OR status IS NULL OR datetime IS NULL AS unreadable
  FROM log
), placed AS (
  SELECT file_name, unreadable, row_number() OVER (PARTITION BY unreadable, value ORDER BY line_id NULLS FIRST, file_name NULLS FIRST) AS copy
  FROM judged)
SELECT file_name, count(*) AS lines, count_if(NOT unreadable AND copy = 1)::BIGINT AS loaded,
       count_if(NOT unreadable AND copy > 1)::BIGINT AS repeated, count_if(unreadable)::BIGINT AS rejected
FROM placed GROUP BY file_name"""
