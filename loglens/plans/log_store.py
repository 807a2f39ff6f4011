"""A request store that log streams append to, and the merge of the many small files they leave.

    streamed/day=.../               written by `ingest_access_logs(..., by_day=True)`
    merged/merge=.../day=.../piece=.../   the rows of small files in large ones
    merges/merge=.../               one record file that names the files whose rows have moved

A merge counts once its record exists, and a record is a single file, which appears all at once. Readers look at the
records first: they leave out files that a record names, and merges without one. So they find every row exactly once
while a merge runs and after one that broke off. Nothing is deleted; `replaced_files` tells what no reader needs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logfields import day_text
from loglens.plans.access_log import LOG_SCHEMA, PARSED_LOG_SQL
from loglens.session import fresh_path, use_log_clock

TARGET_BYTES = 128 * 1024 * 1024


def _file() -> Column:
    """The end of a file's path, with its day, as task files of one write share their name between days."""
    return F.substring_index("_metadata.file_path", "/", -3)


def replaced_files(spark: SparkSession, store: str) -> DataFrame:
    """(merge, file) of the files whose rows a finished merge has copied, each as the end of its path."""
    schema = "file string, merge string"
    try:
        return spark.read.schema(schema).json(f"{store}/merges")
    except AnalysisException:  # nothing was merged yet
        return spark.createDataFrame([], schema)


def _current_rows(spark: SparkSession, store: str) -> DataFrame:
    """All rows with their day, and the file, its size and whether a stream wrote it."""
    # One name for each file, as in Spark's own listing. Filters on names skip whole files.
    moved = replaced_files(spark, store).collect()
    names, merges = [row["file"] for row in moved], sorted({row["merge"] for row in moved})

    def part(folder: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{store}/{folder}").where(~_file().isin(names))

    def described(rows: DataFrame, streamed: bool) -> DataFrame:
        return rows.select("*", _file().alias("file"), F.col("_metadata.file_size").alias("bytes"),
                           F.col("_metadata.row_index").alias("place"), F.lit(streamed).alias("streamed"))

    rows = described(part("streamed", f"{LOG_SCHEMA}, day date"), True)
    if merges:
        merged = part("merged", f"{LOG_SCHEMA}, merge string, day date, piece int").where(F.col("merge").isin(merges))
        rows = rows.unionByName(described(merged, False).drop("merge", "piece"))
    return rows


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """Every parsed request of the store with its `day`, also while files are merged."""
    use_log_clock(spark)
    return _current_rows(spark, store).drop("file", "bytes", "place", "streamed")


def files_per_day(spark: SparkSession, store: str) -> DataFrame:
    """Requests of each day (yyyy/MM/dd; NULL for those without a date) and the number of files that hold them."""
    use_log_clock(spark)
    files = _current_rows(spark, store).groupBy("day", "file").agg(F.count(F.lit(1)).alias("requests"))
    return files.groupBy(day_text("day").alias("day")).agg(F.sum("requests").alias("requests"), F.count("file").alias("files"))


def _files_to_merge(spark: SparkSession, store: str, target_bytes: int) -> DataFrame:
    """(day, file, rows, pieces) of the files to merge, with the number of files that the day's rows go into.

    A day that fits into one file is brought into one. Of a larger day, files under half the target are merged once
    a stream has added one, so that a merge leaves nothing for the next.
    """
    files = (_current_rows(spark, store).groupBy("day", "file", "bytes", "streamed").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("small", F.col("bytes") < target_bytes / 2))
    day = Window.partitionBy("day")
    fits = F.sum("bytes").over(day) <= target_bytes
    grown = F.col("small") & F.max(F.col("small") & F.col("streamed")).over(day)
    chosen = files.withColumn("chosen", fits | grown).where("chosen")
    return (chosen.withColumn("pieces", F.ceil(F.sum("bytes").over(day) / target_bytes).cast("int"))
            .withColumn("together", F.count("file").over(day)).where("together > 1").select("day", "file", "rows", "pieces"))


def merge_small_files(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files until each day has one file, or files of about `target_bytes`; return how many files were merged.

    Streams may go on writing meanwhile, but only one merge may run at a time. One that broke off is run again.
    """
    use_log_clock(spark)
    total = 0
    while True:  # files shrink when merged, so that a day may fit into one file only after a first merge
        listed = fresh_path(spark, "files-to-merge")
        _files_to_merge(spark, store, target_bytes).write.parquet(listed)
        chosen = spark.read.parquet(listed)
        days = chosen.groupBy("day").agg(F.first("pieces").alias("pieces"), F.sum("rows").alias("rows"))
        size = days.agg(F.sum("pieces").alias("files"), F.sum("rows").alias("rows")).first()
        if not size["files"]:
            return total
        names = [row["file"] for row in chosen.select("file").collect()]
        merge = uuid.uuid4().hex
        target = f"{store}/merged/merge={merge}"

        pieces = days.select(F.col("day").alias("of"), "pieces")
        rows = _current_rows(spark, store).where(F.col("file").isin(names))
        placed = (rows.join(pieces, F.col("day").eqNullSafe(F.col("of")))
                  .withColumn("piece", F.pmod(F.xxhash64("file", "place"), "pieces").cast("int"))
                  .drop("file", "bytes", "place", "streamed", "of", "pieces"))
        # In order of time, reports on some hours skip most of a file.
        (placed.repartition(size["files"], "day", "piece").sortWithinPartitions("day", "piece", "datetime")
         .write.partitionBy("day", "piece").parquet(target))

        written = spark.read.schema(LOG_SCHEMA).parquet(target).count()
        if written != size["rows"]:
            raise RuntimeError(f"merge {merge} wrote {written} rows of {size['rows']}; the store is unchanged")
        chosen.select("file").coalesce(1).write.json(f"{store}/merges/merge={merge}")
        total += len(names)


def log_store_compaction(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the store's small files; return each day's requests and files."""
    merge_small_files(spark, store, target_bytes)
    return files_per_day(spark, store)


# --- the days of a merged store in SQL (DuckDB dialect), where each fits into one file -----------

MERGED_DAYS_SQL = PARSED_LOG_SQL + """
SELECT strftime(datetime, '%Y/%m/%d') AS day, count(*) AS requests, 1::BIGINT AS files FROM log GROUP BY 1"""
