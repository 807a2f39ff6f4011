"""Structured Streaming jobs over lines dropped into a spool folder.

Every job keeps a checkpoint, so a restart resumes where the last run
stopped: no file is ingested twice and no committed output is repeated.

- File sinks (text, Parquet, partitioned archive) are exactly-once through
  Spark's sink commit log; read them back with Spark, which honours it.
- Per-batch results (word counts, match counts, sequence files) are written
  from `foreachBatch` into one folder per batch id (see `batches`).
- Running totals use Spark's state store: a streaming aggregation in update
  mode emits the changed groups of every batch.

`run` starts a query and, with the default trigger, processes everything
available and stops; pass an interval such as '5 seconds' to keep it running.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.functions.text import contains_text
from loglens.plans.access_log import parse_log
from loglens.plans.journeys import request_spans, sessions_from_spans
from loglens.plans.prose import word_counts
from loglens.plans.visitors import user_id
from loglens.session import use_log_clock
from loglens.streaming.batches import (
    kept_attempt_paths,
    latest_per_key,
    parquet_writer,
    read_batches,
    write_batch_once,
)

PRINTED_SCHEMA = "file_name string, value string"
# Spark's default state store holds all rows in the executors' heap; this one keeps them on their disks.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(every: str) -> int:
    """'10 minutes' -> 600."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", every)
    if not m:
        raise ValueError(f"unsupported interval {every!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def floor_time(ts, every: str):
    """A timestamp rounded down to a multiple of the interval (from the epoch)."""
    step = interval_seconds(every)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / step) * step)


def run(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
        name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start a streaming write with a checkpoint.

    Without `trigger`, process all available input in as many micro-batches as
    the source allows, then stop (and wait for it when `wait`). With an
    interval, run a micro-batch every interval until stopped.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    query = w.start()
    if wait and trigger is None:
        query.awaitTermination()
    return query


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait until a running query has processed all input available now, then stop it.

    Stopping between micro-batches leaves the checkpoint at the last committed
    batch, so the next start resumes there.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# --- stateless transforms ----------------------------------------------------

def keep_matching(lines: DataFrame, text: str = "KBDOC") -> DataFrame:
    """Lines that contain `text` as a literal, case-sensitive substring."""
    return lines.where(contains_text("value", text))


def time_buckets(lines: DataFrame, time_col: str | None = None,
                 every: str = "10 minutes") -> DataFrame:
    """Tag lines with day (yy-MM-dd), hm (HHmm) and sec (ss) folders of their time
    rounded down to the bucket. Without a time column, the arrival time is used.

    The rounding is explicit rather than Spark's window(), which filters out rows
    whose time is NULL; here such a line is kept, with NULL folder values.
    """
    ts = F.col(time_col) if time_col else F.current_timestamp()
    bucket = floor_time(ts, every)
    return lines.select(
        "value",
        F.date_format(bucket, "yy-MM-dd").alias("day"),
        F.date_format(bucket, "HHmm").alias("hm"),
        F.date_format(bucket, "ss").alias("sec"),
    )


# --- sinks -------------------------------------------------------------------

def to_text(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Save the `value` of every line as plain text files."""
    return run(lines.select("value").writeStream.format("text").option("path", out),
               checkpoint, trigger)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each batch as one compressed text."""
    for batch in batches:
        yield pa.record_batch({"text": [zlib.compress(b"".join(batch["line"].to_pylist()))]})


def to_console(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Print every new line with its file at each interval, whole and once, and keep what was printed under `out`.

    Each micro-batch is stored first and printed from there a part at a time, so a large one needs no memory on the
    driver, and a batch that was already printed is not printed again after a restart. The text reaches the driver
    compressed. The query runs until stopped.
    """
    def show(batch: DataFrame, target: str) -> None:
        batch.select("file_name", "value").write.mode("error").parquet(target)
        stored = batch.sparkSession.read.schema(PRINTED_SCHEMA).parquet(target)
        lines = stored.select(F.concat("file_name", F.lit(": "), "value", F.lit("\n")).cast("binary").alias("line"))
        for row in lines.mapInArrow(_compressed, "text binary").toLocalIterator():
            print(zlib.decompress(row["text"]).decode("utf-8", "replace"), end="")

    return run(lines.writeStream.foreachBatch(write_batch_once(out, show)), checkpoint, trigger, wait=False)


def read_printed(spark: SparkSession, out: str) -> DataFrame:
    """The lines that `to_console` printed so far."""
    return read_batches(spark, out, PRINTED_SCHEMA).select("file_name", "value")


def to_parquet(rows: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
               partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append every row to a Parquet table folder."""
    writer = rows.writeStream.format("parquet").option("path", out)
    return run(writer.partitionBy(*partition_by) if partition_by else writer, checkpoint, trigger)


def to_time_bucket_archive(lines: DataFrame, out: str, checkpoint: str, time_col: str | None = None,
                           every: str = "10 minutes", trigger: str | None = None) -> StreamingQuery:
    """Archive lines as text under day=/hm=/sec= folders of their time bucket."""
    use_log_clock(lines.sparkSession)
    # Brought together by bucket, a micro-batch adds one file to each, not one from every task.
    tagged = time_buckets(lines, time_col, every).repartition("day", "hm", "sec")
    writer = tagged.writeStream.format("text").partitionBy("day", "hm", "sec").option("path", out)
    return run(writer, checkpoint, trigger)


def read_time_bucket_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archive with its folder values kept as text ('0010' stays '0010')."""
    return spark.read.schema("value string, day string, hm string, sec string").text(out)


def to_sequence_files(lines: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Archive lines as SequenceFile records: key the batch time in milliseconds,
    value the UTF-8 bytes of the line."""

    def write(batch: DataFrame, target: str) -> None:
        records = batch.select(F.unix_millis(F.current_timestamp()).alias("key"),
                               F.encode("value", "UTF-8").alias("body"))
        records.rdd.map(lambda r: (r[0], bytearray(r[1]))).saveAsSequenceFile(target)

    return run(lines.writeStream.foreachBatch(write_batch_once(out, write)), checkpoint, trigger)


def read_sequence_files(spark: SparkSession, out: str) -> DataFrame:
    """The bodies of every committed batch of a SequenceFile archive."""
    paths = kept_attempt_paths(spark, out)
    if not paths:
        return spark.createDataFrame([], "body binary")
    records = spark.sparkContext.sequenceFile(",".join(paths))
    return spark.createDataFrame(records.map(lambda kv: (bytes(kv[1]),)), "body binary")


# --- per-batch aggregates ------------------------------------------------------

def batch_word_counts(lines: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own, per source file."""
    writer = parquet_writer(lambda b: word_counts(b, keys=("file_name",)))
    return run(lines.writeStream.foreachBatch(write_batch_once(out, writer)), checkpoint, trigger)


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "file_name string, word string, occurrences bigint")


def batch_match_counts(lines: DataFrame, out: str, checkpoint: str, text: str = "KBDOC",
                       trigger: str | None = None) -> StreamingQuery:
    """Lines containing `text` in each micro-batch, per source file (0 when none)."""
    writer = parquet_writer(lambda b: b.groupBy("file_name").agg(
        F.count_if(contains_text("value", text)).cast("bigint").alias("lines")))
    return run(lines.writeStream.foreachBatch(write_batch_once(out, writer)), checkpoint, trigger)


def read_batch_match_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "file_name string, lines bigint")


# --- running aggregates (state store) -----------------------------------------

def _update_sink(agg: DataFrame, out: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(
        write_batch_once(out, parquet_writer(lambda b: b)))
    return run(writer, checkpoint, trigger)


def running_status_totals(lines: DataFrame, out: str, checkpoint: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Requests per HTTP status over everything seen so far, kept in state."""
    totals = (parse_log(lines).groupBy("status")
              .agg(F.count(F.lit(1)).alias("requests")))
    return _update_sink(totals, out, checkpoint, trigger)


def read_status_totals(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "status int, requests bigint")
    return latest_per_key(rows, ["status"], ["requests"])


def window_totals(lines: DataFrame, out: str, checkpoint: str, every: str = "10 minutes",
                  trigger: str | None = None) -> StreamingQuery:
    """Requests and bytes per window of log time, however late a line arrives.

    No watermark is set, so late lines always update their window; the state
    holds one row per window, which grows with the time span, not the volume.
    """
    use_log_clock(lines.sparkSession)
    parsed = parse_log(lines).where(F.col("datetime").isNotNull())
    totals = (parsed.groupBy(F.window("datetime", every).alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), F.try_sum("content_size").alias("total_bytes"))
              .select(F.col("w.start").alias("window_start"), "requests", "total_bytes"))
    return _update_sink(totals, out, checkpoint, trigger)


def read_window_totals(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "window_start timestamp, requests bigint, total_bytes bigint")
    return latest_per_key(rows, ["window_start"], ["requests", "total_bytes"])


def ingest_access_logs(lines: DataFrame, out: str, checkpoint: str,
                       trigger: str | None = None, by_day: bool = False) -> StreamingQuery:
    """Parse every new log line and append it to a Parquet table, with `by_day` in a folder for each log day."""
    use_log_clock(lines.sparkSession)
    parsed = parse_log(lines)
    if by_day:
        return to_parquet(parsed.withColumn("day", F.to_date("datetime")), out, checkpoint, trigger, ("day",))
    return to_parquet(parsed, out, checkpoint, trigger)


def running_visits(lines: DataFrame, out: str, checkpoint: str, gap: int = 1800, trigger: str | None = None) -> StreamingQuery:
    """Keep each web user's visits current while lines (line_id, value) arrive, however late.

    The state holds one row for each span of `gap` seconds in which a user was active, not the lines. A late line changes
    its span only; visits are made from the spans when they are read, so it can also join two of them.
    """
    use_log_clock(lines.sparkSession)
    return _update_sink(request_spans(lines, gap), out, checkpoint, trigger)


def read_visits(spark: SparkSession, out: str, gap: int = 1800) -> DataFrame:
    """The visits so far, also while the stream runs."""
    line = "struct<datetime:timestamp,line_id:bigint,endpoint:string>"
    rows = read_batches(spark, out, f"user_id string, span bigint, first {line}, last {line}, n bigint")
    return sessions_from_spans(latest_per_key(rows, ["user_id", "span"], ["first", "last", "n"]), gap)


# --- streams joined with each other -----------------------------------------

@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a state store of its own."""
    unset = [key for key in DISK_STATE if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def requests_with_accounts(lines: DataFrame, accounts: DataFrame, out: str, checkpoint: str, wait: str = "1 day",
                           trigger: str | None = None) -> StreamingQuery:
    """Append the account holder's name to each request (line_id, value), whichever of the two arrives first.

    A line waits for its account no longer than `wait` and is then forgotten; accounts, of which there are few, are kept.
    Equal account rows are one record. Waiting lines lie on the executors' disks, so their number is not bound by memory.
    """
    arrived = F.current_timestamp()
    records = (accounts.withColumn("known_at", arrived).withWatermark("known_at", "0 seconds").dropDuplicates(accounts.columns)
               .select(F.col("user_id").alias("holder"), "first_name", "last_name", "known_at"))
    requests = (lines.select("line_id", user_id().alias("user_id")).where("user_id IS NOT NULL")
                .withColumn("asked_at", arrived).withWatermark("asked_at", "0 seconds"))
    in_time = F.expr(f"user_id = holder AND known_at <= asked_at + INTERVAL {wait}")
    joined = requests.join(records, in_time).select("line_id", "user_id", "first_name", "last_name")
    with state_on_disk(lines.sparkSession):
        return to_parquet(joined, out, checkpoint, trigger)
