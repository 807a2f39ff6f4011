"""Streaming jobs over a spool folder, each run until the folder is drained.

Each job wires a spool source to a sink with a checkpoint, processes every
file present (one micro-batch per file where per-batch results matter),
stops, and returns what the sink holds, read back with Spark. Run them again
with the same checkpoint and output to pick up files added since: nothing
already processed is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.plans.access_log import LOG_SCHEMA
from loglens.session import fresh_path, use_log_clock
from loglens.streaming import jobs
from loglens.streaming.spool import spool_events, spool_lines

# Schema of spooled events: a line body with its arrival-time header.
ARRIVAL_EVENT_SCHEMA = "value string, arrived_at timestamp"
# Schema of spooled web-log events.
WEB_EVENT_SCHEMA = "line_id bigint, value string"


def _paths(spark: SparkSession, out: str | None, checkpoint: str | None, label: str):
    return out or fresh_path(spark, label), checkpoint or fresh_path(spark, f"{label}-checkpoint")


def stream_kbdoc_filter(spark: SparkSession, spool: str, text: str = "KBDOC",
                        out: str | None = None, checkpoint: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Kept lines with their file name. The result does not depend on batch
    boundaries, so by default each micro-batch takes every file available."""
    out, checkpoint = _paths(spark, out, checkpoint, "kbdoc-lines")
    lines = spool_lines(spark, spool, files_per_batch=files_per_batch)
    jobs.to_parquet(jobs.keep_matching(lines, text), out, checkpoint)
    return spark.read.schema("file_name string, value string").parquet(out)


def stream_kbdoc_batch_counts(spark: SparkSession, spool: str, text: str = "KBDOC",
                              out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Matching lines per micro-batch (one file each), 0 when none match."""
    out, checkpoint = _paths(spark, out, checkpoint, "kbdoc-counts")
    jobs.batch_match_counts(spool_lines(spark, spool, files_per_batch=1), out, checkpoint, text)
    return jobs.read_batch_match_counts(spark, out).select("file_name", "lines")


def stream_kbdoc_text_sink(spark: SparkSession, spool: str, text: str = "KBDOC",
                           out: str | None = None, checkpoint: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Kept lines saved as plain text files, read back."""
    out, checkpoint = _paths(spark, out, checkpoint, "kbdoc-text")
    lines = spool_lines(spark, spool, files_per_batch=files_per_batch)
    jobs.to_text(jobs.keep_matching(lines, text), out, checkpoint)
    return spark.read.option("lineSep", "\n").text(out)


def stream_word_count(spark: SparkSession, spool: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Word counts of each micro-batch (one file each), not carried across batches."""
    out, checkpoint = _paths(spark, out, checkpoint, "batch-words")
    jobs.batch_word_counts(spool_lines(spark, spool, files_per_batch=1), out, checkpoint)
    return jobs.read_batch_word_counts(spark, out).select("file_name", "word", "occurrences")


def spool_with_file_header(spark: SparkSession, spool: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Every line of every spool file once, tagged with its file name."""
    out, checkpoint = _paths(spark, out, checkpoint, "spool-lines")
    jobs.to_parquet(spool_lines(spark, spool), out, checkpoint)
    return spark.read.schema("file_name string, value string").parquet(out)


def stream_access_log_ingest(spark: SparkSession, spool: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Parsed log lines appended to a Parquet table, read back."""
    use_log_clock(spark)
    out, checkpoint = _paths(spark, out, checkpoint, "log-table")
    jobs.ingest_access_logs(spool_lines(spark, spool).select("value"), out, checkpoint)
    return spark.read.schema(LOG_SCHEMA).parquet(out)


def stream_log_window_counts(spark: SparkSession, spool: str, every: str = "10 minutes",
                             out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Requests and bytes per window of log time, late lines included."""
    use_log_clock(spark)
    out, checkpoint = _paths(spark, out, checkpoint, "log-windows")
    jobs.window_totals(spool_lines(spark, spool).select("value"), out, checkpoint, every)
    return jobs.read_window_totals(spark, out)


def stream_log_status_totals(spark: SparkSession, spool: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Running requests per status over all lines so far."""
    out, checkpoint = _paths(spark, out, checkpoint, "status-totals")
    jobs.running_status_totals(spool_lines(spark, spool).select("value"), out, checkpoint)
    return jobs.read_status_totals(spark, out)


def stream_bucketed_archive(spark: SparkSession, spool: str, time_col: str | None = "arrived_at",
                            every: str = "10 minutes", out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Spooled events archived as text under time-bucket folders, read back.

    Events are JSON lines with the line body and its arrival time; with
    `time_col=None` the processing time is used instead.
    """
    use_log_clock(spark)
    out, checkpoint = _paths(spark, out, checkpoint, "bucket-archive")
    events = spool_events(spark, spool, ARRIVAL_EVENT_SCHEMA)
    jobs.to_time_bucket_archive(events, out, checkpoint, time_col, every)
    return jobs.read_time_bucket_archive(spark, out)


def stream_sequence_archive(spark: SparkSession, spool: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Spooled lines archived as SequenceFile bodies, read back."""
    out, checkpoint = _paths(spark, out, checkpoint, "sequence-archive")
    jobs.to_sequence_files(spool_lines(spark, spool), out, checkpoint)
    return jobs.read_sequence_files(spark, out)


def stream_console_lines(spark: SparkSession, spool: str, interval: str = "5 seconds", out: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Watch a spool folder on the console until all files there are read; returns what was printed."""
    out, checkpoint = _paths(spark, out, checkpoint, "console")
    jobs.drain_and_stop(jobs.to_console(spool_lines(spark, spool, files_per_batch), out, checkpoint, interval))
    return jobs.read_printed(spark, out)


def stream_web_visits(spark: SparkSession, spool: str, gap: int = 1800, out: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Visits of web users, kept current over spooled events (line_id, value)."""
    out, checkpoint = _paths(spark, out, checkpoint, "visits")
    jobs.running_visits(spool_events(spark, spool, WEB_EVENT_SCHEMA, files_per_batch), out, checkpoint, gap)
    return jobs.read_visits(spark, out, gap)


def stream_requests_with_accounts(spark: SparkSession, requests: str, accounts: str, account_schema: str, wait: str = "1 day",
                                  out: str | None = None, checkpoint: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Web requests with the names of account holders, from two spool folders that both keep filling."""
    out, checkpoint = _paths(spark, out, checkpoint, "named-requests")
    holders = spool_events(spark, accounts, account_schema, files_per_batch).drop("file_name")
    jobs.requests_with_accounts(spool_events(spark, requests, WEB_EVENT_SCHEMA, files_per_batch), holders, out, checkpoint, wait)
    return spark.read.schema("line_id bigint, user_id string, first_name string, last_name string").parquet(out)


def spool_to_archive(spark: SparkSession, spool: str, out: str, checkpoint: str,
                     trigger: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Archive (file_name, value) of every spooled line to Parquet.

    With the default trigger the call drains the folder and stops; with an
    interval (such as '5 seconds') it keeps running until stopped. Starting it
    again with the same checkpoint resumes after the last committed batch.
    """
    lines = spool_lines(spark, spool, files_per_batch=files_per_batch)
    return jobs.to_parquet(lines, out, checkpoint, trigger)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("file_name string, value string").parquet(out)


# --- the same results stated in SQL (DuckDB dialect), over the tables the spool files come from ---------

BUCKETED_ARCHIVE_SQL = """
WITH t AS (SELECT value, time_bucket(INTERVAL 10 minute, timezone('UTC', arrived_at)) AS b FROM access_lines)
SELECT value, strftime(b, '%y-%m-%d') AS day, strftime(b, '%H%M') AS hm, strftime(b, '%S') AS sec FROM t"""

SEQUENCE_BODIES_SQL = "SELECT encode(value) AS body FROM access_lines"

ARCHIVED_LINES_SQL = "SELECT file_name, value FROM access_lines"

NAMED_REQUESTS_SQL = """
SELECT line_id, a.user_id, first_name, last_name
FROM (SELECT line_id, string_split(rtrim(value, ' '), ' ')[3] AS user_id FROM web_lines) w JOIN (SELECT DISTINCT * FROM accounts) a USING (user_id)"""
