"""Streaming sources: a watched spool folder, event files with headers, a socket.

A spool folder is the scalable ingestion path: Spark lists new files each
micro-batch, records every file it has taken in the checkpoint, and never
ingests a file twice, across restarts too. Lines are split only at '\\n'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark skips files that are older than the newest one by more than this; its own default is a week.
ANY_FILE_AGE = "36500d"


def spool_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                max_file_age: str = ANY_FILE_AGE) -> DataFrame:
    """New files of a folder as a stream of (file_name, value) lines.

    `file_name` is the base name of the file each line came from (the
    file-header tag). `files_per_batch` caps how many files one micro-batch
    takes; files are taken oldest first. Files count however old their
    modification time is, unless `max_file_age` sets a bound.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")


def spool_events(spark: SparkSession, folder: str, schema: str | T.StructType,
                 files_per_batch: int | None = None, max_file_age: str = ANY_FILE_AGE) -> DataFrame:
    """New JSON-lines event files (a body plus header fields) as a stream."""
    reader = spark.readStream.format("json").schema(schema).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder).withColumn("file_name", F.col("_metadata.file_name"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP server as a stream of `value`.

    Spark's socket source is a client that reads on the driver and cannot
    replay after a failure, so it suits demonstrations; use a spool folder or
    a message queue for anything that must not lose lines.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
