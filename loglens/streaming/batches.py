"""Exactly-once output of per-batch results written from `foreachBatch`.

A micro-batch can run again after a failure or restart. Each batch is
therefore written to its own `data/batch_id=N/attempt=<id>` folder, and only
after that write succeeds is a one-row marker written to
`commits/batch_id=N/attempt=<id>`. A batch that already has a marker is
skipped; readers keep the rows of one marked attempt per batch (the smallest
attempt id), so an attempt that died half-written is never read. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_SCHEMA = "marked boolean, batch_id bigint, attempt string"


def _marker_dir(out: str, batch_id: int | None = None) -> str:
    return f"{out}/commits" if batch_id is None else f"{out}/commits/batch_id={batch_id}"


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    """Whether some attempt of the batch has finished writing (lists files only)."""
    try:
        found = spark.read.schema("marked boolean").json(_marker_dir(out, batch_id)).inputFiles()
    except AnalysisException:
        return False
    return len(found) > 0


def write_batch_once(out: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each batch id exactly once.

    Create one per query start. After a restart Spark re-runs only the last
    batch that was not recorded as done, so only the first batch a run sees
    can be a replay and only that one is checked for an existing marker.
    """
    first = [True]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replay_possible, first[0] = first[0], False
        if replay_possible and is_committed(spark, out, batch_id):
            return
        attempt = uuid.uuid4().hex
        write(batch, f"{out}/data/batch_id={batch_id}/attempt={attempt}")
        marker = spark.range(1).select(F.lit(True).alias("marked"))
        marker.write.mode("error").json(f"{_marker_dir(out, batch_id)}/attempt={attempt}")

    return handle


def parquet_writer(transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], None]:
    def write(batch: DataFrame, target: str) -> None:
        transform(batch).write.mode("error").parquet(target)

    return write


def committed_markers(spark: SparkSession, out: str) -> DataFrame:
    """(batch_id, attempt) of the one attempt kept per committed batch."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(_marker_dir(out))
    except AnalysisException:
        return spark.createDataFrame([], "batch_id bigint, attempt string")
    return markers.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of the kept attempt of every committed batch, with its `batch_id`."""
    full = f"{schema}, batch_id bigint"
    try:
        rows = spark.read.schema(f"{full}, attempt string").parquet(f"{out}/data")
    except AnalysisException:
        return spark.createDataFrame([], full)
    kept = rows.join(committed_markers(spark, out), ["batch_id", "attempt"], "left_semi")
    return kept.select(*spark.createDataFrame([], full).columns)


def kept_attempt_paths(spark: SparkSession, out: str) -> list[str]:
    """Folders of the kept attempts, one per committed batch.

    For readers that need paths rather than a DataFrame; the list has one
    entry per micro-batch, so it grows with the number of batches, not rows.
    """
    return [f"{out}/data/batch_id={r['batch_id']}/attempt={r['attempt']}"
            for r in committed_markers(spark, out).orderBy("batch_id").collect()]


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode output, each key's values from its newest batch."""
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
