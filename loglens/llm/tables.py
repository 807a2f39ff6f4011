"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet under the session's checkpoint folder and read it back.

    Like a checkpoint, it survives lost executors, but it is compressed and read by column. The files stay
    until the folder is cleaned.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
