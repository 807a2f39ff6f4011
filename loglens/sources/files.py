"""File scans and sinks: text lines, delimited text, JSON lines and Parquet.

Every reader takes a path (a file, a folder or a glob) and returns a DataFrame;
every writer takes a DataFrame and a new output path and refuses to overwrite
an existing one. Text is split only at '\\n', so a carriage return or other
control byte inside a line stays part of that line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.numbers import padded_int


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder that holds `<name>.parquet` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of every matching file, blank and repeated lines kept."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths)


def scan_text_with_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder or glob, each tagged with the base name of its file."""
    return scan_text(spark, path).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )


def sink_text(df: DataFrame, column: str | Column, path: str) -> None:
    """Write one value per line; fails if the path exists."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).write.mode("error").option("lineSep", "\n").text(path)


def split_fields(value: str | Column, separator: str) -> Column:
    """Split a line at every separator match, keeping empty fields."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, separator, -1)


def fields_as_schema(lines: DataFrame, separator: str, schema: T.StructType) -> DataFrame:
    """Apply a declared schema to delimited lines by position.

    Strings are kept exactly with an empty field as NULL. Integer fields accept
    surrounding spaces and become NULL when invalid; the row is always kept.
    Missing trailing fields are NULL and extra fields are ignored.
    """
    parts = split_fields("value", separator)
    cols = []
    for i, fld in enumerate(schema.fields):
        raw = F.get(parts, i)
        text = F.when(raw != "", raw)
        if isinstance(fld.dataType, T.StringType):
            cols.append(text.alias(fld.name))
        elif isinstance(fld.dataType, T.IntegerType):
            cols.append(padded_int(text).alias(fld.name))
        else:
            cols.append(F.trim(text).try_cast(fld.dataType).alias(fld.name))
    return lines.select(*cols)


def scan_delimited_typed(spark: SparkSession, path: str, schema: str | T.StructType,
                         separator: str = "\t") -> DataFrame:
    """Headerless delimited text with a declared schema (Pig's LOAD ... AS)."""
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    return fields_as_schema(scan_text(spark, path), separator, struct)


def scan_positional(spark: SparkSession, path: str, positions: dict[str, int],
                    separator: str = ",") -> DataFrame:
    """Headerless delimited lines with named fields picked by zero-based position.

    Every separator splits, even inside a value; an empty or missing field is NULL.
    """
    parts = split_fields("value", separator)
    cols = []
    for name, pos in positions.items():
        raw = F.get(parts, pos)
        cols.append(F.when(raw != "", raw).alias(name))
    return scan_text(spark, path).select(*cols)


def scan_delimited_with_header(spark: SparkSession, path: str, header: str,
                               separator: str = "::", trim_last: bool = True) -> DataFrame:
    """Lines split at every separator into nullable strings named by a header string.

    Empty fields stay ''. With `trim_last`, the last field loses surrounding
    characters up to U+0020 (spaces, tabs, carriage returns).
    """
    from loglens.functions.text import trim_like_jvm

    names = header.split(separator)
    parts = split_fields("value", separator)
    cols = []
    for i, name in enumerate(names):
        part = F.get(parts, i)
        if trim_last and i == len(names) - 1:
            part = trim_like_jvm(part)
        cols.append(part.alias(name))
    return scan_text(spark, path).select(*cols)


def sink_delimited(df: DataFrame, path: str, separator: str = "\t") -> None:
    """Store rows as unquoted delimited text, NULL as empty; fails if the path exists."""
    line = F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    sink_text(df, line, path)


def scan_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """JSON lines, with the schema inferred unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet into a new folder; fails if it exists."""
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
