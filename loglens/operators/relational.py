"""Generic relational building blocks shared by the jobs.

They are compositions of built-in DataFrame operations; none collects data to
the driver and none materialises a whole group in one task unless the result
itself is that group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order.

    `order` must end with the group key so that ties are broken the same way
    on every run. Spark plans sort-then-limit as a per-partition top-k
    followed by a k-row merge (TakeOrderedAndProject), never a full sort.
    """
    return df.orderBy(*order).limit(k)


def sorted_list_per_key(df: DataFrame, keys: Sequence[str], value: str | Column,
                        name: str) -> DataFrame:
    """Per key, every value of its rows (duplicates kept) as an ascending list.

    Rows are first counted per (key, value) with map-side combining, so a hot
    key with millions of rows but few distinct values ships only those few
    pairs through the shuffle. The list is then rebuilt by repeating each
    value by its count.
    """
    val = F.col(value) if isinstance(value, str) else value
    pairs = df.groupBy(*keys, val.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_v", "_n"))),
                lambda s: F.array_repeat(s["_v"], s["_n"].cast("int")),
            )
        ).alias(name)
    )


def distinct_list_per_key(df: DataFrame, keys: Sequence[str], value: str | Column,
                          name: str) -> DataFrame:
    """Per key, the distinct non-NULL values as an ascending list ([] if none).

    Sets are merged map-side before the shuffle, so a hot key ships one small
    partial set per task.
    """
    val = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(val)).alias(name))


def key_by(df: DataFrame, key: str | Column, name: str = "record") -> DataFrame:
    """Pair a key with the whole record as a struct (keyBy)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k, F.struct(*[F.col(c) for c in df.columns]).alias(name))


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column position (from 1), name and simple type name of a relation."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def apply_udf(df: DataFrame, column: str, fn: Callable, return_type: T.DataType | str,
              name: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a caller's Python function to one column of every row.

    The function runs value by value in Python workers with Arrow batches
    between the JVM and Python; it must return None for values it cannot
    handle rather than raise. A function from a module of this package is
    shipped by value, so workers need not have the package installed.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.startswith("loglens."):
        cloudpickle.register_pickle_by_value(module)
    udf = F.udf(fn, return_type, useArrow=True)
    return df.select(*keep, udf(F.col(column)).alias(name or column))


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names.

    The query is analysed at once, so the views are dropped again before the
    result is returned; the result keeps the plans it was built from.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        return spark.sql(query)
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)


def count_rows(df: DataFrame, name: str = "lines") -> DataFrame:
    """Exactly one row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_if(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Exactly one row with the number of rows meeting the condition (0 if none)."""
    return df.agg(F.count_if(condition).cast("bigint").alias(name))


def value_counts(df: DataFrame, name: str = "occurrences") -> DataFrame:
    """Frequency of each distinct row (countByValue), kept distributed."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
