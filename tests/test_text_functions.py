"""JVM-style splitting, trimming and lenient numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loglens.functions.text import field, full_match, split_like_jvm, trim_like_jvm, words


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value, expected", [
    ("a b c", ["a", "b", "c"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    (" a", ["", "a"]),
    ("a\tb", ["a\tb"]),
])
def test_split_on_space(spark, value, expected):
    assert one(spark, lambda c: split_like_jvm(c, " "), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("The cat", ["The", "cat"]),
    ("año", ["a", "o"]),
    ("café", ["caf"]),
    ("¿Qué?", ["", "Qu"]),
    ("x\U0001F600y", ["x", "y"]),
    ("a..b", ["a", "", "b"]),
    ("...", []),
    ("", [""]),
    ("snake_case 42", ["snake_case", "42"]),
])
def test_words(spark, value, expected):
    assert one(spark, words, value) == expected


def test_field_past_the_end_is_null(spark):
    assert one(spark, lambda c: field(c, 2), "10.0.0.1") is None
    assert one(spark, lambda c: field(c, 2), "10.0.0.1 - 42 rest") == "42"


@pytest.mark.parametrize("value, expected", [
    (" 12 \r", "12"), ("\t\tx y\t", "x y"), ("", ""), ("abc", "abc"),
])
def test_trim_like_jvm(spark, value, expected):
    assert one(spark, trim_like_jvm, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("surf", True), ("surfboard", True), ("surf wax", True), ("windsurf", False), ("Surf", False),
    (None, None),
])
def test_full_match(spark, value, expected):
    assert one(spark, lambda c: full_match(c, "surf.*"), value) == expected


@pytest.mark.parametrize("value, expected", [
    ("año café", ["año", "café"]),
    ("¿Qué?  tal", ["Qué", "tal"]),
    ("", []),
    ("...", []),
    ("straße\U0001F600œuvre", ["straße", "œuvre"]),
])
def test_unicode_words(spark, value, expected):
    from loglens.functions.text import unicode_words

    assert one(spark, unicode_words, value) == expected
