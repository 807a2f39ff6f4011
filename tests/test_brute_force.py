"""Column expressions against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from loglens.functions.pydate import MONTHS, parse_log_date_text
from loglens.functions.text import split_like_jvm, words
from loglens.plans.access_log import parse_log
from loglens.sources.files import read_table


def java_split(text: str, pattern: str) -> list[str]:
    """java.lang.String.split: trailing empty strings removed; '' gives ['']."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_texts(n=400, seed=11):
    rng = random.Random(seed)
    alphabet = ["a", "B", "7", "_", " ", " ", ".", "ñ", "\t", "\U0001F600", "-", "é"]
    return [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))),) for _ in range(n)]


def test_split_and_words_match_java_rules(spark):
    texts = random_texts()
    df = spark.createDataFrame(texts, "v string").select(
        "v", split_like_jvm("v", " ").alias("fields"), words("v").alias("words"))
    for row in df.collect():
        assert row["fields"] == java_split(row["v"], " "), row["v"]
        assert row["words"] == java_split(row["v"], r"[^A-Za-z0-9_]"), row["v"]


_REQUEST = re.compile(r'"(\S+)\s(\S+)\s*(\S*)"', re.ASCII)
_HOST = re.compile(r"^(\S+)\s", re.ASCII)
_DATE = re.compile(r"(\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2})", re.ASCII)
_TOKEN = re.compile(r"\S+", re.ASCII)


def python_parse(value: str):
    host = _HOST.search(value)
    match = _REQUEST.search(value)
    method = endpoint = protocol = ""
    status = size = None
    if match:
        method, endpoint, protocol = match.groups()
        tokens = _TOKEN.findall(value[match.end():])
        if tokens and re.fullmatch(r"[0-9]{3}", tokens[0]):
            status = int(tokens[0])
        if len(tokens) > 1 and re.fullmatch(r"[0-9]+", tokens[1]) and int(tokens[1]) < 2 ** 63:
            size = int(tokens[1])
    date = _DATE.search(value)
    stamp = parse_log_date_text(date.group(1)) if date else None
    return (host.group(1) if host else "", method, endpoint, protocol, status, size,
            stamp.replace(tzinfo=None) if stamp else None)


@pytest.mark.parametrize("folder", ["odd", "sf"])
def test_parse_matches_python_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "access_lines")
    got = parse_log(lines, keep=("value",)).collect()
    assert len(got) == lines.count()
    for row in got:
        spark_fields = (row["host"], row["method"], row["endpoint"], row["protocol"], row["status"],
                        row["content_size"], row["datetime"])
        assert spark_fields == python_parse(row["value"]), row["value"]


def test_python_date_parser_rejects_impossible_dates():
    assert parse_log_date_text("29/Feb/2024:23:59:59") == dt.datetime(2024, 2, 29, 23, 59, 59,
                                                                       tzinfo=dt.timezone.utc)
    for text in ["29/Feb/2025:00:00:00", "01/Foo/2025:00:00:00", "", None, "01/Jun/2025:24:00:00",
                 "1/Jun/2025:00:00:00x"]:
        assert parse_log_date_text(text) is None


def python_padded_int(text):
    if text is None or not re.fullmatch(r" *-?[0-9]+ *", text, re.ASCII):
        return None
    number = int(text.strip(" "))
    return number if -2 ** 31 <= number < 2 ** 31 else None


def python_digits(text):
    if text is None or not re.fullmatch(r"[0-9]+", text, re.ASCII):
        return None
    number = int(text)
    return number if number < 2 ** 63 else None
