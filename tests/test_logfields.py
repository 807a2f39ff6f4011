"""Field extraction from access-log lines, including damaged ones."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.plans.access_log import parse_log

GOOD = 'h1.example.net - - [01/Jun/2025:02:35:28 -0400] "GET /a.html HTTP/1.0" 200 3419'

# Each case: raw line -> (host, method, endpoint, protocol, status, size, datetime).
CASES = [
    (GOOD, ("h1.example.net", "GET", "/a.html", "HTTP/1.0", 200, 3419, dt.datetime(2025, 6, 1, 2, 35, 28))),
    # no protocol, size '-'
    ('h2 - - [31/Aug/2025:23:59:59 +0000] "GET /a" 304 -',
     ("h2", "GET", "/a", "", 304, None, dt.datetime(2025, 8, 31, 23, 59, 59))),
    # blank line
    ("", ("", "", "", "", None, None, None)),
    # only whitespace: a host needs non-whitespace before the whitespace
    ("   ", ("", "", "", "", None, None, None)),
    # month that does not exist
    ('h3 - - [01/Foo/2025:10:00:00 -0400] "GET / HTTP/1.1" 200 1',
     ("h3", "GET", "/", "HTTP/1.1", 200, 1, None)),
    # impossible day
    ('h3 - - [31/Feb/2025:10:00:00 -0400] "GET / HTTP/1.1" 200 1', ("h3", "GET", "/", "HTTP/1.1", 200, 1, None)),
    # date without brackets, lower-case method, combined format with referrer and agent
    ('h4 - - 02/Jul/2025:05:06:07 -0500 "get /x?q=1 HTTP/1.1" 404 12 "http://r.example" "Agent 1.0"',
     ("h4", "get", "/x?q=1", "HTTP/1.1", 404, 12, dt.datetime(2025, 7, 2, 5, 6, 7))),
    # size beyond 64 bits and a status that is not three digits
    ('h5 - - [01/Jun/2025:00:00:00 -0400] "GET / HTTP/1.0" 2000 99999999999999999999',
     ("h5", "GET", "/", "HTTP/1.0", None, None, dt.datetime(2025, 6, 1))),
    # size above 2^31 stays exact
    ('h6 - - [01/Jun/2025:00:00:00 -0400] "GET / HTTP/1.0" 200 3000000000',
     ("h6", "GET", "/", "HTTP/1.0", 200, 3000000000, dt.datetime(2025, 6, 1))),
    # truncated inside the request
    ('h7 - - [01/Jun/2025:00:00:00 -0400] "GET /trunc', ("h7", "", "", "", None, None, dt.datetime(2025, 6, 1))),
    # doubled spaces between endpoint and protocol, trailing blanks
    ('H8 - - [01/Jun/2025:00:00:00 -0400] "PUT /p  HTTP/2.0" 201 5  ',
     ("H8", "PUT", "/p", "HTTP/2.0", 201, 5, dt.datetime(2025, 6, 1))),
    # newlines inside the line never leak into the request fields
    ('h10 - - [01/Jun/2025:00:00:00 -0400] "GET /x HTTP/1.0" 200 7\nextra',
     ("h10", "GET", "/x", "HTTP/1.0", 200, 7, dt.datetime(2025, 6, 1))),
    ('h11 - - [01/Jun/2025:00:00:00 -0400] "GET\n/y HTTP/1.0"\n404\n-',
     ("h11", "GET", "/y", "HTTP/1.0", 404, None, dt.datetime(2025, 6, 1))),
    # two quoted parts: no request can start at the first quote, so the second one is used
    ('h12 - - [01/Jun/2025:00:00:00 -0400] "x" "POST /z HTTP/1.1" 500 9',
     ("h12", "POST", "/z", "HTTP/1.1", 500, 9, dt.datetime(2025, 6, 1))),
    # an endpoint with raw UTF-8 and emoji, control byte in the host
    ('h\x019 - - [01/Jun/2025:00:00:00 -0400] "GET /café/\U0001F600 HTTP/1.0" 200 0',
     ("h\x019", "GET", "/café/\U0001F600", "HTTP/1.0", 200, 0, dt.datetime(2025, 6, 1))),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    out = {r["line_id"]: r for r in parse_log(df, keep=("line_id",)).collect()}
    return out


@pytest.mark.parametrize("index", range(len(CASES)))
def test_fields(parsed, index):
    row = parsed[index]
    got = (row["host"], row["method"], row["endpoint"], row["protocol"], row["status"],
           row["content_size"], row["datetime"])
    assert got == CASES[index][1]


def test_every_line_kept(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "line_id long, value string")
    assert parse_log(df).count() == len(CASES)
