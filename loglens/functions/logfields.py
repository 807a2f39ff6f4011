"""Column expressions that read the fields of a Common Log Format line.

Each field is extracted on its own, so a damaged field never costs the others:

    host - ident [dd/MMM/yyyy:HH:mm:ss zone] "method endpoint protocol" status size

Missing text becomes '' and a missing or invalid number becomes NULL. Nothing is
trimmed and no case is changed. All expressions are built-in Spark functions, so
they run inside whole-stage code generation and Catalyst prunes the ones a
report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.pydate import MONTHS

# The leading run of non-whitespace, when whitespace follows it.
HOST_PATTERN = r"^(\S+)\s"

# The first dd/MMM/yyyy:HH:mm:ss substring; the zone after it is ignored.
LOG_DATE_PATTERN = r"(\d{2}/(?:" + "|".join(MONTHS) + r")/\d{4}:\d{2}:\d{2}:\d{2})"
LOG_DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# The quoted request: method, endpoint and protocol, or method and endpoint alone.
# Two branches keep the time linear on a long endpoint without a closing quote.
REQUEST_PATTERN = r'"(\S+)\s(?:(\S+)\s+(\S*)"|(\S+)")'

# The request followed by the next two whitespace-separated tokens (status and
# size). Both trailing groups always match, so groups 1-4 are exactly those of
# the first match of REQUEST_PATTERN alone.
REQUEST_TAIL_PATTERN = REQUEST_PATTERN + r"\s*(\S*)\s*(\S*)"


# The whole line around the first request match, rewritten to its five groups
# separated by '\n'. A newline is whitespace, so it cannot occur inside a group.
_REQUEST_LINE = r"(?s)^.*?" + REQUEST_TAIL_PATTERN + r".*$"
_REQUEST_GROUPS = "$1\n$2$4\n$3\n$5\n$6"


def _col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def host(value: str | Column = "value") -> Column:
    return F.regexp_extract(_col(value), HOST_PATTERN, 1)


def log_date_text(value: str | Column = "value") -> Column:
    """The date text of a line, '' when the line has none."""
    return F.regexp_extract(_col(value), LOG_DATE_PATTERN, 1)


def parse_log_date(text: str | Column) -> Column:
    """Log date text to a wall-clock timestamp; NULL for '' or an impossible date."""
    return F.try_to_timestamp(_col(text), F.lit(LOG_DATE_FORMAT))


def log_datetime(value: str | Column = "value") -> Column:
    return parse_log_date(log_date_text(value))


def request_parts(value: str | Column = "value") -> Column:
    """[method, endpoint, protocol, status token, size token] of the first
    request match, from one regex rewrite; NULL when the line has no request."""
    text = _col(value)
    return F.when(text.rlike(REQUEST_PATTERN),
                  F.split(F.regexp_replace(text, _REQUEST_LINE, _REQUEST_GROUPS), "\n", -1))


def fields_from_parts(parts: str | Column) -> list[Column]:
    """method, endpoint, protocol, status and content_size from `request_parts`."""
    p = _col(parts)
    status_token, size_token = F.get(p, 3), F.get(p, 4)
    return [
        F.coalesce(F.get(p, 0), F.lit("")).alias("method"),
        F.coalesce(F.get(p, 1), F.lit("")).alias("endpoint"),
        F.coalesce(F.get(p, 2), F.lit("")).alias("protocol"),
        F.when(status_token.rlike(r"\A[0-9]{3}\z"), status_token.cast("int")).alias("status"),
        F.when(size_token.rlike(r"\A[0-9]+\z"), size_token.try_cast("bigint")).alias("content_size"),
    ]


def referrer(value: str | Column = "value") -> Column:
    """The text between the next two double quotes after the request; '' when there are none."""
    rest = F.regexp_extract(_col(value), r"(?s)^.*?" + REQUEST_PATTERN + r"(.*)$", 5)
    return F.regexp_extract(rest, r'^[^"]*"([^"]*)"', 1)


def day_text(ts: str | Column) -> Column:
    """A timestamp's wall-clock date as yyyy/MM/dd."""
    return F.date_format(_col(ts), "yyyy/MM/dd")
