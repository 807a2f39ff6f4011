"""Plain-Python parser for log dates, for use inside a Python UDF.

It imports nothing from this package, so it can be shipped to Python workers
by value and runs where the package itself is not installed.
"""

from __future__ import annotations

from datetime import datetime, timezone

# English month abbreviations of a log date, January to December.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_FORMAT = "%d/%b/%Y:%H:%M:%S"


def parse_log_date_text(text):
    """'dd/MMM/yyyy:HH:mm:ss' to a UTC-labelled wall-clock datetime; None if invalid."""
    try:
        parsed = datetime.strptime(text or "", _FORMAT)
    except ValueError:
        return None
    # strptime also takes single digits and any letter case.
    same = text == f"{parsed:%d}/{MONTHS[parsed.month - 1]}/{parsed.year:04d}:{parsed:%H:%M:%S}"
    return parsed.replace(tzinfo=timezone.utc) if same else None
