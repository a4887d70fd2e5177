"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A token is a maximal run of Unicode letters (category L) and digits (N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A term that survives filtering is made only of letters.
LETTERS_ONLY = r"^\p{L}+\z"


def hashtags(text: Column) -> Column:
    """Array of the raw hashtags of a text, in text order.

    The text is split at each U+0020 space only; every piece that starts with
    ``#`` is a tag, kept exactly (case, punctuation, newlines and other white
    space stay).  A bare ``#`` is a tag; a null text gives a null array.
    """
    return F.filter(F.split(text, " "), lambda piece: piece.startswith("#"))


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits, for keyword matching."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, case kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def parent_name(path: Column) -> Column:
    """Second-last segment of a slash-separated path (null if there is none)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def is_hidden_name(name: Column) -> Column:
    """Marker and checksum files: names starting with ``_`` or ``.``."""
    return name.startswith("_") | name.startswith(".")


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds(n: float) -> int:
    """Whole microseconds in ``n`` seconds."""
    return int(round(n * MICROS_PER_SECOND))


def parse_duration(text: str | int | float) -> int:
    """Microseconds in a duration such as ``"60 seconds"``, ``"2 s"`` or ``"1 hour"``."""
    if isinstance(text, (int, float)):
        return seconds(text)
    amount, _, unit = text.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    scale = {"": 1, "second": 1, "sec": 1, "minute": 60, "min": 60, "hour": 3600,
             "day": 86400, "millisecond": 0.001, "m": 0.001}[unit]
    return seconds(float(amount) * scale)
