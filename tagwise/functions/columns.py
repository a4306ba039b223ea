"""Scalar column expressions.

Each function returns a Spark ``Column`` built from built-in functions only, so
it stays inside whole-stage code generation. Time buckets assume a UTC session
(see ``tagwise.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dump time: date, 'T', time, optional fraction; read as UTC.
DUMP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# A feed time: date, space, time, optional fraction; read as UTC.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# A whole number: optional sign and decimal digits, spaces around allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

DAY_FORMAT = "yyyy.MM.dd"
HOUR_FORMAT = "yyyy.MM.dd HH"
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(text, pattern: str) -> Column:
    """Text matching ``pattern`` as a UTC timestamp; null when absent or impossible."""
    text = _col(text)
    return F.when(
        text.rlike(pattern),
        F.concat(F.regexp_replace(text, "T", " "), F.lit("Z")).try_cast("timestamp"),
    )


def dump_time(text) -> Column:
    """A dump's ``yyyy-MM-ddTHH:mm:ss[.fff]`` attribute as a UTC timestamp."""
    return utc_time(text, DUMP_TIME_PATTERN)


def feed_time(text) -> Column:
    """A feed message's ``yyyy-MM-dd HH:mm:ss[.fff]`` field as a UTC timestamp."""
    return utc_time(text, FEED_TIME_PATTERN)


def is_integer_text(text) -> Column:
    """True when the text is a whole number that fits a signed 64-bit integer."""
    text = _col(text)
    return text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull()


def long_or_zero(text, strict: bool = True) -> Column:
    """A counter attribute: absent or empty gives 0.

    A value that is not a whole number fails the job when ``strict``; otherwise
    it gives null, so that the caller can drop the row.
    """
    text = _col(text)
    bad = F.raise_error(F.concat(F.lit("not a number: "), text)) if strict else F.lit(None)
    return (
        F.when(text.isNull() | (text == ""), F.lit(0).cast("long"))
        .when(is_integer_text(text), text.try_cast("long"))
        .otherwise(bad.cast("long"))
    )


def text_or_empty(text) -> Column:
    """An absent text attribute reads as ''."""
    return F.coalesce(_col(text), F.lit(""))


def tag_list(markup) -> Column:
    """``<a><b>`` as ``[a, b]``.

    Adjacent tags are separated, the angle brackets dropped and the text split
    at commas, so a comma inside a tag splits it too; empty pieces are dropped,
    so ``<><>`` and an absent value give ``[]``. Case, spaces and repeats stay.
    """
    flat = F.translate(F.replace(text_or_empty(markup), F.lit("><"), F.lit(",")), "<>", "")
    return F.filter(F.split(flat, ",", -1), lambda piece: piece != "")


def split_fields(line) -> Column:
    """A feed message's fields: trailing commas dropped, then split at every comma."""
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(_col(ts))


def month_key(year, month) -> Column:
    """``2012_08`` style key of a calendar month."""
    return F.format_string("%d_%02d", _col(year), _col(month))


def year_of_key(key) -> Column:
    """The year of a ``2012_08`` style month key."""
    return F.substring_index(_col(key), "_", 1).cast("int")


def day_key(ts) -> Column:
    """The UTC day of a time as ``yyyy.MM.dd``."""
    return F.date_format(_col(ts), DAY_FORMAT)


def hour_key(ts) -> Column:
    """The UTC hour of a time as ``yyyy.MM.dd HH``."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def feed_time_text(ts) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC, the fraction truncated."""
    return F.date_format(_col(ts), FEED_TIME_FORMAT)


def join_names(names, sep: str = ",") -> Column:
    """An array of names rendered as one text."""
    return F.array_join(_col(names), sep)


def preview(text, length: int = 50) -> Column:
    """The first ``length`` characters (code points) of a text."""
    return F.substring(_col(text), 1, length)


def single_line(text) -> Column:
    """Text with each comma, CR and LF replaced by one space, for feed messages."""
    return F.translate(text_or_empty(text), ",\r\n", "   ")


__all__ = [
    "DUMP_TIME_PATTERN",
    "FEED_TIME_PATTERN",
    "INTEGER_PATTERN",
    "DAY_FORMAT",
    "HOUR_FORMAT",
    "FEED_TIME_FORMAT",
    "utc_time",
    "dump_time",
    "feed_time",
    "is_integer_text",
    "long_or_zero",
    "text_or_empty",
    "tag_list",
    "split_fields",
    "epoch_seconds",
    "month_key",
    "year_of_key",
    "day_key",
    "hour_key",
    "feed_time_text",
    "join_names",
    "preview",
    "single_line",
]
