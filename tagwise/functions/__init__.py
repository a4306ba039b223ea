"""Column expressions used by the operators; all are built-in Spark functions."""

from tagwise.functions import columns
from tagwise.functions.columns import (
    day_key,
    dump_time,
    epoch_seconds,
    feed_time,
    feed_time_text,
    hour_key,
    join_names,
    long_or_zero,
    month_key,
    preview,
    single_line,
    split_fields,
    tag_list,
    text_or_empty,
    year_of_key,
)

__all__ = [
    "columns",
    "day_key",
    "dump_time",
    "epoch_seconds",
    "feed_time",
    "feed_time_text",
    "hour_key",
    "join_names",
    "long_or_zero",
    "month_key",
    "preview",
    "single_line",
    "split_fields",
    "tag_list",
    "text_or_empty",
    "year_of_key",
]
