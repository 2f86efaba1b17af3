"""Parse, truncate and format timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time
zone and shift timestamps that fall in a daylight-saving gap. These functions do not depend on
the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    hour,
    lit,
    minute,
    regexp_replace,
    substring,
    translate,
    trunc,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

# Reject year 0000, which Spark accepts but is not a valid calendar year.
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
DAY_MONTH_YEAR_PATTERN = r"(\d{1,2})-(\d{1,2})-(?!0000)(\d{4})"
HOUR_MINUTE_PATTERN = r"(\d{2}:\d{2})"


def parse_event_time(text: ColumnOrName) -> Column:
    """The real time written exactly like ``2015-01-31T23:59:59Z``; null for any other text."""
    text = as_column(text)
    return when(
        text.rlike(EVENT_TIME_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a leading date such as ``31-01-2018`` or ``4-3-2018``; null if invalid."""
    return _reformat_prefix(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date")


def parse_day_first_time(text: ColumnOrName) -> Column:
    """Parse a leading timestamp such as ``4-3-2018 18:05``; null if invalid."""
    iso_text = _reformat_prefix(
        text, f"{DAY_MONTH_YEAR_PATTERN} {HOUR_MINUTE_PATTERN}", "$3-$2-$1 $4"
    )
    return iso_text.try_cast("timestamp_ntz")


def _reformat_prefix(text: ColumnOrName, prefix_pattern: str, template: str) -> Column:
    """Fill ``template`` with the prefix's capture groups, which are empty if there is no match."""
    return regexp_replace(text, rf"(?s)\A(?:{prefix_pattern})?.*", template)


def format_event_time(time: ColumnOrName) -> Column:
    """Text like ``2015-01-31T23:59:59Z``."""
    whole_seconds = substring(as_column(time).cast("string"), 1, 19)
    return concat(translate(whole_seconds, " ", "T"), lit("Z"))


def format_partition_suffix(time: ColumnOrName) -> Column:
    """Format the date part like ``2015_01_31``."""
    return translate(day_of(time).cast("string"), "-", "_")


def time_literal(time: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the local time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def minutes(count: int) -> Column:
    return expr(f"INTERVAL {count:d} MINUTES")


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def hour_start(time: ColumnOrName) -> Column:
    return day_of(time).cast("timestamp_ntz") + minutes(60) * hour(time)


def time_bucket_start(time: ColumnOrName, bucket_minutes: int) -> Column:
    """Truncate a timestamp to a bucket of ``bucket_minutes``, counted from each midnight."""
    bucket_index = floor((hour(time) * 60 + minute(time)) / bucket_minutes)
    return day_of(time).cast("timestamp_ntz") + minutes(bucket_minutes) * bucket_index


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(time), "week")


def month_start(time: ColumnOrName) -> Column:
    return trunc(day_of(time), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` floored to whole seconds, so -0.5 seconds becomes -1."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18, 6)")).cast(
        "long"
    )
