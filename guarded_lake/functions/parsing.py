"""Parse raw strings into typed columns. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    transform,
    unix_seconds,
    when,
)

_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
_MISSING_SECONDS_PATTERN = r"\A(.{10}T\d{2}:\d{2})(?=[Z+-])"
_SECONDS_PER_DAY = 86_400


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def parse_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if they are not a valid date."""
    date_prefix = substring(text, 1, 10)
    return when(date_prefix.rlike(_DATE_PATTERN), date_prefix.try_cast("date"))


def parse_year(text: Column | str) -> Column:
    return F.year(parse_date(text))


def parse_month(text: Column | str) -> Column:
    """Return the yyyy-MM prefix of a string that starts with a valid date."""
    return when(parse_date(text).isNotNull(), month_label(text))


def month_label(text: Column | str) -> Column:
    """Return the first seven characters without validation, so malformed timestamps show up as separate months."""
    return substring(text, 1, 7)


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal number as a double. 'NaN', '1e3', '1,240.50' and padded strings return null."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp. A UTC offset is required, so the session time zone has no effect."""
    text = as_column(text)
    padded = regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    return (
        when(text.rlike(_TIMESTAMP_PATTERN), text)
        .when(padded.rlike(_TIMESTAMP_PATTERN), padded)
        .try_cast("timestamp")
    )


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse exactly one well-formed JSON object into a struct of `fields`. Any other input returns null.

    `from_json` ignores trailing content and returns partial results for truncated objects. To detect both,
    the input is wrapped in an envelope whose final sentinel field is parsed only if the object ends correctly.
    """
    envelope = concat(lit('{"body":'), text, lit(',"closed":true}'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(envelope, f"body struct<{fields}>, closed boolean", options)
    return transform(array(parsed), lambda x: when(x["closed"], x["body"]))[0]


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))


def floor_to_bin(value: Column, width: int = 10) -> Column:
    """Round a value down to the lower bound of its bin. With the default width, 37 becomes 30 and -1 becomes -10."""
    return (floor(value / width) * width).cast("int")


def age_band(year: Column | str, birth_year: Column | str) -> Column:
    """Return the ten-year age band for a calendar year, ignoring the month and day of birth."""
    return floor_to_bin(as_column(year) - as_column(birth_year))
