"""Column expressions for date parsing and calendar fields."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    ltrim,
    octet_length,
    substring,
    unix_micros,
    when,
)

_READABLE_DATE = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d?:\d\d.*| *)\z"
_MICROS_PER_DAY = 86_400_000_000
_SUNDAY, _SATURDAY = 1, 7


def try_parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is invalid.

    Accepts a valid ``yyyy-MM-dd`` date with optional surrounding spaces and an optional time, which is
    ignored. A plain cast would be too lenient: it accepts ``2024`` and ``2024-3``. The regex is several
    times more expensive than the cast, so the standard format takes a fast path that skips it.
    """
    date_str = when(_has_iso_date_shape(text), text).when(
        text.rlike(_READABLE_DATE), substring(ltrim(text), 1, 10)
    )
    return date_str.try_cast("date")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return dayofweek(date).isin(_SUNDAY, _SATURDAY).cast("int")


def run_time(at: datetime | None) -> Column:
    """Return ``at`` as a literal, defaulting to the query start time. The value is the same for all rows."""
    return current_timestamp() if at is None else lit(at)


def _has_iso_date_shape(text: Column) -> Column:
    """Check length, range, dashes and last digit against ``yyyy-MM-dd``, so a cast can validate the rest."""
    # Bytes can be indexed directly, whereas indexing characters requires a scan from the start.
    text_bytes = text.cast("binary")
    return (
        (octet_length(text) == 10)
        & text.between("0001-01-01", "9999-12-31")
        & (substring(text_bytes, 5, 1) == b"-")
        & (substring(text_bytes, 8, 1) == b"-")
        & substring(text_bytes, 10, 1).between(b"0", b"9")
    )
