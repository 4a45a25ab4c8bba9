"""Parse years and timestamps from a review's date, which is free text and often malformed.

Nothing here depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName, as_column

# yyyy-MM-dd with year 0001 or later, optionally followed by HH:mm:ss.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def year_prefix(date: ColumnOrName) -> Column:
    """Return the first four characters of a string, date or timestamp, without validation."""
    return F.substring(as_column(date).cast("string"), 1, 4)


def review_year(date: ColumnOrName) -> Column:
    """Return the year prefix if it is four ASCII digits, otherwise null."""
    prefix = year_prefix(date)
    return F.when(prefix.rlike(r"\d{4}"), prefix)


def in_year(date: ColumnOrName, year: int | str) -> Column:
    """Return whether the year prefix equals ``year``, or null for a null date."""
    year = str(year)
    if len(year) == 4:
        # Unlike a substring comparison, startswith can be pushed down to Parquet to skip row groups.
        return as_column(date).cast("string").startswith(year)
    return year_prefix(date) == year


def written_at(date: ColumnOrName) -> Column:
    """Parse a date as ``timestamp_ntz``, returning null for invalid dates or unsupported formats."""
    date_str = as_column(date).cast("string")
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("timestamp_ntz"))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, ignoring daylight saving time."""
    elapsed = as_column(timestamp) - F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("long")
