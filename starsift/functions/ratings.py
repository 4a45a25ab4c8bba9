"""Validate star ratings and round their means."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName, as_column

WHOLE_STARS = (1, 2, 3, 4, 5)
MIN_STARS, MIDDLE_STARS, MAX_STARS = 1.0, 3.0, 5.0


def is_finite(stars: ColumnOrName) -> Column:
    """Return true unless the rating is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.abs(stars) < math.inf


def finite_or_null(stars: ColumnOrName) -> Column:
    """Replace non-finite ratings with null so that aggregates skip them."""
    return F.when(is_finite(stars), as_column(stars))


def is_on_scale(stars: ColumnOrName) -> Column:
    """Return whether the rating is between 1 and 5 inclusive, allowing fractional values."""
    return as_column(stars).between(MIN_STARS, MAX_STARS)


def is_whole(stars: ColumnOrName) -> Column:
    """Return whether the rating is exactly 1, 2, 3, 4 or 5."""
    return as_column(stars).isin(*WHOLE_STARS)


def clip_to_scale(stars: ColumnOrName) -> Column:
    """Clamp an estimated rating to the range 1 to 5."""
    return F.greatest(F.lit(MIN_STARS), F.least(F.lit(MAX_STARS), stars))


def round_half_even(mean: ColumnOrName) -> Column:
    """Round the exact binary value to one decimal, ties to even: 4.25, 4.35, 4.45 give 4.2, 4.3, 4.5.

    ``bround`` works on the shortest decimal form instead and would give 4.2, 4.4, 4.4.
    """
    formatted = F.call_function("format_number", as_column(mean), F.lit("0.0"))
    return F.when(is_finite(mean), formatted.cast("double")).otherwise(as_column(mean))


def round_half_up(mean: ColumnOrName) -> Column:
    """Round the shortest decimal form to one decimal, ties away from zero: 4.25, 4.35, 4.45 give 4.3, 4.4, 4.5."""
    return F.round(mean, 1)
