"""Split the comma-separated category list of a business. Quoting is not supported."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName
from starsift.functions.text import strip_white_space, trim_controls


def split_categories(categories: ColumnOrName) -> Column:
    """Split on commas and strip whitespace, preserving case, empty items and duplicates. Null input returns null."""
    return F.transform(F.split(categories, ","), strip_white_space)


def split_categories_trimmed(categories: ColumnOrName) -> Column:
    """Split on commas, ignoring trailing commas and trimming only characters up to U+0020.

    A string of only commas yields no items, while an empty string yields one empty item.
    """
    trimmed = trim_controls(categories)
    items = F.transform(F.split(F.rtrim(trimmed, F.lit(",")), ","), trim_controls)
    return F.when(trimmed.rlike(r"\A,+\z"), F.array()).otherwise(items)


def count_categories(categories: ColumnOrName) -> Column:
    """Count the items that :func:`split_categories` produces, returning 0 for null."""
    return F.coalesce(F.regexp_count(categories, F.lit(",")) + 1, F.lit(0))
