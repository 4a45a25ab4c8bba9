"""Hash partitioning for the customized review layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName


def middle_char_hash(key: ColumnOrName) -> Column:
    """Return the key's middle code point times 22/7, rounded down, or 0 for a null or empty key.

    Only one character is hashed, so the hash's cardinality is limited by the size of the key alphabet.
    """
    middle_char = F.substring(key, F.shiftright(F.length(key), 1) + 1, F.lit(1))
    return F.coalesce(F.floor(F.ascii(middle_char) * 22 / 7), F.lit(0)).cast("int")


def custom_partition(key: ColumnOrName, n_partitions: int) -> Column:
    """Return the key's zero-based partition ID in the customized layout."""
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    return middle_char_hash(key) % n_partitions
