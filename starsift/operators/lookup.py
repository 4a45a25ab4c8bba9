"""Filter a large table by the keys of a much smaller batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20
# Hash table overhead per entry, excluding the key itself.
_BYTES_PER_ENTRY = 64
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // _BYTES_PER_ENTRY


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose string ``key`` occurs in ``batch``, using a null-safe semi join.

    The keys are broadcast if their estimated size fits in memory, so ``table`` is scanned but not shuffled.
    Otherwise this falls back to a regular join. ``batch`` is read twice, so it should be materialized.
    """
    lookup_keys = broadcast_if_small(
        batch.select(F.col(key).alias("_wanted")), "_wanted"
    )
    return table.join(lookup_keys, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def broadcast_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Add a broadcast hint if the estimated size fits. Assumes a ``key`` plus at most a few numeric columns."""
    n_bytes = rows.agg(estimate_broadcast_bytes(key)).first()[0]
    return F.broadcast(rows) if n_bytes <= MAX_BROADCAST_BYTES else rows


def estimate_broadcast_bytes(key: str) -> Column:
    """Return an aggregate estimating the broadcast size of rows with a ``key`` and at most a few numeric columns."""
    key_bytes = F.zeroifnull(F.octet_length(F.col(key).cast("string")))
    return F.zeroifnull(F.sum(key_bytes + _BYTES_PER_ENTRY))


def broadcast_if_few_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the known row count is within the limit. Assumes only a few numeric columns."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_KEYS else rows
