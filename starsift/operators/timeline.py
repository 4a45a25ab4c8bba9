"""Look up previous values in ordered data without shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize


def with_previous(
    df: DataFrame, value_col: str, within: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_col`` from earlier rows in the group. Grouping is null-safe.

    Applied to the union of two tables, this is an as-of join. Rows are range-partitioned into blocks of similar size,
    so a large group spans many. Each block is scanned independently, carrying forward the last value of earlier blocks.
    Rows that tie on ``order_by`` stay in the same block, so it should end with a unique tiebreaker column.
    """
    blocks = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    join_key = F.struct("_block", *within).alias("_piece")

    block_window = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        blocks.groupBy("_block", *within)
        .agg(
            F.max_by(
                value_col, F.when(F.isnotnull(value_col), F.struct(*order_by))
            ).alias("_last")
        )
        .select(
            join_key,
            F.last("_last", ignorenulls=True).over(block_window).alias("_inherited"),
        )
        .filter(F.isnotnull("_inherited"))
    )

    row_window = (
        Window.partitionBy("_block", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged = blocks.select(
        "*",
        join_key,
        F.last(value_col, ignorenulls=True).over(row_window).alias("_own"),
    )
    # Only a block's first group can start in an earlier block, so at most one value carries over per shuffle partition.
    return lagged.join(F.broadcast(carryover), "_piece", "left").select(
        *df.columns, F.coalesce("_own", "_inherited").alias("previous")
    )
