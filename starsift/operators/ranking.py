"""Rank rows without shuffling an entire table or group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName
from starsift.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(metric: ColumnOrName, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``metric`` descending, then ``key`` by code point with nulls first."""
    return [F.desc(metric), F.asc_nulls_first(key)]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, globally or per group, with a 1-based ``position``.

    Ties beyond ``k`` rows are dropped. Each task first computes its local top ``k`` per group, so only those
    rows reach the final sort, regardless of group size.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    if not within:
        df = df.orderBy(*order_by).limit(k)
    elif k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Below this threshold, Catalyst adds the per-partition limit itself as a partial WindowGroupLimit.
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = _filter_top_k(with_partition_id, k, order_by, [*within, "_task"]).select(
            df.columns
        )
    return _filter_top_k(df, k, order_by, within)


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number, globally or per group, as the bigint column ``position``.

    ``running`` maps the names of additional running-total columns to their non-null source columns.

    Rows are range-partitioned into blocks of similar size, so a large group spans many blocks. Each block is
    numbered independently, then offset by the group's totals from the preceding blocks.
    """
    exprs = {
        "position": F.lit(1),
        **{name: F.col(source) for name, source in (running or {}).items()},
    }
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
    offsets = (
        blocks.groupBy("_block", *within)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            join_key,
            *(
                F.sum(name).over(block_window).alias(f"_before_{name}")
                for name in exprs
            ),
        )
        .filter(F.col("_before_position").isNotNull())
    )

    row_window = (
        Window.partitionBy("_block", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = blocks.select(
        "*",
        join_key,
        *(F.sum(expr).over(row_window).alias(name) for name, expr in exprs.items()),
    )
    # Only a block's first group can start in an earlier block, so there is at most one offset per shuffle partition.
    return ranked.join(F.broadcast(offsets), "_piece", "left").select(
        *df.columns,
        *(
            (F.col(name) + F.zeroifnull(f"_before_{name}")).alias(name)
            for name in exprs
        ),
    )


def _filter_top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], within: Sequence[str]
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
