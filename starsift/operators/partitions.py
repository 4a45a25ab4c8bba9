"""Repartition DataFrames and compute partition sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import custom_partition

_ROWS_PER_TASK = 1_000_000


def partition_by_key(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Repartition rows, using the custom hash of ``key`` to assign the exact Spark partition ID.

    Each partition is processed by a single task, so pre-aggregate where possible.
    """
    return df.repartitionById(n_partitions, custom_partition(key, n_partitions))


def partition_sizes(counts: DataFrame, n_partitions: int, count_col: str) -> DataFrame:
    """Sum ``count_col`` per ``partition_id``, returning 0 for empty partitions.

    ``counts`` has only a few rows per partition, so the aggregation runs in a single task.
    """
    zero_counts = counts.sparkSession.range(n_partitions, numPartitions=1).select(
        "id", F.lit(0)
    )
    padded_counts = (
        counts.select("partition_id", count_col).union(zero_counts).repartition(1)
    )
    return padded_counts.groupBy("partition_id").agg(F.sum(count_col).alias(count_col))


def repartition_for_workload(
    df: DataFrame, keys: Sequence[str], workload: float
) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions sized for the downstream ``workload``, in rows.

    Adaptive query execution (AQE) sizes partitions by their current bytes, which yields too few partitions when
    a downstream join fans out or an iterative algorithm reuses the data many times.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(workload / _ROWS_PER_TASK)
    )
    return df.repartition(
        min(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )
