"""Write reviews into balanced partitions, co-locating the reviews of each business unless it is a hot key.

Rows are grouped into placement units, which are counted and greedily assigned, largest first, to the least loaded
partition. No unit exceeds 25% of the mean partition size, so no partition ends up more than 25% above the mean:

* a *huge* business, above 25% of the mean partition size, is distributed round-robin across the shared units;
* a *large* business, above 1/256 of the mean partition size, gets a dedicated unit;
* all others are hashed into the shared units, which are numerous enough to stay under the size limit.

The number of units depends only on the partition count, so the plan stays small and computing it does not
shuffle the reviews.
"""

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.analytics.businesses import business_review_counts
from starsift.sources.scratch import materialize_and_measure
from starsift.sources.tables import create_small_table
from starsift.sources.versions import VersionedOutput

_HUGE_PER_PARTITION = 4
_LARGE_PER_PARTITION = 256
_SHARED_PER_PARTITION = 64


def write_balanced_layout(
    reviews: DataFrame, output_path: str, n_partitions: int
) -> DataFrame:
    """Publish a scan of reviews partitioned by ``partition_id``, replacing any existing layout.

    Returns the written table.
    """
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    spark = reviews.sparkSession
    with_units = _with_placement_unit(reviews, n_partitions)
    assignments = _assign_units_to_partitions(
        dict(with_units.groupBy("_unit").count().collect()), n_partitions
    )
    lookup = create_small_table(
        spark, "_unit bigint, partition_id int", assignments, assignments.values()
    )
    partitioned = with_units.join(F.broadcast(lookup), "_unit", "left").select(
        *reviews.columns, "partition_id"
    )

    with VersionedOutput(spark, output_path).publish() as folder:
        # Without the hint, every task would write a small file into every partition folder.
        partitioned.hint("rebalance", "partition_id").write.partitionBy(
            "partition_id"
        ).parquet(folder)
    return spark.read.schema(partitioned.schema).parquet(folder)


def describe_layout(partitioned: DataFrame) -> DataFrame:
    """Return each business's ``n_reviews``, its ``partition_ids``, and its row count in each partition."""
    return (
        partitioned.groupBy("business_id", "partition_id")
        .agg(F.count("*").alias("n"))
        .groupBy("business_id")
        .agg(
            F.sum("n").alias("n_reviews"),
            F.sort_array(F.collect_list(F.struct("partition_id", "n"))).alias("parts"),
        )
        .withColumns(
            {
                "partition_ids": F.col("parts.partition_id"),
                "partition_rows": F.col("parts.n"),
            }
        )
        .drop("parts")
    )


def _with_placement_unit(reviews: DataFrame, n_partitions: int) -> DataFrame:
    review_counts, metrics = materialize_and_measure(
        business_review_counts(reviews), total=F.sum("n_reviews")
    )
    total = metrics["total"] or 0
    # Safe to collect: fewer than 256 businesses per partition can exceed 1/256 of the mean partition size.
    large_businesses = review_counts.filter(
        F.col("n_reviews") > total // (_LARGE_PER_PARTITION * n_partitions)
    ).collect()

    n_shared = _SHARED_PER_PARTITION * n_partitions
    round_robin_marker = -1
    business_units = {
        business_id: (
            round_robin_marker
            if n * _HUGE_PER_PARTITION * n_partitions > total
            else unit
        )
        for unit, (business_id, n) in enumerate(large_businesses, start=n_shared)
    }
    lookup = create_small_table(
        reviews.sparkSession,
        "_business_id string, _own_unit bigint",
        business_units,
        business_units.values(),
    )
    unit = (
        F.when(F.col("_own_unit").isNull(), F.pmod(F.xxhash64("business_id"), n_shared))
        .when(F.col("_own_unit") == round_robin_marker, F.col("_row") % n_shared)
        .otherwise(F.col("_own_unit"))
    )
    # Offset the round-robin start per task, so many small tasks don't skew rows towards the first units.
    row_index = F.monotonically_increasing_id() + F.pmod(
        F.xxhash64(F.spark_partition_id()), n_shared
    )
    return (
        reviews.withColumn("_row", row_index)
        .join(
            F.broadcast(lookup),
            F.col("business_id").eqNullSafe(F.col("_business_id")),
            "left",
        )
        .withColumn("_unit", unit)
    )


def _assign_units_to_partitions(
    unit_sizes: Mapping[int, int], n_partitions: int
) -> dict[int, int]:
    """Map every unit to a partition, including empty shared units."""
    sizes = dict.fromkeys(range(_SHARED_PER_PARTITION * n_partitions), 0) | dict(
        unit_sizes
    )
    loads = [(0, partition) for partition in range(n_partitions)]
    assignments = {}
    for unit in sorted(sizes, key=lambda unit: (-sizes[unit], unit)):
        load, assignments[unit] = loads[0]
        heapq.heapreplace(loads, (load + sizes[unit], assignments[unit]))
    return assignments
