"""Distribution of reviews across years, ids and partitions. Null counts as a single id throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import year_prefix
from starsift.functions.hashing import middle_char_hash


def review_counts_by_year(reviews: DataFrame) -> DataFrame:
    """Return exact review, user and business counts per ``year_prefix``, plus a grand total row.

    All six counts are derived from a single aggregation of the reviews.
    """
    is_user = F.col("kind") == "user"
    counts = [
        F.zeroifnull(F.sum(F.when(is_user, F.col("n")))).alias("n_reviews"),
        F.count_if(is_user).alias("n_reviewers"),
        F.count_if(~is_user).alias("n_businesses"),
    ]
    ids = reviews.select(
        year_prefix("date").alias("year_prefix"), _explode_entity_ids()
    )
    yearly_id_counts = ids.groupBy("year_prefix", "kind", "id").agg(
        F.count("*").alias("n")
    )
    yearly_totals = yearly_id_counts.groupBy("year_prefix").agg(*counts)
    grand_total = (
        yearly_id_counts.groupBy("kind", "id").agg(F.sum("n").alias("n")).agg(*counts)
    )
    return yearly_totals.select(F.lit(False).alias("is_total"), "*").unionByName(
        grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )


def threshold_sweep(reviews: DataFrame) -> DataFrame:
    """For each observed review count per business or user, count the ids at and above that threshold.

    Each window partition has one row per distinct count. For N reviews there are fewer than sqrt(2N) distinct
    counts, since they sum to at most N.
    """
    id_counts = (
        reviews.select(_explode_entity_ids())
        .groupBy("kind", "id")
        .agg(F.count("*").alias("threshold"))
    )
    histogram = id_counts.groupBy("kind", "threshold").agg(
        F.count("*").alias("n_equal")
    )
    above_window = (
        Window.partitionBy("kind")
        .orderBy(F.desc("threshold"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return histogram.withColumns(
        {
            "n_above": F.zeroifnull(F.sum("n_equal").over(above_window)),
            "reviews_above": F.zeroifnull(
                F.sum(F.col("n_equal") * F.col("threshold")).over(above_window)
            ),
        }
    )


def partition_skew(reviews: DataFrame, partition_counts: Sequence[int]) -> DataFrame:
    """Measure the skew the custom hash would produce for each partition count, without shuffling the reviews.

    ``skew`` is the ratio of the largest partition size to the mean, and is null for empty input.
    """
    if not partition_counts or min(partition_counts) < 1:
        raise ValueError(f"partition counts must be at least 1, got {partition_counts}")
    n_partitions = F.explode(F.lit(sorted(set(partition_counts)))).alias("n_partitions")
    hash_counts = reviews.groupBy(middle_char_hash("business_id").alias("hash")).agg(
        F.count("*").alias("n")
    )
    assigned_counts = hash_counts.select("*", n_partitions).select(
        "n_partitions", (F.col("hash") % F.col("n_partitions")).alias("partition"), "n"
    )
    partition_ids = reviews.sparkSession.range(max(partition_counts)).select(
        F.col("id").cast("int"), n_partitions
    )
    zero_counts = partition_ids.filter(F.col("id") < F.col("n_partitions")).select(
        "n_partitions", "id", F.lit(0)
    )
    return (
        assigned_counts.union(zero_counts)
        .groupBy("n_partitions", "partition")
        .agg(F.sum("n").alias("n"))
        .groupBy("n_partitions")
        .agg(
            F.count_if(F.col("n") == 0).cast("int").alias("n_empty"),
            F.min("n").alias("min_items"),
            F.max("n").alias("max_items"),
            F.min_by("partition", F.struct(-F.col("n"), "partition")).alias(
                "fullest_partition"
            ),
            F.try_divide(F.max("n") * F.col("n_partitions"), F.sum("n")).alias("skew"),
        )
    )


def _explode_entity_ids() -> Column:
    """Unpivot each review's business and user ids into two (``kind``, ``id``) rows."""
    return F.stack(
        F.lit(2), F.lit("business"), "business_id", F.lit("user"), "user_id"
    ).alias("kind", "id")
