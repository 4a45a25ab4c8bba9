"""Partition report: the review count per partition, and the businesses above a review count threshold."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import custom_partition
from starsift.operators.partitions import partition_sizes
from starsift.sources.files import FileSystemClient
from starsift.sources.lines import read_lines
from starsift.sources.records import (
    LineCounts,
    is_parsed,
    materialize_with_line_counts,
    parse_reviews,
)
from starsift.sources.scratch import materialize, release, scratch_path
from starsift.sources.versions import VersionedOutput

DEFAULT, CUSTOMIZED = "default", "customized"
LAYOUTS = (DEFAULT, CUSTOMIZED)


@dataclass(frozen=True)
class LayoutProfile:
    """Review counts (``n_reviews``) per ``partition_id`` and per ``business_id``, plus the input line counts.

    ``busiest`` holds ``n_reviews`` and the JSON ``pair`` of the most-reviewed business, or None if there is none.
    """

    n_partitions: int
    sizes: DataFrame
    business_counts: DataFrame
    busiest: Row | None
    lines: LineCounts

    @classmethod
    def measure(
        cls, partitioned_df: DataFrame, n_partitions: int, strict: bool
    ) -> "LayoutProfile":
        """Count parsed lines per partition and per business in one pass. The input must have a ``partition_id``."""
        is_partition_row = F.isnotnull("partition_id")
        keys = ["partition_id", "business_id"]
        grouped = partitioned_df.groupingSets(
            [["status", key] for key in keys], "status", *keys
        )
        n_lines = F.when(is_partition_row, F.col("n_reviews"))
        business = F.when(
            is_parsed() & ~is_partition_row, F.struct("n_reviews", "business_id")
        )
        top_business = F.max(business)
        observation = Observation()
        observed_df = grouped.agg(F.count("*").alias("n_reviews")).observe(
            observation,
            top_business.withField(
                "pair",
                _to_json_pair(top_business["business_id"], top_business["n_reviews"]),
            ).alias("busiest"),
        )
        counts_df, line_counts = materialize_with_line_counts(
            observed_df, n_lines, strict
        )
        counts_df = counts_df.filter(is_parsed())
        sizes = partition_sizes(
            counts_df.filter(is_partition_row), n_partitions, "n_reviews"
        )
        business_counts = counts_df.filter(~is_partition_row).select(
            "business_id", "n_reviews"
        )
        return cls(
            n_partitions,
            sizes,
            business_counts,
            observation.get["busiest"],
            line_counts,
        )

    def above(self, threshold: int) -> DataFrame:
        """Return ``business_id`` and ``n_reviews`` for businesses with strictly more than ``threshold`` reviews."""
        return self.business_counts.filter(F.col("n_reviews") > threshold)

    def write(self, output_path: str, threshold: int) -> None:
        """Write the JSON report for a threshold, overwriting any existing file. Can be called for multiple thresholds.

        Both lists are unbounded, so neither is collected to the driver: executors write part files, which are
        concatenated in storage. If a single file would be too large, save :attr:`sizes` and :meth:`above` instead.
        """
        spark = self.sizes.sparkSession
        fs = FileSystemClient(spark)
        parts_dir = scratch_path(spark, "report-parts")
        separator = F.when(F.col("partition_id") > 0, ",").otherwise("")
        sizes = self.sizes.coalesce(1).select(
            F.lit("sizes"), "partition_id", F.concat(separator, "n_reviews")
        )

        # The top business qualifies whenever any does. Write it first so every other entry can be comma-prefixed.
        first_pair = (
            self.busiest.pair
            if self.busiest and self.busiest.n_reviews > threshold
            else ""
        )
        pair = _to_json_pair(F.col("business_id"), F.col("n_reviews"))
        remaining_df = self.above(threshold).filter(pair != first_pair)
        pairs = remaining_df.select(
            F.lit("pairs"), F.lit(0), F.concat(F.lit(","), pair)
        )
        items = (
            sizes.union(pairs)
            .toDF("list", "place", "item")
            .sortWithinPartitions("list", "place")
        )
        items.drop("place").write.partitionBy("list").text(
            parts_dir, compression="none"
        )

        fs.write_text(
            f"{parts_dir}/head", f'{{"n_partitions": {self.n_partitions}, "n_items": ['
        )
        fs.write_text(f"{parts_dir}/middle", f'], "result": [{first_pair}')
        fs.write_text(f"{parts_dir}/tail", "]}")
        fs.concatenate(
            output_path,
            parts_dir,
            ["head", "list=sizes/part-*", "middle", "list=pairs/part-*", "tail"],
        )
        fs.remove(parts_dir)


def write_partition_report(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    layout: str,
    n_partitions: int,
    threshold: int,
    *,
    strict: bool = False,
    layout_path: str | None = None,
) -> LayoutProfile:
    """Profile the partitioning of raw review lines and write JSON to ``output_path``, overwriting any existing report.

    The ``default`` layout keeps the input partitioning and ignores ``n_partitions``. ``customized`` partitions
    reviews by a custom hash of the business ID, then counts the rows in each partition. If ``layout_path`` is set,
    the repartitioned review lines are also published there, with one directory per partition.

    Lines that are not a single JSON object are skipped and counted. With ``strict``, a malformed line raises
    :class:`~starsift.sources.records.MalformedInputError` and nothing is written.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    if layout == DEFAULT and layout_path:
        raise ValueError(
            "the default layout is that of the input, so there is nothing to write to layout_path"
        )

    lines = read_lines(spark, review_path)
    reviews = parse_reviews(lines, ["business_id"]).select(
        "status", "business_id", *(["line"] if layout_path else [])
    )
    if layout == DEFAULT:
        partitioned_df = reviews.withColumn("partition_id", F.spark_partition_id())
        n_partitions = lines.rdd.getNumPartitions()
    else:
        partitioned_df = partition_reviews(reviews, n_partitions)
    try:
        profile = LayoutProfile.measure(partitioned_df, n_partitions, strict)
        if layout_path:
            with VersionedOutput(spark, layout_path).publish() as version_dir:
                partitioned_df.filter(is_parsed()).select(
                    "line", "partition_id"
                ).write.partitionBy("partition_id").text(version_dir)
    finally:
        release(partitioned_df)
    profile.write(output_path, threshold)
    return profile


def partition_reviews(reviews: DataFrame, n_partitions: int) -> DataFrame:
    """Materialize reviews as a scratch table partitioned by ``partition_id``.

    Rebalancing produces evenly sized files and splits a partition skewed by one large business across tasks.
    """
    partitioned_df = reviews.withColumn(
        "partition_id", custom_partition("business_id", n_partitions)
    )
    return materialize(
        partitioned_df.hint("rebalance", "partition_id"), folders=["partition_id"]
    )


def _to_json_pair(business_id: Column, n_reviews: Column) -> Column:
    """Serialize ``[business_id, n_reviews]`` as a JSON array."""
    return F.to_json(F.array(business_id.cast("variant"), n_reviews.cast("variant")))
