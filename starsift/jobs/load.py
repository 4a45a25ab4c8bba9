"""Load raw dumps into typed tables and quarantine malformed lines.

A single pass writes both outputs as the partitions ``status=parsed`` and ``status=malformed``, and one commit
marker publishes them together. Blank lines are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.sources.records import (
    is_malformed,
    is_parsed,
    parse_businesses,
    parse_reviews,
    fail_on_malformed,
)
from starsift.sources.tables import (
    BUSINESS_SCHEMA,
    LINE_FIELDS,
    LINE_SCHEMA,
    REVIEW_SCHEMA,
    column_names,
)
from starsift.sources.versions import VersionedOutput


@dataclass(frozen=True)
class Load:
    """The typed records of a dump, each with its ``line_id``, and the raw malformed lines."""

    table: DataFrame
    quarantine: DataFrame


def load_reviews(lines: DataFrame, output_path: str, *, strict: bool = False) -> Load:
    """Publish numbered review lines as a table partitioned by ``review_year``, replacing any previous load.

    With ``strict``, a malformed line fails the job before anything is written.
    """
    records = parse_reviews(lines).withColumn("review_year", review_year("date"))
    _publish_records(records, output_path, ["review_year"], strict)
    return read_review_load(lines.sparkSession, output_path)


def load_businesses(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> Load:
    """Publish numbered business lines as a table, replacing any previous load.

    With ``strict``, a malformed line fails the job before anything is written.
    """
    _publish_records(parse_businesses(lines), output_path, [], strict)
    return read_business_load(lines.sparkSession, output_path)


def read_review_load(spark: SparkSession, path: str) -> Load:
    """Read the latest output of :func:`load_reviews`."""
    return _read(spark, path, f"{REVIEW_SCHEMA}, review_year string")


def read_business_load(spark: SparkSession, path: str) -> Load:
    """Read the latest output of :func:`load_businesses`."""
    return _read(spark, path, BUSINESS_SCHEMA)


def prune_parsed_records(records: DataFrame) -> DataFrame:
    """Drop blank lines and null out the raw text of parsed lines, since neither output needs them."""
    return records.filter(is_parsed() | is_malformed()).withColumn(
        "line", F.when(is_malformed(), F.col("line"))
    )


def _publish_records(
    records: DataFrame, output_path: str, partition_cols: Sequence[str], strict: bool
) -> None:
    if strict:
        fail_on_malformed(records)
    with VersionedOutput(records.sparkSession, output_path).publish() as folder:
        prune_parsed_records(records).write.partitionBy(
            "status", *partition_cols
        ).parquet(folder)


def _read(spark: SparkSession, path: str, schema: str) -> Load:
    records = spark.read.schema(f"{LINE_SCHEMA}, {schema}, status string").parquet(
        VersionedOutput(spark, path).current
    )
    return Load(
        table=records.filter(is_parsed()).select("line_id", *column_names(schema)),
        quarantine=records.filter(is_malformed()).select(LINE_FIELDS),
    )
