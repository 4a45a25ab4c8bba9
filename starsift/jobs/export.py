"""Export typed reviews as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import in_year, review_year
from starsift.sources.tables import REVIEW_FIELDS, REVIEW_SCHEMA
from starsift.sources.versions import VersionedOutput


def export_year(reviews: DataFrame, year: int | str, output_path: str) -> None:
    """Publish one year's reviews as JSON Lines files, replacing any existing export.

    Every record includes all six fields, even when null. The report jobs accept ``output_path`` as their input.
    """
    with VersionedOutput(reviews.sparkSession, output_path).publish() as folder:
        reviews.filter(in_year("date", year)).select(REVIEW_FIELDS).write.json(
            folder, ignoreNullFields=False
        )


def export_all_years(reviews: DataFrame, output_path: str) -> str:
    """Publish all reviews as JSON Lines partitioned by year, and return a glob matching the partition folders.

    Undated reviews go to the default partition.
    """
    with VersionedOutput(reviews.sparkSession, output_path).publish() as folder:
        with_year = reviews.select(
            *REVIEW_FIELDS, review_year("date").alias("review_year")
        )
        with_year.write.partitionBy("review_year").json(folder, ignoreNullFields=False)
    return f"{folder}/*"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews from the latest export, failing on any malformed line."""
    return spark.read.schema(REVIEW_SCHEMA).json(
        VersionedOutput(spark, path).current, mode="FAILFAST"
    )
