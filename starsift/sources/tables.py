"""Table schemas and helpers for reading and writing typed tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import in_year, review_year
from starsift.sources.versions import VersionedOutput

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double, date string, text string"
DELIVERY_SCHEMA = f"{REVIEW_SCHEMA}, received_at timestamp_ntz"
BUSINESS_SCHEMA = "business_id string, name string, city string, categories string"
UPDATE_SCHEMA = f"update_id bigint, {BUSINESS_SCHEMA}, is_removed boolean, received_at timestamp_ntz"
LINE_SCHEMA = "line_id bigint, file_name string, line string"
STOPWORD_SCHEMA = "word string"

# Values of a line's "status" column: a single JSON object, only whitespace, or anything else.
PARSED = "parsed"
BLANK = "blank"
MALFORMED = "malformed"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]


REVIEW_FIELDS = column_names(REVIEW_SCHEMA)
DELIVERY_FIELDS = column_names(DELIVERY_SCHEMA)
BUSINESS_FIELDS = column_names(BUSINESS_SCHEMA)
LINE_FIELDS = column_names(LINE_SCHEMA)


def create_small_table(
    spark: SparkSession, schema: str, *columns: Iterable
) -> DataFrame:
    """Create a DataFrame from per-column values. Intended for data of bounded size, such as a plan or a model."""
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], names=column_names(schema)),
        schema,
    )


def write_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new path as Parquet, partitioned by ``partition_cols``, and read it back."""
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work.

    Large inputs already have more partitions than cores and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_cores / 2 < n_partitions <= 2 * n_cores and any(
        file.endswith(".parquet") for file in df.inputFiles()
    ):
        # Count non-empty partitions: Spark creates one split per core even if all rows are in one Parquet row group.
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(n_cores) if n_partitions <= n_cores / 2 else df


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of ``<name>.parquet`` tables, each plain Parquet or the versioned output of a load job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def reviews(self) -> DataFrame:
        """One row per review delivery, so edits and duplicates are separate rows."""
        return self._read("reviews", DELIVERY_SCHEMA)

    def reviews_of_year(self, year: int | str) -> DataFrame:
        """Return review deliveries whose date starts with ``year``, with partition pruning for load job output."""
        year_partition = review_year(F.lit(str(year)))
        return self._read(
            "reviews", DELIVERY_SCHEMA, review_year=year_partition
        ).filter(in_year("date", year))

    @property
    def spread_reviews(self) -> DataFrame:
        """Reviews repartitioned across all cores if needed, for jobs that tokenize their text."""
        return ensure_min_parallelism(self.reviews)

    @property
    def businesses(self) -> DataFrame:
        """One row per listing; a business can be listed more than once."""
        return self._read("businesses", BUSINESS_SCHEMA)

    @property
    def business_updates(self) -> DataFrame:
        """One row per delivered change event: either a full listing or its removal."""
        return self._read("business_updates", UPDATE_SCHEMA)

    @property
    def review_lines(self) -> DataFrame:
        """The raw lines of a review dump."""
        return self._read("review_lines", LINE_SCHEMA)

    @property
    def business_lines(self) -> DataFrame:
        """The raw lines of a business dump."""
        return self._read("business_lines", LINE_SCHEMA)

    @property
    def stopwords(self) -> DataFrame:
        """The raw lines of the stopword file."""
        return self._read("stopwords", STOPWORD_SCHEMA)

    def _read(self, name: str, schema: str, **partition_filters: Column) -> DataFrame:
        load_output = VersionedOutput(self.spark, self.path(name))
        if not load_output.folders:
            return self.spark.read.schema(schema).parquet(self.path(name))
        stored_schema = ", ".join(
            [schema, *(f"{column} string" for column in ("status", *partition_filters))]
        )
        df = self.spark.read.schema(stored_schema).parquet(load_output.current)
        for column, value in partition_filters.items():
            df = df.filter(F.col(column).eqNullSafe(value))
        return df.filter(~F.col("status").eqNullSafe(MALFORMED)).select(
            column_names(schema)
        )
