"""Stream files from a landing directory and its subdirectories. ``options`` are passed to Spark's file source."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_table(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def stream_text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from text files. Files arrive in any order, so ``line_id`` is null; use ``file_name`` for lineage."""
    lines_df = spark.readStream.options(recursiveFileLookup=True, **options).text(path)
    return lines_df.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams by column name into a single job input, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
