"""Read raw lines, either from text files or from a Parquet table of lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.lookup import broadcast_if_small
from starsift.operators.ranking import with_position
from starsift.sources.inputs import Input, find_inputs
from starsift.sources.scratch import materialize
from starsift.sources.tables import LINE_FIELDS, LINE_SCHEMA, STOPWORD_SCHEMA

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def read_lines(spark: SparkSession, paths: str) -> DataFrame:
    """Read ``file_name`` and ``line`` for every line of a dump, without repartitioning.

    ``paths`` is a comma-separated list of files, directories and glob patterns. Each entry points to plain or
    compressed text, published exports, or a Parquet table of lines. Overlapping entries are not deduplicated.
    """
    dfs = (
        source.read(LINE_SCHEMA) if source.is_parquet else _read_text(source)
        for source in find_inputs(spark, paths)
    )
    return reduce(DataFrame.union, (df.select("file_name", "line") for df in dfs))


def read_numbered_lines(spark: SparkSession, paths: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a unique, increasing but non-consecutive ``line_id``.

    Lines are ordered by input as listed, then by file name. Only file splits are ranked, not individual lines, so
    the join's lookup side has one row per split. A Parquet table has its own IDs, so it must be the only input.
    """
    sources = find_inputs(spark, paths)
    if any(source.is_parquet for source in sources):
        if len(sources) > 1:
            raise ValueError(
                "a table of lines has its own line ids, so it cannot be numbered with other inputs"
            )
        return sources[0].read(LINE_SCHEMA).select(LINE_FIELDS)
    lines_df = reduce(
        DataFrame.union,
        (
            _read_text(source).withColumn("input", F.lit(i))
            for i, source in enumerate(sources)
        ),
    )
    split_keys = ["input", "file_name", "split_start"]
    splits_df = with_position(lines_df.select(split_keys).distinct(), split_keys)
    return (
        lines_df.withColumn("row", F.monotonically_increasing_id() % (1 << _ROW_BITS))
        .join(broadcast_if_small(materialize(splits_df), "file_name"), split_keys)
        .withColumn(
            "line_id", F.shiftleft(F.col("position") - 1, _ROW_BITS) + F.col("row") + 1
        )
        .select(LINE_FIELDS)
    )


def read_stopwords(spark: SparkSession, paths: str) -> DataFrame:
    """Read stopword files or tables into a ``word`` column, without normalization."""
    return reduce(
        DataFrame.union,
        (
            source.read(STOPWORD_SCHEMA).select("word")
            for source in find_inputs(spark, paths)
        ),
    )


def _read_text(source: Input) -> DataFrame:
    return source.read("value string").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
