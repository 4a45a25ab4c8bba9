"""Replay stored tables through a streaming job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName, as_column
from starsift.sources.files import FileSystemClient
from starsift.sources.scratch import scratch_path
from starsift.streaming.job import StreamJob
from starsift.streaming.landing import stream_table, union_streams


def replay(
    tables: Sequence[DataFrame],
    order_by: ColumnOrName,
    job: StreamJob,
    n_batches: int = 3,
) -> DataFrame:
    """Backfill a job's output from historical tables and return its result.

    Each table becomes a separate stream, split into roughly equal batches by ``order_by``, which must be numeric
    and non-null. The tables are partitioned in one pass without a shuffle. Each partition is then moved to a
    landing directory while the job is stopped, so the job never sees a partial batch, regardless of the storage
    system or the number of files.
    """
    spark = tables[0].sparkSession
    fs = FileSystemClient(spark)
    staging_dir = scratch_path(spark, "replay")
    quantiles = F.lit([batch_id / n_batches for batch_id in range(1, n_batches)]).cast(
        "array<double>"
    )
    order_values = reduce(
        DataFrame.union,
        (table.select(as_column(order_by).alias("place")) for table in tables),
    )
    boundaries = (
        order_values.agg(F.percentile_approx("place", quantiles)).first()[0] or []
    )
    batch_id_col = sum(
        ((as_column(order_by) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )

    landing_dirs, streams = [], []
    for i, table in enumerate(tables):
        batched = table.select(
            *(name for name in job.columns if name in table.columns),
            batch_id_col.alias("piece"),
        )
        batched.write.partitionBy("piece").parquet(f"{staging_dir}/{i}")
        landing_dirs.append(fs.make_temporary_folder(staging_dir))
        streams.append(
            stream_table(spark, landing_dirs[-1], batched.drop("piece").schema)
        )
    for batch_id in range(n_batches):
        destinations = {
            f"{staging_dir}/{i}/piece={batch_id}": landing_dir
            for i, landing_dir in enumerate(landing_dirs)
        }
        if partition_dirs := list(filter(fs.exists, destinations)):
            for partition_dir in partition_dirs:
                fs.move_into(partition_dir, destinations[partition_dir])
            job.start(union_streams(*streams)).awaitTermination()
    fs.remove(staging_dir)
    return job.result()
