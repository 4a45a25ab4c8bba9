"""Spark session builder with recommended defaults. The jobs also work with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Streaming aggregation state grows with user count and vocabulary size, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Skew join optimization is worthwhile even when it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "starsift") -> SparkSession:
    """Get or create a session and apply any :data:`SETTINGS` that are not already configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
