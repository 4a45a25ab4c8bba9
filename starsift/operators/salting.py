"""Salted joins that distribute hot keys across multiple tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here one side
is usually an aggregate or a cached table already partitioned by the join key, so keys are salted explicitly.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName
from starsift.operators.lookup import broadcast_if_small
from starsift.sources.scratch import materialize

ROWS_PER_SHARD = 100_000
# Enough shards per shuffle partition to distribute a key evenly; more would only replicate extra rows.
_SHARDS_PER_PARTITION = 4
# Maximum number of hot keys to inline in the query plan. Larger sets are materialized to a scratch table.
MAX_KEYS_IN_PLAN = 1_000

_HOT_KEY = "_hot_key"
_N_SHARDS = "_n_shards"
_SHARD = "_shard"


@dataclass(frozen=True)
class Salt:
    """Salting metadata for a join key: a table of all hot keys and their shard counts.

    The table is broadcast if its measured size allows. Otherwise it is materialized so Spark's skew handling applies.
    """

    key: str
    shards: DataFrame | None

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> "Salt":
        """Detect hot keys by counting ``rows`` per ``key``."""
        return cls.of_sizes(rows.groupBy(key).count(), key, "count")

    @classmethod
    def of_sizes(cls, sizes: DataFrame, key: str, size: str) -> "Salt":
        """Build a salt from a table with one row per ``key`` and its row count in the ``size`` column."""
        max_shards = _SHARDS_PER_PARTITION * int(
            sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = F.least(
            F.ceil(F.col(size) / ROWS_PER_SHARD), F.lit(max_shards)
        ).cast("int")
        hot_df = sizes.filter(F.col(size) > ROWS_PER_SHARD).select(
            F.col(key).alias(_HOT_KEY), n_shards.alias(_N_SHARDS)
        )
        head = hot_df.limit(MAX_KEYS_IN_PLAN + 1).toArrow()
        if len(head) > MAX_KEYS_IN_PLAN:
            return cls(key, broadcast_if_small(materialize(hot_df), _HOT_KEY))
        return cls(
            key,
            (
                F.broadcast(sizes.sparkSession.createDataFrame(head, hot_df.schema))
                if len(head)
                else None
            ),
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any hot keys were detected. If not, joins are unsalted."""
        return self.shards is not None

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the shard column if there are hot keys."""
        return [self.key, _SHARD] if self.has_hot_keys else [self.key]

    def on(self, key: str) -> "Salt":
        """Return a copy that applies the same hot keys to a different join column."""
        return replace(self, key=key)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: ColumnOrName,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join of the skewed ``rows`` with a ``lookup`` that has few rows per key."""
        return (
            self.spread(rows, spread_by)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(_SHARD)
        )

    def look_up(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: ColumnOrName,
        *,
        is_small: bool,
    ) -> DataFrame:
        """Inner join with ``lookup``, broadcasting it if known to be small and using :meth:`join` otherwise."""
        return (
            rows.join(F.broadcast(lookup), self.key)
            if is_small
            else self.join(rows, lookup, spread_by)
        )

    def spread(self, rows: DataFrame, by: ColumnOrName) -> DataFrame:
        """Assign each row a shard by hashing a column that varies within a key, so task retries are deterministic."""
        if not self.has_hot_keys:
            return rows
        return (
            self._counted(rows)
            .withColumn(_SHARD, F.pmod(F.xxhash64(by), _N_SHARDS).cast("int"))
            .drop(_N_SHARDS)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows across all of its shards."""
        if not self.has_hot_keys:
            return lookup
        shard_ids = F.explode(F.sequence(F.lit(0), F.col(_N_SHARDS) - 1))
        return self._counted(lookup).withColumn(_SHARD, shard_ids).drop(_N_SHARDS)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and all other rows. Requires at least one hot key."""
        with_shard_counts = self._counted(rows)
        is_hot = F.col(_N_SHARDS) > 1
        return with_shard_counts.filter(is_hot).drop(
            _N_SHARDS
        ), with_shard_counts.filter(~is_hot).drop(_N_SHARDS)

    def _counted(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(
            self.shards, F.col(self.key).eqNullSafe(F.col(_HOT_KEY)), "left"
        )
        return joined.withColumn(_N_SHARDS, F.coalesce(_N_SHARDS, F.lit(1))).drop(
            _HOT_KEY
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and perform a salted join. ``rows`` is read twice, so it should be cheap or materialized."""
    return Salt.measure(rows, key).join(rows, lookup, spread_by, how)
