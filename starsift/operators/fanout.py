"""Compute the exact top-k items per group across a many-to-many join without expanding its hub keys.

Categories join to words through businesses, and businesses join to each other through users. A join key with m
groups and n items produces m * n pairs, so a single *hub*, such as an account that has reviewed everything or a
popular business listed under every category, can produce more pairs than all other keys combined.

Hubs are therefore excluded from the join, however many there are. Instead, each group and item gets a *pattern*, a
sparse vector of its weights per hub, and the hubs' contribution to a pair is the dot product of the two patterns.
A pair linked only through hubs matters only if it is in its group's top k by hub score. These pairs are found by
comparing distinct patterns, with each task emitting only its local top k. All other keys are joined, with salting for
hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.partitions import repartition_for_workload
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.salting import Salt, salted_join
from starsift.sources.scratch import materialize, materialize_and_measure

# A hub has more than this many rows on each side and produces more pairs than the two tables have rows in total. It
# must then have over 2 * sqrt(total rows) rows, so there are fewer than sqrt(total rows) / 2 hubs.
MIN_HUB_SIDE = 32
# Patterns require extra joins, so use them only if hubs account for at least this fraction of all pairs.
MIN_HUB_SHARE = 0.5

_SUMS = ("n", "n_keys", "n_items")


@dataclass(frozen=True)
class FanOut:
    """Skew profile of a many-to-many join: hot keys and hubs, their larger side, and the total pair count."""

    salt: Salt
    hubs: list
    left_is_larger: bool
    n_pairs: float

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame, key: str) -> "FanOut":
        """Count rows per ``key`` on both sides.

        The counts only affect the join strategy, so cheaper tables with a similar key distribution can be used.
        """
        both_sides = left.select(key, F.lit(True).alias("is_left")).union(
            right.select(key, F.lit(False))
        )
        key_counts, totals = materialize_and_measure(
            both_sides.filter(F.isnotnull(key))
            .groupBy(F.col(key).alias("key"))
            .agg(
                F.count_if("is_left").alias("left"),
                F.count_if(~F.col("is_left")).alias("right"),
            )
            .withColumn("pairs", F.col("left").cast("double") * F.col("right")),
            rows=F.sum(F.col("left") + F.col("right")),
            pairs=F.sum("pairs"),
        )
        n_rows = totals["rows"] or 0
        n_pairs = totals["pairs"] or 0
        salt = Salt.of_sizes(key_counts, "key", "pairs").on(key)
        if not salt.has_hot_keys:
            return cls(salt, [], False, n_pairs)
        hot_keys, _ = salt.on("key").split(key_counts)
        hubs = hot_keys.filter(
            (F.least("left", "right") > MIN_HUB_SIDE) & (F.col("pairs") > n_rows)
        ).collect()
        use_patterns = sum(row.pairs for row in hubs) >= MIN_HUB_SHARE * n_pairs
        return cls(
            salt=salt,
            hubs=[row.key for row in hubs] if use_patterns else [],
            left_is_larger=hot_keys.agg(F.sum("left") > F.sum("right")).first()[0],
            n_pairs=n_pairs,
        )

    def join(
        self, left: DataFrame, right: DataFrame, left_id: str, right_id: str
    ) -> DataFrame:
        """Inner join the two sides, salting hot keys by the ID column of the larger side."""
        if not self.salt.has_hot_keys:
            return left.join(right, self.salt.key)
        larger, smaller, id_column = (
            (left, right, left_id) if self.left_is_larger else (right, left, right_id)
        )
        salted = repartition_for_workload(
            self.salt.spread(larger, id_column),
            self.salt.join_keys,
            workload=self.n_pairs,
        )
        return salted.join(self.salt.replicate(smaller), self.salt.join_keys)

    def contenders(
        self,
        left: DataFrame,
        right: DataFrame,
        group: str,
        item: str,
        k: int,
        *,
        mirrored: bool = False,
    ) -> DataFrame:
        """Return candidate ``group``-``item`` pairs that include each group's top ``k`` by ``n``, ties broken by item.

        ``left`` has one row per key and ``group``, and ``right`` has one per key and ``item``. Rows are weighted by
        the positive integer column ``n``, or by 1 if it is absent. ``mirrored`` indicates a self-join and excludes
        self-pairs. Each returned pair has these exact metrics:

        * ``n``: the product of the two weights, summed over the pair's shared join keys.
        * ``n_keys``: the number of shared join keys.
        * ``n_items``: a value that sums per group to its total item count, including items not returned.
        """
        groups = self._side(left, group, "group")
        items = self._side(right, item, "item")
        if self.hubs:
            pairs = self._totals_with_hubs(
                materialize(groups), materialize(items), k, mirrored
            )
        else:
            pairs = self._totals(groups, items, mirrored).withColumn(
                "n_items", F.lit(1)
            )
        return pairs.select(
            F.col("group").alias(group), F.col("item").alias(item), *_SUMS
        )

    def _side(self, rows: DataFrame, name: str, role: str) -> DataFrame:
        weight = F.col("n") if "n" in rows.columns else F.lit(1)
        return rows.select(
            self.salt.key,
            F.col(name).alias(role),
            weight.cast("long").alias(f"{role}_weight"),
        )

    def _totals(self, groups: DataFrame, items: DataFrame, mirrored: bool) -> DataFrame:
        joined = self.join(groups, items, "group", "item")
        aggs = F.sum(F.col("group_weight") * F.col("item_weight")).alias("n"), F.count(
            "*"
        ).alias("n_keys")
        if not mirrored:
            return joined.groupBy("group", "item").agg(*aggs)
        upper_triangle = (
            joined.filter(F.col("group") < F.col("item"))
            .groupBy("group", "item")
            .agg(*aggs)
        )
        return upper_triangle.select(
            F.stack(F.lit(2), "group", "item", "item", "group").alias("group", "item"),
            "n",
            "n_keys",
        )

    def _totals_with_hubs(
        self, groups: DataFrame, items: DataFrame, k: int, mirrored: bool
    ) -> DataFrame:
        is_hub = F.col(self.salt.key).isin(self.hubs)
        group_patterns = _Patterns.of(groups.filter(is_hub), self.salt.key, "group")
        item_patterns = _Patterns.of(items.filter(is_hub), self.salt.key, "item")
        hub_pairs = _top_k_by_hubs(
            group_patterns, item_patterns, k + 1 if mirrored else k
        )
        if mirrored:
            non_self_pairs = hub_pairs.filter(
                F.col("group") != F.col("item")
            ).withColumn("reach", F.col("reach") - 1)
            hub_pairs = top_k(non_self_pairs, k, ["position"], within=["group"])
        # One pair per group carries the count of all hub-linked items. Other pairs count only if they share no hub.
        n_items = F.when(F.col("position") == 1, F.col("reach")).alias("n_items")
        pairs = materialize(
            self._totals(groups.filter(~is_hub), items.filter(~is_hub), mirrored)
            .unionByName(
                hub_pairs.select("group", "item", n_items), allowMissingColumns=True
            )
            .groupBy("group", "item")
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _SUMS))
        )
        with_group_pattern = Salt.measure(pairs, "group").join(
            pairs, group_patterns.members, spread_by="item", how="left"
        )
        with_patterns = Salt.measure(pairs, "item").join(
            with_group_pattern, item_patterns.members, spread_by="group", how="left"
        )
        pattern_pair_key = F.concat("group_pattern", "item_pattern").alias("patterns")
        with_patterns = materialize(with_patterns.select("*", pattern_pair_key))
        hub_scores = (
            with_patterns.select("group_pattern", "item_pattern")
            .distinct()
            .join(group_patterns.weights, "group_pattern")
            .join(item_patterns.weights, "item_pattern")
            .select(
                pattern_pair_key,
                _dot_product().alias("at_hubs"),
                F.size(_shared_hubs()).alias("n_hubs"),
            )
        )
        n_hubs = F.zeroifnull("n_hubs")
        with_hub_scores = Salt.measure(with_patterns, "patterns").join(
            with_patterns, hub_scores, F.struct("group", "item"), "left"
        )
        return with_hub_scores.withColumns(
            {
                "n": F.col("n") + F.zeroifnull("at_hubs"),
                "n_keys": F.col("n_keys") + n_hubs,
                "n_items": F.col("n_items") + (n_hubs == 0).cast("int"),
            }
        )


@dataclass(frozen=True)
class _Patterns:
    """The pattern ID of each hub-linked group or item, and the hubs and weights of each distinct pattern."""

    members: DataFrame
    weights: DataFrame

    @classmethod
    def of(cls, hub_rows: DataFrame, key: str, role: str) -> "_Patterns":
        entry = F.struct(
            F.col(key).alias("hub"), F.col(f"{role}_weight").alias("weight")
        )
        entries = F.sort_array(F.collect_list(entry))
        pattern_id = F.unhex(F.md5(F.to_json("entries"))).alias(f"{role}_pattern")
        patterns = materialize(
            hub_rows.groupBy(role).agg(entries.alias("entries")).select("*", pattern_id)
        )
        weights = patterns.groupBy(f"{role}_pattern").agg(
            F.first("entries.hub").alias(f"{role}_hubs"),
            F.first(
                F.when(F.array_max("entries.weight") > 1, F.col("entries.weight"))
            ).alias(f"{role}_weights"),
            F.count("*").alias(f"n_{role}s"),
        )
        return cls(patterns.drop("entries"), materialize(weights))


def _shared_hubs() -> Column:
    return F.array_intersect("group_hubs", "item_hubs")


def _dot_product() -> Column:
    """Return a pair's hub score. All-ones weights are stored as null; if both are null, just count the shared hubs."""

    def build_weight_map(role: str) -> Column:
        ones = F.array_repeat(F.lit(1).cast("long"), F.size(f"{role}_hubs"))
        return F.map_from_arrays(f"{role}_hubs", F.coalesce(f"{role}_weights", ones))

    products = F.map_zip_with(
        build_weight_map("group"),
        build_weight_map("item"),
        lambda _, x, y: F.zeroifnull(x * y),
    )
    weighted_sum = F.aggregate(
        F.map_values(products), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.when(
        F.isnull("group_weights") & F.isnull("item_weights"), F.size(_shared_hubs())
    ).otherwise(weighted_sum)


def _top_k_by_hubs(
    group_patterns: _Patterns, item_patterns: _Patterns, k: int
) -> DataFrame:
    """Return each group's top ``k`` items by hub score, with its total number of hub-linked items as ``reach``."""
    # Items with the same pattern tie for every group, so only the first k per pattern can qualify.
    first_items = top_k(
        item_patterns.members, k, ["item"], within=["item_pattern"]
    ).groupBy("item_pattern")
    candidates = materialize(
        item_patterns.weights.join(
            first_items.agg(F.collect_list("item").alias("firsts")), "item_pattern"
        )
    )
    pattern_pairs = _meet(group_patterns.weights, candidates)
    scored = pattern_pairs.select(
        "group_pattern", _dot_product().alias("n"), F.explode("firsts").alias("item")
    )
    top_items = top_k(scored, k, ranking_order("n", "item"), ["group_pattern"]).drop(
        "n"
    )
    item_counts = pattern_pairs.groupBy("group_pattern").agg(
        F.sum("n_items").alias("reach")
    )
    return salted_join(
        group_patterns.members,
        top_items.join(item_counts, "group_pattern"),
        "group_pattern",
        spread_by="group",
    )


def _meet(group_patterns: DataFrame, item_patterns: DataFrame) -> DataFrame:
    """Return each pair of group and item patterns that share a hub, exactly once.

    Using the hub as the blocking key (``cell``) produces many duplicate pairs when hubs overlap heavily. It is then
    cheaper to map each hub to the smallest hub it co-occurs with in any group pattern. Both strategies are measured,
    and the one that produces fewer pairs is used.
    """
    sides = {"group": group_patterns, "item": item_patterns}
    exploded = [
        df.select(f"{role}_pattern", F.explode(f"{role}_hubs").alias("hub"))
        for role, df in sides.items()
    ]
    hub_to_block = (
        group_patterns.select(
            F.explode("group_hubs").alias("hub"), F.col("group_hubs")[0].alias("cell")
        )
        .groupBy("hub")
        .agg(F.min("cell").alias("cell"))
    )
    per_hub_keys = [df.withColumnRenamed("hub", "cell") for df in exploded]
    merged_keys = [
        materialize(df.join(hub_to_block, "hub").drop("hub").distinct())
        for df in exploded
    ]
    plan, blocking_keys = min(
        ((FanOut.measure(*keys, "cell"), keys) for keys in (per_hub_keys, merged_keys)),
        key=lambda x: x[0].n_pairs,
    )

    def add_blocking_keys(role: str, keys_df: DataFrame) -> DataFrame:
        key_lists = keys_df.groupBy(f"{role}_pattern").agg(
            F.collect_list("cell").alias(f"{role}_cells")
        )
        return (
            sides[role]
            .join(key_lists, f"{role}_pattern")
            .withColumn("cell", F.explode(f"{role}_cells"))
        )

    joined = plan.join(
        *map(add_blocking_keys, sides, blocking_keys), "group_pattern", "item_pattern"
    )
    is_first_shared_block = F.col("cell") == F.array_min(
        F.array_intersect("group_cells", "item_cells")
    )
    return joined.filter(
        is_first_shared_block & F.arrays_overlap("group_hubs", "item_hubs")
    )
