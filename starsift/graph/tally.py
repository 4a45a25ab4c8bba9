"""Incrementally track the best community for each node on one side of a bipartite graph as the other side changes.

Larger graphs need more iterations, with progressively fewer label changes. Each iteration therefore shuffles and writes
only the nodes whose label can change: those with a relabelled neighbour, and those with a better community available.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.lookup import MAX_BROADCAST_KEYS, broadcast_if_few_rows
from starsift.sources.scratch import materialize_and_measure, release

# Compact once the cumulative number of delta rows written exceeds this fraction of the base table.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class Tally:
    """Edge ``count`` per ``node`` and neighbouring ``label``, along with the node's ``degree``.

    Each row also holds the node's assigned label (``own``), its edge count to that label (``own_count``), and its
    ``previous`` label. A node's rows in the delta table (``revised``) override those in the base table (``settled``).
    """

    settled: DataFrame
    n_settled: int
    n_moved_edges: int
    revised: DataFrame | None = None
    n_rewritten: int = 0

    @classmethod
    def of_counts(
        cls,
        counts: DataFrame,
        previous_labels: DataFrame | None,
        volumes: DataFrame,
        n_edges: int,
    ) -> "Tally":
        """Assign every node its best label, given any previous labels and each label's ``volume`` on the other side.

        Nodes on the same side share no edges, so they can all be updated in parallel.
        """
        counts = counts.withColumn("own", F.lit(None).cast("long"))
        if previous_labels is not None:
            counts = counts.unionByName(
                previous_labels.selectExpr(
                    "node", "degree", "label", "0L AS count", "label AS own"
                )
            )
        return cls._stored(_assign_best_labels(counts, volumes, n_edges))

    @property
    def counts(self) -> DataFrame:
        """The ``count`` for each ``node`` and ``label``, as of this side's last iteration."""
        return self._rows.select("node", "label", "count")

    @property
    def labels(self) -> DataFrame:
        """The ``degree`` and assigned ``label`` of each ``node``, and the ``count`` of its edges to that label."""
        return self._rows.filter(F.col("label") == F.col("own")).select(
            "node", "degree", "label", "count"
        )

    @property
    def moves(self) -> DataFrame:
        """The ``label`` and ``previous`` label of each ``node`` relabelled in the last iteration."""
        latest = self.settled if self.revised is None else self.revised
        return latest.filter(_has_label_changed()).select("node", "label", "previous")

    def corrected(
        self, changes: DataFrame, volumes: DataFrame, n_edges: int
    ) -> "Tally":
        """Apply the ``count`` deltas in ``changes`` and return a new tally, invalidating this one."""
        better_labels = self._overtaken(volumes, n_edges).select(
            "node", "degree", "label", F.lit(0).alias("count")
        )
        changes, metrics = materialize_and_measure(
            changes.unionByName(better_labels)
            .groupBy("node", "degree", "label")
            .agg(F.sum("count").alias("count")),
            n_rows=F.count("*"),
        )
        affected_nodes = broadcast_if_few_rows(
            changes.select("node"), metrics["n_rows"]
        )
        counts = self._rows.join(affected_nodes, "node", "left_semi").unionByName(
            changes, allowMissingColumns=True
        )
        delta_rows = _assign_best_labels(counts, volumes, n_edges)
        if self.revised is not None:
            delta_rows = delta_rows.unionByName(
                _filter_unaffected_nodes(self.revised, affected_nodes)
            )
        delta, metrics = _materialize_with_metrics(delta_rows)
        release(changes, *self._tables[1:])
        tally = Tally(
            self.settled,
            self.n_settled,
            metrics["n_moved"],
            delta,
            self.n_rewritten + metrics["n_rows"],
        )
        if (
            tally.n_rewritten <= _COMPACTION_THRESHOLD * self.n_settled
            and metrics["n_rows"] <= MAX_BROADCAST_KEYS
        ):
            return tally
        compacted = self._stored(tally._rows)
        tally.release()
        return compacted

    def release(self) -> None:
        """Remove the scratch tables of this tally."""
        release(*self._tables)

    @classmethod
    def _stored(cls, df: DataFrame) -> "Tally":
        table, metrics = _materialize_with_metrics(df)
        return cls(table, metrics["n_rows"], metrics["n_moved"])

    @property
    def _tables(self) -> list[DataFrame]:
        return [self.settled] if self.revised is None else [self.settled, self.revised]

    @property
    def _rows(self) -> DataFrame:
        if self.revised is None:
            return self.settled
        updated_nodes = F.broadcast(
            self.revised.filter(F.col("label") == F.col("own")).select("node")
        )
        return _filter_unaffected_nodes(self.settled, updated_nodes).unionByName(
            self.revised
        )

    def _overtaken(self, volumes: DataFrame, n_edges: int) -> DataFrame:
        """Return rows whose label outranks the node's current label. The check is row-wise, so it needs no shuffle."""
        candidates = self._rows.filter(F.col("label") != F.col("own"))
        with_volumes = candidates.join(volumes, "label").join(
            volumes.toDF("own", "own_volume"), "own"
        )
        current_rank_key = _label_rank_key("own", "own_count", "own_volume", n_edges)
        return with_volumes.filter(
            _label_rank_key("label", "count", "volume", n_edges) > current_rank_key
        )


def modularity_gain(
    edges_between: Column, degree_product: Column, n_edges: int
) -> Column:
    """Return the fraction of edges between two node sets minus the fraction expected from their degrees."""
    return (edges_between - degree_product / n_edges) / n_edges


def _assign_best_labels(
    counts: DataFrame, volumes: DataFrame, n_edges: int
) -> DataFrame:
    """Sum edge counts and assign each node its best label. Any of a node's rows may hold its current ``own`` label."""
    totals = counts.groupBy("node", "degree", "label").agg(
        F.sum("count").alias("count"), F.max("own").alias("own")
    )
    has_edges = F.col("count") > 0
    node_window = Window.partitionBy("node")
    best_rank_key = F.max(
        F.when(has_edges, _label_rank_key("label", "count", "volume", n_edges))
    )
    return (
        totals.join(volumes, "label", "left")
        .withColumns(
            {
                "best": best_rank_key.over(node_window),
                "previous": F.max("own").over(node_window),
            }
        )
        .filter(has_edges)
        .selectExpr(
            "node",
            "degree",
            "label",
            "count",
            "best.label AS own",
            "best.count AS own_count",
            "previous",
        )
    )


def _label_rank_key(
    label_col: str, count_col: str, volume_col: str, n_edges: int
) -> Column:
    """Build a sort key that ranks labels by modularity gain, breaking ties by the larger label."""
    gain = modularity_gain(
        F.col(count_col), F.col("degree") * F.col(volume_col), n_edges
    )
    return F.struct(
        gain.alias("gain"),
        F.col(label_col).alias("label"),
        F.col(count_col).alias("count"),
    )


def _filter_unaffected_nodes(df: DataFrame, affected_nodes: DataFrame) -> DataFrame:
    """Return the rows of nodes not in ``affected_nodes``, marking their labels as unchanged."""
    return df.join(affected_nodes, "node", "left_anti").withColumn(
        "previous", F.col("own")
    )


def _materialize_with_metrics(df: DataFrame) -> tuple[DataFrame, dict]:
    n_moved = F.zeroifnull(F.sum(F.when(_has_label_changed(), F.col("degree"))))
    return materialize_and_measure(df, n_rows=F.count("*"), n_moved=n_moved)


def _has_label_changed() -> Column:
    return (F.col("label") == F.col("own")) & (F.col("own") != F.col("previous"))
