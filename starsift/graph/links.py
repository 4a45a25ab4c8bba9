"""Building blocks for iterative graph jobs: message passing and graph contraction."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.partitions import repartition_for_workload
from starsift.operators.salting import Salt, salted_join
from starsift.sources.scratch import (
    cached,
    materialize,
    materialize_and_measure,
    release,
)

Step = Callable[[DataFrame], DataFrame]

# Bounds both the query plan size and the recomputation needed after an executor is lost.
STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Links:
    """An edge list of ``node``, ``neighbour`` and any edge attributes, with the salt for high-degree nodes."""

    rows: DataFrame
    salt: Salt
    n_rows: int

    @classmethod
    def of_rows(cls, edges: DataFrame) -> "Links":
        """Materialize an edge list that holds both directions of every edge, and measure its size and skew."""
        materialized_edges, metrics = materialize_and_measure(
            edges, n_rows=F.count("*")
        )
        return cls(
            materialized_edges, Salt.measure(materialized_edges, "node"), **metrics
        )

    def with_values(self, **values_by_endpoint: DataFrame) -> DataFrame:
        """Join DataFrames keyed by ``node`` to the endpoint named by each keyword, ``node`` or ``neighbour``."""
        edges = self.rows
        for endpoint, node_values in values_by_endpoint.items():
            other_endpoint = "neighbour" if endpoint == "node" else "node"
            edges = self.salt.on(endpoint).join(
                edges,
                node_values.withColumnRenamed("node", endpoint),
                spread_by=other_endpoint,
            )
        return edges

    @contextmanager
    def gathering(self) -> Iterator[Step]:
        """Yield a function that joins the neighbours' values to the links, for use in a loop.

        The links are partitioned, sorted and cached once, so each call shuffles only the values.
        """
        salt = self.salt.on("neighbour")
        links = repartition_for_workload(
            salt.spread(self.rows, by="node"), salt.join_keys, workload=self.n_rows
        )

        with cached(links.sortWithinPartitions(salt.join_keys)) as cached_links:

            def gather(node_values: DataFrame) -> DataFrame:
                replicated_values = salt.replicate(
                    node_values.withColumnRenamed("node", "neighbour")
                )
                return cached_links.join(
                    replicated_values.hint("merge"), salt.join_keys
                )

            yield gather

    def contract(self, labels: DataFrame, *, keep_loops: bool) -> "Links":
        """Contract nodes with the same ``label`` into one node, summing ``weight`` over merged links."""
        relabelled = self.with_values(
            node=labels.withColumnRenamed("label", "own"),
            neighbour=labels.withColumnRenamed("label", "other"),
        )
        return Links.of_rows(
            relabelled.filter(F.lit(keep_loops) | (F.col("own") != F.col("other")))
            .groupBy(F.col("own").alias("node"), F.col("other").alias("neighbour"))
            .agg(F.sum("weight").alias("weight"))
        )


def iterate(state: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, checkpointing periodically and at the end. Each checkpoint replaces the last."""
    checkpoints = []
    for step_number, step in enumerate(steps, start=1):
        state = step(state)
        if step_number % STEPS_PER_CHECKPOINT == 0 or step_number == len(steps):
            state = materialize(state)
            release(*checkpoints)
            checkpoints = [state]
    return state


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each ``node`` of the first level to its final ``label`` by composing the contraction levels.

    A label that is absent from the next level is final.
    """

    def compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
        label_mapping = later_labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined = salted_join(
            earlier_labels, label_mapping, "label", spread_by="node", how="left"
        )
        return joined.select("node", F.coalesce("final", "label").alias("label"))

    return reduce(compose_labels, reversed(levels))
