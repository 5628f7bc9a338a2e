"""Connected components of an arbitrary graph, by contraction. Each round is materialised to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tidegate.operators.graph import find_connected_components
from tidegate.plans.scratch import SizedTable, Stored, compact_partitions
from tidegate.plans.skew import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the (``one``, ``other``) edge list with a ``label``, its component's representative node.

    Each round merges every node with its minimum neighbour, and the resulting groups become the next round's nodes.
    The node count at least halves per round. Only per-node aggregations and lookups are used, so hubs cause no skew.
    """
    edges = Stored(edges_df)
    labels_by_round: list[SizedTable] = []
    while edges.rows:
        symmetric_edges = edges.df.select("one", "other").union(
            edges.df.select("other", "one")
        )
        min_neighbours = (
            symmetric_edges.groupBy("one").agg(F.min("other")).toDF("node", "successor")
        )
        round_labels = find_connected_components(
            compact_partitions(min_neighbours, 2 * edges.rows)
        )
        labels_by_round.append(round_labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "one", round_labels), "other", round_labels
        ).df
        previous_edges = edges
        edges = edges.store(contracted_edges.filter(col("one") != col("other")))
        previous_edges.release()
    if not labels_by_round:
        return edges.df.toDF("node", "label")
    labels = labels_by_round.pop()
    for previous_labels in reversed(labels_by_round):
        labels = previous_labels.store(
            _relabel_nodes(previous_labels, "label", labels).df
        )
    return labels.df.select("node", "label")


def _relabel_nodes(table: SizedTable, column: str, labels: SizedTable) -> SizedTable:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.view(
        labels.df.select(col("node").alias(column), col("label").alias("_label"))
    )
    joined = lookup_join(table, lookup, [column])
    return table.view(
        joined.withColumn(column, coalesce("_label", column)).drop("_label")
    )
