"""Iterative graph algorithms. State is checkpointed to shared storage to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    when,
)

from tidegate.plans.scratch import SizedTable, Stored
from tidegate.plans.skew import (
    SALT_COLUMNS,
    find_hot_keys,
    lookup_join,
    replicate_across_salts,
    salt_rows,
)

_ITERATIONS_PER_CHECKPOINT = 5

# ID of a virtual node that collects the score to redistribute uniformly: the teleport mass and the sink scores.
_POOL_NODE_ID = -1

# Scores are summed as integer multiples of this unit, so sums are order-independent and task retries are deterministic.
_SCORE_UNIT = 2.0**-62


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (``node``, ``score``) from distinct (``source``, ``target``, ``weight``) rows.

    Every node must appear as a target; a row with a null source adds a node without adding an edge. A sink (a node
    with no outgoing edges) distributes its score uniformly across all nodes, so the scores always sum to 1.

    Edges are partitioned by source once, with hot sources salted, and only the scores are shuffled in each iteration.
    """
    graph = Stored(edges)
    nodes = _assign_node_ids(graph.df)
    transitions = Stored(_build_transitions(graph.df, nodes, damping))
    hot_keys = find_hot_keys(transitions, ["id"])
    join_keys = ["id"] if hot_keys is None else ["id", *SALT_COLUMNS]
    partitioned_df = (
        salt_rows(transitions.df, hot_keys, ["id"])
        .select(*join_keys, "target", "share")
        .repartition(*join_keys)
        .persist()
    )

    initial_score = 1 / max(nodes.rows, 1)
    pool_score = 1 - damping + damping * nodes.metrics["sinks"] * initial_score
    ids_df = nodes.df.select("id").union(
        edges.sparkSession.range(_POOL_NODE_ID, _POOL_NODE_ID + 1, numPartitions=1)
    )
    scores_df = ids_df.withColumn(
        "score", when(col("id") == _POOL_NODE_ID, pool_score).otherwise(initial_score)
    )
    contribution_units = rint(col("score") * col("share") / _SCORE_UNIT).cast("long")
    new_score = F.sum(contribution_units) * _SCORE_UNIT + when(
        col("target") == _POOL_NODE_ID, 1 - damping
    ).otherwise(0)
    checkpoints: list[Stored] = []
    try:
        # Materialise the cache first; until then, the planner cannot rely on its partitioning.
        partitioned_df.count()
        for remaining_iterations in reversed(range(iterations)):
            salted_df = replicate_across_salts(scores_df, hot_keys, ["id"]).hint(
                "shuffle_hash"
            )
            scores_df = (
                partitioned_df.join(salted_df, join_keys)
                .groupBy("target")
                .agg(new_score)
                .toDF("id", "score")
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                checkpoints.append(Stored(scores_df))
                scores_df = checkpoints[-1].df
    finally:
        partitioned_df.unpersist()
    for table in (graph, transitions, *checkpoints[:-1]):
        table.release()
    return nodes.df.join(scores_df, "id").select("node", "score")


def _assign_node_ids(edges: DataFrame) -> Stored:
    """Return each ``node`` with its total ``outgoing`` weight and a numeric ``id``, which is a cheaper join key."""
    sources_df = edges.dropna(subset="source").select(
        col("source").alias("node"), "weight"
    )
    endpoints_df = sources_df.unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes_df = endpoints_df.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    return Stored(
        nodes_df.withColumn("id", monotonically_increasing_id()),
        sinks=count_if(isnull("outgoing")),
    )


def _build_transitions(
    edges: DataFrame, nodes: SizedTable, damping: float
) -> DataFrame:
    """Compute the score ``share`` each ``id`` contributes to each ``target`` per iteration, including the pool node."""
    is_sink = isnull("outgoing").alias("to_sink")
    sources = nodes.view(nodes.df.select(col("node").alias("source"), "id", "outgoing"))
    targets = nodes.view(nodes.df.select("node", col("id").alias("target"), is_sink))
    valid_edges_df = edges.dropna(subset="source").withColumnRenamed("target", "node")
    edge_transitions_df = lookup_join(
        lookup_join(valid_edges_df, sources, ["source"]), targets, ["node"]
    ).select(
        "id",
        "target",
        "to_sink",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    pool_transitions_df = targets.df.select(
        lit(_POOL_NODE_ID), "target", "to_sink", lit(1 / max(nodes.rows, 1))
    )

    # Contributions to a sink are redistributed in the next iteration, so also add them to the pool node.
    pool_share = when(col("to_sink"), damping * col("share")).when(
        col("id") == _POOL_NODE_ID, 0.0
    )
    target_shares = array(
        struct("target", "share"),
        struct(lit(_POOL_NODE_ID).alias("target"), pool_share.alias("share")),
    )
    transitions_df = (
        edge_transitions_df.union(pool_transitions_df)
        .select("id", inline(target_shares))
        .dropna(subset="share")
    )
    return transitions_df.groupBy("id", "target").agg(F.sum("share").alias("share"))


def find_connected_components(edges: DataFrame) -> SizedTable:
    """Find the connected components of a graph where every ``node`` has exactly one ``successor``, possibly itself.

    Every path in such a graph ends in its component's only cycle. Returns (``node``, ``label``), where the label is
    the minimum node of that cycle. Uses pointer jumping: each iteration doubles the distance covered from each node
    and tracks the minimum node visited, so a chain of length n takes about log2(n) iterations.
    """
    null_label = lit(None).cast(edges.schema["node"].dataType).alias("label")
    paths = Stored(
        edges.select(
            "node",
            col("successor").alias("ahead"),
            col("node").alias("lowest"),
            null_label,
        )
    )
    has_changed = (col("lowest_ahead") < col("lowest")) | ~col("label").eqNullSafe(
        col("lowest_ahead")
    )
    while True:
        successor_paths = paths.view(
            paths.df.select("node", "ahead", "lowest").toDF(
                "ahead", "further", "lowest_ahead"
            )
        )
        extended_df = lookup_join(paths, successor_paths, ["ahead"], "inner").select(
            "node",
            col("further").alias("ahead"),
            least("lowest", "lowest_ahead").alias("lowest"),
            col("lowest_ahead").alias("label"),
            has_changed.alias("moved"),
        )
        previous_paths = paths
        paths = paths.store(extended_df, moved=count_if("moved"))
        previous_paths.release()
        if not paths.metrics["moved"]:
            return paths.view(paths.df.select("node", "label"))
