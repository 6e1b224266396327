"""Graph algorithms as iterative joins. Every step is checkpointed to truncate lineage and recover from failures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import to_columns
from touchline.operators.joins import broadcast_if_small, lookup, repeated_lookup
from touchline.sources.scratch import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    get_checkpoint_strategy,
)

_UNDIRECTED_EDGES_SQL = "stack(2, source, target, target, source) AS (node, neighbour)"


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` on an edge (`source`, `target`) a `label` that identifies its connected component.

    Uses randomised contraction: every node merges into the member of its neighbourhood with the lowest hash. Each
    iteration removes a constant fraction of the nodes on average, so even a long chain needs only O(log n)
    iterations, each on a smaller graph. A label is the id of an arbitrary node in the component.
    """

    def simplify_graph(raw_edges: DataFrame) -> tuple[DataFrame, int]:
        canonical_edges = raw_edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        graph, metrics = materialize_with_metrics(
            canonical_edges.filter("source <> target").distinct(), "count(*) AS edges"
        )
        return graph, metrics["edges"]

    graph, edge_count = simplify_graph(edges)
    contractions = []
    while edge_count:
        contraction, metrics = materialize_with_metrics(
            graph.selectExpr(_UNDIRECTED_EDGES_SQL)
            .selectExpr("node", "explode(array(node, neighbour)) AS candidate")
            .groupBy("node")
            .agg(
                *to_columns(
                    f"min_by(candidate, xxhash64(candidate, {len(contractions)})) AS label"
                )
            ),
            "count(*) AS nodes",
            keep=checkpoint,
        )
        contractions.append(broadcast_if_small(contraction, metrics["nodes"]))
        for endpoint in ("source", "target"):
            relabelled = lookup(
                graph, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            graph = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
        graph, edge_count = simplify_graph(graph)

    labels = graph.limit(0).toDF("node", "label")
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final_label")
        labels = lookup(contraction, final_labels, "label", "left").selectExpr(
            "node", "coalesce(final_label, label) AS label"
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank `score`, `in_links` and `out_links` of each `node`, iterating from uniform initial scores.

    Every row (`source`, `target`) is one edge, so duplicate rows add weight. Dangling nodes, which have no outgoing
    edges, distribute their score uniformly over all nodes.
    """
    weighted_edges = materialize(edges.groupBy("source", "target").count())
    nodes, node_metrics = materialize_with_metrics(
        weighted_edges.selectExpr(
            "stack(2, source, 0L, count, target, count, 0L) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        .agg(*to_columns("sum(incoming) AS in_links", "sum(outgoing) AS out_links")),
        "count(*) AS nodes",
    )
    node_count = max(node_metrics["nodes"], 1)
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = materialize(
        lookup(weighted_edges, nodes.withColumnRenamed("node", "source"), "source")
        .selectExpr("source AS node", "target", "count / out_links AS share")
        .unionByName(
            nodes.filter("in_links = 0").selectExpr(
                "node", "node AS target", "0D AS share"
            )
        )
    )
    scores = nodes.selectExpr("node", f"{1 / node_count}D AS score")
    with repeated_lookup(transitions, ["node"], node_count) as join_scores:
        for step in range(iterations):
            contributions = (
                join_scores(scores)
                .groupBy("target")
                .agg(*to_columns("sum(share * score) AS received"))
            )
            contributions, score_metrics = materialize_with_metrics(
                contributions,
                "coalesce(sum(received), 0D) AS passed_on",
                keep=get_checkpoint_strategy(step),
            )
            # Scores sum to 1, so any mass not propagated along edges belongs to dangling nodes.
            base_score = (
                1 - damping + damping * (1 - score_metrics["passed_on"])
            ) / node_count
            scores = contributions.selectExpr(
                "target AS node", f"{base_score}D + {damping}D * received AS score"
            )
    return nodes.join(scores, "node")
