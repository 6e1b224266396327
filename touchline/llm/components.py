"""Connected components for clustering duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from touchline.llm.corpus import materialise_side_table
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize_with_metrics

_EDGES_PER_TASK = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`source`, `target`) to its `root`, the smallest node in its component.

    Root nodes are omitted. Each iteration contracts every node into its smallest neighbour, and the next one
    processes the remaining edges between distinct nodes. Duplicates form star graphs, which converge in at most two
    iterations regardless of size. Node ids must be hashes: their random order makes a chain shrink by a fraction of
    its length in every iteration.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    graph, metrics = materialize_with_metrics(
        _normalise_edges(edges), "count(*) AS links"
    )
    contractions = []
    while metrics["links"]:
        # The graph shrinks quickly, so scale each iteration's task and file count down with it.
        num_partitions = parallelism + metrics["links"] // _EDGES_PER_TASK
        parents = materialise_side_table(
            graph.groupBy("source")
            .agg(F.min("target"))
            .toDF("node", "root")
            .coalesce(num_partitions)
        )
        contractions.append((parents, num_partitions))
        for endpoint in ("source", "target"):
            with_parents = lookup(
                graph, parents.toDF(endpoint, "root"), endpoint, "left"
            )
            graph = with_parents.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )
        graph, metrics = materialize_with_metrics(
            _normalise_edges(graph).coalesce(num_partitions), "count(*) AS links"
        )

    roots = (
        contractions.pop()[0] if contractions else graph.toDF("node", "root").limit(0)
    )
    for parents, num_partitions in reversed(contractions):
        with_roots = lookup(parents, roots.toDF("root", "later"), "root", "left")
        resolved_roots = with_roots.selectExpr(
            "node", "coalesce(later, root) AS root"
        ).unionByName(roots)
        roots = materialise_side_table(
            resolved_roots.distinct().coalesce(num_partitions)
        )
    return roots


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    return oriented_edges.filter("source <> target").distinct()
