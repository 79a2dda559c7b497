"""Compute the connected components of a graph by randomised contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Each iteration re-ranks the nodes by hash and merges every node into a
low-ranked node at most two hops away. This shrinks any graph by a constant factor in expectation:
a star takes one iteration, and a long chain a logarithmic number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lotline.operators.joins import lookup_join
from lotline.sources.scratch import ScratchDir

_EDGE_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label the connected components of an undirected ``source``/``target`` edge list.

    Returns ``node`` and ``component`` for every node with an edge to another node. The label is one
    of the component's nodes and is deterministic across runs. Each iteration is materialised in
    ``scratch``, so losing an executor only reruns that executor's tasks.
    """
    edges, n_edges = scratch.save_counting(_canonicalise_edges(edges))
    if not n_edges:
        return edges.toDF("node", "component")

    contractions = []
    while n_edges:
        representatives = _choose_representatives(
            edges, scratch, seed=len(contractions)
        )
        contractions.append(representatives)
        contracted_edges = edges
        for endpoint in _EDGE_COLUMNS:
            contracted_edges = _relabel(
                contracted_edges, endpoint, representatives, keys_like=edges
            )
        edges, n_edges = scratch.save_counting(_canonicalise_edges(contracted_edges))

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = scratch.save(_relabel(representatives, "component", labels))
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("source") != col("target"))
    return (
        non_loop_edges.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _choose_representatives(
    edges: DataFrame, scratch: ScratchDir, seed: int
) -> DataFrame:
    """Map each node to the lower of its min-rank neighbour and that node's min-rank neighbour."""

    def rank_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    both_directions = expr(
        "inline(arrays_zip(array(source, target), array(target, source)))"
    )
    # Materialise so the join gets its own shuffle, where a high-degree node's rows can be split.
    min_neighbours = scratch.save(
        edges.select(both_directions.alias("node", "neighbour"))
        .groupBy("node")
        .agg(F.min(rank_key("neighbour"))["node"].alias("neighbour"))
    )
    two_hop_paths = lookup_join(
        min_neighbours, min_neighbours.toDF("neighbour", "beyond"), ["neighbour"]
    )
    representative = least(rank_key("neighbour"), rank_key("beyond"))["node"]
    return scratch.save(two_hop_paths.select("node", representative.alias("component")))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(
        df, labels.toDF(column, "_label"), [column], keys_like=keys_like
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
