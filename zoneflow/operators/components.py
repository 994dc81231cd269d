"""Connected components by randomized contraction.

Each node is merged into the node with the smallest hash among itself and its neighbors. For any graph, this removes a
constant fraction of the nodes on average, so even long chains take a logarithmic number of iterations, each over fewer
edges than the last (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from zoneflow.operators.joins import join_lookup, join_salted
from zoneflow.sources.scratch import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for every node in a two-column edge list.

    Each component is identified by its smallest node. ``edges`` is scanned twice.
    """
    labels = materialize_result(
        edges.sparkSession,
        lambda: _find_representatives(edges.toDF("a", "b")),
        "labels",
    )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_salted(labels, components, ["leader"]).select(
        "node", "component", "size"
    )


def _find_representatives(edges: DataFrame) -> DataFrame:
    """Contract the graph until no edges remain, then resolve each ``node`` to its final representative (``leader``)."""
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_representatives(edges, seed), "leaders"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")
        if not edges.count():
            break

    labels = mappings.pop()
    while mappings:
        joined_df = join_salted(
            mappings.pop(), labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = joined_df.select("node", coalesce("final", "leader").alias("leader"))
        if mappings:
            labels = materialize(labels, "labels")
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a representative (``leader``): whichever of it and its neighbors has the smallest hash.

    Seed 0 compares node IDs directly, which contracts a star centered on its smallest node in a single iteration.
    """
    hashes = {
        endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0) for endpoint in "ab"
    }
    endpoints = [
        struct(hashes[endpoint].alias("hash"), col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = join_lookup(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    remaining_edges = edges.filter(col("leader_a") != col("leader_b"))
    return (
        remaining_edges.select(
            least("leader_a", "leader_b"), greatest("leader_a", "leader_b")
        )
        .toDF("a", "b")
        .distinct()
    )
