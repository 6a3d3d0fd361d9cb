"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.joins import join_lookups
from segmentry.scratch import stage

# Finish with union-find in a single task once at most this many edges (16 bytes each) remain.
MAX_LINKS_IN_TASK = 500_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return the component ``root`` of each ``node`` in ``edges`` (bigint columns ``a`` and ``b``).

    Two nodes share a root if and only if they are connected. Each iteration merges every node into
    the node with the lowest hash among itself and its neighbours, using a new seed. This shrinks
    even a path graph by a constant factor. Each iteration's result is materialised.
    """
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "array(a, b) AS pair")
    neighbours = endpoints.selectExpr("node", "explode(pair) AS neighbour")
    min_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    parents = stage(neighbours.groupBy("node").agg(min_neighbour.alias("parent")))

    lookups = [
        (parents.toDF(endpoint, f"parent_{endpoint}"), [endpoint]) for endpoint in "ab"
    ]
    merged = join_lookups(edges, lookups, "inner").filter("parent_a != parent_b")
    ordered = merged.selectExpr(
        "least(parent_a, parent_b) a", "greatest(parent_a, parent_b) b"
    )
    remaining = stage(ordered.distinct())
    if remaining.count() > MAX_LINKS_IN_TASK:
        roots = connected_components(remaining, seed + 1)
    else:
        roots = stage(
            remaining.coalesce(1).mapInArrow(_find_roots, "node bigint, root bigint")
        )
    with_roots = join_lookups(parents, [(roots.toDF("parent", "root"), ["parent"])])
    return stage(with_roots.selectExpr("node", "coalesce(root, parent) AS root"))


def _find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: attach roots to smaller adjacent roots, then compress paths."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *[[b["a"], b["b"]] for b in batches]]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
