"""Connected components of a graph given as edges, or of items that share keys.

Components are found by alternating star steps: every node first links its
larger neighbours to the smallest node it knows, then links itself and its
smaller neighbours to that node.  Paths shorten geometrically, so the number of
steps grows with the logarithm of the longest chain.  The smallest neighbour is
a partial aggregate and the links are rewritten by a join, so a node with very
many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyloom.operators.frontier import cut


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node",
                         out: str = "component") -> DataFrame:
    """(node, component) for every node that ``edges`` joins to a smaller one.

    ``component`` is the smallest node reachable.  Nodes that are the smallest
    of their component, and nodes without edges, have no row: their component
    is themselves.  Edges with a null end, self loops and repeats are allowed.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.where(a != b).select(F.greatest(a, b).alias(node), F.least(a, b).alias(out)).distinct()
    links, seen = _settled(links)
    while True:
        both = links.unionByName(links.select(F.col(out).alias(node), F.col(node).alias(out)))
        links = _to_smallest(both, both[out] > both[node], node, out)
        links, now = _settled(_to_smallest(links, F.lit(True), node, out, keep_own=True).distinct())
        if now == seen:
            return links
        seen = now


def _to_smallest(links: DataFrame, moved: Column, node: str, out: str, keep_own: bool = False) -> DataFrame:
    """Link the ``moved`` neighbours of each node to the smallest node among its neighbours and itself."""
    smallest = links.groupBy(node).agg(F.min(out).alias("_min"))
    smallest = smallest.select(node, F.least(F.col(node), F.col("_min")).alias("_min"))
    step = (links.where(moved).join(smallest, node)
                 .select(F.col(out).alias(node), F.col("_min").alias(out)))
    if keep_own:
        step = step.unionByName(smallest.select(node, F.col("_min").alias(out)))
    return step.where(F.col(node) != F.col(out)).distinct()


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint the links; their count and hash sum, observed on the way, tell whether a step changed them."""
    seen = Observation()
    mark = F.sum(F.xxhash64(*links.columns).cast("decimal(20,0)"))
    links = cut(links.observe(seen, F.count(F.lit(1)).alias("links"), mark.alias("mark")))
    return links, (seen.get["links"], seen.get["mark"])


def components_by_shared_keys(items: DataFrame, links: DataFrame, item: str = "item", key: str = "key",
                              out: str = "component") -> DataFrame:
    """(item, component) for every item of ``items``; component = the smallest linked item.

    ``items`` has one column ``item`` (orderable); ``links`` has (item, key).
    Items that share a key are linked through the key's smallest item, so a key
    shared by many items adds one edge for each of them.  Items without keys
    are their own component.
    """
    links = cut(links.select(item, key).where(F.col(key).isNotNull()).distinct())
    first = links.groupBy(key).agg(F.min(item).alias("_first"))
    edges = links.join(first, key).select(F.col(item).alias("_item"), "_first")
    found = connected_components(edges, "_item", "_first", item, "_found")
    return (items.select(item).distinct().join(found, item, "left")
                 .select(item, F.coalesce("_found", item).alias(out)))
