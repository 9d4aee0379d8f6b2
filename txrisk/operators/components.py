"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond". The number of iterations is logarithmic
in the length of a chain, and the edges of a high-degree node are distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from txrisk.operators.skew import SaltedFrame
from txrisk.storage import ScratchTable


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, member, hub, hub, member) AS (node, neighbour)")


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    """Add `hub`, the minimum of each node and its neighbours."""
    hubs = neighbours.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("hub")
    )
    return SaltedFrame(neighbours, ["node"], "neighbour").join(hubs)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    with_hub = _with_min_neighbour(_symmetrize_edges(edges)).filter("neighbour > node")
    return with_hub.selectExpr("neighbour AS member", "hub").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_hub = _with_min_neighbour(
        edges.selectExpr("member AS node", "hub AS neighbour")
    )
    return with_hub.selectExpr(
        "if(neighbour = hub, node, neighbour) AS member", "hub"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter("degree > 1 AND smallest < node").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `member` of a two-column edge list to its `hub`, the smallest node in its component.

    Hubs are not listed as members. Self-loops and edges with a null endpoint are ignored.
    """
    oriented_edges = pairs.select(
        greatest(*pairs.columns).alias("member"), least(*pairs.columns).alias("hub")
    )
    edges = ScratchTable(oriented_edges.filter("member != hub").distinct())
    while not _is_star_forest(edges.rows):
        edges = edges.replaced_by(_large_star(edges.rows))
        edges = edges.replaced_by(_small_star(edges.rows))
    return edges.rows
