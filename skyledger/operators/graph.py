"""Connected components for graphs with any orderable node type, such as strings or numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from skyledger.operators.keyed import join_aggregate
from skyledger.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``edges`` (``later`` to ``earlier``) until each points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    edges = materialize(_normalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("later", "earlier")
        .filter(col("later") != col("earlier"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("later").alias(node_col)).agg(
        F.min("earlier").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(
        edges, _min_neighbours(edges, "earlier"), ["earlier"], "left"
    )
    return joined.select("later", coalesce("least", "earlier").alias("earlier"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, "later")
    neighbour_edges = join_aggregate(edges, min_neighbours, ["later"]).select(
        "earlier", "least"
    )
    return _normalize_edges(
        min_neighbours.union(neighbour_edges).toDF("later", "earlier")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    nodes = edges.unpivot([], ["later", "earlier"], "end", "name")
    degrees = nodes.groupBy("name").agg(
        count("*").alias("links"), bool_or(col("end") == "later").alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()
