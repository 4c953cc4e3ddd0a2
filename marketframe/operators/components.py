"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Even a long chain converges in a logarithmic number of
    iterations, and no step collects a node's neighbours into a single task.
    """
    current_edges = _canonicalize_edges(edges)
    while not _is_forest_of_stars(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return _canonicalize_edges(
        joined.select(explode(array("node", "root")), "smallest")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return materialize(oriented.filter("node != root").distinct())


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("n_links"), F.min("end").alias("end")
    )
    return degrees.filter("end = 0 AND n_links > 1").isEmpty()
