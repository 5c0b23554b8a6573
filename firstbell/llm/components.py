"""Distributed connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from firstbell.llm.steps import Materializer
from firstbell.operators.joins import lookup_join


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Set each node's ``parent`` to the smallest node in its connected component.

    Each input edge links a ``node`` to a smaller ``parent``. The smallest node of a component has no output row. The
    number of iterations is logarithmic in the component size, and no iteration collects a node's adjacency list.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    new_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = lookup_join(edges, _min_parents(edges), ["node"], "inner")
    return joined_df.select(
        new_node.alias("node"), col("least").alias("parent")
    ).distinct()
