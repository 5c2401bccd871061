"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

An edge points from a ``node`` to a smaller ``parent``. No step adds edges or collects a node's neighbours in one task:
minima are aggregated and materialized first, so adaptive query execution can split joins skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.llm.workspace import Store


def _min_parents(edges: DataFrame, store: Store) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("lowest")), "parents")


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges, store).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = edges.join(_min_parents(edges, store), "node")
    return with_min_parent.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("degree") > 1)).count() == 0


def find_component_roots(links: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``links`` has two id columns; edge direction, duplicates and self-loops are ignored. Runs until convergence, which
    takes a number of iterations logarithmic in the component size.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("node"),
        F.least(*links.columns).alias("parent"),
    )
    edges = store(edges.where(F.col("node") != F.col("parent")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges, store), store).distinct(), "edges")
    return edges.withColumnRenamed("parent", "root")
