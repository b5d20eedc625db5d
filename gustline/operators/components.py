"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of a chain, the number of edges never grows, and a node's
neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gustline.operators.joins import prepare_for_skew_join
from gustline.storage.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("_least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("_least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = _get_min_parents(edges)
    child = when(col("parent") == col("_least"), col("node")).otherwise(col("parent"))
    return (
        edges.join(min_parents, "node")
        .select(child.alias("node"), col("_least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to its `root`, the minimum node of its component. Roots themselves are omitted."""
    directed_edges = links.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(
        directed_edges.filter(col("node") != col("parent")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("parent", "root")
