"""Cluster duplicates into connected components. Tasks emit a spanning forest of their edges, never all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from gustline.operators.components import find_component_roots


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place; `roots[i]` is the smallest index in the component of i."""
    while (is_disconnected := roots[src] != roots[dst]).any():
        src = roots[src[is_disconnected]]
        dst = roots[dst[is_disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_components(df: DataFrame, key_col: str, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest key reachable through the (`one`, `other`) edges, and a `kept` flag.

    The smallest key in each component is marked as kept. Rows with a null key have no component and are also kept.
    """
    roots_df = find_component_roots(edges_df, "one", "other").withColumnRenamed(
        "node", key_col
    )
    component_id = coalesce("root", key_col)
    labelled_df = df.join(roots_df, key_col, "left")
    return labelled_df.select(
        *df.columns,
        component_id.alias("component_id"),
        col("root").isNull().alias("kept"),
    )
