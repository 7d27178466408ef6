"""Connected components: a join-based version for edge DataFrames and an in-memory one for small matrices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from foldwise.llm.scratch import Store


def components(edges: DataFrame, store: Store) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest node in its component.

    Each edge is `(node, parent)` with `parent < node`. Each iteration connects all parents of a node to the
    smallest one and then applies pointer jumping, so path lengths halve and the edge count never grows.
    """
    while True:
        min_parents = store(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("greatest")
            )
        )
        grandparents = min_parents.select(
            col("node").alias("root"), col("root").alias("higher")
        )
        multi_parent_nodes = min_parents.filter("root < greatest").select("node")
        if multi_parent_nodes.union(
            min_parents.join(grandparents, "root").select("node")
        ).isEmpty():
            return min_parents.select("node", "root")
        other_parents = (
            edges.join(min_parents, "node")
            .filter("parent > root")
            .select(col("parent").alias("node"), "root")
        )
        merged = (
            min_parents.select("node", "root")
            .union(other_parents)
            .join(grandparents, "root", "left")
        )
        edges = store(
            merged.select("node", coalesce("higher", "root").alias("parent")).distinct()
        )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its component.

    `adjacency` must be a symmetric boolean matrix with a true diagonal.
    """
    roots = adjacency.argmax(axis=1)
    while True:
        order = np.argsort(roots)
        new_roots = roots[roots[order][adjacency[:, order].argmax(axis=1)]]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
