"""Export fitted MLlib models as plain tables that can be inspected or applied without MLlib."""

from collections.abc import Sequence

import pandas as pd
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    try_divide,
    when,
)

from foldwise.functions.arrays import array_literal, dot
from foldwise.operators.classifiers import to_dense_vectors, score_with_models
from foldwise.operators.samples import Samples

# Sentinel input index for an intercept or bias term.
BIAS_INDEX = -1


def export_forest_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, path: str
) -> DataFrame:
    """Save a random forest to a new `path` and read its nodes back as a DataFrame.

    Node 1 is a tree's root. Node k routes a sample to node 2k if its feature `feature_idx` is at most
    `threshold`, otherwise to 2k + 1; both columns are null for leaves. `share_1` is the fraction of the
    node's rows with label 1, defaulting to 0.5 if the tree's bootstrap sample is empty.
    """
    model.save(path)
    node = col("nodeData")
    is_internal = node["leftChild"] >= 0
    class_counts = node["impurityStats"]
    nodes_df = spark.read.parquet(f"{path}/data").select(
        col("treeID").alias("tree_no"),
        node["id"].alias("id"),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
        when(is_internal, node["split"]["featureIndex"]).alias("feature_idx"),
        when(is_internal, node["split"]["leftCategoriesOrThreshold"][0]).alias(
            "threshold"
        ),
        coalesce(
            try_divide(class_counts[1], class_counts[0] + class_counts[1]), lit(0.5)
        ).alias("share_1"),
    )
    schema = (
        "tree_no int, node_no int, feature_idx int, threshold double, share_1 double"
    )
    return nodes_df.groupBy("tree_no").applyInPandas(_assign_heap_ids, schema)


def build_svm_weight_table(
    weights: Sequence[float], intercept: float, samples: Samples
) -> DataFrame:
    """Return the feature weights and intercept, with the mean hinge loss over the samples."""
    records = [
        {"feature_idx": idx, "weight": weight}
        for idx, weight in [(BIAS_INDEX, intercept), *enumerate(weights)]
    ]
    margin = dot(col("features"), array_literal(weights, "double")) + intercept
    hinge_loss = greatest(lit(0.0), 1 - (2 * col("label") - 1) * margin)
    return _with_loss(
        array_literal(records, "struct<feature_idx: int, weight: double>"),
        samples.rows,
        hinge_loss,
    )


def build_perceptron_weight_table(
    model: MultilayerPerceptronClassificationModel, samples: Samples
) -> DataFrame:
    """Return the connection weights and unit biases, with the mean cross-entropy over the samples."""
    layers = model.getLayers()
    # MLlib orders each layer's weights by input unit, with the biases last.
    edges = [
        {"layer_no": layer_no, "from_unit": from_unit, "to_unit": to_unit}
        for layer_no in range(1, len(layers))
        for from_unit in (*range(layers[layer_no - 1]), BIAS_INDEX)
        for to_unit in range(layers[layer_no])
    ]
    records = [
        edge | {"weight": weight}
        for edge, weight in zip(edges, model.weights.toArray(), strict=True)
    ]
    record_type = "struct<layer_no: int, from_unit: int, to_unit: int, weight: double>"
    neg_margin = (col("raw_1") - col("raw_0")) * (1 - 2 * col("label"))
    cross_entropy = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    scored_df = score_with_models(to_dense_vectors(samples.rows), [(model, {})])
    return _with_loss(array_literal(records, record_type), scored_df, cross_entropy)


def _with_loss(weights: Column, df: DataFrame, loss: Column) -> DataFrame:
    summary_df = df.agg(avg(loss).alias("mean_loss"), count("*").alias("n_samples"))
    return summary_df.select(inline(weights), "mean_loss", "n_samples")


def _assign_heap_ids(tree: pd.DataFrame) -> pd.DataFrame:
    """Replace MLlib's pre-order node ids (parents before children) with 1-based binary heap indices."""
    heap_ids = {0: 1}
    for node in tree[tree.left >= 0].sort_values("id").itertuples():
        heap_ids[node.left], heap_ids[node.right] = (
            2 * heap_ids[node.id],
            2 * heap_ids[node.id] + 1,
        )
    return tree.assign(node_no=tree.id.map(heap_ids)).drop(
        columns=["id", "left", "right"]
    )
