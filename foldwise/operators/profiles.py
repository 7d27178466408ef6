"""Per-class feature profiling: summary statistics and quantiles."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from foldwise.defaults import FOREST_BINS
from foldwise.operators.samples import Samples

# Quantile sketches have a relative rank error of 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def compute_feature_statistics(samples: Samples) -> DataFrame:
    """Compute sample count, zero count, mean, population standard deviation and maximum per feature and label."""
    metrics = ("numNonZeros", "mean", "variance", "min", "max")
    summary = (
        Summarizer.metrics(*metrics)
        .summary(array_to_vector("features"))
        .alias("summary")
    )
    by_label_df = samples.rows.groupBy("label").agg(
        count("*").alias("n_samples"), summary
    )
    feature_stats = arrays_zip(
        *(vector_to_array(f"summary.{name}").alias(name) for name in metrics)
    )
    # Floating-point error from merging partial moments can give a constant feature a nonzero standard deviation.
    return by_label_df.select(
        "label", "n_samples", posexplode(feature_stats).alias("feature_idx", "own")
    ).selectExpr(
        "feature_idx",
        "label",
        "n_samples",
        "n_samples - bigint(own.numNonZeros) AS n_zero",
        "own.mean AS mean_value",
        "if(own.min = own.max, 0D, sqrt(own.variance * (n_samples - 1) / n_samples)) AS std_value",
        "own.max AS max_value",
    )


def compute_quantile_edges(samples: Samples, n_bins: int = FOREST_BINS) -> DataFrame:
    """Compute the approximate inner edges of `n_bins` equal-frequency bins per label and feature."""
    quantiles = [edge_no / n_bins for edge_no in range(1, n_bins)]
    # Keeping both labels' sketches in one row halves the number of groups. Above 127 groups, Spark falls
    # back to sort-based aggregation and sorts the task's entire input.
    values_by_label = [when(col("label") == label, col("value")) for label in (0, 1)]
    sketches = [
        struct(
            lit(label).alias("label"),
            count(value).alias("n_samples"),
            percentile_approx(value, quantiles, SKETCH_ACCURACY).alias("edges"),
        )
        for label, value in enumerate(values_by_label)
    ]
    by_feature_df = (
        _explode_features(samples)
        .groupBy("feature_idx")
        .agg(array(*sketches).alias("sketches"))
    )
    by_label_df = by_feature_df.select("feature_idx", inline("sketches"))
    edges_df = by_label_df.select(
        "*", posexplode("edges").alias("position", "edge_value")
    )
    edge_no = (col("position") + 1).alias("edge_no")
    return edges_df.select("label", "feature_idx", edge_no, "n_samples", "edge_value")


def _explode_features(samples: Samples) -> DataFrame:
    return samples.rows.select(
        "label", posexplode("features").alias("feature_idx", "value")
    )
