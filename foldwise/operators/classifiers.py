"""MLlib estimators for the classifiers under comparison, and partitioning of their training data."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    LinearSVC,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from foldwise import defaults
from foldwise.operators.samples import Samples
from foldwise.operators.summaries import NO_PARAMS
from foldwise.workspace import materialize

# Maps the hyperparameter names allowed in a stored grid to their MLlib param names.
MLLIB_PARAM_NAMES = {
    "smoothing": "smoothing",
    "max_depth": "maxDepth",
    "penalty": "regParam",
    "max_iterations": "maxIter",
}

# Feature values per training partition. Every optimiser step is a Spark job, so below the lower
# bound task overhead outweighs the extra parallelism. The upper bound is 128 MB.
MIN_PARTITION_CELLS = 1_000_000
MAX_PARTITION_CELLS = 16_000_000
_ROW_OVERHEAD_CELLS = 32
# With six or more partitions, MLlib adds a shuffle to every step, which is only worthwhile for full partitions.
_SMALL_PARTITION_COUNT = 5
# Concurrent fits beyond this limit only queue up in Spark's scheduler.
_MAX_THREADS = 32
# Without the class count in the label metadata, every tree or forest fit scans the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ModelSpec:
    """A named classifier and its grid of MLlib param maps, indexed by `param_idx`.

    Supports any estimator or pipeline that reads `features` and `label`, and whose model outputs
    `rawPrediction` and `prediction`.
    """

    name: str
    estimator: Estimator
    grid: Sequence[dict] = ({},)

    def with_settings(self, settings: Iterable[tuple[str, float]]) -> "ModelSpec":
        """Return a copy with one grid entry per `(name, value)` pair; see `MLLIB_PARAM_NAMES`."""
        grid = [
            {self.estimator.getParam(MLLIB_PARAM_NAMES.get(name, name)): value}
            for name, value in settings
        ]
        return replace(self, grid=grid)

    def describe(self, param_idx: int) -> str:
        """Format a grid entry as text, such as `maxDepth=2`."""
        return (
            ", ".join(
                f"{param.name}={value}" for param, value in self.grid[param_idx].items()
            )
            or NO_PARAMS
        )

    def configured(self, param_idx: int) -> Estimator:
        """Return a copy of the estimator with a grid entry applied, safe to fit concurrently with others."""
        return self.estimator.copy(self.grid[param_idx])

    def accepts_negative(self) -> bool:
        """Return False if any grid entry starts with a non-Gaussian naive Bayes, which treats features as counts."""
        estimators = map(self.configured, range(len(self.grid)))
        first_stages = (
            est.getStages()[0] if isinstance(est, Pipeline) else est
            for est in estimators
        )
        return not any(
            isinstance(stage, NaiveBayes) and stage.getModelType() != "gaussian"
            for stage in first_stages
        )


def standard_models(n_features: int, seed: int = defaults.SEED) -> list[ModelSpec]:
    """Return naive Bayes, random forest, linear SVM and multilayer perceptron specs with the project defaults."""
    estimators = (
        NaiveBayes(smoothing=defaults.SMOOTHING),
        RandomForestClassifier(
            numTrees=defaults.FOREST_TREES,
            maxDepth=defaults.FOREST_DEPTH,
            maxBins=defaults.FOREST_BINS,
            seed=seed,
        ),
        LinearSVC(maxIter=defaults.MAX_ITERATIONS),
        MultilayerPerceptronClassifier(
            layers=[n_features, *defaults.HIDDEN_LAYERS, 2],
            maxIter=defaults.MAX_ITERATIONS,
            blockSize=defaults.PERCEPTRON_BLOCK_SIZE,
            seed=defaults.PERCEPTRON_SEED,
        ),
    )
    return [
        ModelSpec(name, estimator)
        for name, estimator in zip(defaults.MODEL_NAMES, estimators)
    ]


def get_standard_model(name: str, n_features: int) -> ModelSpec:
    """Look up one of the `standard_models` by name."""
    return standard_models(n_features)[defaults.MODEL_NAMES.index(name)]


def choose_num_partitions(samples: Samples) -> int:
    """Choose the training partition count from the data size alone, so fits are reproducible across clusters."""
    n_cells = max(1, samples.size * (samples.width + _ROW_OVERHEAD_CELLS))
    return max(
        min(_SMALL_PARTITION_COUNT, n_cells // MIN_PARTITION_CELLS),
        math.ceil(n_cells / MAX_PARTITION_CELLS),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Samples as checkpointed MLlib vectors, each dense or sparse, whichever is smaller."""

    rows: DataFrame
    size: int

    @classmethod
    def build(cls, samples: Samples) -> "TrainingSet":
        """Partition and sort by `row_id`, because forests and perceptrons depend on partitioning and row order."""
        partitioned = samples.rows.repartition(
            choose_num_partitions(samples), "row_id"
        ).sortWithinPartitions("row_id")
        return cls.as_placed(replace(samples, rows=partitioned))

    @classmethod
    def as_placed(cls, samples: Samples) -> "TrainingSet":
        """Materialize samples with their existing partitioning, without a shuffle."""
        df = _to_compact_vectors(samples).withColumn(
            "label", col("label").cast("double")
        )
        return cls(
            materialize(df.withMetadata("label", _BINARY_LABEL_METADATA)), samples.size
        )

    @property
    def concurrent_fits(self) -> int:
        """The number of concurrent untimed jobs on this training set needed to use every core in the cluster."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(n_cores / max(1, self.rows.rdd.getNumPartitions()))


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Call `func` on each item, at most `max_workers` at a time, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(min(max_workers, _MAX_THREADS)) as pool:
        # Wrap once per item, because threads must not share one copy of Spark's local properties.
        calls = [(inheritable_thread_target(spark)(func), item) for item in items]
        return list(pool.map(lambda call: call[0](call[1]), calls))


def fit_on_all_samples(
    samples: Samples, models: Sequence[ModelSpec]
) -> dict[str, Model]:
    """Fit each model's first grid entry on all the samples."""
    samples.require(1)
    training_set = TrainingSet.build(samples)
    fitted_models = run_concurrently(
        samples.rows.sparkSession,
        lambda spec: spec.configured(0).fit(training_set.rows),
        models,
        training_set.concurrent_fits,
    )
    return {spec.name: model for spec, model in zip(models, fitted_models)}


def fit_whitened_svm(samples: Samples) -> tuple[np.ndarray, float]:
    """Fit the standard SVM on principal components and return the original features' weights and the intercept.

    Without regularisation, rotating the features leaves the optimum unchanged, but the solver gets closer
    to it within its iteration limit. PCA needs a covariance matrix, so this only suits low-dimensional data.
    """
    samples.require(1)
    train_df = TrainingSet.build(samples).rows
    scaler = StandardScaler(inputCol="features", outputCol="scaled").fit(train_df)
    pca = PCA(k=samples.width, inputCol="scaled", outputCol="rotated").fit(
        scaler.transform(train_df)
    )
    # Drop near-zero-variance components: the solver rescales each input, which would amplify their rounding noise.
    component_indices = list(
        range(max(1, (pca.explainedVariance.toArray() > 1e-12).sum()))
    )
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="components", indices=component_indices
    )
    svm = get_standard_model("linear_svm", samples.width).estimator.setFeaturesCol(
        "components"
    )
    model = svm.fit(slicer.transform(pca.transform(scaler.transform(train_df))))
    stddev = scaler.std.toArray()
    scaled_weights = (
        pca.pc.toArray()[:, component_indices] @ model.coefficients.toArray()
    )
    return (
        np.divide(
            scaled_weights, stddev, out=np.zeros(samples.width), where=stddev > 0
        ),
        model.intercept,
    )


def score_with_models(
    df: DataFrame, models: Sequence[tuple[Model, Mapping[str, str | int]]]
) -> DataFrame:
    """Score `df` with several models in one pass, each paired with the tags that identify its output rows.

    The `features` vector column is replaced by the tag columns, `raw_0`, `raw_1` and `prediction`.
    """
    passthrough_cols = [name for name in df.columns if name != "features"]
    raw = vector_to_array("rawPrediction")
    score_cols = [
        raw[0].alias("raw_0"),
        raw[1].alias("raw_1"),
        expr("int(prediction) AS prediction"),
    ]
    for model_idx, (model, tags) in enumerate(models):
        result = struct(
            *(lit(value).alias(name) for name, value in tags.items()), *score_cols
        )
        df = model.transform(df).select(
            *df.columns, result.alias(f"result_{model_idx}")
        )
    return df.select(*passthrough_cols, inline(array(*df.columns[-len(models) :])))


def to_dense_vectors(df: DataFrame) -> DataFrame:
    """Convert the `features` array column to dense MLlib vectors."""
    return df.withColumn("features", array_to_vector("features"))


def _to_compact_vectors(samples: Samples) -> DataFrame:
    """Like `to_dense_vectors`, but sparse where smaller, as a fit unpacks and validates every stored value per scan."""
    # Set the vector size in the metadata, or VectorAssembler runs a job to infer it.
    df = to_dense_vectors(samples.rows).withMetadata(
        "features", {"ml_attr": {"num_attrs": samples.width}}
    )
    assembled = VectorAssembler(inputCols=["features"], outputCol="compact").transform(
        df
    )
    # Clear the per-feature names that VectorAssembler adds to the metadata, which would be serialized with every task.
    return (
        assembled.withColumn("features", col("compact"))
        .drop("compact")
        .withMetadata("features", {})
    )
