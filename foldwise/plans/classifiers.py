"""Jobs that train and compare the MLlib classifiers on the specimens."""

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from foldwise.defaults import SEED
from foldwise.operators.classifiers import (
    ModelSpec,
    to_dense_vectors,
    fit_on_all_samples,
    fit_whitened_svm,
    score_with_models,
    get_standard_model,
    standard_models,
)
from foldwise.operators.model_tables import (
    export_forest_nodes,
    build_perceptron_weight_table,
    build_svm_weight_table,
)
from foldwise.operators.permutations import compute_permutation_importance
from foldwise.operators.samples import (
    Samples,
    feature_rejection_reason,
    has_class,
    predicted_class,
)
from foldwise.operators.summaries import fold_times, mean_over_folds
from foldwise.operators.validation import Validation, Validator
from foldwise.sources.datasets import read_param_grids, read_specimen_samples
from foldwise.sources.tables import read_table, write_table
from foldwise.workspace import resolve_job_dir, create_small_df


def compare_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the metrics and fit times of the four standard classifiers on the specimens.

    Returns one row per model, with each metric's mean over five shared folds. Saves each model, refitted on all
    samples, under `models`, and writes the `fold_times` table.
    """
    samples = read_specimen_samples(spark, data_dir)
    validation = Validator(standard_models(samples.width)).run(samples)
    _write_validation_results(
        validation, resolve_job_dir(spark, "compare_classifiers", output_dir)
    )
    times_df = validation.fit_times.groupBy("model_name").agg(
        avg("fit_seconds").alias("mean_fit_seconds")
    )
    return mean_over_folds(validation.fold_metrics, ["model_name"]).join(
        times_df, "model_name"
    )


def tune_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a grid search for all four classifiers using the stored parameter grids.

    Returns one row per grid entry and metric. `is_best` marks one entry per model and metric, so metrics may
    disagree. Saves the best models, refitted on all samples, under `models`, and writes the `fold_times` table.
    """
    samples = read_specimen_samples(spark, data_dir)
    grids = read_param_grids(spark, data_dir)
    models = [
        get_standard_model(name, samples.width).with_settings(grid)
        for name, grid in grids.items()
    ]
    validation = Validator(models).run(samples)
    _write_validation_results(
        validation, resolve_job_dir(spark, "tune_classifiers", output_dir)
    )
    join_keys = ["model_name", "param_idx"]
    grid_metrics_df = validation.mean_metrics.join(
        read_table(spark, data_dir, "param_grid"), join_keys
    )
    return grid_metrics_df.select(
        *join_keys, "metric", "param_name", "param_value", "mean_value", "is_best"
    )


def custom_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validator: Validator | None = None,
) -> DataFrame:
    """Run a custom `Validator` on the specimens, with any classifiers, parameter grids and metrics.

    By default, tunes three classifiers outside the standard four, with the area under the
    precision-recall curve and log loss as additional metrics. Returns each grid entry's mean per
    metric and its mean fit time. Saves the refitted best models under `models` and writes `fold_times`.
    """
    validator = validator or _build_alternative_validator()
    validation = validator.run(read_specimen_samples(spark, data_dir))
    _write_validation_results(
        validation, resolve_job_dir(spark, "custom_cross_validation", output_dir)
    )
    join_keys = ["model_name", "param_idx"]
    params = [
        (spec.name, idx, spec.describe(idx))
        for spec in validator.models
        for idx in range(len(spec.grid))
    ]
    times_df = validation.fit_times.groupBy(*join_keys).agg(
        avg("fit_seconds").alias("mean_fit_seconds")
    )
    return (
        create_small_df(
            spark, params, "model_name string, param_idx int, params string"
        )
        .join(validation.mean_metrics.drop("n_candidates"), join_keys)
        .join(times_df, join_keys)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for each standard classifier, as the drop in held-out accuracy.

    Returns one row per model and feature. `importance` can be negative, and is 0 for a constant feature.
    """
    samples = read_specimen_samples(spark, data_dir)
    return compute_permutation_importance(
        samples, Validator(standard_models(samples.width))
    )


def random_forest_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold random forest scores for each specimen.

    `raw_0` and `raw_1` are the class probabilities summed over the sample's leaves in all 20 trees.
    """
    return _predict_out_of_fold(read_specimen_samples(spark, data_dir), "random_forest")


def linear_svm_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold linear SVM scores for each specimen.

    `raw_1` is the signed margin, and `raw_0` its negation.
    """
    return _predict_out_of_fold(read_specimen_samples(spark, data_dir), "linear_svm")


def perceptron_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold perceptron scores for each specimen.

    `raw_0` and `raw_1` are the logits (the outputs before softmax).
    """
    return _predict_out_of_fold(read_specimen_samples(spark, data_dir), "perceptron")


def random_forest_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on all samples and return one row per tree node, so its rules can be queried.

    See `export_forest_nodes` for the node numbering. The MLlib model is saved as `model`.
    """
    model = _fit_standard_model(read_specimen_samples(spark, data_dir), "random_forest")
    return export_forest_nodes(
        spark,
        model,
        f"{resolve_job_dir(spark, 'random_forest_model', output_dir)}/model",
    )


def linear_svm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on all samples and return one weight per feature, in the original feature space.

    `feature_idx` -1 is the intercept, and a constant feature has weight 0. `mean_loss` is the hinge loss of
    the returned weights over all samples.
    """
    samples = read_specimen_samples(spark, data_dir)
    return build_svm_weight_table(*fit_whitened_svm(samples), samples)


def perceptron_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a perceptron on all samples and return one row per connection, for inference without MLlib.

    Layers are indexed from 1 and units from 0, with `from_unit` -1 for a bias. `mean_loss` is the cross-entropy
    of the returned weights over all samples.
    """
    samples = read_specimen_samples(spark, data_dir)
    return build_perceptron_weight_table(
        _fit_standard_model(samples, "perceptron"), samples
    )


def score_unlabelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a class for each unlabelled specimen with all four standard classifiers.

    Returns one row per specimen and model; the models are trained on labelled samples only. Writes these rows to
    `predictions`, and unlabelled specimens with invalid features to `quarantine`.
    """
    job_dir = resolve_job_dir(spark, "score_unlabelled", output_dir)
    samples = read_specimen_samples(spark, data_dir)
    models = fit_on_all_samples(samples, standard_models(samples.width))
    unlabelled_df = read_table(spark, data_dir, "specimens").filter(~has_class())
    reason = feature_rejection_reason(samples.width)
    write_table(
        unlabelled_df.withColumn("reason", reason).dropna(subset="reason"),
        f"{job_dir}/quarantine",
    )
    vectors_df = to_dense_vectors(
        unlabelled_df.filter(reason.isNull()).select("row_id", "features")
    )
    scored_df = score_with_models(
        vectors_df, [(model, {"model_name": name}) for name, model in models.items()]
    )
    predictions_df = scored_df.drop("prediction").withColumn(
        "predicted_class", predicted_class(samples.classes)
    )
    return write_table(predictions_df, f"{job_dir}/predictions")


def _build_alternative_validator() -> Validator:
    models = [
        ModelSpec("logistic_regression", LogisticRegression()).with_settings(
            [("penalty", 0.01), ("penalty", 1)]
        ),
        ModelSpec("decision_tree", DecisionTreeClassifier(seed=SEED)).with_settings(
            [("max_depth", 3), ("max_depth", 6)]
        ),
        ModelSpec("gaussian_bayes", NaiveBayes(modelType="gaussian")),
    ]
    evaluators = {
        "area_under_pr": BinaryClassificationEvaluator(
            metricName="areaUnderPR", rawPredictionCol="probability"
        ),
        "log_loss": MulticlassClassificationEvaluator(metricName="logLoss"),
    }
    return Validator(
        models, metrics=["auc", "accuracy", "f1"], evaluators=evaluators, score="margin"
    )


def _predict_out_of_fold(samples: Samples, model_name: str) -> DataFrame:
    predictions_df = Validator(
        [get_standard_model(model_name, samples.width)]
    ).out_of_fold(samples)
    return predictions_df.select(
        "row_id", "label", "fold_no", "raw_0", "raw_1", "prediction"
    )


def _fit_standard_model(samples: Samples, model_name: str) -> Model:
    return fit_on_all_samples(samples, [get_standard_model(model_name, samples.width)])[
        model_name
    ]


def _write_validation_results(validation: Validation, job_dir: str) -> None:
    validation.save_models(f"{job_dir}/models")
    write_table(fold_times(validation.fit_times), f"{job_dir}/fold_times")
