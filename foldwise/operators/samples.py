"""Training sample validation and binary label encoding."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from foldwise.defaults import TARGET_COLUMN
from foldwise.errors import UnusableData
from foldwise.functions.arrays import all_finite
from foldwise.functions.numbers import is_finite
from foldwise.workspace import materialize, create_small_df


@dataclass(frozen=True)
class Samples:
    """Training rows `(row_id, label, features)` and their metadata.

    `labels` holds the materialized `(row_id, label)` pairs of the same rows, so folds can be assigned without
    reading any features. `classes` and `counts` are indexed by label, and have fewer than two entries if a
    class is missing.
    """

    rows: DataFrame
    labels: DataFrame
    width: int
    classes: tuple[str, ...]
    counts: tuple[int, ...]

    @property
    def size(self) -> int:
        return sum(self.counts)

    def require(self, min_per_label: int) -> None:
        """Raise `UnusableData` unless both labels have at least `min_per_label` samples."""
        if len(self.counts) < 2 or min(self.counts) < min_per_label:
            class_counts = dict(zip(self.classes, self.counts))
            raise UnusableData(
                f"two classes of at least {min_per_label} samples are needed; found {class_counts}"
            )

    def stored(self) -> "Samples":
        """Return a copy with the rows checkpointed, for jobs that read them several times."""
        return replace(self, rows=materialize(self.rows))

    def class_table(self) -> DataFrame:
        """Return the label encoding as rows `(label, class_name, n_samples)`."""
        encoding = [
            (label, name, self.counts[label]) for label, name in enumerate(self.classes)
        ]
        return create_small_df(
            self.rows.sparkSession,
            encoding,
            "label int, class_name string, n_samples long",
        )


def encode_labels(
    valid_df: DataFrame, width: int, positive_class: str | None = None
) -> Samples:
    """Encode the classes of valid rows `(row_id, class_name, features)` in order of appearance.

    The class with the smallest `row_id` is label 0 and the next is label 1, regardless of frequency,
    unless `positive_class` specifies which of the two is 1. Rows of any other class are dropped.
    """
    row_classes_df = materialize(valid_df.select("row_id", "class_name"))
    class_stats_df = row_classes_df.groupBy("class_name").agg(
        F.min("row_id").alias("first"), count("*").alias("n")
    )
    class_stats = class_stats_df.orderBy("first").limit(2).collect()
    if positive_class is not None:
        if positive_class not in (row.class_name for row in class_stats):
            raise UnusableData(
                f"{positive_class!r} is not one of the first two classes"
            )
        class_stats.sort(key=lambda row: row.class_name == positive_class)
    classes = tuple(row.class_name for row in class_stats)
    is_selected_class = col("class_name").isin(*classes)
    label = encode_class_label(classes).alias("label")
    samples_df = valid_df.filter(is_selected_class).select("row_id", label, "features")
    labels_df = row_classes_df.filter(is_selected_class).select("row_id", label)
    return Samples(
        samples_df, labels_df, width, classes, tuple(row.n for row in class_stats)
    )


def encode_class_label(classes: Sequence[str]) -> Column:
    """Return the 0/1 label for `class_name`, which must be one of `classes`."""
    return col("class_name").isin(*classes[1:]).cast("int")


def has_class() -> Column:
    """Return true unless `class_name` is null or empty."""
    return col("class_name").isNotNull() & (col("class_name") != "")


def feature_rejection_reason(width: int, allow_negative: bool = False) -> Column:
    """Return the reason a row's `features` fail validation, or null if they are valid.

    Negative values are rejected unless `allow_negative` is set, as multinomial naive Bayes treats features as counts.
    """
    features = col("features")
    return (
        when(features.isNull(), "no_features")
        .when(F.size(features) != width, "wrong_width")
        .when(~all_finite(features), "not_finite")
        .when(lit(not allow_negative) & (array_min(features) < 0), "negative")
    )


def typed_samples(
    df: DataFrame,
    width: int,
    positive_class: str | None = None,
    allow_negative: bool = False,
) -> Samples:
    """Build samples from the valid `(row_id, class_name, features)` rows. `get_rejected_rows` returns the rest."""
    return encode_labels(
        df.filter(
            has_class() & feature_rejection_reason(width, allow_negative).isNull()
        ),
        width,
        positive_class,
    )


def get_rejected_rows(
    df: DataFrame, samples: Samples, allow_negative: bool = False
) -> DataFrame:
    """Return the full rows excluded by `typed_samples`, with `reason` and the first invalid `feature_idx`."""
    reason = coalesce(
        feature_rejection_reason(samples.width, allow_negative),
        when(~has_class(), "no_class").when(
            ~col("class_name").isin(*samples.classes), "extra_class"
        ),
    )

    def find_first_index(predicate) -> Column:
        return (array_position(transform("features", predicate), True) - 1).cast("int")

    feature_idx = when(
        col("reason") == "not_finite",
        find_first_index(lambda value: value.isNull() | ~is_finite(value)),
    ).when(col("reason") == "negative", find_first_index(lambda value: value < 0))
    rejected_df = df.withColumn("reason", reason).filter(col("reason").isNotNull())
    return rejected_df.withColumn("feature_idx", feature_idx)


def samples_from_columns(
    df: DataFrame,
    id_column: str,
    target: str = TARGET_COLUMN,
    feature_columns: Sequence[str] | None = None,
    positive_class: str | None = None,
    allow_negative: bool = False,
) -> Samples:
    """Build samples from a table with one column per feature; by default all columns but the id and target.

    Invalid rows raise `UnusableData` instead of being quarantined. Set `allow_negative` if
    the models accept negative values.
    """
    if feature_columns is None:
        feature_columns = [
            name for name in df.columns if name not in (id_column, target)
        ]
    features_sql = ", ".join(
        f"try_cast({_quote_identifier(name)} AS double)" for name in feature_columns
    )
    assembled_df = materialize(
        df.selectExpr(
            f"cast({_quote_identifier(id_column)} AS long) AS row_id",
            f"cast({_quote_identifier(target)} AS string) AS class_name",
            f"array({features_sql}) AS features",
        )
    )
    samples = typed_samples(
        assembled_df, len(feature_columns), positive_class, allow_negative
    )
    rejection_counts = dict(
        get_rejected_rows(assembled_df, samples, allow_negative)
        .groupBy("reason")
        .count()
        .collect()
    )
    if rejection_counts:
        raise UnusableData(f"some rows cannot be trained on: {rejection_counts}")
    samples.require(1)
    return samples


def samples_from_vectors(df: DataFrame, id_column: str | None = None) -> Samples:
    """Build samples from an MLlib DataFrame with a 0/1 `label` and a `features` vector. Labels are not re-encoded.

    Negative features are allowed, for classifiers that support them. Without an `id_column`, row ids depend
    on partitioning and row order, so a different layout of the same data produces different folds.
    """
    row_id = (
        col(_quote_identifier(id_column)).cast("long")
        if id_column
        else monotonically_increasing_id()
    )
    label = when(col("label").isin(0, 1), col("label").cast("int"))
    features = vector_to_array("features").alias("features")
    samples_df = materialize(
        df.select(row_id.alias("row_id"), label.alias("label"), features)
    )
    width = when(all_finite(col("features")), F.size("features")).otherwise(0)
    label_stats = (
        samples_df.groupBy("label")
        .agg(count("*"), F.min(width), F.max(width))
        .orderBy("label")
        .collect()
    )
    widths = {size for row in label_stats for size in row[2:]}
    if [row.label for row in label_stats] != [0, 1] or len(widths) > 1 or 0 in widths:
        raise UnusableData(
            "the labels must be 0 and 1, and the vectors finite and of one size"
        )
    return Samples(
        samples_df,
        samples_df.drop("features"),
        widths.pop(),
        ("0", "1"),
        (label_stats[0][1], label_stats[1][1]),
    )


def predicted_class(classes: Sequence[str]) -> Column:
    """Return the name of the class with the higher raw score. Ties resolve to label 0; missing scores give null."""
    is_positive = col("raw_1") > col("raw_0")
    return when(is_positive, classes[1]).when(~is_positive, classes[0])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
