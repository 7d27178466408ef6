"""A sparse toxicity classifier over hashed words, stems, bigrams and skip-grams, trained with FTRL-proximal.

Features use full 64-bit hashes. In a small hash space, every long text would collide with some toxic feature.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, sqrt, try_divide

from foldwise.llm.batches import (
    counts_to_offsets,
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
    iter_row_slices,
    find_run_offsets,
    iter_text_slices,
    to_utf8_bytes,
)
from foldwise.llm.corpus import sample_per_class
from foldwise.llm.ftrl import FtrlOptimiser, logistic
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    chain,
    distinct_per_text,
    grams,
)
from foldwise.operators.skew import add_join_hint

TOXICITY_THRESHOLD = 0.7
SAMPLE_PER_CLASS = 4000
MAX_FEATURES = 200_000

_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
_STEM_BYTES = (4, 5)
_SHARD_DOCUMENTS = 1000
_MIXING_ROUNDS = 2
_PASSES_PER_ROUND = 5
# Minimum z-score: a feature is a candidate if its two class frequencies differ by this many standard errors.
_MIN_EVIDENCE = 3.0
# Pseudo-count of documents used to smooth a feature's toxic rate towards the base rate.
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model that stores only features with non-zero weights: at most `MAX_FEATURES`, at 16 bytes each."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = SAMPLE_PER_CLASS,
        optimiser: FtrlOptimiser = FtrlOptimiser(),
    ) -> "ToxicityModel":
        """Train on the full text of at most `max_per_class` documents from each class.

        `labels` holds `doc_id` and `toxic`. Null ids and labels other than 0 or 1 are ignored, and an id with
        both labels is treated as toxic. Shards of the sample are trained in parallel, and their optimiser states
        are averaged after each round. If either class is missing, training is skipped and every score is 0.5.
        """
        doc_labels = (
            labels.where(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("toxic"))
        )
        with scratch_tables(docs.sparkSession) as store:
            doc_labels = store(
                doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            )
            class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
            if len(class_sizes) < 2:
                return cls(np.empty(0, np.int64), np.empty(0), 0.0)
            n_sampled = sum(min(size, max_per_class) for size in class_sizes.values())
            sampled_labels = add_join_hint(
                sample_per_class(doc_labels, "toxic", class_sizes, max_per_class),
                n_sampled,
            )
            shard = (col("draw") % math.ceil(n_sampled / _SHARD_DOCUMENTS)).alias(
                "shard"
            )
            texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
                sampled_labels, "doc_id"
            )
            sample = store(
                texts.select(shard, "draw", "toxic", "text").dropDuplicates(
                    ["draw", "toxic"]
                )
            )

            features, scales = _select_candidate_features(sample)
            schema = "shard int, draw int, toxic int, coordinates array<long>, values array<double>"
            examples = store(
                sample.mapInArrow(
                    partial(_build_training_examples, features, scales), schema
                )
            )
            weights = _train(examples, len(features) + 1, optimiser)
        nonzero_idx = np.flatnonzero(weights[:-1])
        return cls(
            features[nonzero_idx],
            weights[nonzero_idx] * scales[nonzero_idx],
            float(weights[-1]),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored on the bias alone."""

        @arrow_udf("double")
        def score_toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = pd.Index(self.features)
            for texts in iter_text_slices(arrays):
                coordinates, values, offsets = _vectorize_texts(texts, feature_index)
                margins = np.bincount(
                    offsets_to_parent_indices(offsets),
                    self.weights[coordinates] * values,
                    len(texts),
                )
                yield pa.array(logistic(margins + self.bias))

        return score_toxicity(to_utf8_bytes(text))

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of `docs` whose `text` scores below `threshold`."""
        return docs.where(self.score("text") < threshold)


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and per-text offsets for each feature type."""
    words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
    word_hashes = words.hashes()
    for pattern in _NGRAM_OFFSETS:
        ngram_hashes, offsets = grams(word_hashes, words.bounds, pattern)
        yield ngram_hashes.view(np.int64), offsets
    for stem_bytes in _STEM_BYTES:
        yield chain([words.hashes(stem_bytes)], kind=stem_bytes).view(
            np.int64
        ), words.bounds


def _vectorize_texts(
    texts: pa.Array, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as sparse vectors: positions in `feature_index`, feature values and per-text offsets.

    Values are saturating term frequencies between 0 and 1, reaching 0.5 at one occurrence per 500 words. This
    keeps incidental matches from contributing more in a long text than in a short one.
    """
    packed_keys, n_words = [], None
    for hashes, offsets in _hash_features(texts):
        n_words = np.diff(offsets) if n_words is None else n_words
        coordinates = feature_index.get_indexer(hashes)
        match_idx = np.flatnonzero(coordinates >= 0)
        packed_keys.append(
            offsets_to_parent_indices(np.searchsorted(match_idx, offsets)) << 32
            | coordinates[match_idx]
        )
    packed_keys = np.sort(np.concatenate(packed_keys))
    run_offsets = find_run_offsets(packed_keys)
    text_idx = packed_keys[run_offsets[:-1]] >> 32
    counts = np.diff(run_offsets)
    values = counts / (counts + n_words[text_idx] / 500)
    return (
        packed_keys[run_offsets[:-1]] & 0xFFFFFFFF,
        values,
        counts_to_offsets(np.bincount(text_idx, minlength=len(texts))),
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document counts, pre-aggregated per slice of rows."""
    for batch in iter_row_slices(batches, 4 << 20):
        labels = batch["toxic"].to_numpy()
        for hashes, offsets in _hash_features(batch["text"]):
            hashes, offsets = distinct_per_text(hashes, offsets)
            codes, features = pd.factorize(hashes)
            n_toxic = np.bincount(
                codes[labels[offsets_to_parent_indices(offsets)] == 1],
                minlength=len(features),
            )
            yield pa.record_batch(
                {"feature": features, "n_all": np.bincount(codes), "n_toxic": n_toxic}
            )


def _select_candidate_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic documents, and scale factors that grow with their lift."""
    n_documents, toxic_rate = sample.agg(count("*"), avg("toxic")).first()
    partial_counts = sample.mapInArrow(
        _count_features, "feature long, n_all long, n_toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic")
    )
    n_all = col("n_all")
    n_toxic = col("n_toxic")
    base_rate = lit(toxic_rate)
    z_score = try_divide(
        n_toxic - n_all * base_rate,
        sqrt(n_all * base_rate * (1 - base_rate) * (1 - n_all / n_documents)),
    )
    normalised_lift = try_divide(
        (n_toxic + _PRIOR_DOCUMENTS * base_rate) / (n_all + _PRIOR_DOCUMENTS)
        - base_rate,
        1 - base_rate,
    )
    ranked_features = counts.where((n_toxic > 1) & (z_score >= _MIN_EVIDENCE)).orderBy(
        z_score.desc(), "feature"
    )
    selected = (
        ranked_features.limit(MAX_FEATURES)
        .select("feature", (normalised_lift**2).alias("scale"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["scale"].to_numpy()


def _build_training_examples(
    features: np.ndarray, scales: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert texts to sparse vectors of scaled candidate features, each with a bias term as its last coordinate."""
    feature_index = pd.Index(features)
    for batch in iter_row_slices(batches):
        coordinates, values, offsets = _vectorize_texts(batch["text"], feature_index)
        values = np.insert(values * scales[coordinates], offsets[1:], 1.0)
        coordinates = np.insert(coordinates, offsets[1:], len(features))
        offsets = offsets + np.arange(len(offsets))
        vectors = batch.drop_columns("text").append_column(
            "coordinates", to_list_array(coordinates, offsets)
        )
        yield vectors.append_column("values", to_list_array(values, offsets))


def _train(
    examples: DataFrame, n_coordinates: int, optimiser: FtrlOptimiser
) -> np.ndarray:
    z = np.zeros(n_coordinates)
    n = np.zeros(n_coordinates)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("toxic", "ascending")])
        coordinates, offsets = flatten_list_array(shard["coordinates"].combine_chunks())
        values = flatten_list_array(shard["values"].combine_chunks())[0]
        labels = shard["toxic"].to_numpy()
        local_z = z.copy()
        local_n = n.copy()
        rng = np.random.default_rng(0)
        for _ in range(_PASSES_PER_ROUND):
            for row_idx in rng.permutation(len(labels)):
                row_slice = slice(offsets[row_idx], offsets[row_idx + 1])
                optimiser.learn(
                    local_z,
                    local_n,
                    coordinates[row_slice],
                    values[row_slice],
                    labels[row_idx],
                )
        updated_idx = np.flatnonzero(np.bincount(coordinates))
        return pa.table(
            {
                "coordinate": updated_idx,
                "z": local_z[updated_idx],
                "n": local_n[updated_idx],
            }
        )

    for _ in range(_MIXING_ROUNDS):
        shard_states = examples.groupBy("shard").applyInArrow(
            train_shard, "coordinate long, z double, n double"
        )
        mean_state = shard_states.groupBy("coordinate").avg("z", "n").toArrow()
        updated_idx, mean_z, mean_n = (
            column.to_numpy() for column in mean_state.columns
        )
        z[updated_idx], n[updated_idx] = mean_z, mean_n
    return optimiser.weights(z, n)
