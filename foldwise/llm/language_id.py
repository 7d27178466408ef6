"""Compression-based language identification: predict the language whose zstd dictionary compresses a text best."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from foldwise.llm.batches import (
    counts_to_offsets,
    flatten_binary_array,
    concat_ranges,
    iter_text_slices,
)
from foldwise.llm.corpus import sample_per_class

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
MAX_LANGUAGES = 256
DICTIONARY_BYTES = 64 << 10
MIN_MARGIN = 0.02

# Compress in blocks; otherwise a long text acts as its own dictionary and masks the differences between languages.
_BLOCK_BYTES = 2048
# zstd skips matching in a block's last bytes and stores the block raw unless it shrinks. Zero padding avoids both.
_BLOCK_PADDING = bytes(64)
_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one raw-content zstd dictionary per language.

    A prediction is rejected if its margin is below `min_margin`.
    """

    dictionaries: Mapping[str, bytes]
    min_margin: float = MIN_MARGIN

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageIdentifier":
        """Train on the full `text` of at most `sample_documents` documents per value of `lang`.

        Rows with a null language or no letters are ignored. Raises `ValueError` for more than `max_languages`
        languages, which caps the model size at that many dictionaries of `DICTIONARY_BYTES`.
        """
        is_valid = col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        labelled = docs.filter(is_valid).select(
            "doc_id", "lang", make_valid_utf8("text").alias("text")
        )
        class_sizes = dict(
            labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(class_sizes) > max_languages:
            raise ValueError(f"the documents name more than {max_languages} languages")
        if not class_sizes:
            return cls({})
        sample = sample_per_class(labelled, "lang", class_sizes, sample_documents)
        dictionary_rows = (
            sample.groupBy("lang")
            .applyInArrow(_build_dictionary, "lang string, content binary")
            .collect()
        )
        return cls(
            {language: bytes(content) for language, content in sorted(dictionary_rows)}
        )

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text, returning a struct of `lang_pred`, `score` and `rejected`.

        `score` is the relative margin between the two smallest compressed sizes, or 1 if the model has only one
        language. Ties are broken by language name. If the text is null or has no letters, or the model is
        empty, the prediction is `und` with a score of 0 and is rejected.
        """

        @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
        def identify_language(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.predict_arrays(arrays)

        return identify_language(make_valid_utf8(coalesce(text, lit(""))))

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that `predict` rejects. If the model is empty, drop only rows with no letters."""
        return docs.filter(
            ~self.predict("text")["rejected"]
            if self.dictionaries
            else col("text").rlike(_LETTER_PATTERN)
        )

    def predict_arrays(self, arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the results of `predict` for one task's Arrow arrays."""
        languages = pa.array([*self.dictionaries, UNDETERMINED])
        compressors = [
            _build_compressor(content) for content in self.dictionaries.values()
        ]
        for texts in iter_text_slices(arrays):
            best_index = np.full(len(texts), len(languages) - 1)
            margin = np.zeros(len(texts))
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            if self.dictionaries and has_letters.any():
                sizes = _compressed_sizes(texts.filter(has_letters), compressors)
                best_index[has_letters] = sizes.argmin(axis=0)
                margin[has_letters] = (
                    1 - sizes.min(axis=0) / np.sort(sizes, axis=0)[1]
                    if len(sizes) > 1
                    else 1
                )
            fields = [
                languages.take(best_index),
                margin,
                ~has_letters | (margin < self.min_margin),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def _normalise(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    data, offsets = flatten_binary_array(
        pc.utf8_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))
    )
    letters = np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8)
    is_extra_space = letters == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    is_extra_space[offsets[:-1]] = False
    return letters[~is_extra_space].tobytes(), offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_dictionary(sample: pa.Table) -> pa.Table:
    """Build a language's dictionary from the words with the highest document frequency.

    The most frequent words come last, where matches are cheapest to encode.
    """
    doc_freq = Counter()
    for texts in iter_text_slices(sample["text"].chunks):
        content, offsets = _normalise(texts)
        for start, end in zip(offsets[:-1], offsets[1:]):
            doc_freq.update(set(content[start:end].split()))
    words = b" ".join(
        [
            b"",
            *sorted(doc_freq, key=lambda word: (doc_freq[word], -len(word), word)),
            b"",
        ]
    )
    return pa.table(
        {"lang": sample["lang"][:1], "content": [words[-DICTIONARY_BYTES:]]}
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a greedy zstd compressor with a four-byte minimum match and no optional frame fields."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=16,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return each text's compressed size, summed over its blocks, with one row per compressor."""
    content, offsets = _normalise(texts)
    n_blocks = -(-np.diff(offsets) // _BLOCK_BYTES)
    starts = (
        np.repeat(offsets[:-1], n_blocks) + concat_ranges(0, n_blocks) * _BLOCK_BYTES
    ).tolist()
    blocks = [
        content[start:end] + _BLOCK_PADDING
        for start, end in zip(starts, [*starts[1:], len(content)])
    ]
    sizes = [
        [len(compressor.compress(block)) for block in blocks]
        for compressor in compressors
    ]
    return np.add.reduceat(sizes, counts_to_offsets(n_blocks)[:-1], axis=1)
