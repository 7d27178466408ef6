"""Detect license names and notices in documents using word k-gram matching with diagonal voting.

A k-gram at word `i` of a document and word `j` of a template is a vote for the template starting at offset `i - j`
(its diagonal). An exact copy puts all votes on one diagonal; insertions and deletions shift them to nearby ones.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.batches import to_list_array, iter_row_slices, to_utf8_bytes
from foldwise.llm.corpus import owner
from foldwise.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from foldwise.llm.words import ASCII_NON_ALPHANUMERIC, Words, grams
from foldwise.operators.skew import add_join_hint
from foldwise.workspace import materialize, create_small_df

# One word edit is allowed per this many template words, so shorter templates must match exactly.
WORDS_PER_EDIT = 6

_MAX_NGRAM_SIZE = 4
_MATCHES_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<first_word: long, n_words: long, template: int, label: string, score: double>>"
)


@dataclass(frozen=True)
class _Template:
    number: int
    label: str
    words: Words

    @property
    def length(self) -> int:
        return len(self.words.starts)

    @property
    def edits(self) -> int:
        return self.length // WORDS_PER_EDIT


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_PHRASES + LICENSE_NOTICES,
) -> DataFrame:
    """Match documents against `(label, text)` templates and return `(doc_id, n_words, matches)` for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match contains
    `first_word` (zero-based), `n_words`, the `template` index, its `label`, and a `score` giving the fraction of
    matching words. Matches are sorted by position and may overlap.

    Null or empty text has no words and no matches. Rows with null or duplicate ids are preserved.
    """
    parsed_templates = [
        _Template(
            template_id, label, Words.of(pa.array([text]), ASCII_NON_ALPHANUMERIC)
        )
        for template_id, (label, text) in enumerate(templates)
    ]
    k = min(_MAX_NGRAM_SIZE, *(template.length for template in parsed_templates))
    if not k:
        raise ValueError("every template needs a word")
    texts = docs.select(owner(), to_utf8_bytes("text").alias("text"))
    candidates = materialize(
        _merge_diagonals(_count_diagonal_votes(texts, parsed_templates, k))
    )
    schema = StructType.fromDDL(_MATCHES_SCHEMA)
    with_candidates = texts.join(
        add_join_hint(candidates, candidates.select(explode("bands")).count()),
        "owner",
        "left",
    )
    return with_candidates.mapInArrow(
        partial(_verify_candidates, parsed_templates, to_arrow_schema(schema)), schema
    )


def _count_diagonal_votes(
    texts: DataFrame, known: Sequence[_Template], k: int
) -> DataFrame:
    """Count votes per document, template and diagonal. `quorum` is the minimum for a match within the edit limit."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            hashes, offsets = _hash_ngrams(
                Words.of(batch["text"], ASCII_NON_ALPHANUMERIC), k
            )
            yield pa.record_batch(
                {"owner": batch["owner"], "grams": to_list_array(hashes, offsets)}
            )

    index_rows = [
        (
            gram,
            template.number,
            position,
            template.edits,
            template.length - k + 1 - k * template.edits,
        )
        for template in known
        for position, gram in enumerate(_hash_ngrams(template.words, k)[0].tolist())
    ]
    index = create_small_df(
        texts.sparkSession,
        index_rows,
        "gram long, template int, place int, edits int, quorum int",
    )
    hashed = texts.mapInArrow(
        hash_batches, "owner struct<doc_id: long, text_hash: long>, grams array<long>"
    )
    doc_ngrams = hashed.select("owner", posexplode("grams").alias("word", "gram"))
    hits = doc_ngrams.join(add_join_hint(index, len(index_rows)), "gram")
    diagonal = (col("word") - col("place")).alias("diagonal")
    return hits.groupBy("owner", "template", "edits", "quorum", diagonal).agg(
        count("*").alias("votes")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into `bands` per document, keeping bands whose total votes reach the template's quorum."""
    window = Window.partitionBy("owner", "template").orderBy("diagonal")
    flagged = votes.withColumn(
        "is_apart", col("diagonal") - lag("diagonal").over(window) > col("edits")
    )
    bands = (
        flagged.withColumn("band", count_if("is_apart").over(window))
        .groupBy("owner", "template", "band", "quorum")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.sum("votes").alias("votes"),
        )
        .where("votes >= quorum")
    )
    return bands.groupBy("owner").agg(
        collect_list(array("template", "low", "high")).alias("bands")
    )


def _verify_candidates(
    known: Sequence[_Template], schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        words = Words.of(batch["text"], ASCII_NON_ALPHANUMERIC)
        matches = []
        for doc_start, doc_end, bands in zip(
            words.bounds[:-1].tolist(),
            words.bounds[1:].tolist(),
            batch["bands"].to_pylist(),
        ):
            doc_matches = set()
            for template_id, low, high in bands or ():
                start = max(low, 0)
                span = words.spelled(
                    doc_start + start,
                    min(doc_start + high + known[template_id].length, doc_end),
                )
                doc_matches.update(_align_template(known[template_id], span, start))
            matches.append(sorted(doc_matches))
        yield pa.record_batch(
            [batch["owner"].field("doc_id"), words.counts, matches], schema=schema
        )


def _align_template(
    template: _Template, span: list[bytes], start: int
) -> Iterator[tuple]:
    """Align a template with a span of words and yield the match if it is within the template's edit limit."""
    matcher = SequenceMatcher(
        None, template.words.spelled(0, template.length), span, autojunk=False
    )
    if blocks := matcher.get_matching_blocks()[:-1]:
        n_words = blocks[-1].b + blocks[-1].size - blocks[0].b
        n_matched = sum(block.size for block in blocks)
        max_length = max(n_words, template.length)
        if max_length - n_matched <= template.edits:
            yield start + blocks[
                0
            ].b, n_words, template.number, template.label, n_matched / max_length


def _hash_ngrams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = grams(words.hashes(), words.bounds, range(k))
    return hashes.view(np.int64), offsets
