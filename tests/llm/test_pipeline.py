import pyarrow as pa
import pytest

import corpus_pipeline
from foldwise.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY
from foldwise.llm.corpus import read_corpus
from foldwise.workspace import settings, create_small_df
from tests.llm.support import collect_by_id, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_injected_bad_data(spark, data_dir, tmp_path):
    labels_df = read_corpus(spark, data_dir, "labels")
    docs_df = read_corpus(spark, data_dir, "documents").join(
        labels_df, "doc_id", "semi"
    )
    clean_df = docs_df.join(labels_df, "doc_id").filter(
        "lang = 'en' and toxic = 0 and quality = 1"
    )
    longest_doc = clean_df.orderBy(-docs_df.n_chars).first()
    words = longest_doc.text.split()[::-1]
    duplicate, passage, prefix, suffix, filler = (
        " ".join(words[start : start + 200]) for start in range(0, 1000, 200)
    )
    # These texts, including the insults, are synthetic test data.
    injected_texts = [
        None,
        "",
        "12 34",
        f"idiot moron {filler} scum loser",
        duplicate,
        duplicate,
        f"{duplicate} the",
    ]
    injected_texts += [f"{prefix}({passage})", f"[{passage}]{suffix}"]
    rows = [
        (-1 - index, text, None, None, None)
        for index, text in enumerate(injected_texts)
    ]
    input_df = with_conflicting_columns(
        docs_df.union(create_small_df(spark, rows + rows[-1:], DOCUMENTS_SCHEMA)),
        "score",
        "row",
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == input_df.columns for df in stage_dfs)
    docs_by_stage = [
        collect_by_id(df.distinct() if index < 2 else df)
        for index, df in enumerate(stage_dfs)
    ]
    assert [
        sorted(-doc_id for doc_id in stage_docs if doc_id < 0)
        for stage_docs in docs_by_stage
    ] == [
        [4, 5, 6, 7, 8, 9],
        [5, 6, 7, 8, 9],
        [7, 8, 9],
        [7, 8, 9],
    ]
    assert [docs_by_stage[3][doc_id].text for doc_id in (-7, -8, -9)] == [
        f"{duplicate} the",
        f"{prefix}()",
        f"[]{suffix}",
    ]
    assert all(row.n_chars == len(row.text) for row in docs_by_stage[3].values())
    non_toxic_ids = {row.doc_id for row in labels_df.filter("toxic = 0").collect()}
    assert len(non_toxic_ids & set(docs_by_stage[1])) >= 0.98 * len(non_toxic_ids)
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(
        docs_by_stage[3]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_all_null_rows(spark, tiny_dir, stage):
    assert (
        stage(spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), tiny_dir).collect()
        == []
    )
    n_rows = stage(
        spark, create_small_df(spark, [(None,) * 5] * 2, DOCUMENTS_SCHEMA), tiny_dir
    ).count()
    assert n_rows == {
        corpus_pipeline.keep_known_languages: 0,
        corpus_pipeline.keep_one_per_group: 1,
    }.get(stage, 2)


def test_arrow_batch_size_is_bounded_for_long_texts(spark, tiny_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "repeat(concat('word ', id), 5000) AS text", "string(null) lang"
    )
    with settings(spark, {BATCH_BYTES_CONF_KEY: "3m"}):
        corpus_pipeline.keep_known_languages(spark, docs_df, tiny_dir)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "3m"
        spark.conf.unset(BATCH_BYTES_CONF_KEY)
        filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, tiny_dir)
        batch_sizes = [
            row.size
            for row in filtered_df.coalesce(1)
            .mapInArrow(get_batch_sizes, "size long")
            .collect()
        ]
    assert sum(batch_sizes) > 5 * BATCH_BYTES and max(batch_sizes) < 1.1 * BATCH_BYTES
