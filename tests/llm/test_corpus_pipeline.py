"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    documents,
    replace_random_words,
    junk,
    labelled_corpus,
    reference_token_ids,
    edge_case_rows,
    prose,
)
from trackmill.llm.corpus import stage_to_parquet

PASSAGE = prose(500, 70)
TEXTS = {
    1001: prose(1001, 200),
    1002: junk(1002, 200),
    1003: prose(1001, 200) + "\n",
    1004: prose(1004, 300),
    1005: replace_random_words(prose(1004, 300), 3, 0),
    1006: f"{prose(1006, 100)}:{PASSAGE};{prose(2006, 100)}",
    1007: f"{prose(1007, 100)}-{PASSAGE}",
    1008: PASSAGE,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df, labels_df = labelled_corpus(spark)
    docs_df.union(documents(spark, TEXTS.items())).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def collect_stage_outputs(spark, source_df, data_dir):
    outputs = []
    for name, stage_fn in STAGES:
        outputs.append(
            stage_to_parquet(
                stage_fn(spark, outputs[-1] if outputs else source_df, data_dir), name
            )
        )
    assert all(df.dtypes == source_df.dtypes for df in outputs[:-1])
    return outputs


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, data_dir, word_encoder
):
    expected = {seed: prose(seed, 60 + seed) for seed in range(240) if seed % 5}
    expected |= {1003: TEXTS[1003], 1004: TEXTS[1004]} | {
        doc_id: TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (1006, 1007)
    }
    token_counts = Counter()
    for piece in run(spark, data_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(reference_token_ids(word_encoder, text)) + 1
        for doc_id, text in expected.items()
    }


def test_each_stage_drops_expected_rows_with_edge_case_input(spark, data_dir):
    source_df = documents(spark, [*TEXTS.items(), *edge_case_rows()], clashing=True)
    outputs = collect_stage_outputs(spark, source_df, data_dir)
    ids_by_stage = [
        Counter(doc_id for (doc_id,) in df.select("doc_id").collect()) for df in outputs
    ]
    assert set(TEXTS) - set(ids_by_stage[0]) == {1002} and None not in ids_by_stage[0]
    dropped_ids = [
        sorted(doc_id for doc_id in (before - after).elements() if doc_id >= 50)
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert dropped_ids == [[50, 52, 1001], [1005], [1008]]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3])


def test_empty_input_produces_empty_output(spark, data_dir):
    assert all(
        df.isEmpty()
        for df in collect_stage_outputs(spark, documents(spark, []), data_dir)
    )
