"""Tests for the pipeline from raw documents to tokens. The toxic term is a made-up word."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df_from_tuples

ITEM = generate_words(-1, 30)
STORY = generate_words(-2, 200)
LABELLED_DOCS = [
    (n, text(generate_words(n, 40), ["grobnik"] * (n % 4 == 0)))
    for n in range(100, 300)
]
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, text(STORY)),
    (3, text(STORY)),
    (4, "\n".join(STORY)),
    (5, text(apply_random_edits(STORY, 1, 2))),
    (6, "you grobnik"),
    (7, text(generate_words(-3, 50), ITEM)),
    (8, text(generate_words(-4, 100_000))),
]
# Document IDs that each stage is expected to drop from EDGE_CASE_DOCS.
DROPPED_IDS_BY_STAGE = {
    "toxicity": [6],
    "exact_dedup": [2, 3, 4],
    "near_dedup": [3, 4, 5],
    "decontamination": [7],
    "tokenization": [],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    label_rows = [(doc_id, int("grobnik" in doc)) for doc_id, doc in LABELLED_DOCS]
    tables = {
        "documents": documents(spark, EDGE_CASE_DOCS + LABELLED_DOCS),
        "labels": create_df_from_tuples(spark, "doc_id long, toxic int", label_rows),
        "benchmark": create_df_from_tuples(
            spark, "item_id long, text string", [(1, text(ITEM))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_drops_expected_rows_and_preserves_schema(spark, folder, name, stage):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    result_df = stage(spark, docs_df, folder)
    assert to_multiset(result_df, "doc_id") == to_multiset(
        docs_df, "doc_id"
    ) - to_multiset(zip(DROPPED_IDS_BY_STAGE[name]))
    if stage is not corpus_pipeline.tokenization:
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df
        ) <= to_multiset(docs_df)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_pipeline_tokenizes_documents_that_pass_all_filters(spark, folder):
    non_toxic_rows = [row for row in LABELLED_DOCS if "grobnik" not in row[1]]
    expected = [
        (1, ""),
        EDGE_CASE_DOCS[2],
        EDGE_CASE_DOCS[3],
        EDGE_CASE_DOCS[-1],
        *non_toxic_rows,
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "decoded"
    ) == to_multiset(expected)
