"""Tests for toxicity scoring. The toxic terms in the handwritten examples are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from matchmart.llm import queries
from matchmart.llm.corpus import held_out, read_table
from matchmart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_shard,
    score_texts,
    compute_toxicity_scores,
    train_toxicity,
)
from tests.llm.corpora import documents, generate_words, text, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, create_df_from_tuples


def labels(spark, rows):
    return create_df_from_tuples(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, text(generate_words(n, 40), ["grobnik"] * (n % 4 == 0))) for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [*doc_rows, doc_rows[0], (None, None), (3, None)])
    )
    return train_toxicity(
        docs_df,
        labels(spark, label_rows + edge_case_labels),
        TrainingConfig(shard_bytes=20_000),
    )


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(
    spark, large_folder
):
    scores = queries.toxicity(spark, large_folder).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    held_out_scores = scores[scores.held_out].merge(
        read_table(spark, large_folder, "labels").toPandas()
    )
    toxic, non_toxic = (
        held_out_scores[held_out_scores.toxic == label] for label in (1, 0)
    )
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() >= 0.97
    assert toxic.predicted.mean() >= 0.85 and non_toxic.predicted.mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, sample_folder, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = (
        read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df, result_df = (
        queries.toxicity(spark, folder) for folder in (sample_folder, str(tmp_path))
    )
    assert to_multiset(result_df) == to_multiset(baseline_df)


@pytest.mark.parametrize("gap", [0, 1])
def test_learns_toxic_pair_of_individually_benign_words(gap):
    def make_example(seed: int) -> str:
        gap_words = generate_words(-seed, gap if seed % 3 == 0 else 6)
        return text(
            generate_words(seed, 15),
            ["plum"],
            gap_words,
            ["face"],
            generate_words(seed + 1000, 15),
        )

    texts = pa.array(map(make_example, range(400)))
    is_toxic = np.arange(400) % 3 == 0
    model = fit_shard(texts[:300], is_toxic[:300].astype(float), TrainingConfig())
    assert (
        (score_texts(texts[300:], model.features, model.weights) >= 0.5)
        == is_toxic[300:]
    ).all()


def test_l1_penalty_produces_sparse_weights():
    texts = pa.array(
        text(generate_words(n, 60, 500), ["grobnik"] * (n % 4 == 0)) for n in range(300)
    )
    targets = (np.arange(300) % 4 == 0).astype(float)
    dense_model, sparse_model = (
        fit_shard(texts, targets, config)
        for config in (TrainingConfig(l1=0), TrainingConfig())
    )
    assert len(sparse_model.weights) < len(dense_model.weights) / 10


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_doc_words = generate_words(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "GROBNIK!"),
        (4, text(long_doc_words)),
        (4, text(long_doc_words)),
    ]
    rows.append((5, text(long_doc_words, ["grobnik"] * 1000)))
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in compute_toxicity_scores(docs_df, model).collect()]
    assert [score >= 0.5 for score in scores] == [
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.where("doc_id IN (1, 2, 4)")
    )


def test_scoring_does_not_shuffle(spark, model):
    assert "Exchange" not in get_executed_plan(
        compute_toxicity_scores(documents(spark, [(1, "a")]), model)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no examples", "no words"])
def test_model_trained_on_empty_data_predicts_non_toxic(spark, rows):
    model = train_toxicity(documents(spark, rows), labels(spark, [(1, 0)]))
    assert drop_toxic(documents(spark, [(1, "grobnik")]), model).count() == 1
    assert compute_toxicity_scores(documents(spark, []), model).count() == 0
