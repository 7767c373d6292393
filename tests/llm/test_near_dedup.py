"""Tests for SuperMinHash signatures, union-find and near-duplicate clustering."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import near_dedup, queries, sql
from matchmart.llm.hashing import mix
from matchmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from matchmart.llm.super_minhash import (
    SHUFFLE_BITS,
    build_shingle_sets,
    compute_signatures,
)
from matchmart.llm.union_find import find_components
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    generate_corpus_with_duplicates,
    fetch_sql_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df_from_tuples

TRIGRAM_SIMILARITY = SimilarityConfig(words=3, percent=85)
SINGLE_BUCKET_EXPRS = "node", "0L AS bucket", "0L AS pivot"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAÉé \n\xa0", max_size=20), min_size=2, max_size=2),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    left_hashes, right_hashes = map(set, build_shingle_sets(pa.array(texts), width))
    left, right = (brute_force.shingles(doc, width) for doc in texts)
    assert (len(left_hashes), len(right_hashes), len(left_hashes & right_hashes)) == (
        len(left),
        len(right),
        len(left & right),
    )


@pytest.mark.parametrize("size", [2, 30, 2000])
def test_early_termination_matches_minimum_over_full_permutations(size):
    elements = mix(np.arange(size))
    singleton_signatures = compute_signatures(list(elements.reshape(-1, 1)), 64)
    assert (
        np.sort(singleton_signatures >> np.uint64(64 - SHUFFLE_BITS)) == np.arange(64)
    ).all()
    assert (
        compute_signatures([elements], 64)[0] == singleton_signatures.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix(np.arange(2000 * 40)).reshape(-1, 40)
    signature_size = 120
    left = compute_signatures(list(unions[:, :30]), signature_size)
    right = compute_signatures(list(unions[:, 10:]), signature_size)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / signature_size


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_union_find_merges_chain_and_star_graphs_across_tasks(spark, links_per_task):
    chain = Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(200, 400)), (7, 7)]
    components_df = find_components(
        create_df_from_tuples(spark, "one long, other long", edges), links_per_task
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 999]
    ]
    assert to_multiset(components_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "rule", [TRIGRAM_SIMILARITY, SimilarityConfig()], ids=["three words", "five words"]
)
def test_clusters_match_brute_force(spark, rule):
    revisions = [generate_words(5, 100)]
    for step in range(40):
        revisions.append(apply_random_edits(revisions[-1], step, 1 + step % 3))
    doc_ids = Random(0).sample(range(600, 700), len(revisions))
    rows = [*generate_corpus_with_duplicates(1), *zip(doc_ids, map(text, revisions))]
    expected = brute_force.cluster_near_duplicates(rows, rule.words, rule.percent)
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), rule)
    ) == to_multiset(expected)


def test_skewed_bucket_finds_all_duplicates_without_all_pairs_comparison(
    spark, monkeypatch
):
    original_verify = near_dedup._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "pivot").distinct().count())
        return original_verify(pairs_df, *args)

    # Force all documents into one bucket, where comparing against the pivot finds no duplicates.
    monkeypatch.setattr(
        near_dedup, "_band_members", lambda df: df.selectExpr(*SINGLE_BUCKET_EXPRS)
    )
    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    template = generate_words(1, 100)
    other_template = generate_words(2, 100)
    dissimilar_docs = [apply_random_edits(template, n, 4) for n in range(300)]
    near_duplicates = [
        apply_random_edits(words, -n - 1000, 1)
        for n, words in enumerate(dissimilar_docs[100:120])
    ]
    sliding_windows = [
        generate_words(3, 200)[start : start + 100]
        for start in Random(0).sample(range(100), 25)
    ]
    texts = (
        dissimilar_docs
        + near_duplicates
        + sliding_windows
        + [apply_random_edits(other_template, n, 1) for n in range(300)]
    )
    rows = list(enumerate(map(text, texts)))
    clusters_df = find_near_duplicates(documents(spark, rows), TRIGRAM_SIMILARITY)
    assert to_multiset(clusters_df) == to_multiset(
        brute_force.cluster_near_duplicates(rows, 3, 85)
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = fetch_sql_rows(sample_folder, sql.NEAR_DUPLICATE_GROUPS)
    assert to_multiset(queries.minhash_dedup(spark, sample_folder)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(1, 22)
    long_doc_words = generate_words(2, 200_000, 10**9)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "One two"),
        (5, "one\nTWO"),
        (6, "one"),
        (6, "one"),
    ]
    rows += [
        (None, "one"),
        (7, text(words)),
        (8, text(words[:19])),
        (9, text(words[4:])),
    ]
    rows += [
        (10, text(long_doc_words)),
        (11, text(long_doc_words[1000:])),
        (12, "É"),
        (13, "é"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (6, 1, 6),
    ]
    expected += [(None, 1, None), (7, 20, 7), (8, 17, 7), (9, 16, 9), (10, 199_998, 10)]
    expected += [(11, 198_998, 10), (12, 1, 12), (13, 1, 13)]
    assert to_multiset(
        find_near_duplicates(docs_df, TRIGRAM_SIMILARITY)
    ) == to_multiset((*r, r[0] == r[2]) for r in expected)
    deduplicated_df = drop_near_duplicates(docs_df, TRIGRAM_SIMILARITY)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        zip([1, 2, 3, 4, 6, None, 7, 9, 10, 12, 13])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
