"""Tests for prefix-partitioned suffix trees and word-level substring deduplication."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from matchmart.llm import queries, sql
from matchmart.llm.arrays import sizes_to_offsets, run_offsets, append_sentinels
from matchmart.llm.substring_dedup import PrefixTable, Suffixes, remove_repeated_words
from matchmart.llm.suffix_tree import maximal_repeats, group_by_prefix
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_words,
    generate_corpus_with_duplicates,
    fetch_sql_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset

WORD_LISTS_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(WORD_LISTS_STRATEGY, st.integers(1, 5), st.sampled_from([2, 8, 1000]))
def test_maximal_repeats_match_brute_force_for_any_group_capacity(
    texts, min_depth, capacity
):
    words, bounds = append_sentinels(
        np.array(sum(texts, [])), sizes_to_offsets(list(map(len, texts)))
    )
    positions = [
        (doc_index, offset)
        for doc_index, doc in enumerate(texts)
        for offset in range(len(doc) + 1)
    ]
    actual = [
        (
            leaves.depth[first],
            frozenset(positions[start] for start in leaves.start[first:end]),
        )
        for leaves in maximal_repeats(words, np.arange(bounds[-1]), min_depth, capacity)
        for first, end in pairwise(run_offsets(leaves.node))
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.maximal_repeats(texts, min_depth)
    )


def test_prefixes_are_extended_only_until_groups_fit_capacity():
    skewed_words = np.random.default_rng(0).zipf(1.5, 20_000) % 1000
    words, _ = append_sentinels(skewed_words, np.array([0, len(skewed_words)]))
    groups = list(
        group_by_prefix(words, np.arange(len(skewed_words)), longest=20, capacity=100)
    )
    assert max(map(len, groups)) <= 200
    assert {1, 2, 3, 4} <= {depth for group in groups for depth in group.depth}


def test_skewed_prefix_is_split_across_tasks(spark):
    prefixes = [["all", "rights", "reserved"] * (n % 3 == 0) for n in range(3000)]
    docs_df = documents(
        spark,
        [(n, text(prefix, generate_words(n, 20))) for n, prefix in enumerate(prefixes)],
    )
    candidates_df = docs_df.select(
        col("text").cast("binary"), array(lit(0)).alias("offsets")
    )
    prefix_table = PrefixTable.count(candidates_df, window=20, size=3000, groups=10)
    assert [
        length
        for length, frequent_prefixes in prefix_table.frequent.items()
        if len(frequent_prefixes)
    ] == [1, 2]
    [batch] = candidates_df.toArrow().combine_chunks().to_batches()
    assert max(Counter(prefix_table.shortest_rare(Suffixes(batch))).values()) < 10


@pytest.mark.parametrize(
    "window, family_bytes",
    [(20, 1 << 17), (20, 0), (5, 300)],
    ids=["usual", "crowded", "mixed"],
)
def test_dedup_matches_brute_force(spark, monkeypatch, window, family_bytes):
    monkeypatch.setattr("matchmart.llm.substring_dedup.BATCH_BYTES", 2000)
    monkeypatch.setattr("matchmart.llm.substring_dedup.WINDOWS_PER_PASSAGE", 100)
    rows = generate_corpus_with_duplicates(window)
    result_rows = remove_repeated_words(
        documents(spark, rows), window, family_bytes
    ).collect()
    actual = sorted(
        (row.doc_id, list(map(tuple, row.removed)), row.text) for row in result_rows
    )
    assert actual == brute_force.remove_duplicate_word_spans(rows, window)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = fetch_sql_rows(sample_folder, sql.TEXTS_WITHOUT_REPEATED_WORDS)
    assert to_multiset(queries.substring_dedup(spark, sample_folder)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    at_threshold = text(generate_words(1, 20))
    duplicate_text = text(generate_words(2, 30))
    long_text = text(generate_words(3, 200_000))
    below_threshold = text(generate_words(4, 19))
    rows = [
        (1, None),
        (2, " "),
        (None, at_threshold),
        (9, at_threshold),
        (9, below_threshold),
        (3, below_threshold),
    ]
    rows += [
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (6, at_threshold.upper()),
        (7, long_text),
        (8, f"new {long_text}"),
    ]
    result_df = remove_repeated_words(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(result_df, "doc_id", "n_words", "n_removed") == to_multiset(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 20, 20),
            (9, 20, 0),
            (9, 19, 0),
            (3, 19, 0),
            (4, 30, 0),
        ]
        + [(4, 30, 0), (5, 30, 30), (6, 20, 0), (7, 200_000, 0), (8, 200_001, 200_000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).count() == 0
