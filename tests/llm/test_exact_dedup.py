"""Tests for exact deduplication and its Misra-Gries summary."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from matchmart.llm import queries, sql
from matchmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
    text_digest,
)
from tests.llm.corpora import documents, fetch_sql_rows, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, create_df_from_tuples


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_reference_sql_without_python_udfs(spark, sample_folder):
    result_df = queries.exact_dedup(spark, sample_folder)
    assert to_multiset(result_df) == to_multiset(
        fetch_sql_rows(sample_folder, sql.EXACT_DUPLICATES)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("block_rows", [7, 100, 10_000])
def test_summary_satisfies_misra_gries_error_bound(spark, block_rows):
    random, num_counters = Random(1), 9
    keys = [int(random.paretovariate(0.6)) % 10**6 for _ in range(3000)]
    df = create_df_from_tuples(spark, "value long", zip(keys))
    summary = dict(misra_gries(df, col("value"), num_counters, block_rows).collect())
    assert 0 < len(summary) <= num_counters
    for key, count in Counter(keys).items():
        assert count - len(keys) / (num_counters + 1) <= summary.get(key, 0) <= count


def test_broadcasts_only_verified_heavy_hitters_and_matches_shuffle_path(spark):
    docs_df = documents(
        spark, [(n, "hot" if n % 3 == 1 else f"t{n // 6}") for n in range(600)]
    )
    digests_df = docs_df.select("doc_id", text_digest().alias("digest"))
    assert to_multiset(
        find_heavy_hitters(digests_df, counters=5), "keep_id", "group_size"
    ) == to_multiset([(1, 200)])
    shuffle_result, hybrid_result, broadcast_result = (
        to_multiset(find_exact_duplicates(docs_df, num_counters))
        for num_counters in (1, 5, 999)
    )
    assert shuffle_result == hybrid_result == broadcast_result
    deduplicated_df = drop_exact_duplicates(docs_df, counters=5)
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        zip([1, *range(0, 600, 6)])
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (5, None),
        (6, ""),
        (7, " "),
        (8, "\t\x0b\r\n "),
        (9, "\xa0"),
        (None, "a b"),
    ]
    rows += [
        *[(3, "a\nb")] * 2,
        (4, "A b"),
        (None, "alone"),
        (10, long_text + "x"),
        (11, long_text + "y"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(find_exact_duplicates(docs_df)) == to_multiset(
        (doc_id, keep_id, group_size, doc_id == keep_id, sha256(normalized_text))
        for doc_id, keep_id, group_size, normalized_text in [
            *[
                (5, 5, 2, ""),
                (6, 5, 2, ""),
                (7, 7, 2, " "),
                (8, 7, 2, " "),
                (9, 9, 1, "\xa0"),
            ],
            *[
                (None, 3, 3, "a b"),
                (3, 3, 3, "a b"),
                (3, 3, 3, "a b"),
                (4, 4, 1, "A b"),
            ],
            *[
                (None, None, 1, "alone"),
                (10, 10, 1, long_text + "x"),
                (11, 11, 1, long_text + "y"),
            ],
        ]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        zip([5, 7, 9, 3, 4, None, 10, 11])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
