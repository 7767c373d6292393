"""Tests for enhanced suffix arrays and byte-level substring deduplication."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.repeat_groups import maximal_repeats
from matchmart.llm.suffix_array import EnhancedSuffixArray, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_words,
    generate_corpus_with_duplicates,
    read_table_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def collect_dedup_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    return sorted(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=25), min_size=1, max_size=5), st.integers(1, 5)
)
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    index = EnhancedSuffixArray(pa.array(texts), np.ones(len(texts)), min_length)
    actual = [
        (length, frozenset(zip(*index.locate(index.suffixes[first:end]))))
        for length, first, end in index.maximal_repeats()
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.maximal_repeats(texts, min_length)
    )


@pytest.mark.parametrize(
    "length, family_bytes",
    [(400, 1 << 18), (400, 0), (30, 500)],
    ids=["usual", "crowded", "mixed"],
)
def test_dedup_matches_brute_force(spark, monkeypatch, length, family_bytes):
    monkeypatch.setattr("matchmart.llm.suffix_array.BATCH_BYTES", 2000)
    monkeypatch.setattr("matchmart.llm.suffix_array.WINDOWS_PER_PASSAGE", 1000)
    rows = generate_corpus_with_duplicates(length)
    result_df = remove_repeated_bytes(documents(spark, rows), length, family_bytes)
    assert collect_dedup_results(result_df) == sorted(
        brute_force.remove_duplicate_byte_spans(rows, length)
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = read_table_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for size, (doc_id, spans, retained_bytes) in zip(
            (len(doc.encode()) for _, doc in rows),
            brute_force.remove_duplicate_byte_spans(rows, 400),
        )
    ]
    assert to_multiset(queries.suffix_array_dedup(spark, sample_folder)) == to_multiset(
        expected
    )


def test_reports_full_repeat_with_all_occurrences(spark):
    passage = text(generate_words(1, 500))
    rows = [
        (1, f"a{passage}b"),
        (2, f"cd{passage}e{passage}"),
        (3, passage),
        (4, passage),
    ]
    size = len(passage.encode())
    digest = hashlib.sha256(passage.encode()).hexdigest()
    positions = [(1, 1), (2, 2), (2, size + 3), (3, 0), (4, 0)]
    assert to_multiset(maximal_repeats(documents(spark, rows))) == to_multiset(
        (digest, size, *p) for p in positions
    )


def test_repeat_groups_cover_all_occurrences_and_duplicate_bytes_under_skew(spark):
    rows = [
        row for row in generate_corpus_with_duplicates(7) if len(row[1] or "") < 2000
    ]
    doc_bytes = {doc_id: (doc or "").encode() for doc_id, doc in rows}
    groups = defaultdict(list)
    covered_positions = set()
    repeats_df = maximal_repeats(
        documents(spark, rows), min_length=90, family_bytes=3000
    )
    for digest, length, doc_id, start in repeats_df.collect():
        groups[digest, doc_bytes[doc_id][start : start + length]].append(
            (doc_id, start)
        )
        covered_positions.update(
            (doc_id, offset) for offset in range(start, start + length)
        )

    for (digest, repeat), positions in groups.items():
        find_matches = re.compile(b"(?=%s)" % re.escape(repeat)).finditer
        assert to_multiset(positions) == to_multiset(
            (n, match.start())
            for n in doc_bytes
            for match in find_matches(doc_bytes[n])
        )
        assert len(positions) > 1 and digest == hashlib.sha256(repeat).hexdigest()
    expected = brute_force.remove_duplicate_byte_spans(rows, 90)
    assert covered_positions == {
        (n, offset)
        for n, spans, _ in expected
        for span in spans
        for offset in range(*span)
    }


def test_handles_edge_case_rows(spark):
    text_a, text_b = (
        text(generate_words(seed, 90)).encode("ascii", "replace").decode()
        for seed in (1, 2)
    )
    long_text = text(generate_words(3, 200_000))
    size = len(long_text.encode())
    rows = [
        (1, None),
        (2, ""),
        (None, text_a[:400]),
        (4, text_a[:400] + "!"),
        (4, text_b[:399]),
    ]
    rows += [
        (5, text_b[:399]),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, long_text),
        (8, long_text),
    ]
    result_df = remove_repeated_bytes(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(result_df, "doc_id", "n_bytes", "n_removed") == to_multiset(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 400, 400),
            (4, 401, 400),
            (4, 399, 0),
            (5, 399, 0),
        ]
        + [(6, 400, 0), (7, 401, 401), (8, size, size), (8, size, size)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    # Two synthetic 60-word passages: one a byte below the threshold, the other exactly at it.
    below_threshold, at_threshold = (
        text([f"{letter}{n:04d}" for n in range(60)]) for letter in "ab"
    )
    below_threshold = below_threshold.ljust(399, "x")
    at_threshold = at_threshold.ljust(400, "y")
    texts = [
        f"({below_threshold})",
        f"[{below_threshold}]",
        f"({at_threshold})",
        f"[{at_threshold}]",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    expected = [(0, 401, 0, 0), (1, 401, 0, 0), (2, 402, 400, 1), (3, 402, 400, 1)]
    assert to_multiset(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans"
    ) == to_multiset(expected)
