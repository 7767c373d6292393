"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from matchmart.llm import queries
from matchmart.llm.bloom import build_bloom_filter, may_contain
from matchmart.llm.decontamination import find_benchmark_matches, drop_contaminated
from matchmart.llm.hashing import mix
from matchmart.llm.templates import NAME, NUMBER, UNIT, WORD, Templates
from tests.llm.corpora import (
    documents,
    generate_words,
    read_table_rows,
    text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df_from_tuples

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market, where {1} is waiting with {3} baskets of plums. If {0}"
    " carries half of them back and {1} carries the rest, how many {4} has {0} walked in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "3", "12", "miles")
SHORT_QUESTION = "Name the largest moon of Zorn."
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"

# Each case pairs a text with its expected (item_id, reparameterised), or None if uncontaminated.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), (1, False)),
    "an excerpt": (" ".join(ORIGINAL_QUESTION.split()[5:20]), (1, False)),
    "other values": (
        QUESTION_TEMPLATE.format("Éva", "Raj", "4.5", "twenty", "km"),
        (1, True),
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format("Ann", "Tom", "1,200", "3", "meters"),
        (1, True),
    ),
    "one name for two": (QUESTION_TEMPLATE.format("Raj", "Raj", "7", "7", "km"), None),
    "a new name each time": (
        re.sub(r"\{\d}", "{}", QUESTION_TEMPLATE).format(
            *"Al 5 km Bo 6 Cy Di yards Ed".split()
        ),
        None,
    ),
    "a stock phrase": ("half of them back and Ann carries the", None),
    "a short item": (SHORT_QUESTION, (2, False)),
    "most of a short item": ("Name the largest moon of Mars.", None),
    "the same figures": (NUMERIC_TEXT, (3, False)),
    "other figures": (" ".join(map(str, range(40, 60))), None),
}


def make_number_sequence(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


# Benchmark items made up mostly of template slots, each paired with a reparameterised variant.
NUMBER_HEAVY_CASES = {
    "a train": (
        "A train travels 120 km in 2 hours. What is its speed?",
        "A train travels 300 km in 4 hours. What is its speed?",
    ),
    "two cars": (
        "Tom drives 60 miles in 2 hours. Ann drives 90 miles in 3 hours. Who is faster?",
        "Raj drives 80 km in 4 hours. Eva drives 75 km in 5 hours. Who is faster?",
    ),
    "a closing list": tuple(
        f"What is the mean of {make_number_sequence(n, 20)}?" for n in (1, 50)
    ),
    "an opening list": tuple(
        f"{make_number_sequence(n, 20)}: which one is prime?" for n in (100, 150)
    ),
    "one fixed word": (
        "Add 2 hours 15 minutes to 3 hours.",
        "Add 4 days 11 hours to 6 days.",
    ),
}


def benchmark(spark, rows):
    return create_df_from_tuples(spark, "item_id long, text string", rows)


@pytest.fixture(scope="module")
def found(spark) -> dict:
    texts = (
        text(generate_words(1, 50), [case_text], generate_words(2, 50))
        for case_text, _ in CASES.values()
    )
    items_df = benchmark(
        spark, [(1, ORIGINAL_QUESTION), (2, SHORT_QUESTION), (3, NUMERIC_TEXT)]
    )
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)), items_df
    ).collect()
    return {list(CASES)[row.doc_id]: row for row in matches}


@pytest.mark.parametrize("case", CASES)
def test_distinguishes_contamination_from_similar_text(found, case):
    row = found.get(case)
    assert (row and (row.item_id, row.reparameterised)) == CASES[case][1]


def test_match_reports_position_and_term_counts(found):
    num_terms = len(ORIGINAL_QUESTION.split())
    assert tuple(found["other values"])[2:5] == (50, num_terms, num_terms)
    assert found["an excerpt"].matched_terms == 15


def test_fully_matches_reparameterised_slot_heavy_items(spark):
    items, variants = zip(*NUMBER_HEAVY_CASES.values())
    texts = (
        text(generate_words(1, 50), [variant], generate_words(2, 50))
        for variant in variants
    )
    docs_df = documents(spark, enumerate(texts))
    assert to_multiset(
        find_benchmark_matches(docs_df, benchmark(spark, list(enumerate(items))))
    ) == to_multiset(
        [
            (n, n, 50, len(item.split()), len(item.split()), True)
            for n, item in enumerate(items)
        ]
    )


def test_match_excludes_numeric_table_sharing_few_words_with_item(spark):
    item, variant = NUMBER_HEAVY_CASES["a closing list"]
    table_text = f"rainfall had a mean of {make_number_sequence(200, 30)} overall"
    docs_df = documents(spark, [(1, table_text), (2, f"{table_text} {variant}")])
    matches_df = find_benchmark_matches(docs_df, benchmark(spark, [(1, item)]))
    assert to_multiset(matches_df, "doc_id", "start") == to_multiset(
        [(2, len(table_text.split()))]
    )


def test_numeric_table_windows_have_unique_keys():
    table_text = make_number_sequence(1, 100)
    starts, keys = Templates(
        pa.array([table_text, f"from {table_text}", table_text])
    ).template_windows(8)
    assert sorted(starts) == list(range(100, 194))
    assert len(set(keys)) == len(keys)


def test_classifies_slot_types():
    kinds = Templates(pa.array(["Zoë ran 3.5km — in TWO hours, 1,000."])).kinds
    assert list(kinds) == [NAME, WORD, NUMBER, UNIT, WORD, NUMBER, UNIT, NUMBER]


def test_query_returns_exactly_the_contaminated_documents(spark, sample_folder):
    items = read_table_rows(sample_folder, "benchmark", "item_id", "text")
    docs = read_table_rows(sample_folder, "documents", "doc_id", "text")
    uppercase_docs = [(doc_id, doc.upper()) for doc_id, doc in docs]
    expected = [
        (doc_id, item_id)
        for doc_id, doc in uppercase_docs
        for item_id, item in items
        if item.upper() in doc
    ]
    assert expected
    assert to_multiset(
        queries.decontamination(spark, sample_folder), "doc_id", "item_id"
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (6, "yes"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, (5, text(generate_words(1, 300_000), [SHORT_QUESTION]))]
        )
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, "Yes"),
    ]
    items = with_conflicting_columns(benchmark(spark, items))
    assert to_multiset(
        find_benchmark_matches(docs_df, items), "doc_id", "item_id"
    ) == to_multiset([(None, 1), (None, None), (4, 1), (4, None), (5, 2)])
    assert to_multiset(drop_contaminated(docs_df, items)) == to_multiset(
        docs_df.filter("doc_id IN (1, 2, 6)")
    )


def test_empty_inputs_return_no_matches(spark):
    docs_df = documents(spark, [(1, ORIGINAL_QUESTION)])
    items_df = benchmark(spark, [(1, ORIGINAL_QUESTION)])
    assert find_benchmark_matches(docs_df.limit(0), items_df).count() == 0
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix(np.arange(40_000))
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"k": keys[:20_000].view("i8")})), "k"
    )
    assert len(may_contain(bloom_filter, keys[:20_000])) == 20_000
    assert len(may_contain(bloom_filter, keys[20_000:])) < 20
