"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

import hashlib
import os
import string
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm import queries
from matchmart.llm.bpe import BytePairCodec, decode_documents, encode_documents
from matchmart.llm.corpus import TOKENIZER_FILE, load_default_codec
from tests.llm.corpora import documents, read_table_rows, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, create_df_from_tuples

CHARACTERS = "aab01 \n\t'.é中😀\0\x1c\x85\xa0\u2003"
TEXT_FRAGMENTS = [*CHARACTERS, "'s", "'LL", "  ", " the", "<|endoftext|>", "<|"]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_default_codec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def assert_round_trip(
    codec: BytePairCodec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == encode_with_reference(tokenizer, texts)
    assert codec.decode(token_ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    assert_round_trip(codec, library, texts)


def test_character_classes_match_reference(codec, library):
    # An apostrophe attaches to a preceding symbol but starts a new word after a letter or digit.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(probes[i : i + 4096]) for i in range(0, len(probes), 4096)]
    assert_round_trip(codec, library, texts)


def test_long_word_merges_match_reference(codec, library):
    letters = "".join(Random(0).choices(string.ascii_lowercase, k=200_000))
    dna_sequence = "".join(Random(0).choices("ACGT", k=50_000))
    assert_round_trip(
        codec, library, [letters, dna_sequence, "a" * 100_001, "=" * 9999, " " * 5000]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(90, 260), st.integers(50_250, 50_260))))
def test_decoding_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_matches_reference_without_shuffle(spark, sample_folder, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_table_rows(sample_folder, "documents", "doc_id", "text"))
    result_df = queries.bpe_round_trip(spark, sample_folder)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in zip(
            doc_ids, texts, encode_with_reference(library, list(texts))
        )
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, "long " * 600_000),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), codec
    )
    assert to_multiset(decode_documents(encoded_df, codec)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    token_ids_df = create_df_from_tuples(
        spark, "doc_id long, ids array<long>", [(1, None), (2, [64, None, -1, 65])]
    )
    assert to_multiset(decode_documents(token_ids_df, codec)) == to_multiset(
        [(1, ""), (2, "ab")]
    )
    assert encode_documents(documents(spark, []), codec, decode=True).count() == 0
