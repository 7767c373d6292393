"""Vectorized byte-level BPE tokenization.

The distinct words of a batch are concatenated into one flat symbol array. Each pass merges the
lowest-ranked pair in every word, looking up ranks by binary search over the merge table's sorted
keys. Fully merged words are removed from the array. No shuffle is needed, and the fixed-size
vocabulary is serialized in the task closure.

Each input row produces one output row, regardless of its id. Null text is treated as empty and
yields no tokens.
"""

import json
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchmart.llm.arrays import (
    iter_batch_slices,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    list_offsets,
    look_up,
    expand_ranges,
    run_offsets,
)
from matchmart.llm.frames import select_id_and_text, integer_id

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits added after Unicode 16, treated as punctuation when applying tokenizer files.
NEWER_LETTERS = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
NO_MERGE = np.iinfo(np.int32).max
BATCH_BYTES = 2 << 20


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(VISIBLE_BYTES))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in VISIBLE_BYTES} | remapped


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    added_tokens = description.get("added_tokens", [])
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in added_tokens
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
        or description.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """A byte-level BPE encoder and decoder, built from the contents of a ``tokenizer.json``."""

    def __init__(self, description: dict):
        _check_supported(description)
        vocab = description["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self.special = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }
        longest_first = map(regex.escape, sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self.byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self.joinable = self._neighbouring_bytes()
        self._index_merges(vocab, description["model"]["merges"])

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def _neighbouring_bytes(self) -> np.ndarray:
        """Return a mask of byte pairs that are adjacent in some token. No other pair can merge."""
        data, offsets = flatten_bytes(self.spellings)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        joinable = np.zeros((256, 256), bool)
        joinable[data[inner_positions - 1], data[inner_positions]] = True
        return joinable

    def _index_merges(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, self.merged_ids = np.array(merge_rules, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(pairs))
        creation_ranks = np.full(len(self.spellings), -1)
        np.maximum.at(creation_ranks, self.merged_ids, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                "a merge comes before the merge that makes one of its parts"
            )
        keys = self._pair_keys(left, right)
        self.key_ranks = np.argsort(keys).astype(np.int32)
        self.sorted_keys = keys[self.key_ranks]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.spellings) + right

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        ranks = np.full(len(positions), NO_MERGE, np.int32)
        pair_indices = np.flatnonzero(
            np.append(word_ids, -1)[positions + 1] == word_ids[positions]
        )
        keys = self._pair_keys(
            symbols[positions[pair_indices]], symbols[positions[pair_indices] + 1]
        )
        match_indices, key_indices = look_up(self.sorted_keys, keys)
        ranks[pair_indices[match_indices]] = self.key_ranks[key_indices]
        return ranks

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty words, returning token ids and per-word offsets."""
        # Split at boundaries no merge can cross, to limit the number of passes on very long words.
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = ~self.joinable[data[:-1], data[1:]]
        is_word_start[offsets[:-1]] = True
        word_ids = np.cumsum(is_word_start, dtype=np.int32)
        positions = np.arange(len(data), dtype=np.int32)
        symbols = self.byte_ids[data]
        token_ids = self.byte_ids[data]
        ranks = self._ranks(symbols, word_ids, positions)

        while len(symbols):
            word_offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            token_ids[positions[merge_indices]] = symbols[merge_indices] = (
                self.merged_ids[ranks[merge_indices]]
            )
            token_ids[positions[merge_indices + 1]] = -1
            is_active[merge_indices + 1] = False

            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_indices] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            is_merged = is_merged[active]
            stale = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[stale] = self._ranks(symbols, word_ids, stale)

        token_starts = np.flatnonzero(token_ids >= 0)
        return token_ids[token_starts], np.searchsorted(token_starts, offsets)

    def _split(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self.special_pattern.split(text)):
            words += [part] if index % 2 else _pretokenize(part)
        return words

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Special tokens in the text map to their ids."""
        words_per_text = [self._split(text or "") for text in texts.to_pylist()]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.string()
        ).dictionary_encode()
        token_ids, offsets = self._merge(*flatten_bytes(words.dictionary))
        sizes = np.diff(offsets)
        for token, token_id in self.special.items():
            if (index := words.dictionary.index(token).as_py()) >= 0:
                token_ids[offsets[index]], sizes[index] = token_id, 1

        word_indices = words.indices.to_numpy()
        text_offsets = sizes_to_offsets(sizes[word_indices])[
            sizes_to_offsets(list(map(len, words_per_text)))
        ]
        return list_array(
            token_ids[expand_ranges(offsets[word_indices], sizes[word_indices])],
            text_offsets,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists to text, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = flatten_bytes(self.spellings.take(valid_ids))
        byte_strings = binary_array(data, offsets[list_offsets(id_lists)]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def _pretokenize(text: str) -> list[str]:
    masked_text, num_masked = NEWER_LETTERS.subn("#", text)
    words = WORD.findall(masked_text, concurrent=False)
    if not num_masked:
        return words
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, words), initial=0))
    ]


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. 'aaaa'), starting from the left."""
    indices = np.arange(len(starts))
    offsets = run_offsets(starts - indices)
    return starts[(indices - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 0]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenize into ``doc_id`` and ``ids``. If ``decode`` is set, the same task adds ``decoded``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, limit=BATCH_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if decode:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    typed_docs = encoded_docs.select(
        integer_id(), col("ids").cast("array<int>").alias("ids")
    )
    return typed_docs.mapInArrow(decode_partition, "doc_id long, text string")
