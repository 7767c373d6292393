"""Byte-level substring deduplication using the maximal repeats of enhanced suffix arrays.

Spark groups passages that may share substrings (see ``passages``). A suffix array and its longest
common prefix (LCP) array are built for each batch. A single stack-based scan traverses the LCP
interval tree. Each interval lists all occurrences of a right-maximal substring, which is a maximal
repeat if the preceding bytes also differ. See Abouelhoda et al., "Replacing Suffix Trees with
Enhanced Suffix Arrays" (2004).

A skewed (``crowded``) family is split across suffix arrays. Each emits one 128-bit fingerprint per
distinct substring of the minimum length. Fingerprints emitted by multiple arrays are also repeats.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross text boundaries.
Each row is a separate occurrence, so duplicate rows match each other. Ids may be null or non-unique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    merge_spans,
    parent_indices_at,
    pack_groups,
    partial_batch,
    run_start_mask,
    append_sentinels,
    unpack_groups,
)
from matchmart.llm.frames import compute_num_partitions, stored
from matchmart.llm.hashing import mix, window_hashes
from matchmart.llm.passages import (
    SPANS_TYPE,
    SpanRemoval,
    WindowConfig,
    partition_by_family,
    iter_family_batches,
    map_spans_to_documents,
    find_shared_passages,
    iter_decompressed_slices,
    with_spans,
)
from matchmart.llm.symbols import Bytes

MIN_LENGTH = 400
FAMILY_BYTES = 1 << 18
BATCH_BYTES = 1 << 17
WINDOWS_PER_PASSAGE = 1 << 17
OCCURRENCES_PER_BUCKET = 1 << 20
# Two ranks and a position are packed into one integer sort key, which limits the suffix array size.
RANK_BITS = 21
# A substring's fingerprint, its location, and whether repeats in its own batch already cover it.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("digest", "<u8", 2),
        ("offset", "<i4"),
        ("covered", "?"),
    ]
)


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort the suffixes of sentinel-terminated texts by prefix doubling, skipping uniquely ranked ones.

    Returns the suffix array and a list whose i-th item ranks suffixes by their first 2**i symbols.
    """
    if max(len(symbols), symbols.max()) >= 1 << RANK_BITS:
        raise ValueError("too much text for one suffix array; lower family_bytes")
    suffix_array = np.arange(len(symbols))
    tied_idx = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    second_rank = symbols
    width = 0
    rank_levels = []
    while len(tied_idx):
        suffixes = suffix_array[tied_idx]
        rank_pairs = (
            rank[suffixes].astype(np.int64) << RANK_BITS | second_rank[suffixes + width]
        )
        keys = np.sort(rank_pairs << RANK_BITS | suffixes)
        suffix_array[tied_idx] = suffixes = keys & ((1 << RANK_BITS) - 1)
        is_run_start = run_start_mask(keys >> RANK_BITS)
        rank = second_rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(tied_idx * is_run_start)
        rank_levels.append(rank)
        tied_idx = tied_idx[~(is_run_start & np.roll(is_run_start, -1))]
        width = max(1, 2 * width)
    return suffix_array, rank_levels


def compute_lcp_array(
    suffix_array: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Return the longest common prefix length of each suffix and its predecessor in the array."""
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for level, rank in reversed(list(enumerate(rank_levels[:-1]))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return np.append(0, lcp)


class EnhancedSuffixArray:
    """Suffix array of distinct texts. ``shared`` is the LCP array, zeroed where below ``min_length``.

    A text with duplicates gets one extra entry, flagged in ``stand_in``, that represents all of them.
    """

    def __init__(self, texts: pa.Array, copies: np.ndarray, min_length: int):
        symbols, self.bounds = append_sentinels(*flatten_bytes(texts))
        suffix_array, rank_levels = sort_suffixes(symbols)
        duplicated_idx = np.flatnonzero(copies > 1)
        starts = self.bounds[duplicated_idx]
        lengths = np.diff(self.bounds)[duplicated_idx] - 1
        insert_idx = rank_levels[-1][starts] + 1

        self.suffixes = np.insert(suffix_array, insert_idx, starts)
        self.shared = np.insert(
            compute_lcp_array(suffix_array, rank_levels), insert_idx, lengths
        )
        self.shared[self.shared < min_length] = 0
        self.left = np.insert(symbols[suffix_array - 1], insert_idx, -1)
        self.stand_in = self.left < 0

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_idx = parent_indices_at(positions, self.bounds)
        return text_idx, positions - self.bounds[text_idx]

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first row, end row) for each left-diverse LCP interval, in post-order."""
        left_run_ids = np.cumsum(run_start_mask(self.left))
        root_bounds = np.append(np.flatnonzero(self.shared == 0), len(self.shared))
        # If an interval is not left-diverse, none of its nested intervals are either.
        left_diverse = (
            left_run_ids[root_bounds[1:] - 1] > left_run_ids[root_bounds[:-1]]
        )
        for start, end in zip(
            root_bounds[:-1][left_diverse].tolist(),
            root_bounds[1:][left_diverse].tolist(),
        ):
            stack = [(0, start)]
            for row, lcp in enumerate(
                [*self.shared[start + 1 : end].tolist(), 0], start + 1
            ):
                first_row = row - 1
                while lcp < stack[-1][0]:
                    length, first_row = stack.pop()
                    if left_run_ids[row - 1] > left_run_ids[first_row]:
                        yield length, first_row, row
                if lcp > stack[-1][0]:
                    stack.append((lcp, first_row))

    def covered_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged spans covering all occurrences of the maximal repeats."""
        repeat_lengths = np.zeros(len(self.suffixes), np.int32)
        for length, first_row, end_row in reversed(list(self.maximal_repeats())):
            repeat_lengths[first_row:end_row] = length
        starts = self.suffixes[repeat_lengths > 0]
        return merge_spans(starts, starts + repeat_lengths[repeat_lengths > 0])


def build_byte_window_config(min_length: int, family_bytes: int) -> WindowConfig:
    return WindowConfig(
        Bytes, min_length, 1 + 3 * min_length // 10, WINDOWS_PER_PASSAGE, family_bytes
    )


def iter_indexed_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[tuple[pa.RecordBatch, EnhancedSuffixArray]]:
    for batch in iter_family_batches(batches, BATCH_BYTES):
        yield batch, EnhancedSuffixArray(
            batch["text"], batch["copies"].to_numpy(), min_length
        )


def _get_representative_occurrences(
    batch: pa.RecordBatch, index: EnhancedSuffixArray, length: int, covered_spans: tuple
) -> np.ndarray:
    """Return one occurrence of each distinct ``length``-byte substring in passages of skewed families."""
    positions = np.sort(index.suffixes[index.shared == 0])
    (text_idx, offset), (data, bounds) = index.locate(positions), flatten_bytes(
        batch["text"]
    )
    is_candidate = np.array(batch["crowded"])[text_idx] & (
        offset + length <= np.diff(bounds)[text_idx]
    )
    positions = positions[is_candidate]
    text_idx = text_idx[is_candidate]
    offset = offset[is_candidate]
    starts, ends = covered_spans
    covered_until = np.append(0, ends)[np.searchsorted(starts, positions, "right")]

    occurrences = np.empty(len(text_idx), OCCURRENCE_DTYPE)
    for seed, field in enumerate(("high", "low")):
        occurrences[field] = window_hashes(mix(data, seed), length)[
            bounds[text_idx] + offset
        ]
    occurrences["digest"] = (
        flatten_bytes(batch["digest"])[0].view("<u8").reshape(-1, 2)[text_idx]
    )
    occurrences["offset"], occurrences["covered"] = (
        offset,
        positions + length <= covered_until,
    )
    return occurrences


def _find_cross_batch_repeats(occurrences: DataFrame, length: int) -> DataFrame:
    """Return each passage's additional spans, covered by substrings found in multiple batches."""

    def get_boundary_offsets(direction: int) -> Column:
        def is_boundary(offset: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get("offsets", index + direction) - offset) > length, lit(True)
            )

        return F.filter("offsets", is_boundary)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        entries, _ = unpack_groups(bucket["witnesses"], OCCURRENCE_DTYPE)
        entries = entries[np.lexsort((entries["low"], entries["high"]))]
        is_run_start = run_start_mask(entries["high"], entries["low"])
        duplicates = entries[
            ~(is_run_start & np.roll(is_run_start, -1)) & ~entries["covered"]
        ]
        digest_bytes = duplicates["digest"].ravel().view(np.uint8)
        digest = binary_array(digest_bytes, 16 * np.arange(len(duplicates) + 1))
        return pa.table(
            {"digest": digest, "offset": duplicates["offset"].astype(np.int64)}
        )

    matches = occurrences.groupBy("bucket").applyInArrow(
        find_duplicates, "digest binary, offset long"
    )
    passage_offsets = matches.groupBy("digest").agg(
        sort_array(collect_list("offset")).alias("offsets")
    )
    runs = inline(arrays_zip(get_boundary_offsets(-1), get_boundary_offsets(1))).alias(
        "offset", "last"
    )
    span_length = (col("last") - col("offset") + length).alias("length")
    return passage_offsets.select("digest", runs).select(
        "digest", "offset", span_length
    )


def find_repeated_byte_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, family_bytes: int = FAMILY_BYTES
) -> DataFrame:
    """Return (doc_id, doc, start, end) spans covering all repeated byte substrings."""
    config = build_byte_window_config(min_length, family_bytes)
    passages = find_shared_passages(docs, config)
    families, skewed_bytes = partition_by_family(passages, config)
    num_buckets = compute_num_partitions(docs, skewed_bytes, OCCURRENCES_PER_BUCKET)
    schema = pa.schema(
        {
            "digest": "binary",
            "offset": "i8",
            "length": "i8",
            "bucket": "i8",
            "witnesses": "binary",
        }
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index in iter_indexed_batches(batches, min_length):
            starts, ends = index.covered_spans()
            text_idx, offset = index.locate(starts)
            digest = batch["digest"].take(text_idx)
            yield partial_batch(
                schema, digest=digest, offset=offset, length=ends - starts
            )
            if batch["crowded"].true_count:
                occurrences = _get_representative_occurrences(
                    batch, index, min_length, (starts, ends)
                )
                bucket, packed = pack_groups(
                    occurrences, (occurrences["high"] >> 16) % num_buckets
                )
                yield partial_batch(schema, bucket=bucket, witnesses=packed)

    local_results = stored(families.mapInArrow(find_repeats, from_arrow_schema(schema)))
    local_spans = local_results.select("digest", "offset", "length").where(
        "digest IS NOT NULL"
    )
    occurrences = local_results.select("bucket", "witnesses").where(
        "bucket IS NOT NULL"
    )
    spans = local_spans.unionByName(_find_cross_batch_repeats(occurrences, min_length))
    return map_spans_to_documents(passages, spans).select(
        "doc_id", "doc", "start", "end"
    )


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_LENGTH, family_bytes: int = FAMILY_BYTES
) -> DataFrame:
    """Remove all occurrences of every ``min_length``-byte substring that occurs more than once.

    Returns one row per input row with doc_id, n_bytes, n_removed, the maximal ``removed`` spans
    (start, end) and the ``kept`` bytes. A span boundary may split a multibyte character; use
    ``make_valid_utf8`` to convert the result back to text.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_decompressed_slices(batches):
            data, bounds = flatten_bytes(texts)
            removal = SpanRemoval(batch["spans"], bounds)
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": removal.counts,
                "removed": removal.spans,
                "kept": binary_array(data[removal.kept], removal.kept_bounds),
            }
            yield pa.record_batch(columns)

    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    spans = find_repeated_byte_spans(docs, min_length, family_bytes)
    return with_spans(docs, spans).mapInArrow(remove_spans, schema)
