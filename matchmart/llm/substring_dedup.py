"""Word-level substring deduplication using prefix-partitioned suffix trees.

Suffixes are partitioned by passage family (see ``passages``), then by the shortest prefix whose
suffixes fit in memory (see ``suffix_tree``). The deep internal nodes of each subtree are the
maximal repeats. All occurrences except the earliest are removed.

The subtrees of a normal family are built in one task. A skewed (``crowded``) family is first split
across tasks, each of which keeps its earliest occurrence of every window. The remaining suffixes
are truncated to one window, shuffled by variable-length prefix and deduplicated in a second pass.

Texts are split on ASCII whitespace and words are compared without normalization; null has no words.
Occurrences are ordered by document id, then by start offset within a text. Null ids sort last,
different texts with the same id are ordered deterministically, and duplicate rows tie.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.llm.arrays import (
    iter_batch_slices,
    list_array,
    list_offsets,
    look_up,
    merge_spans,
    parent_indices_at,
    parent_indices,
    partial_batch,
    expand_ranges,
    run_offsets,
    append_sentinels,
)
from matchmart.llm.frames import compute_num_partitions, stored, compute_sum
from matchmart.llm.hashing import window_hashes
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
from matchmart.llm.suffix_tree import maximal_repeats
from matchmart.llm.symbols import Words

WINDOW_WORDS = 20
FAMILY_BYTES = 1 << 17
BATCH_BYTES = 1 << 20
WINDOWS_PER_PASSAGE = 1 << 11
SUFFIXES_PER_TASK = 1 << 16
MAX_LISTED_PREFIXES = 1_000_000

# A match holds a distinct passage's first location and a word span to remove, either from that
# occurrence or from later copies (``further``). A passage in a skewed family also gets a row with
# the offsets of its unresolved windows.
PASSAGE_FIELDS = {"digest": pa.binary(), "doc": pa.binary(), "start": pa.int64()}
MATCH_SCHEMA = pa.schema(
    PASSAGE_FIELDS | {"offset": pa.int64(), "length": pa.int64(), "further": pa.bool_()}
)
UNRESOLVED_SCHEMA = pa.schema(
    PASSAGE_FIELDS | {"text": pa.binary(), "offsets": pa.list_(pa.int64())}
)
SUFFIX_SCHEMA = pa.schema(PASSAGE_FIELDS | {"offset": pa.int64(), "text": pa.binary()})


def _passage_columns(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in PASSAGE_FIELDS}


def _position_sort_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return integer keys that sort passages by (doc, start), with room to add a word offset."""
    doc_rank = pc.rank(batch["doc"], tiebreaker="dense").to_numpy().astype(np.int64)
    return (doc_rank << 36) + batch["start"].to_numpy()


class RepeatedWindows:
    """Windows that have an earlier occurrence in a batch of texts, found with a suffix tree."""

    def __init__(self, texts: pa.Array, sort_keys: np.ndarray, window: int):
        words = Words(texts)
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        symbols, self.bounds = append_sentinels(word_ids, words.bounds)
        self.window = window
        self.suffixes = expand_ranges(
            self.bounds[:-1], np.diff(words.bounds) - window + 1
        )
        position_keys = expand_ranges(sort_keys, np.diff(self.bounds))

        window_counts = np.zeros(len(symbols), np.int64)
        for leaves in maximal_repeats(symbols, self.suffixes, window):
            node_bounds = run_offsets(leaves.node)
            keys = position_keys[leaves.start]
            is_repeat = keys > np.repeat(
                np.minimum.reduceat(keys, node_bounds[:-1]), np.diff(node_bounds)
            )
            window_counts[leaves.start[is_repeat]] = leaves.depth[is_repeat] - (
                window - 1
            )
        starts = np.flatnonzero(window_counts)
        self.starts, self.stops = merge_spans(starts, starts + window_counts[starts])

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset and length of each span of repeated windows."""
        text_idx = parent_indices_at(self.starts, self.bounds)
        return (
            text_idx,
            self.starts - self.bounds[text_idx],
            self.stops - self.starts + self.window - 1,
        )

    def others(self) -> pa.Array:
        """Return, for each text, the offsets of the windows not marked as repeats."""
        repeated_starts = expand_ranges(self.starts, self.stops - self.starts)
        starts = np.setdiff1d(self.suffixes, repeated_starts, assume_unique=True)
        offsets = starts - self.bounds[parent_indices_at(starts, self.bounds)]
        return list_array(offsets, np.searchsorted(starts, self.bounds))


def _find_repeats_within_partitions(families: DataFrame, window: int) -> DataFrame:
    schema = pa.unify_schemas([MATCH_SCHEMA, UNRESOLVED_SCHEMA])

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_family_batches(batches, BATCH_BYTES):
            # One extra entry represents all later copies of a passage and sorts after all originals.
            row_idx = np.append(
                np.arange(len(batch)), np.flatnonzero(np.array(batch["copies"]) > 1)
            )
            is_copy = np.arange(len(row_idx)) >= len(batch)
            sort_keys = _position_sort_keys(batch)[row_idx] + is_copy * 2**62
            repeats = RepeatedWindows(batch["text"].take(row_idx), sort_keys, window)

            text_idx, offset, length = repeats.spans()
            match_columns = {
                "offset": offset,
                "length": length,
                "further": is_copy[text_idx],
            }
            yield partial_batch(
                schema, **_passage_columns(batch, row_idx[text_idx]), **match_columns
            )
            if len(skewed_idx := np.flatnonzero(np.array(batch["crowded"]))):
                unresolved = {"text": batch["text"], "offsets": repeats.others()}
                skewed_columns = {
                    name: column.take(skewed_idx) for name, column in unresolved.items()
                }
                yield partial_batch(
                    schema, **_passage_columns(batch, skewed_idx), **skewed_columns
                )

    return families.mapInArrow(find_repeats, from_arrow_schema(schema))


class Suffixes:
    """The suffixes listed in a batch of ``UNRESOLVED_SCHEMA`` rows."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words(batch["text"])
        self.row = parent_indices(list_offsets(batch["offsets"]))
        self.offsets = batch["offsets"].flatten().to_numpy()
        self.starts = self.words.bounds[self.row] + self.offsets
        self._codes = self.words.codes()

    def prefixes(self, length: int) -> np.ndarray:
        return window_hashes(self._codes, length)[self.starts].view(np.int64)


@dataclass(frozen=True)
class PrefixTable:
    """Hashes of prefixes too frequent to use as partition keys, indexed by length in words."""

    frequent: dict[int, np.ndarray]
    window: int

    @classmethod
    def count(
        cls, unresolved: DataFrame, window: int, size: int, groups: int
    ) -> "PrefixTable":
        """Find prefixes whose suffix count exceeds a quarter of the mean group size, ``size / groups``."""
        lengths = [1 << power for power in range((window - 1).bit_length())]
        threshold_divisor = 8 * groups

        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in map(Suffixes, iter_batch_slices(batches)):
                for length in lengths:
                    prefix, counts = np.unique(
                        suffixes.prefixes(length), return_counts=True
                    )
                    frequent_idx = np.flatnonzero(
                        counts * threshold_divisor > len(suffixes.starts)
                    )
                    columns = [
                        np.full(len(frequent_idx), length),
                        prefix[frequent_idx],
                        counts[frequent_idx],
                    ]
                    yield pa.record_batch(columns, ["length", "prefix", "times"])

        partial_counts = unresolved.mapInArrow(
            count_prefixes, "length long, prefix long, times long"
        )
        totals = partial_counts.groupBy("length", "prefix").agg(
            F.sum("times").alias("times")
        )
        frequent = totals.where(col("times") * threshold_divisor > size).orderBy(
            desc("length")
        )
        collected = frequent.limit(MAX_LISTED_PREFIXES).toArrow()
        length = collected["length"].to_numpy()
        prefix = collected["prefix"].to_numpy()
        # If the limit was reached, only use prefixes longer than any that may have been dropped.
        cutoff_length = length[-1] if len(collected) == MAX_LISTED_PREFIXES else 0
        return cls(
            {n: np.sort(prefix[length == n]) for n in lengths if n > cutoff_length},
            window,
        )

    def shortest_rare(self, suffixes: Suffixes) -> np.ndarray:
        """Return the hash of each suffix's shortest infrequent prefix, falling back to its full window."""
        partition_keys = suffixes.prefixes(self.window)
        for length in sorted(self.frequent, reverse=True):
            prefixes = suffixes.prefixes(length)
            frequent, _ = look_up(self.frequent[length], prefixes)
            prefixes[frequent] = partition_keys[frequent]
            partition_keys = prefixes
        return partition_keys


def _find_repeats_across_partitions(unresolved: DataFrame, window: int) -> DataFrame:
    num_suffixes = compute_sum(unresolved, F.size("offsets"))
    num_groups = compute_num_partitions(unresolved, num_suffixes, SUFFIXES_PER_TASK)
    prefix_table = PrefixTable.count(unresolved, window, num_suffixes, num_groups)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, limit=BATCH_BYTES // 2):
            suffixes = Suffixes(batch)
            group_ids = (prefix_table.shortest_rare(suffixes) >> 16) % num_groups
            order = np.argsort(group_ids, kind="stable")
            starts = suffixes.starts[order]
            bounds = run_offsets(group_ids[order])
            suffix_batch = partial_batch(
                SUFFIX_SCHEMA,
                **_passage_columns(batch, suffixes.row[order]),
                offset=suffixes.offsets[order],
                text=suffixes.words.excerpts(starts, starts + window),
            )
            suffix_lists = list_array(suffix_batch.to_struct_array(), bounds)
            yield pa.record_batch(
                {"group": group_ids[order[bounds[:-1]]], "suffixes": suffix_lists}
            )

    def find_repeats(group: pa.Table) -> pa.Table:
        batch = pa.RecordBatch.from_struct_array(
            group["suffixes"].combine_chunks().flatten()
        )
        offsets = batch["offset"].to_numpy()
        row_idx, _, length = RepeatedWindows(
            batch["text"], _position_sort_keys(batch) + offsets, window
        ).spans()
        match_columns = {
            "offset": offsets[row_idx],
            "length": length,
            "further": np.zeros(len(row_idx), bool),
        }
        return pa.table(_passage_columns(batch, row_idx) | match_columns)

    schema = pa.schema(
        {"group": pa.int64(), "suffixes": pa.list_(pa.struct(SUFFIX_SCHEMA))}
    )
    suffix_groups = unresolved.mapInArrow(partition_suffixes, from_arrow_schema(schema))
    return suffix_groups.groupBy("group").applyInArrow(
        find_repeats, from_arrow_schema(MATCH_SCHEMA)
    )


def find_repeated_word_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, family_bytes: int = FAMILY_BYTES
) -> DataFrame:
    """Return (doc_id, doc, start, end) spans covering all word windows with an earlier occurrence."""
    config = WindowConfig(
        Words, window, -(-2 * window // 5), WINDOWS_PER_PASSAGE, family_bytes
    )
    passages = find_shared_passages(docs, config)
    families, skewed_bytes = partition_by_family(passages, config)
    local_results = stored(_find_repeats_within_partitions(families, window))
    matches = local_results.where("length IS NOT NULL").select(MATCH_SCHEMA.names)
    if skewed_bytes:
        unresolved = local_results.where("text IS NOT NULL").select(
            UNRESOLVED_SCHEMA.names
        )
        matches = matches.unionByName(
            _find_repeats_across_partitions(unresolved, window)
        )

    earliest = struct("doc", (col("start") + col("offset")).alias("start"))
    spans = matches.withColumn("earliest", earliest).drop("doc", "start")
    is_copy = struct("doc", "start") != col("earliest")
    doc_spans = map_spans_to_documents(passages, spans).where(col("further") == is_copy)
    return doc_spans.select("doc_id", "doc", "start", "end")


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, family_bytes: int = FAMILY_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    Returns one row per input row with doc_id, n_words, n_removed, the maximal ``removed`` spans as
    (start, end) word offsets, and ``text``, the remaining words joined by single spaces.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_decompressed_slices(batches):
            words = Words(texts)
            removal = SpanRemoval(batch["spans"], words.bounds)
            remaining_words = list_array(
                words.strings().filter(removal.kept), removal.kept_bounds
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": removal.counts,
                "removed": removal.spans,
                "text": pc.binary_join(remaining_words, b" "),
            }
            yield pa.record_batch(columns)

    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
    )
    deduped = with_spans(
        docs, find_repeated_word_spans(docs, window, family_bytes)
    ).mapInArrow(remove_spans, schema)
    return deduped.withColumn("text", col("text").cast("string"))
