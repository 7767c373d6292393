"""Reduce a corpus to candidate duplicate passages, grouped so identical windows are co-located.

A suffix index needs its text in memory, and the corpus does not fit in one task. Each window of a
text therefore gets an *anchor*, or minimizer: the minimum hash of its shorter n-grams (winnowing,
Schleimer et al., SIGMOD 2003). Identical windows have the same anchor, and adjacent windows usually
do too, so few anchors need counting. Windows with a unique anchor are dropped. The rest form
*passages*: an anchor that always has the same predecessor extends that predecessor's passage, while
any other anchor starts a new passage and becomes its grouping key, or *family*.

Identical windows therefore fall in passages of the same family. Hashes are only used for this
grouping, so a collision just makes a family larger.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    lit,
    lpad,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from matchmart.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    byte_lengths,
    list_array,
    list_offsets,
    look_up,
    merge_spans,
    parent_indices_at,
    parent_indices,
    pack_groups,
    slice_by_size,
    expand_ranges,
    run_offsets,
    run_start_mask,
    unpack_groups,
)
from matchmart.llm.frames import (
    broadcast_if_small,
    compute_num_partitions,
    integer_id,
    stored,
    compute_sum,
)
from matchmart.llm.hashing import sliding_reduce, window_hashes
from matchmart.llm.symbols import Bytes, Words
from matchmart.operators.joins import join_skewed

# ``before`` is the predecessor shared by all occurrences, or the anchor itself if there is none.
ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("before", "<u8"), ("repeated", "?")])
REPEATED_ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("continues", "?")])
SPAN_FIELDS = ("start", "end")
SPANS_TYPE = "array<struct<start: long, end: long>>"

CHUNK_BYTES = 16 << 20
ANCHORS_PER_BUCKET = 1 << 20
BLOCK_SYMBOLS = 1 << 15


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``length`` symbols, anchored by n-grams of ``gram`` symbols.

    A passage contains at most ``per_passage`` windows. A family with more than ``family_bytes`` of
    distinct passages is skewed (flagged ``crowded``) and is spread across multiple tasks.
    """

    symbols: type[Bytes] | type[Words]
    length: int
    gram: int
    per_passage: int
    family_bytes: int


def _to_sortable_hex(number: Column) -> Column:
    return lpad(F.hex(number.bitwiseXOR(lit(-(2**63)))), 16, "0")


def build_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``doc`` (a key that sorts by id) and ``packed`` (the compressed text).

    The key sorts null ids last and distinguishes different texts with the same id. Compression
    writes 40% fewer bytes than Spark's shuffle codec alone.
    """

    @arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array((compress(text.as_py()) for text in texts), pa.binary())

    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    key_parts = coalesce(integer_id(), lit(2**63 - 1)), xxhash64(text)
    key = unhex(concat(*map(_to_sortable_hex, key_parts)))
    return docs.select(
        integer_id(), key.alias("doc"), compress_texts(text).alias("packed")
    )


def iter_decompressed_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small slices of ``build_keyed_texts`` rows with their decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        frames = batch["packed"].to_pylist()
        for row_slice in slice_by_size(
            list(map(zstandard.frame_content_size, frames)), SLICE_BYTES
        ):
            yield batch[row_slice], pa.array(
                map(decompress, frames[row_slice]), pa.binary()
            )


def _find_minimizers(codes: np.ndarray, config: WindowConfig) -> tuple[np.ndarray, ...]:
    """Return anchor change positions, the new hashes, and where the active anchor's gram recurs."""
    grams_per_window = config.length - config.gram + 1
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for offset in range(0, len(codes) - config.length + 1, BLOCK_SYMBOLS):
        block = codes[offset : offset + BLOCK_SYMBOLS + config.length].astype(np.uint64)
        gram_hashes = window_hashes(block, config.gram)
        min_hashes = sliding_reduce(np.minimum, gram_hashes, grams_per_window)
        is_start = run_start_mask(min_hashes)
        is_recurrence = ~is_start & (gram_hashes[grams_per_window - 1 :] == min_hashes)
        results.append(
            (
                offset + np.flatnonzero(is_start),
                min_hashes[is_start],
                offset + np.flatnonzero(is_recurrence),
            )
        )
    positions, hashes, recurrences = map(np.concatenate, zip(*results))
    return (
        positions[run_start_mask(hashes)],
        hashes[run_start_mask(hashes)],
        recurrences,
    )


class AnchorRuns:
    """Runs of consecutive windows with the same anchor, as half-open ranges ``[starts, stops)``."""

    def __init__(self, symbols: Bytes | Words, config: WindowConfig):
        changes, hashes, recurrences = _find_minimizers(symbols.codes(), config)
        text_starts = symbols.bounds[:-1]
        window_stops = symbols.bounds[1:] - config.length + 1
        boundaries = np.sort(np.append(changes, text_starts))
        text_idx = parent_indices_at(boundaries, text_starts)
        stops = np.minimum(
            np.append(boundaries[1:], symbols.bounds[-1]), window_stops[text_idx]
        )
        non_empty = boundaries < stops
        self.text = text_idx[non_empty]
        self.starts = boundaries[non_empty]
        self.stops = stops[non_empty]
        self.hashes = hashes[parent_indices_at(self.starts, changes)]
        # Only periodic runs, such as 'ababab', can contain two identical windows.
        self.periodic = np.less(
            *np.searchsorted(recurrences, [self.starts, self.stops])
        )

    def anchors(self) -> np.ndarray:
        anchors = np.empty(len(self.hashes), ANCHOR_DTYPE)
        starts_passage = run_start_mask(self.text) | self.periodic
        anchors["hash"], anchors["repeated"] = self.hashes, self.periodic
        anchors["before"] = np.where(
            starts_passage, self.hashes, np.roll(self.hashes, 1)
        )
        return anchors

    def passages(self, repeated_anchors: dict) -> tuple[np.ndarray, ...]:
        """Return family, text index, start and stop for each run of windows with repeated anchors."""
        run_idx, anchor_idx = look_up(repeated_anchors["hash"], self.hashes)
        text_idx = self.text[run_idx]
        starts = self.starts[run_idx]
        stops = self.stops[run_idx]
        first_run_idx = np.maximum.accumulate(
            np.where(repeated_anchors["continues"][anchor_idx], 0, run_idx)
        )
        family = self.hashes[first_run_idx]
        is_start = run_start_mask(text_idx, family) | (starts != np.roll(stops, 1))
        return (
            family[is_start],
            text_idx[is_start],
            starts[is_start],
            stops[np.roll(is_start, -1)],
        )


def _deduplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one merged entry per distinct anchor, and the entry index of each input anchor."""
    order = np.argsort(anchors["hash"])
    anchors = anchors[order]
    is_first = run_start_mask(anchors["hash"])
    unique_anchors = anchors[is_first]
    group_idx = np.cumsum(is_first) - 1
    unique_anchors["repeated"][group_idx[~is_first]] = True
    conflict_idx = group_idx[run_start_mask(anchors["before"]) & ~is_first]
    unique_anchors["before"][conflict_idx] = unique_anchors["hash"][conflict_idx]
    inverse = np.empty_like(group_idx)
    inverse[order] = group_idx
    return unique_anchors, inverse


def _find_repeated_anchors(
    chunks: DataFrame, config: WindowConfig, num_buckets: int
) -> DataFrame:
    """Find each chunk's anchors that repeat in the corpus, deduplicating before the shuffle."""

    def emit_anchors(chunk: pa.Table) -> pa.Table:
        slices = (texts for _, texts in iter_decompressed_slices(chunk.to_batches()))
        slice_anchors = [
            AnchorRuns(config.symbols(texts), config).anchors() for texts in slices
        ]
        anchors, _ = _deduplicate_anchors(np.concatenate(slice_anchors))
        bucket_ids, packed = pack_groups(
            anchors, (anchors["hash"] >> np.uint64(16)) % np.uint64(num_buckets)
        )
        chunk_ids = pa.repeat(chunk["chunk"][0], len(bucket_ids))
        return pa.table({"bucket": bucket_ids, "asker": chunk_ids, "anchors": packed})

    def select_repeated(bucket: pa.Table) -> pa.Table:
        anchors, row_idx = unpack_groups(bucket["anchors"], ANCHOR_DTYPE)
        unique_anchors, inverse = _deduplicate_anchors(anchors)
        repeated_idx = np.flatnonzero(unique_anchors["repeated"][inverse])
        matches = unique_anchors[inverse[repeated_idx]]
        results = np.empty(len(repeated_idx), REPEATED_ANCHOR_DTYPE)
        results["hash"], results["continues"] = (
            matches["hash"],
            matches["before"] != matches["hash"],
        )
        chunk_ids, packed = pack_groups(
            results, bucket["asker"].to_numpy()[row_idx[repeated_idx]]
        )
        return pa.table({"asker": chunk_ids, "verdicts": packed})

    chunk_anchors = chunks.groupBy("chunk").applyInArrow(
        emit_anchors, "bucket long, asker long, anchors binary"
    )
    return chunk_anchors.groupBy("bucket").applyInArrow(
        select_repeated, "asker long, verdicts binary"
    )


def _extract_passages(
    rows: pa.RecordBatch, texts: pa.Array, repeated_anchors: dict, config: WindowConfig
) -> pa.Table:
    symbols = config.symbols(texts)
    family, text_idx, starts, stops = AnchorRuns(symbols, config).passages(
        repeated_anchors
    )
    num_parts = -((starts - stops) // config.per_passage)
    family, text_idx, starts, stops = (
        np.repeat(values, num_parts) for values in (family, text_idx, starts, stops)
    )
    starts += expand_ranges(np.zeros_like(num_parts), num_parts) * config.per_passage
    ends = np.minimum(stops, starts + config.per_passage) + config.length - 1
    columns = {
        "family": family.view(np.int64),
        "doc_id": rows["doc_id"].take(text_idx),
        "doc": rows["doc"].take(text_idx),
        "start": starts - symbols.bounds[text_idx],
        "text": symbols.excerpts(starts, ends),
    }
    return pa.table(columns)


def find_shared_passages(docs: DataFrame, config: WindowConfig) -> DataFrame:
    """Materialize one row per passage: family, doc_id, doc, start (in symbols), text and digest."""

    def extract_chunk_passages(chunk: pa.Table, chunk_anchors: pa.Table) -> pa.Table:
        entries, _ = unpack_groups(chunk_anchors["verdicts"], REPEATED_ANCHOR_DTYPE)
        order = np.argsort(entries["hash"])
        anchor_lookup = {
            name: entries[name][order] for name in REPEATED_ANCHOR_DTYPE.names
        }
        slices = iter_decompressed_slices(chunk.to_batches())
        return pa.concat_tables(
            _extract_passages(rows, texts, anchor_lookup, config)
            for rows, texts in slices
        )

    total_bytes = compute_sum(docs, octet_length("text") + 1)
    estimated_anchors = (
        2
        * total_bytes
        // (config.symbols.TYPICAL_BYTES * (config.length - config.gram + 2))
    )
    chunk_id = pmod(
        xxhash64("doc"), lit(compute_num_partitions(docs, total_bytes, CHUNK_BYTES))
    )
    chunks = build_keyed_texts(docs).withColumn("chunk", chunk_id)
    repeated_anchors = _find_repeated_anchors(
        chunks,
        config,
        compute_num_partitions(docs, estimated_anchors, ANCHORS_PER_BUCKET),
    )
    cogrouped = chunks.groupBy("chunk").cogroup(repeated_anchors.groupBy("asker"))
    schema = "family long, doc_id long, doc binary, start long, text binary"
    digest = unhex(substring(sha2("text", 256), 1, 32))
    return stored(
        cogrouped.applyInArrow(extract_chunk_passages, schema).withColumn(
            "digest", digest
        )
    )


def partition_by_family(
    passages: DataFrame, config: WindowConfig
) -> tuple[DataFrame, int]:
    """Return distinct passages partitioned for ``iter_family_batches``, and bytes in skewed families.

    Each row has a ``copies`` count, the earliest ``doc`` and ``start``, and a ``crowded`` skew flag.
    """
    sizes = passages.select(
        "family", "digest", octet_length("text").alias("size")
    ).distinct()
    family_sizes = sizes.groupBy("family").agg(F.sum("size").alias("size"))
    skewed_families = stored(family_sizes.filter(col("size") > config.family_bytes))

    distinct_passages = passages.groupBy("digest", "family", "text").agg(
        count("*").alias("copies"), F.min(struct("doc", "start")).alias("earliest")
    )
    is_skewed = isnotnull("size")
    partition_key = when(is_skewed, xxhash64("digest")).otherwise(col("family"))
    keyed_passages = distinct_passages.join(
        broadcast_if_small(skewed_families), "family", "left"
    ).select(
        "*", "earliest.*", is_skewed.alias("crowded"), partition_key.alias("group")
    )
    partitioned = keyed_passages.drop("earliest", "size").repartition("group")
    return partitioned.sortWithinPartitions("family", "group"), compute_sum(
        skewed_families, col("size")
    )


def iter_family_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield passage batches of about ``limit`` bytes. Only skewed families are ever split."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(rows["group"].to_numpy())
        sizes = np.diff(sizes_to_offsets(byte_lengths(rows["text"]))[group_offsets])
        parts = [
            rows[group_offsets[part.start] : group_offsets[part.stop]]
            for part in slice_by_size(sizes, limit)
        ]
        yield from parts[:-1]
        pending = parts[-1:]
    yield from pending


def map_spans_to_documents(passages: DataFrame, spans: DataFrame) -> DataFrame:
    """Map spans of distinct passages (digest, offset, length) to document offsets for each copy."""
    copies = join_skewed(
        passages.select("digest", "doc_id", "doc", "start"), spans, ["digest"]
    )
    start = col("start") + col("offset")
    return copies.withColumns({"start": start, "end": start + col("length")})


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``build_keyed_texts`` rows with ``spans`` (doc, start, end) collected per document."""
    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return build_keyed_texts(docs).join(spans_by_doc, "doc", "left")


class SpanRemoval:
    """Merged spans, removal counts and keep mask for a batch of texts with the given bounds."""

    def __init__(self, spans: pa.Array, bounds: np.ndarray):
        # Pad between texts so that spans from adjacent texts are not merged.
        padded_bounds = bounds + np.arange(len(bounds))
        flat_spans = spans.flatten()
        shift = padded_bounds[parent_indices(list_offsets(spans))]
        starts, ends = merge_spans(
            *(flat_spans.field(name).to_numpy() + shift for name in SPAN_FIELDS)
        )
        text_idx = parent_indices_at(starts, padded_bounds)
        merged = pa.StructArray.from_arrays(
            [starts - padded_bounds[text_idx], ends - padded_bounds[text_idx]],
            SPAN_FIELDS,
        )
        span_offsets = np.searchsorted(starts, padded_bounds)

        self.spans = list_array(merged, span_offsets)
        self.counts = np.diff(sizes_to_offsets(ends - starts)[span_offsets])
        self.kept_bounds = bounds - sizes_to_offsets(self.counts)
        self.kept = np.ones(bounds[-1], bool)
        for start, end in zip((starts - text_idx).tolist(), (ends - text_idx).tolist()):
            self.kept[start:end] = False
