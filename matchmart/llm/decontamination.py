"""Detect benchmark items in documents, including copies with different numbers, names or units.

Items and documents are split into sliding windows of terms, both literal (ignoring case and
punctuation) and templated, and the windows are hash-joined. A template match counts only if its
slot bindings are consistent: a value repeated in the item must map to one value in the document.

The corpus is never shuffled. A bounded-size Bloom filter built from the items prefilters the
document windows, and the join itself scales to a benchmark of any size.

Null texts are treated as empty and match nothing. Rows that share a ``doc_id``, including null,
count as one document. Items with the same text are matched once and reported under each item id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    flatten,
    least,
    lit,
    md5,
    sequence,
    size,
    transform,
    when,
)

from matchmart.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    list_array,
    expand_ranges,
)
from matchmart.llm.bloom import build_bloom_filter, may_contain
from matchmart.llm.frames import select_id_and_text, stored, sanitize_text, exclude_ids
from matchmart.llm.templates import WORD, Templates
from matchmart.operators.joins import join_skewed

WINDOW_COLUMNS = "key long, position int, width int, n_terms int, slots array<long>, fixed array<int>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items against documents.

    A document is contaminated if matching windows of ``window`` terms cover ``min_terms`` terms of
    an item, or all of a shorter item. Items with fewer than ``shortest_item`` terms are too common
    to indicate contamination. ``max_conflicts`` is the fraction of slot values allowed to have a
    conflicting binding, since two quantities can be equal by chance. A partial match with different
    slot values needs at least ``min_fixed`` non-slot words, since numeric tables all produce
    similar templates.
    """

    window: int = 8
    min_terms: int = 13
    shortest_item: int = 5
    max_conflicts: float = 0.2
    min_fixed: int = 4


def _build_window_batch(
    ids: pa.Array,
    templates: Templates,
    starts: np.ndarray,
    keys: np.ndarray,
    width: int,
    is_template: bool,
) -> pa.RecordBatch:
    """Build a record batch with an id column and WINDOW_COLUMNS. Literal windows have no slots.

    ``fixed`` holds the positions of the words that are not numbers, names or units.
    """
    term_indices = expand_ranges(starts, np.full(len(starts), width)).reshape(-1, width)
    is_fixed = templates.kinds[term_indices] == WORD
    is_slot = ~is_fixed & is_template
    slot_values = templates.values[term_indices[is_slot]].view(np.int64)
    text_indices = templates.text[starts]
    positions = (term_indices - templates.bounds[text_indices, None]).astype(np.int32)
    columns = {
        "id": ids.take(text_indices),
        "key": keys.view(np.int64),
        "position": positions[:, 0],
        "width": np.full(len(starts), width, np.int32),
        "n_terms": np.diff(templates.bounds)[text_indices].astype(np.int32),
        "slots": list_array(slot_values, sizes_to_offsets(is_slot.sum(axis=1))),
        "fixed": list_array(
            positions[is_fixed], sizes_to_offsets(is_fixed.sum(axis=1))
        ),
    }
    return pa.record_batch(columns)


def _extract_windows(
    templates: Templates, width: int, config: MatchConfig
) -> list[tuple]:
    """Return (starts, keys, is_template) tuples. Items shorter than a window must match literally."""
    literal = [(*templates.literal_windows(width), False)]
    return (
        literal
        if width < config.window
        else [*literal, (*templates.template_windows(width), True)]
    )


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            templates = Templates(batch["text"])
            item_widths = np.minimum(np.diff(templates.bounds), config.window)
            for width in range(
                min(config.shortest_item, config.window), config.window + 1
            ):
                for starts, keys, is_template in _extract_windows(
                    templates, width, config
                ):
                    mask = item_widths[templates.text[starts]] == width
                    yield _build_window_batch(
                        batch["item"],
                        templates,
                        starts[mask],
                        keys[mask],
                        width,
                        is_template,
                    )

    distinct_items = items.select("item", "text").distinct()
    return distinct_items.mapInArrow(
        generate_windows, f"id string, {WINDOW_COLUMNS}"
    ).withColumnRenamed("id", "item")


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return windows that pass the Bloom filter, in documents where they cover enough terms.

    The coverage threshold prevents a common phrase shared by many items from joining those items
    to every document that contains it.
    """
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_windows, "key")
    )
    required_terms = least("n_terms", lit(config.min_terms))
    min_terms_by_width = dict(
        item_windows.groupBy("width").agg(F.min(required_terms)).collect()
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            ids = batch["doc_id"]
            templates = Templates(batch["text"])
            for width, min_terms in min_terms_by_width.items():
                candidates = []
                for starts, keys, is_template in _extract_windows(
                    templates, width, config
                ):
                    hits = may_contain(bloom_broadcast.value, keys)
                    candidates.append((starts[hits], keys[hits], is_template))
                all_starts = np.concatenate([starts for starts, _, _ in candidates])
                covered_terms = np.unique(
                    expand_ranges(all_starts, np.full(len(all_starts), width))
                )
                has_enough_terms = (
                    np.bincount(templates.text[covered_terms], minlength=len(ids))
                    >= min_terms
                )
                for starts, keys, is_template in candidates:
                    mask = has_enough_terms[templates.text[starts]]
                    yield _build_window_batch(
                        ids, templates, starts[mask], keys[mask], width, is_template
                    )

    windows = select_id_and_text(docs).mapInArrow(
        generate_candidates, f"id long, {WINDOW_COLUMNS}"
    )
    return windows.select("key", "id", "position", "slots").toDF(
        "key", "doc_id", "start", "fills"
    )


def _distinct_count(pairs: Column, field: str) -> Column:
    return size(array_distinct(transform(pairs, lambda pair: pair[field])))


def _bindings_consistent(bindings: Column, config: MatchConfig) -> Column:
    """Check that distinct (item value, document value) pairs are one-to-one, up to ``max_conflicts``."""
    num_values = least(
        _distinct_count(bindings, "slots"), _distinct_count(bindings, "fills")
    )
    return size(bindings) - num_values <= config.max_conflicts * num_values


def _union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (item_id, text).

    ``matched_terms`` is how many of the item's ``item_terms`` were found, and ``start`` is the term
    offset in the document where the match begins. ``reparameterised`` is true if some terms match
    only with different slot values.
    """
    text = sanitize_text()
    items = benchmark.select("item_id", md5(text).alias("item"), text.alias("text"))
    item_windows = stored(_build_item_windows(items, config))
    window_pairs = join_skewed(
        _find_candidate_windows(docs, item_windows, config), item_windows, ["key"]
    )

    # The collected sets hold positions and values for a single item, regardless of document length.
    term_positions = sequence("position", col("position") + col("width") - 1)
    shift = (col("start") - col("position")).alias("shift")
    is_literal = size("slots") == 0
    alignments = window_pairs.groupBy("doc_id", "item", "n_terms", shift).agg(
        F.min("start").alias("start"),
        F.min(when(is_literal, col("start"))).alias("literal_start"),
        _union(term_positions).alias("terms"),
        _union(when(is_literal, term_positions)).alias("literal_terms"),
        _union("fixed").alias("fixed"),
        _union(arrays_zip("slots", "fills")).alias("bindings"),
    )
    is_distinctive = (size("fixed") >= config.min_fixed) | (
        size("terms") == col("n_terms")
    )
    is_template_match = is_distinctive & _bindings_consistent(col("bindings"), config)
    start = when(is_template_match, col("start")).otherwise(col("literal_start"))
    matched_positions = when(is_template_match, col("terms")).otherwise(
        col("literal_terms")
    )
    coverage = alignments.groupBy(
        "doc_id", "item", col("n_terms").alias("item_terms")
    ).agg(
        F.min(start).alias("start"),
        size(_union(matched_positions)).alias("matched_terms"),
        size(_union("literal_terms")).alias("literal_terms"),
    )
    matches = coverage.filter(
        col("matched_terms") >= least("item_terms", lit(config.min_terms))
    )
    return join_skewed(
        matches, items.select("item", "item_id").distinct(), ["item"]
    ).select(
        "doc_id",
        "item_id",
        "start",
        "matched_terms",
        "item_terms",
        (col("matched_terms") > col("literal_terms")).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark, config))
