"""Find long repeated substrings in a corpus and group all occurrences of each.

``suffix_array`` only needs the byte ranges that repeats cover. The groups also show what is
repeated, how often and where, which helps to identify boilerplate and its sources.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    sha2,
    substr,
    when,
)

from matchmart.llm.frames import stored
from matchmart.llm.passages import (
    partition_by_family,
    map_spans_to_documents,
    find_shared_passages,
)
from matchmart.llm.suffix_array import (
    MIN_LENGTH,
    build_byte_window_config,
    iter_indexed_batches,
)
from matchmart.operators.joins import join_skewed

FAMILY_BYTES = 1 << 20


def _find_repeats_from_intervals(families: DataFrame, min_length: int) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, index in iter_indexed_batches(batches, min_length):
            texts = batch["text"].to_pylist()
            for length, start, end in index.maximal_repeats():
                text_idx, offsets = index.locate(
                    index.suffixes[start:end][~index.stand_in[start:end]]
                )
                repeat_hash = hashlib.sha256(
                    texts[text_idx[0]][offsets[0] : offsets[0] + length]
                )
                columns = {
                    "repeat_sha256": pa.repeat(repeat_hash.hexdigest(), len(text_idx)),
                    "digest": batch["digest"].take(text_idx),
                    "offset": offsets,
                    "length": np.full(len(text_idx), length),
                }
                yield pa.record_batch(columns)

    schema = "repeat_sha256 string, digest binary, offset long, length long"
    return families.mapInArrow(scan_batches, schema)


def _sha256_at(length: Column) -> Column:
    return sha2(substr("text", col("offset") + 1, length), 256)


def _find_repeats_in_skewed_families(passages: DataFrame, min_length: int) -> DataFrame:
    """Find outermost LCP intervals by aggregation, as no suffix array holds a whole skewed family.

    Adjacent intervals are merged as long as they have the same occurrences.
    """
    offset = col("offset")
    occurrence_count = col("times")
    offsets = explode(sequence(lit(0), F.length("text") - min_length))
    suffixes = passages.withColumn("offset", offsets).select(
        *("digest", "copies", "offset"),
        _sha256_at(lit(min_length)).alias("prefix"),
        substr("text", offset, lit(1)).alias("left"),
    )
    left_diverse = (F.min(offset) == 0) | (F.min("left") != F.max("left"))
    intervals = suffixes.groupBy("prefix").agg(F.sum("copies"), left_diverse)
    repeated_prefixes = intervals.toDF("prefix", "times", "left_diverse").filter(
        occurrence_count > 1
    )

    offset_window = Window.partitionBy("digest").orderBy(offset)
    segments = (
        join_skewed(suffixes, repeated_prefixes, ["prefix"])
        .withColumn(
            "begins",
            col("left_diverse")
            | (occurrence_count != lag(occurrence_count).over(offset_window)),
        )
        .select(
            "digest",
            F.max(when(col("begins"), offset)).over(offset_window).alias("offset"),
        )
        .groupBy("digest", "offset")
        .agg((count("*") + min_length - 1).alias("length"))
        .join(passages, "digest")
    )
    return segments.select(_sha256_at(col("length")), "digest", "offset", "length")


def maximal_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, family_bytes: int = FAMILY_BYTES
) -> DataFrame:
    """Return repeat_sha256, length, doc_id and start for every occurrence of each maximal repeat.

    A repeat is split into overlapping segments where another text starts matching it midway and, in
    a skewed family, also where one stops. Each segment is a group with all its occurrences.
    """
    config = build_byte_window_config(min_length, family_bytes)
    # Splitting a passage at the length limit would separate an occurrence from its group.
    config = replace(config, per_passage=max(config.per_passage, family_bytes))
    passages = find_shared_passages(docs, config)
    families, skewed_bytes = partition_by_family(passages, config)
    repeats = _find_repeats_from_intervals(families.filter("NOT crowded"), min_length)
    if skewed_bytes:
        repeats = repeats.union(
            _find_repeats_in_skewed_families(
                stored(families.filter("crowded")), min_length
            )
        )
    return map_spans_to_documents(passages, repeats).select(
        "repeat_sha256", "length", "doc_id", "start"
    )
