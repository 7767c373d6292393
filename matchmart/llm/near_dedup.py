"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets are reduced to one representative. Representatives that share
a signature band go into the same bucket. Instead of enumerating all pairs in a bucket, each member
is verified against a single pivot, which resolves the common case where all members are similar.

Buckets that still span several components go through prefix filtering on their members' rarest
shingles. This keeps every pair that can meet the threshold and prunes nearly all that only share
boilerplate (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
Pivot pairs are again verified first, followed by the remaining cross-component pairs.

Texts without words, null texts and rows with a null id never match. Rows that share an id form a
single node, which has the edges of all their texts.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    md5,
    struct,
    when,
)

from matchmart.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    list_array,
    look_up,
)
from matchmart.llm.frames import (
    select_id_and_text,
    stored,
    unique_column_name,
    filter_by_ids,
    exclude_ids,
)
from matchmart.llm.super_minhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from matchmart.llm.union_find import find_components
from matchmart.operators.joins import join_skewed

SKETCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``%.

    The band count keeps the false negative rate for a pair at the threshold within ``miss_chance``.
    """

    words: int = 5
    percent: int = 80
    rows_per_band: int = 5
    miss_chance: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def reached(self, overlap, size, other):
        """Return whether ``overlap`` meets the threshold for set sizes ``size`` and ``other``."""
        return (100 + self.percent) * overlap >= self.percent * (size + other)


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, limit=SKETCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], rule.words)
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, rule.bands * rule.rows_per_band),
                rule.rows_per_band,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "buckets": list_array(
                    band_keys.ravel(), np.arange(len(shingle_sets) + 1) * rule.bands
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    sketches = select_id_and_text(docs).mapInArrow(sketch_batches, schema)
    return sketches.withColumn("digest", when(is_eligible, col("digest")))


def _band_members(representatives: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) rows for LSH buckets with more than one member."""
    members = representatives.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return join_skewed(members, buckets.filter("n > 1").drop("n"), ["bucket"])


def _verified(pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the (node, pivot) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["pivot_text"]]
            ).dictionary_encode()
            shingle_sets = build_shingle_sets(encoded_texts.dictionary, rule.words)
            pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
            overlaps = np.array(
                [
                    len(look_up(shingle_sets[a], shingle_sets[b])[0])
                    for a, b in pair_indices.T
                ]
            )
            sizes = np.array(list(map(len, shingle_sets)))[pair_indices]
            is_match = rule.reached(overlaps, *sizes) & (overlaps > 0)
            yield batch.select(["node", "pivot"]).filter(is_match)

    # Join the pivot text last to avoid shuffling a copy of it for every pair.
    with_node_text = join_skewed(
        pairs.select("node", "pivot").distinct(), texts, ["node"]
    )
    with_both_texts = join_skewed(
        with_node_text, texts.toDF("pivot", "pivot_text"), ["pivot"]
    )
    return stored(with_both_texts.mapInArrow(verify_batches, "node long, pivot long"))


def _get_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with their ``component``."""
    joined = join_skewed(members, groups, ["node"], "left")
    labeled = joined.withColumn("component", coalesce("component", "node"))
    bucket_flags = labeled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return stored(
        join_skewed(
            labeled, bucket_flags.filter("mixed").select("bucket"), ["bucket"], "semi"
        )
    )


def _prefix_filter_shingles(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return (bucket, node, size, room) for shingles that can be the rarest a matching pair shares.

    With shingles ordered by ascending frequency, ``room`` is the length of the set's suffix from
    this shingle. If it is the first shingle two sets share, the smaller room bounds their overlap.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            shingle_sets = build_shingle_sets(batch["text"], rule.words)
            values = np.concatenate(shingle_sets).view(np.int64)
            offsets = sizes_to_offsets(list(map(len, shingle_sets)))
            yield pa.record_batch(
                {"node": batch["node"], "shingles": list_array(values, offsets)}
            )

    shingled = texts.mapInArrow(shingle_batches, "node long, shingles array<long>")
    with_size = shingled.withColumn("size", F.size("shingles").cast("long"))
    postings = with_size.select("node", "size", explode("shingles").alias("bucket"))
    shared_postings = join_skewed(
        postings, postings.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("count"), "bucket"
    )
    ranked = shared_postings.select(
        "bucket", "node", "size", F.row_number().over(frequency_window).alias("room")
    )
    widened = ranked.withColumn("room", col("room").cast("long"))
    return widened.filter(100 * col("room") >= rule.percent * col("size"))


def _member_struct() -> Column:
    """Build a bucket member struct. The minimum has the fewest rarer shingles, so is most central."""
    num_rarer = (col("size") - col("room")).alias("rarer")
    return struct(num_rarer, "node", "size", "room", "component")


def _with_pivot(members: DataFrame) -> DataFrame:
    pivots = members.groupBy("bucket").agg(F.min(_member_struct()).alias("other"))
    return join_skewed(members, pivots, ["bucket"])


def _filter_candidate_pairs(pairs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    can_match = rule.reached(
        least("room", "other.room"), col("size"), col("other.size")
    )
    is_cross_component = col("component") != col("other.component")
    return pairs.filter(is_cross_component & can_match).select(
        "node", col("other.node").alias("pivot")
    )


def _generate_pivot_pairs(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    return _filter_candidate_pairs(_with_pivot(members), rule)


def _generate_remaining_pairs(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return all cross-component candidates, never joining two members of the pivot's component."""
    in_pivot_component = col("component") == col("other.component")
    flagged = (
        _with_pivot(members).withColumn("inside", in_pivot_component).drop("other")
    )
    # The smaller set of a matching pair must pass the overlap bound against a set of its own size.
    smaller_sets = flagged.filter(rule.reached(col("room"), col("size"), col("size")))
    join_flag = explode(array_distinct(array(lit(False), ~col("inside"))))
    right_members = smaller_sets.select(
        "bucket", _member_struct().alias("other"), join_flag.alias("inside")
    )
    pairs = join_skewed(flagged, right_members, ["bucket", "inside"])
    is_ordered = struct("other.size", "other.node") < struct("size", "node")
    return _filter_candidate_pairs(pairs.filter(is_ordered), rule)


def _find_components(
    docs: DataFrame, representatives: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for representatives connected to one with a smaller id."""
    members = stored(_band_members(representatives))
    texts = stored(
        filter_by_ids(
            select_id_and_text(docs), members.withColumnRenamed("node", "doc_id")
        )
    )
    non_pivots = members.filter("node != pivot")
    groups = find_components(_verified(non_pivots, texts.toDF("node", "text"), rule))

    unresolved = _get_unresolved_members(non_pivots, groups).withColumnRenamed(
        "node", "doc_id"
    )
    if unresolved.isEmpty():
        return groups
    texts = stored(filter_by_ids(texts, unresolved)).toDF("node", "text")
    members = stored(_prefix_filter_shingles(texts, rule))
    for generate_pairs in (_generate_pivot_pairs, _generate_remaining_pairs):
        members = _get_unresolved_members(members.drop("component"), groups)
        if members.isEmpty():
            break
        pairs = stored(generate_pairs(members, rule).distinct())
        if not pairs.isEmpty():
            groups = find_components(groups.union(_verified(pairs, texts, rule)))
    return groups


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (smallest connected id) and kept per input row."""
    sketches = stored(_compute_sketches(docs, rule))
    eligible = sketches.filter("digest IS NOT NULL")
    representatives = stored(
        eligible.groupBy("digest", "buckets").agg(F.min("doc_id").alias("node"))
    )
    digest_components = representatives.drop("buckets").join(
        _find_components(docs, representatives, rule), "node", "left"
    )
    component = coalesce("component", "node", "doc_id")
    return join_skewed(
        sketches.drop("buckets"), digest_components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    An id is kept if any of its texts is kept. Rows with the same id and text are deduplicated.
    """
    results_by_id = (
        find_near_duplicates(docs, rule).filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    id_stats = results_by_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("times")
    )
    flagged_ids = stored(id_stats.filter("NOT kept OR times > 1"))
    unique_docs = exclude_ids(docs, flagged_ids)
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "rank")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", md5("text")).orderBy("doc_id")
    )
    deduplicated = (
        filter_by_ids(docs, repeated_ids)
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
    )
    return unique_docs.union(deduplicated.drop(rank_col))
