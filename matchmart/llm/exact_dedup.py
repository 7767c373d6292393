"""Exact deduplication with a heavy-hitter split, using only DataFrame functions.

A Misra-Gries summary identifies candidate heavy-hitter digests. The candidates are counted exactly,
and the id to keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved
map-side. Only the remaining digests are shuffled.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null is treated as empty. Each group keeps the row with the smallest id, with nulls last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    lower,
    nth_value,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from matchmart.llm.frames import stored, unique_column_name
from matchmart.operators.joins import join_skewed

NUM_COUNTERS = 4096
BLOCK_ROWS = 1 << 16
# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    text = regexp_replace(coalesce("text", lit("")), IRREGULAR_SPACE, " ")
    return unhex(sha2(text, 256))


def _decrement_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Prune each block to at most ``counters`` keys by subtracting its next largest weight from all."""
    block_window = Window.partitionBy("block").orderBy(desc("weight"))
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("weight", counters + 1).over(unbounded_window), lit(0)
    )
    return counts.select("key", (col("weight") - decrement).alias("weight")).filter(
        "weight > 0"
    )


def misra_gries(
    df: DataFrame,
    key: Column,
    counters: int = NUM_COUNTERS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute a Misra-Gries summary with at most ``counters`` rows of ``key`` and ``weight``.

    For n input rows, ``weight`` underestimates the true count by at most n / (counters + 1), so
    every key that occurs more often than that is included.

    Blocks of consecutive rows are summarised independently, then the summaries are merged and
    pruned again; see Agarwal et al., "Mergeable Summaries" (PODS 2012).
    """
    block_id = expr(f"monotonically_increasing_id() div {block_rows}")
    partitioned = df.select(block_id.alias("block"), key.alias("key")).repartition(
        "block"
    )
    counts = partitioned.groupBy("block", "key").agg(count("*").alias("weight"))
    merged = (
        _decrement_counters(counts, counters)
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    top_keys = merged.orderBy(desc("weight")).limit(counters + 1)
    return _decrement_counters(
        top_keys.withColumn("block", spark_partition_id()), counters
    )


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    group_size = count("*").alias("group_size")
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), group_size)


def find_heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicated digests in more than
    1 / (counters + 1) of the rows. The result has at most ``counters`` rows for any corpus size.
    """
    digest_hash = xxhash64("digest")
    candidates = broadcast(misra_gries(digests, digest_hash, counters))
    candidate_groups = _aggregate_duplicate_groups(
        digests.join(candidates, digest_hash == col("key"), "left_semi")
    )
    return stored(
        candidate_groups.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", text_digest().alias("digest")))


def find_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Repeated rows each count towards the group size, and are all ``kept`` if their id is ``keep_id``.
    """
    digests = _compute_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    infrequent_with_groups = join_skewed(
        infrequent, _aggregate_duplicate_groups(infrequent), ["digest"]
    )
    digests_with_groups = digests.join(heavy_hitters, "digest").unionByName(
        infrequent_with_groups
    )
    return digests_with_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Deduplicate to one row per distinct text, even if ids repeat, preserving all columns."""
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "rank")
    )
    heavy_hitters = (
        find_heavy_hitters(_compute_digests(docs), counters)
        .select("digest", "keep_id")
        .toDF(digest_col, keep_id_col)
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        broadcast(heavy_hitters), digest_col, "left"
    )
    remaining = joined.filter(isnull(keep_id_col) | (col(keep_id_col) == col("doc_id")))
    # Spark also applies the rank filter before the shuffle, so each task emits one row per digest.
    row_number = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"))
    )
    return (
        remaining.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )
