"""Delivery keys and deduplication. The key is all 21 ball columns, without the extraction time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from matchmart.functions.keys import surrogate_key
from matchmart.operators.changes import get_new_rows_by_hash, get_new_hashes
from matchmart.operators.dedup import deduplicate_with_counts
from matchmart.operators.renames import apply_renames
from matchmart.schemas import BALL_SCHEMA

ROW_HASH = "row_hash_id"
TEAM_COLUMNS = ("batting_team", "bowling_team")
DEDUPLICATED_METADATA = {"distinct_deliveries": True}


def with_row_hash(deliveries: DataFrame) -> DataFrame:
    """Return the surrogate key of each delivery, followed by its ball columns."""
    return deliveries.select(
        surrogate_key(BALL_SCHEMA.names).alias(ROW_HASH), *BALL_SCHEMA.names
    )


def get_new_deliveries(deliveries: DataFrame, captured: DataFrame | None) -> DataFrame:
    """Like ``with_row_hash``, but return only one row for each hash not yet captured."""
    return get_new_rows_by_hash(
        deliveries.select(*BALL_SCHEMA.names), captured, ROW_HASH, gather="match_id"
    )


def get_new_delivery_hashes(deliveries: DataFrame, captured: DataFrame) -> DataFrame:
    """Like ``get_new_deliveries``, but return only the hashes, which are cheaper to shuffle."""
    return get_new_hashes(
        deliveries.select(*BALL_SCHEMA.names), captured, ROW_HASH, gather="match_id"
    )


def mark_deduplicated(deliveries: DataFrame) -> DataFrame:
    """Mark deliveries as already unique, as in a capture table, so models can skip a shuffle.

    The metadata flag survives filters and projections. Don't add rows after setting it.
    """
    return deliveries.withMetadata("match_id", DEDUPLICATED_METADATA)


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for each distinct delivery, with rows co-located by match.

    Extracts repeat individual rows and whole matches, so duplicates are removed unless the caller
    has passed the rows through ``mark_deduplicated``.
    """
    if deliveries.schema["match_id"].metadata != DEDUPLICATED_METADATA:
        return deduplicate_with_counts(
            deliveries.select(*BALL_SCHEMA.names), columns, gather="match_id"
        ).select(*columns)
    return deliveries.withMetadata("match_id", {}).select(*columns)


def canonicalize_team_names(
    deliveries: DataFrame, renames: DataFrame | None
) -> DataFrame:
    """Return distinct deliveries with clubs mapped to their old name, plus a ``renamed`` flag."""
    deduplicated = deduplicate_deliveries(deliveries, *BALL_SCHEMA.names).withColumn(
        "as_written", struct(*TEAM_COLUMNS)
    )
    is_renamed = struct(*TEAM_COLUMNS) != col("as_written")
    return apply_renames(deduplicated, TEAM_COLUMNS, renames).select(
        *BALL_SCHEMA.names, is_renamed.alias("renamed")
    )
