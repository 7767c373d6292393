"""Run source data quality checks against a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.models.deliveries import ROW_HASH, with_row_hash
from matchmart.operators.changes import (
    find_changed_fields,
    classify_keys,
    classify_rows,
)
from matchmart.quality import audits, gaps
from matchmart.quality.corrections import get_latest_versions
from matchmart.quality.validation import quarantine_deliveries
from matchmart.sources.extracts import read_extract, read_extracts
from matchmart.storage.warehouse import Warehouse


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the merge keys of the three raw tables for nulls and duplicates."""
    tables = read_extracts(spark, folder, "deliveries", "match_info", "players_info")
    return audits.audit_sources(*tables)


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Split deliveries into valid and quarantined rows, and return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    quarantine_deliveries(
        warehouse, *read_extracts(spark, folder, "deliveries", "match_info")
    )
    return warehouse.deliveries_quarantine.read()


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flag matches without deliveries and deliveries without a match, which the scorecard drops."""
    return audits.compute_match_coverage(
        *read_extracts(spark, folder, "deliveries", "match_info")
    )


def result_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each recorded winning margin with the ball-by-ball totals."""
    return audits.reconcile_margins(
        *read_extracts(spark, folder, "deliveries", "match_info")
    )


def delivery_numbering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return overs where sequence gaps indicate missing balls or missing overs."""
    return gaps.find_numbering_gaps(read_extract(spark, folder, "deliveries"))


def watermark_missed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving deliveries that a watermark-based incremental load would miss."""
    return gaps.find_late_arriving_deliveries(
        *read_extracts(spark, folder, "deliveries", "deliveries_prev")
    )


def latest_delivery_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries, keeping the latest version of each ball."""
    return get_latest_versions(read_extract(spark, folder, "deliveries"))


def classify_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify deliveries as inserted, deleted or unchanged between two extracts, by row hash."""
    previous_df, current_df = map(
        with_row_hash, read_extracts(spark, folder, "deliveries_prev", "deliveries")
    )
    return classify_keys(
        previous_df, current_df, ROW_HASH, ["match_id", "inning"], gather="match_id"
    )


def classify_match_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify match records as inserted, deleted or unchanged between two extracts, by id."""
    previous_df, current_df = read_extracts(
        spark, folder, "match_info_prev", "match_info"
    )
    return classify_rows(previous_df, current_df, "id", ["season", "winner"])


def classify_player_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify profiles as inserted, deleted or unchanged between two extracts, by id."""
    previous_df, current_df = read_extracts(
        spark, folder, "players_info_prev", "players_info"
    )
    return classify_rows(previous_df, current_df, "id", ["name", "country"])


def uncaptured_player_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level profile updates between two extracts that id-based CDC misses."""
    previous_df, current_df = read_extracts(
        spark, folder, "players_info_prev", "players_info"
    )
    return find_changed_fields(previous_df, current_df, ["id"]).withColumnRenamed(
        "id", "person_id"
    )


def uncaptured_match_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level match updates between two extracts that id-based CDC misses."""
    previous_df, current_df = read_extracts(
        spark, folder, "match_info_prev", "match_info"
    )
    return find_changed_fields(previous_df, current_df, ["id"]).withColumnRenamed(
        "id", "match_id"
    )
