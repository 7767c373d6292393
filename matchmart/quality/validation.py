"""Validate deliveries against data quality rules and quarantine invalid rows."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from matchmart.functions.text import is_blank
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.joins import join_skewed, anti_join
from matchmart.schemas import BALL_SCHEMA
from matchmart.storage.warehouse import Warehouse

SEQUENCE_COLUMNS = ("inning", "over", "ball")
NAME_COLUMNS = ("batting_team", "bowling_team", "batsman", "non_striker", "bowler")
EXTRAS_COLUMNS = ("wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs")
RUNS_COLUMNS = (*EXTRAS_COLUMNS, "batsman_runs", "extra_runs", "total_runs")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _null_or_below(columns: Iterable[str], min_value: int) -> Column:
    return _any(isnull(name) | (col(name) < min_value) for name in columns)


def _is_not_sum(total_column: str, component_columns: Iterable[str]) -> Column:
    return col(total_column) != sum(
        col(name).cast("long") for name in component_columns
    )


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a delivery violates it."""
    return {
        "missing_position": isnull("match_id") | _null_or_below(SEQUENCE_COLUMNS, 1),
        "missing_name": _any(map(is_blank, NAME_COLUMNS)),
        "bad_runs": (
            _null_or_below(RUNS_COLUMNS, 0)
            | _is_not_sum("extra_runs", EXTRAS_COLUMNS)
            | _is_not_sum("total_runs", ["batsman_runs", "extra_runs"])
        ),
        "bad_dismissal": is_blank("player_dismissed") != is_blank("dismissal_kind"),
        "unknown_match": col("is_unknown"),
    }


def find_orphan_match_ids(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match ids with deliveries but no match record, a far smaller set than the known ids."""
    known_match_ids = matches.select(col("id").alias("match_id"))
    delivery_match_ids = deliveries.select("match_id").distinct()
    return broadcast_if_small(
        anti_join(delivery_match_ids, known_match_ids, ["match_id"])
    )


def with_broken_rules(deliveries: DataFrame, orphan_match_ids: DataFrame) -> DataFrame:
    """Return each delivery's ball columns and comma-separated ``broken_rules`` ('' if valid)."""
    orphan_flags = orphan_match_ids.withColumn("is_unknown", lit(True))
    broken_rules = concat_ws(
        ",",
        *(
            when(is_violation, name)
            for name, is_violation in _build_validation_rules().items()
        )
    )
    flagged_df = join_skewed(deliveries, orphan_flags, ["match_id"], "left")
    return flagged_df.select(*BALL_SCHEMA.names, broken_rules.alias("broken_rules"))


def quarantine_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, matches: DataFrame
) -> None:
    """Write each distinct delivery to either the valid table or the quarantine table.

    Duplicates violate the same rules, so deduplicating the quarantine only shuffles invalid rows.
    """
    orphan_match_ids = find_orphan_match_ids(deliveries, matches)
    is_valid = col("broken_rules") == ""
    invalid_df = with_broken_rules(deliveries, orphan_match_ids).filter(~is_valid)
    warehouse.deliveries_quarantine.replace(invalid_df.distinct())
    validated_df = with_broken_rules(
        deduplicate_deliveries(deliveries, *BALL_SCHEMA.names), orphan_match_ids
    )
    warehouse.valid_deliveries.replace(
        validated_df.filter(is_valid).drop("broken_rules")
    )
