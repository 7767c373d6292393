"""Jobs that track what insert-only CDC misses: updates, deletes and historical standings."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from matchmart.functions.keys import wall_clock
from matchmart.models.points import compute_season_points
from matchmart.operators.dedup import drop_conflicting_keys
from matchmart.operators.merge import apply_scd2, merge_rows, find_unmergeable_rows
from matchmart.plans.run import Run, validate_step_names
from matchmart.schemas import MATCH_SCHEMA, PROFILE_SCHEMA
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Warehouse

HISTORY_TABLES = ("profiles", "match_versions", "points_history")


def upsert_profiles(warehouse: Warehouse, extract: DataFrame) -> None:
    """Upsert an extract into the profiles table by id.

    Rows with a null id and conflicting rows for the same id would make the merge ambiguous,
    so they are quarantined instead.
    """
    source = extract.select(*PROFILE_SCHEMA.names)
    mergeable = materialize(drop_conflicting_keys(source, ["id"]))
    warehouse.profiles_quarantine.replace(
        find_unmergeable_rows(source, mergeable, ["id"])
    )
    warehouse.profiles.replace(
        merge_rows(warehouse.profiles.read_if_exists(), mergeable, ["id"])
    )


def track_match_versions(run: Run, extract: DataFrame) -> None:
    """Apply SCD Type 2 to matches: open new versions and close those missing from the extract."""
    table = run.warehouse.match_versions
    records = extract.select(*MATCH_SCHEMA.names).filter(isnotnull("id"))
    table.replace(apply_scd2(table.read_if_exists(), records, run.time))


def append_points(run: Run, extract: DataFrame) -> None:
    """Append a snapshot of the extract's season points, unless one exists for the run timestamp."""
    table = run.warehouse.points_history
    run_ts = wall_clock(run.time)
    if not table.exists() or table.read().filter(col("run_ts") == run_ts).isEmpty():
        table.append(compute_season_points(extract).select(run_ts.alias("run_ts"), "*"))


def update_history_tables(run: Run, only: Collection[str] = HISTORY_TABLES) -> None:
    """Update the three history tables from the raw tables."""
    validate_step_names(only, HISTORY_TABLES)
    warehouse = run.warehouse
    run.side_by_side(
        {"profiles": lambda: upsert_profiles(warehouse, warehouse.players_info.read())},
        {
            "match_versions": lambda: track_match_versions(
                run, warehouse.match_info.read()
            )
        },
        {"points_history": lambda: append_points(run, warehouse.match_info.read())},
        only=only,
    )
