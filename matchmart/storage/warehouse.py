"""Table definitions for a data mart, organized by layer."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from matchmart.schemas import BATCH_ID_COLUMN, UPDATE_TS_COLUMN
from matchmart.storage.scratch import create_scratch_dir
from matchmart.storage.table import (
    HASH_COMPRESSION_OPTIONS,
    KeyedTable,
    PublishedTable,
    VersionedTable,
    Table,
)

RAW_LAYER = ("deliveries", "match_info", "players_info")
CDC_LAYER = ("deliveries_cdc", "match_info_cdc", "players_info_cdc")
MART_LAYER = (
    "team",
    "game",
    "person",
    "scorecard",
    "points_table_season",
    "season",
    "game_player",
)
# Deployment environments. Each has its own directory and its own catalog schemas.
TARGETS = ("dev", "qa", "prod")


class Warehouse:
    """All tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        # Staging: the latest extract of each source as read, plus records that failed to parse.
        self.deliveries_stage = self._table("stage/deliveries")
        self.match_info_stage = self._table("stage/match_info")
        self.players_info_stage = self._table("stage/players_info")
        self.players_info_columns = self._table("stage/players_info_columns")
        self.match_info_rejects = self._table("rejects/match_info")
        self.players_info_rejects = self._table("rejects/players_info")

        # Raw: the latest complete extract of each source.
        self.deliveries = self._published("raw/deliveries", self.deliveries_stage)
        self.match_info = self._table("raw/match_info")
        self.players_info = self._table("raw/players_info")

        # CDC: all records ever captured. Partitioned by capture time to prune incremental reads.
        self.deliveries_cdc = self._hashed("capture/deliveries_cdc", UPDATE_TS_COLUMN)
        self.match_info_cdc = self._table("capture/match_info_cdc", UPDATE_TS_COLUMN)
        self.players_info_cdc = self._table(
            "capture/players_info_cdc", UPDATE_TS_COLUMN
        )

        self.team = self._table("mart/team")
        self.game = self._keyed("mart/game", "match_id")
        self.person = self._keyed("mart/person", "person_id")
        self.scorecard = self._table("mart/scorecard")
        self.points_table_season = self._table("mart/points_table_season")
        self.season = self._table("mart/season")
        self.game_player = self._table("mart/game_player")
        self.canonical_deliveries = self._table("mart/canonical_deliveries")
        self.delivery_facts = self._table("mart/delivery_facts")

        # Refreshed incrementally, whereas the mart tables above are rebuilt.
        self.innings_totals = self._by_id("refreshed/innings_totals", "match_id")
        self.role_counts = self._keyed(
            "refreshed/role_counts", "team_name", "original_player_name"
        )
        self.roster = self._keyed("refreshed/roster", "team_name", "player_name")
        # Reference data for resolving the roster, and the CDC captures it has processed.
        self.squad_entries = self._table("refreshed/squad_entries", UPDATE_TS_COLUMN)
        self.umpire_entries = self._table("refreshed/umpire_entries", UPDATE_TS_COLUMN)
        self.named_teams = self._table("refreshed/named_teams", UPDATE_TS_COLUMN)
        self.named_umpires = self._table("refreshed/named_umpires", UPDATE_TS_COLUMN)
        self.roster_marks = self._table("refreshed/roster_marks")

        # History that insert-only CDC doesn't retain: updates, deletes and previous standings.
        self.profiles = self._table("history/profiles")
        self.profiles_quarantine = self._table("history/profiles_quarantine")
        self.match_versions = self._table("history/match_versions")
        self.points_history = self._table("history/points", "run_ts")

        self.valid_deliveries = self._table("checked/valid_deliveries")
        self.deliveries_quarantine = self._table("checked/deliveries_quarantine")

        # Output tables maintained by the streaming jobs.
        self.live_deliveries = self._sorted("live/deliveries", "match_id")
        self.live_scores = self._by_id("live/scores", "match_id")
        self.live_enriched = self._sorted("live/enriched", BATCH_ID_COLUMN)
        self.live_volume = self._by_id("live/volume", "hour_no")
        self.live_unknown_names = self._keyed(
            "live/unknown_names", "team_name", "player_name"
        )
        self.live_matches = self._by_id("live/matches", "id")
        self.live_match_rejects = self._keyed("live/match_rejects", "file_name")
        self.live_points = self._by_id("live/points", "season")

        # State tables used by the streaming jobs.
        self.scored_balls = self._sorted("memory/scored_balls", "match_id")
        self.arrived_balls = self._sorted("memory/arrived_balls", "match_id")
        self.arrived_records = self._sorted("memory/arrived_records", "match_id")
        self.match_hours = self._sorted("memory/match_hours", "hour_no")
        self.results = self._sorted("memory/results", "id")

    @classmethod
    def of_target(cls, spark: SparkSession, root: str, target: str) -> "Warehouse":
        """Return the warehouse for one of the ``TARGETS`` under their shared root directory."""
        if target not in TARGETS:
            raise ValueError(f"unknown target {target}; choose from {list(TARGETS)}")
        return cls(spark, f"{root.rstrip('/')}/{target}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def tables(self) -> dict[str, VersionedTable]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, VersionedTable)
        }

    def compact(self) -> None:
        """Rewrite keyed tables without their superseded rows, so reads don't need a join."""
        for table in self.tables().values():
            if isinstance(table, KeyedTable):
                table.compact()

    def obsolete_folders(self) -> list[str]:
        """List directories no table or view references, safe to delete once current reads finish."""
        tables = self.tables().values()
        referenced = {path for table in tables for path in table.needed_folders()}
        data_tables = (table for table in tables if isinstance(table, Table))
        return [
            path
            for table in data_tables
            for path in table.replaced_folders()
            if path not in referenced
        ]

    def create_views(self, only: Collection[str] | None = None) -> None:
        """Register the current snapshots of existing tables as temp views for ``spark.sql``."""
        for name, table in self.tables().items():
            if (only is None or name in only) and table.exists():
                table.read().createOrReplaceTempView(name)

    def _table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by)

    def _hashed(self, name: str, *partition_by: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            partition_by,
            options=HASH_COMPRESSION_OPTIONS,
        )

    def _sorted(self, name: str, id_column: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", sort_by=id_column)

    def _by_id(self, name: str, id_column: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", [id_column], sort_by=id_column
        )

    def _published(self, name: str, stage: Table) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.root}/{name}", stage)

    def _keyed(self, name: str, *key: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", key)
