"""Streaming jobs for match records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, isnotnull, isnull, when

from matchmart.models.points import with_season_rank, compute_season_points
from matchmart.operators.broadcasts import IdSet
from matchmart.operators.joins import union_by_name
from matchmart.operators.ranking import first_per_key
from matchmart.schemas import BATCH_ID_COLUMN, MATCH_SCHEMA
from matchmart.sources.json_records import parse_json_arrays
from matchmart.storage.scratch import materialize
from matchmart.streaming.feed import StreamingJob, BatchStateLookup, batch_id_literal


class NewestMatches(StreamingJob):
    """Parse incoming JSON files and upsert the latest record for each match.

    File names sort in export order, not arrival order. The latest record is therefore the last
    one in the file whose name sorts last, and a late-arriving file never overwrites newer data.
    """

    table_name = "live_matches"

    def prepare(self, files_df: DataFrame) -> DataFrame:
        reject_reason = coalesce("reject_reason", when(isnull("id"), "no id"))
        return parse_json_arrays(files_df, MATCH_SCHEMA).withColumn(
            "reject_reason", reject_reason
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        is_valid = isnull("reject_reason")
        self.warehouse.live_match_rejects.merge(parsed_df.filter(~is_valid))
        latest_first = [desc("file_name"), desc("position")]
        latest_df = first_per_key(parsed_df.filter(is_valid), ["id"], latest_first)
        if (
            existing_df := self.table.look_up(IdSet(parsed_df.filter(is_valid), "id"))
        ) is not None:
            is_stale = (latest_df.id == existing_df.id) & (
                latest_df.file_name < existing_df.file_name
            )
            latest_df = latest_df.join(existing_df, is_stale, "left_anti")
        self.table.merge(latest_df.select(*MATCH_SCHEMA.names, "file_name"))


class LivePointsTable(StreamingJob):
    """Update the points table with each batch's new results and re-rank the affected seasons."""

    table_name = "live_points"
    bookkeeping = (BATCH_ID_COLUMN,)
    RESULT = ("id", "season", "winner")

    def prepare(self, matches_df: DataFrame) -> DataFrame:
        return matches_df.filter(isnotnull("id")).select(*self.RESULT)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_written(batch_id):
            return
        new_results_df = BatchStateLookup(
            self.warehouse.results, IdSet(batch_df, "id")
        ).first_seen(batch_df, batch_id)
        points_df = (
            union_by_name(
                compute_season_points(new_results_df),
                self.table.look_up(IdSet(new_results_df, "season")),
            )
            .groupBy("season", "team_name")
            .agg(F.sum("total_points").alias("total_points"))
        )
        self.table.merge(
            with_season_rank(points_df).withColumn(
                BATCH_ID_COLUMN, batch_id_literal(batch_id)
            )
        )
