"""The ball-by-ball fact table, which joins to the person table by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    stack,
    struct,
    when,
)

from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.dedup import drop_conflicting_keys
from matchmart.operators.joins import join_null_safe, join_skewed, union_by_name
from matchmart.operators.skew import split_hot_keys
from matchmart.people.resolution import with_unique_person
from matchmart.people.scoresheets import RAW_NAME_KEY, with_player_name
from matchmart.schemas import BALL_SCHEMA
from matchmart.storage.scratch import materialize_via_parquet

# Maps each player name column to the column that holds the player's team.
PLAYER_TEAM_COLUMNS = {
    "batsman": "batting_team",
    "non_striker": "batting_team",
    "bowler": "bowling_team",
    "player_dismissed": "batting_team",
    "fielder": "bowling_team",
}
FACT_COLUMNS = (
    *BALL_SCHEMA.names,
    "season",
    *(f"{player_col}_id" for player_col in PLAYER_TEAM_COLUMNS),
)


def _get_raw_player_names(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    stack_cols = (
        column
        for player_col, team_col in PLAYER_TEAM_COLUMNS.items()
        for column in (team_col, player_col)
    )
    unpivoted = deliveries.select(
        *group_cols,
        stack(lit(len(PLAYER_TEAM_COLUMNS)), *stack_cols).alias(*RAW_NAME_KEY),
    )
    return unpivoted.dropna().distinct()


def _build_person_lookup(raw_names: DataFrame, profiles: DataFrame) -> DataFrame:
    names = with_player_name(raw_names.select(*RAW_NAME_KEY).distinct())
    resolved = with_unique_person(names, profiles)
    return broadcast_if_small(resolved.select(*RAW_NAME_KEY, "person_id"))


def _build_facts_by_match(
    deliveries: DataFrame,
    lineups: DataFrame,
    person_lookup: DataFrame,
    seasons: DataFrame,
) -> DataFrame:
    """Join deliveries, partitioned by match, to one row per match with its season and ids."""
    team_col, player_col = RAW_NAME_KEY
    entry = struct(struct(player_col, team_col), "person_id").alias("entry")
    id_entries = join_skewed(lineups, person_lookup, RAW_NAME_KEY).select(
        "match_id", entry
    )
    aggregates = F.max("season").alias("season"), collect_list("entry").alias("ids")
    # Materializing drops the lookup's partitioning, so Spark cannot impose it on the deliveries.
    materialized = materialize_via_parquet(
        union_by_name(id_entries, seasons).groupBy("match_id").agg(*aggregates)
    )
    match_lookup = materialized.withColumn("ids", map_from_entries("ids")).hint(
        "shuffle_hash"
    )
    id_cols = {
        f"{player}_id": when(isnotnull(player), col("ids")[struct(player, team)])
        for player, team in PLAYER_TEAM_COLUMNS.items()
    }
    facts = deduplicate_deliveries(deliveries, *BALL_SCHEMA.names).join(
        match_lookup, "match_id", "left"
    )
    return facts.withColumns(id_cols).select(*FACT_COLUMNS)


def _build_facts_by_team(
    deliveries: DataFrame, person_lookup: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Resolve each team's distinct player combinations, then join the ids back to deliveries."""
    facts = deduplicate_deliveries(deliveries, *BALL_SCHEMA.names).join(
        seasons, "match_id", "left"
    )
    for team_col in dict.fromkeys(PLAYER_TEAM_COLUMNS.values()):
        player_cols = [
            player_col
            for player_col in PLAYER_TEAM_COLUMNS
            if PLAYER_TEAM_COLUMNS[player_col] == team_col
        ]
        team_lookup = deliveries.select(team_col, *player_cols).distinct()
        for player_col in player_cols:
            team_lookup = join_skewed(
                team_lookup,
                person_lookup.toDF(team_col, player_col, f"{player_col}_id"),
                [team_col, player_col],
                "left",
            )
        facts = join_null_safe(facts, team_lookup, [team_col, *player_cols])
    return facts.select(*FACT_COLUMNS)


def delivery_facts(
    deliveries: DataFrame, matches: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return distinct deliveries with ``season`` and an id per player in ``PLAYER_TEAM_COLUMNS``.

    A season or id is null unless it resolves to exactly one value. Deliveries are shuffled once, by
    match. Only those with a skewed or null ``match_id`` are also shuffled by team and player names.
    """
    non_skewed, skewed = split_hot_keys(
        deliveries.filter(isnotnull("match_id")), "match_id"
    )
    skewed_or_null = materialize_via_parquet(
        union_by_name(deliveries.filter(isnull("match_id")), skewed)
    )
    lineups = materialize_via_parquet(_get_raw_player_names(non_skewed, "match_id"))
    person_lookup = _build_person_lookup(
        union_by_name(lineups, _get_raw_player_names(skewed_or_null)), profiles
    )
    raw_seasons = matches.select(col("id").alias("match_id"), "season").dropna()
    seasons = drop_conflicting_keys(raw_seasons, ["match_id"])
    return union_by_name(
        _build_facts_by_match(non_skewed, lineups, person_lookup, seasons),
        _build_facts_by_team(
            skewed_or_null, person_lookup, broadcast_if_small(seasons)
        ),
    )
