"""Resolve scoresheet names to profiles using exact and phonetic matching.

Names are deduplicated before they are joined to profiles, and the join key combines the team
with the normalized name or its Soundex code. This avoids skew when one team accounts for a
third of all deliveries, and avoids comparing each name against an entire squad.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from matchmart.functions.names import match_key, without_marker
from matchmart.operators.dedup import distinct_values
from matchmart.operators.edits import join_one_edit_apart
from matchmart.operators.joins import (
    join_skewed,
    left_join_many_to_many,
    join_with_fallback,
    anti_join,
)
from matchmart.people.profiles import (
    drop_null_ids,
    get_player_name_variants,
    build_squad_index,
    get_umpire_name_variants,
)
from matchmart.people.scoresheets import (
    ROLE_SPECS,
    get_scoresheet_names,
    get_umpire_names,
    with_match_keys,
)
from matchmart.storage.scratch import materialize

NAME = ("team_name", "player_name")
EXACT_JOIN_KEY = ["team_key", "form"]
PHONETIC_JOIN_KEY = ["team_key", "code"]


def _get_names_with_keys(deliveries: DataFrame) -> DataFrame:
    return materialize(with_match_keys(get_scoresheet_names(deliveries)))


def get_distinct_people(squad_index: DataFrame, join_key: list[str]) -> DataFrame:
    """Return a squad index's distinct people per ``EXACT_JOIN_KEY`` or ``PHONETIC_JOIN_KEY``."""
    return squad_index.select(*join_key, "person_id").distinct()


def find_exact_matches(
    deliveries: DataFrame, profiles: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each name's exact matches within its team, with a null ``person_id`` if unmatched."""
    people = materialize(
        get_distinct_people(
            build_squad_index(drop_null_ids(profiles), teams), EXACT_JOIN_KEY
        )
    )
    return left_join_many_to_many(
        _get_names_with_keys(deliveries), people, EXACT_JOIN_KEY
    ).select(*NAME, "person_id")


def find_phonetic_matches(
    deliveries: DataFrame, profiles: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each name's Soundex matches within its team, with a null ``person_id`` if unmatched."""
    people = materialize(
        get_distinct_people(
            build_squad_index(drop_null_ids(profiles), teams), PHONETIC_JOIN_KEY
        )
    )
    matched = left_join_many_to_many(
        _get_names_with_keys(deliveries), people, PHONETIC_JOIN_KEY
    )
    return matched.select(*NAME, "person_id", "code")


def resolve_names(
    deliveries: DataFrame, profiles: DataFrame, teams: DataFrame
) -> DataFrame:
    """Match names exactly with a phonetic fallback, recording the method in ``matched_by``."""
    squad_index = materialize(build_squad_index(drop_null_ids(profiles), teams))
    tiers = {
        "EXACT": (get_distinct_people(squad_index, EXACT_JOIN_KEY), EXACT_JOIN_KEY),
        "PHONETIC": (
            get_distinct_people(squad_index, PHONETIC_JOIN_KEY),
            PHONETIC_JOIN_KEY,
        ),
    }
    return join_with_fallback(_get_names_with_keys(deliveries), tiers).select(
        *NAME, "person_id", coalesce("tier", lit("NONE")).alias("matched_by")
    )


def _build_name_lookup(profiles: DataFrame) -> DataFrame:
    """Return the minimum ``person_id`` and an ``is_unique`` flag per team and normalized name."""
    return (
        build_squad_index(drop_null_ids(profiles))
        .groupBy(*EXACT_JOIN_KEY)
        .agg(
            F.min("person_id").alias("person_id"),
            (F.min("person_id") == F.max("person_id")).alias("is_unique"),
        )
    )


def join_name_lookup(
    names: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the minimum ``person_id`` exactly matching each team and name, and an ``is_unique`` flag.

    Each name joins to at most one row, even if several people share it.
    """
    joined = join_skewed(
        with_match_keys(names), _build_name_lookup(profiles), EXACT_JOIN_KEY, how
    )
    return joined.select(*names.columns, "person_id", "is_unique")


def with_unique_person(names: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep rows whose name has a single exact match within its team, and add that ``person_id``."""
    return join_name_lookup(names, profiles).filter("is_unique").drop("is_unique")


def compute_resolution_coverage(
    deliveries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count resolved, ambiguous and unmatched names per team, using exact matching."""
    return (
        join_name_lookup(get_scoresheet_names(deliveries), profiles, "left")
        .groupBy("team_name")
        .agg(
            count("*").alias("names"),
            count_if("is_unique").alias("resolved"),
            count_if(~col("is_unique")).alias("ambiguous"),
            count_if(isnull("is_unique")).alias("unmatched"),
        )
    )


def resolve_umpires(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each umpire's exact profile matches, with a null ``person_id`` if unmatched."""
    names = get_umpire_names(matches).withColumn("form", match_key("umpire"))
    people = get_umpire_name_variants(drop_null_ids(profiles)).distinct()
    return left_join_many_to_many(names, people, ["form"]).select(
        "umpire", "person_id", "full_name"
    )


def suggest_profiles(deliveries: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each name with no exact match, return all people at edit distance 1, across all teams."""
    raw_names = distinct_values(
        deliveries, [spec.name for spec in ROLE_SPECS], "written"
    )
    names = raw_names.select(
        match_key(without_marker("written")).alias("form")
    ).distinct()
    people = (
        get_player_name_variants(drop_null_ids(profiles))
        .select("form", "person_id")
        .distinct()
    )
    people = materialize(people.filter(col("form") != ""))
    unmatched = anti_join(names.filter(col("form") != ""), people, ["form"])
    fuzzy_matches = join_one_edit_apart(
        unmatched.toDF("player_name"),
        people.select("form").distinct(),
        "player_name",
        "form",
    )
    return (
        fuzzy_matches.join(people, "form").select("player_name", "person_id").distinct()
    )
