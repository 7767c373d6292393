"""Test the models on small inputs against hand-computed results."""

from matchmart.models import dimensions, points
from matchmart.models.deliveries import with_row_hash
from matchmart.models.facts import PLAYER_TEAM_COLUMNS, delivery_facts
from matchmart.people.roster import build_roster
from matchmart.quality.validation import quarantine_deliveries
from matchmart.schemas import (
    BALL_SCHEMA,
    DELIVERY_SCHEMA,
    MATCH_SCHEMA,
    PROFILE_SCHEMA,
    TEAM_RENAME_SCHEMA,
)
from matchmart.sources.extracts import read_extracts
from tests.support import (
    to_multiset,
    ball,
    create_df,
    match,
    profile,
    create_df_from_tuples,
)


def roster(spark, deliveries, profiles, rename_scoresheets=False, **match_overrides):
    matches_df = create_df(spark, MATCH_SCHEMA, match(**match_overrides))
    renames_df = create_df_from_tuples(
        spark,
        TEAM_RENAME_SCHEMA.toDDL(),
        [("New Alpha", "Alpha"), ("Aces", "New Alpha")],
    )
    roster_df = build_roster(
        create_df(spark, DELIVERY_SCHEMA, *deliveries),
        matches_df,
        create_df(spark, PROFILE_SCHEMA, *profiles),
        dimensions.teams(matches_df, renames_df),
        renames_df if rename_scoresheets else None,
    )
    return to_multiset(roster_df)


def test_points_table_breaks_ties_by_name_with_nulls_last(spark):
    winners = ["Alpha", "Alpha", "Beta", None, "Gamma", "Gamma", "Gamma"]
    points_df = points.compute_points_table(
        create_df(spark, MATCH_SCHEMA, *(match(winner=name) for name in winners))
    )
    expected = [(2020, "Gamma", 6, 1), (2020, "Alpha", 4, 2), (2020, "Beta", 2, 3)]
    assert to_multiset(points_df) == to_multiset([*expected, (2020, None, 2, 4)])
    assert to_multiset(points.get_top_teams(points_df)) == to_multiset(expected)


def test_roster_resolves_by_exact_then_phonetic_match(spark):
    deliveries = [
        ball(ball=1, batsman="J Roe", bowler="Ann Dae", fielder="K Lee (sub)"),
        ball(
            ball=2,
            batting_team="Beta",
            bowling_team="Alpha",
            batsman="J Roe",
            bowler="J Roe",
        ),
        ball(ball=3, batting_team="Beta", bowling_team="Alpha", bowler="J Roe"),
    ]
    profiles = [
        profile(id=1, full_name="John Roe"),
        profile(id=2, full_name="Jim Rowe"),
        profile(id=3, full_name="Anne Day", major_teams="['Beta']"),
        profile(
            id=4, full_name="Kim Lee", major_teams="['BETA']", bowling_style="Legbreak"
        ),
        profile(id=5, full_name="Uma Fair-Call", major_teams=None),
    ]
    assert roster(
        spark, deliveries, profiles, umpire1="U Fair-Call", umpire2="Nobody"
    ) == to_multiset(
        [
            (1, "Alpha", "J Roe", "John Roe", "BOWLER"),
            (3, "Beta", "Ann Dae", "Anne Day", "BOWLER"),
            (4, "Beta", "K Lee", "Kim Lee", "BOWLER"),
            (5, None, "U Fair-Call", "Uma Fair-Call", "UMPIRE"),
        ]
    )


def test_phonetic_match_fills_nulls_in_exact_match(spark):
    profiles = [profile(id=1, name="J Roe"), profile(id=2, full_name="Jim Rowe")]
    assert roster(spark, [ball(batsman="J Roe")], profiles) == to_multiset(
        (1, "Alpha", "J Roe", full_name, "BATSMAN") for full_name in (None, "Jim Rowe")
    )


def test_renamed_club_players_are_included_only_with_rename_scoresheets(spark):
    inputs = [ball(batting_team="New Alpha", batsman="J Roe")], [
        profile(full_name="John Roe")
    ]
    assert not roster(spark, *inputs, team1="New Alpha")
    assert roster(
        spark, *inputs, rename_scoresheets=True, team1="New Alpha"
    ) == to_multiset([(1, "Alpha", "J Roe", "John Roe", "BATSMAN")])


def test_resolves_chained_club_renames_in_scoresheets_and_profiles(spark):
    team_players = [("New Alpha", "J Roe"), ("Aces", "K Lee"), ("Alpha", "M Day")]
    profiles = [
        profile(id=1, full_name="John Roe", major_teams="['New Alpha']"),
        profile(id=2, full_name="Jim Rowe"),
        profile(id=3, full_name="Kim Lee"),
        profile(id=4, full_name="Max Day", major_teams="['ACES']"),
    ]
    deliveries = [ball(batting_team=team, batsman=name) for team, name in team_players]
    actual = roster(spark, deliveries, profiles, rename_scoresheets=True, team1="Aces")
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        [(1, "Alpha", "J Roe"), (3, "Alpha", "K Lee"), (4, "Alpha", "M Day")]
    )


def test_facts_resolve_season_and_person_only_when_unambiguous(spark):
    dismissal = ball(player_dismissed="a bat ", fielder="K Lee (sub)")
    names = ["Al Bat", "Al Mate", "Ann Mate"]
    profiles = [
        profile(id=person_id, full_name=name) for person_id, name in enumerate(names)
    ]
    profiles += [
        profile(id=3, name="K Lee", major_teams="['Beta']"),
        profile(id=4, name="B Ball"),
    ]
    matches = [match(), match(season=None), match(id=2), match(id=2, season=2021)]
    facts_df = delivery_facts(
        create_df(
            spark,
            DELIVERY_SCHEMA,
            dismissal,
            dismissal,
            ball(match_id=2, batting_team=None),
        ),
        create_df(spark, MATCH_SCHEMA, *matches),
        create_df(spark, PROFILE_SCHEMA, *profiles),
    )
    assert to_multiset(
        facts_df, "season", *(f"{name}_id" for name in PLAYER_TEAM_COLUMNS)
    ) == to_multiset([(2020, 0, None, None, 0, 3), (None,) * 6])


def test_every_distinct_delivery_is_either_valid_or_quarantined(
    spark, warehouse, sample_folder
):
    deliveries_df, matches_df = read_extracts(
        spark, sample_folder, "deliveries", "match_info"
    )
    quarantine_deliveries(warehouse, deliveries_df, matches_df)
    quarantined_df = warehouse.deliveries_quarantine.read().drop("broken_rules")
    stored_df = warehouse.valid_deliveries.read().union(quarantined_df)
    distinct_df = deliveries_df.select(*BALL_SCHEMA.names).distinct()
    assert (
        stored_df.count() == distinct_df.count()
        and distinct_df.subtract(stored_df).isEmpty()
    )
