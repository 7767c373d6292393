"""Tests for reports and data quality checks using small inputs and hand-computed results."""

from datetime import date

import pytest

from matchmart.catalog import get_all_queries
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    to_multiset,
    ball,
    match,
    profile,
    write_extracts,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_extracts(tmp_path, tables)
    )


def test_calendar_parses_both_date_formats_and_flags_invalid_dates(run):
    dates = ["2020-02-29", " 01/05/20", "30/02/20", None, "31/12/19"]
    calendar_df = run(
        "match_calendar", match_info=[match(date=date_str) for date_str in dates]
    )
    assert to_multiset(calendar_df, "match_date", "status") == to_multiset(
        [(date(2020, 2, 29), "OK"), (date(2020, 5, 1), "OK"), (None, "UNREADABLE")]
        + [(None, "MISSING"), (date(2019, 12, 31), "OUTSIDE_SEASON")]
    )


def test_bowling_totals_combine_name_variants_and_exclude_byes_and_run_outs(run):
    balls = [
        *[ball(ball=1, batsman_runs=4)] * 2,
        ball(ball=2, wide_runs=1),
        ball(ball=3, bye_runs=2, dismissal_kind="run out"),
        ball(match_id=2, bowler="Bo Ball", dismissal_kind="lbw"),
    ]
    bowler = profile(id=7, full_name="Bo Ball", major_teams="['Beta']")
    totals_df = run("person_bowling_totals", deliveries=balls, players_info=[bowler])
    columns = (
        "person_id",
        "balls",
        "runs_conceded",
        "wickets",
        "matches",
        "spellings",
        "economy",
    )
    assert to_multiset(totals_df, *columns) == to_multiset([(7, 3, 5, 1, 2, 2, 10.0)])


def test_award_counts_exclude_duplicates_and_names_matching_both_teams(run):
    awards = [
        (1, 2019, "J Roe"),
        (1, 2019, "J Roe"),
        (2, 2021, "Jo Roe"),
        (3, 2022, "K Lee"),
    ]
    matches = [
        match(id=match_id, season=year, player_of_match=name)
        for match_id, year, name in awards
    ]
    players = [(1, "Jo Roe", "Beta"), (2, "Kim Lee", "Alpha"), (3, "Kai Lee", "Beta")]
    profiles = [
        profile(id=player_id, full_name=name, major_teams=f"['{team}']")
        for player_id, name, team in players
    ]
    award_counts_df = run(
        "player_of_match_awards", match_info=matches, players_info=profiles
    )
    assert to_multiset(award_counts_df) == to_multiset([(1, 2, 2019, 2021)])


def test_detects_gaps_in_ball_and_over_numbering(run):
    positions = [(1, 1), (1, 2), (2, 1), (2, 4), (2, 4), (5, 1), (6, 1)]
    gaps_df = run(
        "delivery_numbering_gaps",
        deliveries=[ball(over=o, ball=b) for o, b in positions],
    )
    assert to_multiset(gaps_df) == to_multiset(
        [(1, 1, 2, 2, False), (1, 1, 5, 0, True)]
    )


def test_new_delivery_is_missed_only_if_no_timestamp_exceeds_watermark(run):
    updates = [(1, DAY1), (2, DAY1), (3, DAY2), (4, DAY3), (5, DAY1), (5, DAY3)]
    missed_df = run(
        "watermark_missed_deliveries",
        deliveries_prev=[ball(ball=1, elt_update_ts=DAY2)],
        deliveries=[
            ball(ball=ball_no, elt_update_ts=timestamp)
            for ball_no, timestamp in updates
        ],
    )
    assert to_multiset(missed_df, "ball") == to_multiset(zip([2, 3]))


def test_player_changes_are_classified_by_id_only(run):
    previous = [profile(id=1), profile(id=2)]
    current = [profile(id=2, name="Edit"), profile(id=3)]
    changes_df = run(
        "classify_player_changes", players_info_prev=previous, players_info=current
    )
    assert to_multiset(
        changes_df, "target_id", "source_id", "change_indicator"
    ) == to_multiset([(1, None, "DELETE"), (2, 2, "NO_CHANGE"), (None, 3, "INSERT")])


def test_match_updates_are_listed_by_field_unless_id_is_ambiguous(run):
    current = [
        match(season=2021, winner=None),
        match(id=2, city="A"),
        match(id=2, city="B"),
    ]
    updates_df = run(
        "uncaptured_match_updates",
        match_info_prev=[match(), match(id=2)],
        match_info=current,
    )
    assert to_multiset(updates_df) == to_multiset(
        [(1, "season", "2020", "2021"), (1, "winner", "Alpha", None)]
    )


def test_mart_integrity_checks_count_primary_and_foreign_key_violations(run):
    matches = [match(), match(), match(id=2, winner="Gamma")]
    checks_df = run(
        "mart_integrity_checks", match_info=matches, players_info=[profile(id=None)]
    )
    assert to_multiset(checks_df.filter("failing_rows > 0")) == to_multiset(
        [
            ("game", "match_id", "unique", 2),
            ("person", "person_id", "not null", 1),
            ("game", "match_winner", "in team", 1),
            ("points_table_season", "team_name", "in team", 1),
        ]
    )


def test_wicket_ball_counts_toward_the_partnership_it_ends(run):
    balls = [ball(total_runs=4), ball(over=2, total_runs=1, dismissal_kind="run out")]
    partnerships_df = run(
        "batting_partnerships", deliveries=[*balls, ball(over=2, ball=2, total_runs=6)]
    )
    assert to_multiset(partnerships_df) == to_multiset(
        [(1, 1, 1, 5, 2, 1, 2, False), (1, 1, 2, 6, 1, 2, 2, True)]
    )
