"""Evaluate the ML models on held-out data."""

import pytest
from pyspark.sql.functions import avg, col, crc32, expr, lit, log, when

from matchmart.functions.names import without_marker
from matchmart.learning import queries, sql
from matchmart.learning.innings import chase_chances, forecast_totals
from matchmart.learning.linear import is_held_out
from matchmart.learning.name_matcher import score_reviews
from matchmart.learning.roster import PAIR_KEY, resolve_roster
from matchmart.operators.joins import semi_join
from matchmart.people.queries import resolve_names_with_fallback
from matchmart.people.resolution import NAME
from matchmart.schemas import DELIVERY_SCHEMA, NAME_REVIEW_SCHEMA, PROFILE_SCHEMA
from matchmart.sources.extracts import read_extract, read_extracts
from tests.support import (
    assert_equals_sql,
    to_multiset,
    ball,
    create_df,
    profile,
    connect_duckdb,
)

# Maps each query to its prediction columns and the reference SQL for its remaining columns.
ML_QUERIES = {
    queries.learned_name_matcher: (["match_probability"], sql.SCORED_REVIEWS),
    queries.learned_roster_resolution: (
        ["confidence", "person_id", "candidates"],
        sql.ROSTER_NAMES,
    ),
    queries.chase_win_probability: (["win_probability"], sql.CHASE_STATES),
    queries.first_innings_forecast: (
        ["predicted_runs"],
        sql.FIRST_INNINGS_AT_TEN_OVERS,
    ),
}


def mean_squared_error(errors) -> float:
    return (errors**2).mean()


@pytest.mark.parametrize("query", ML_QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("extracts", ["awkward", "empty"])
def test_every_row_has_valid_prediction(spark, request, extracts, query):
    folder, (prediction_cols, reference_sql) = (
        request.getfixturevalue(f"{extracts}_folder"),
        ML_QUERIES[query],
    )
    result_df = query(spark, folder)
    prediction = col(prediction_cols[0])
    assert_equals_sql(result_df.drop(*prediction_cols), folder, reference_sql)
    is_forecast = query is queries.first_innings_forecast
    is_valid = (
        prediction.between(col("runs_at_10"), 1000)
        if is_forecast
        else prediction.between(0, 1)
    )
    assert result_df.where(is_valid).count() == result_df.count()


def test_name_matcher_auc_on_held_out_pairs(spark, large_folder):
    labels_df = read_extract(spark, large_folder, "name_reviews").select(
        "review_id", "is_same"
    )
    scored_df = queries.learned_name_matcher(spark, large_folder).join(
        labels_df, "review_id"
    )
    pairs_pdf = scored_df.where("held_out").toPandas()
    positive_ranks = pairs_pdf.match_probability.rank()[pairs_pdf.is_same == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(pairs_pdf) - len(positive_ranks)
    )
    assert auc >= 0.9


def test_chase_win_probability_beats_base_rate(spark, large_folder):
    outcomes_pdf = connect_duckdb(large_folder).sql(sql.CHASE_OUTCOMES).df()
    states_pdf = (
        queries.chase_win_probability(spark, large_folder)
        .toPandas()
        .merge(outcomes_pdf)
    )
    base_rate = (
        states_pdf[~states_pdf.held_out].groupby("match_id").succeeded.first().mean()
    )
    holdout_pdf = states_pdf[states_pdf.held_out]
    brier_score = mean_squared_error(
        holdout_pdf.win_probability - holdout_pdf.succeeded
    )
    assert brier_score <= 0.75 * mean_squared_error(base_rate - holdout_pdf.succeeded)


def test_first_innings_forecast_beats_mean_baseline(spark, large_folder):
    innings_pdf = queries.first_innings_forecast(spark, large_folder).toPandas()
    train_mean = innings_pdf[~innings_pdf.held_out].final_runs.mean()
    holdout_pdf = innings_pdf[innings_pdf.held_out]
    rmse = (
        mean_squared_error(holdout_pdf.predicted_runs - holdout_pdf.final_runs) ** 0.5
    )
    assert rmse <= 0.8 * mean_squared_error(train_mean - holdout_pdf.final_runs) ** 0.5


def test_learned_roster_beats_phonetic_fallback_on_held_out_labels(spark, large_folder):
    tables = "deliveries", "players_info", "name_reviews", "team_renames"
    deliveries_df, profiles_df, reviews_df, renames_df = read_extracts(
        spark, large_folder, *tables
    )
    reviews_df = reviews_df.withColumn("player_name", without_marker("player_name"))
    in_holdout = crc32("player_name") % 5 == 0
    holdout_df = reviews_df.where(in_holdout).join(
        profiles_df, col("person_id") == col("id"), "left_semi"
    )

    def compute_accuracy(resolved_df) -> float:
        """Return accuracy on held-out reviews with a scoresheet name and an existing profile."""
        predicted_df = resolved_df.select(*PAIR_KEY, lit(1).alias("chosen"))
        labeled_df = (
            semi_join(holdout_df, resolved_df, NAME)
            .join(predicted_df, PAIR_KEY, "left")
            .fillna(0)
        )
        return labeled_df.agg(
            avg((col("chosen") == col("is_same")).cast("int"))
        ).first()[0]

    accuracy = compute_accuracy(
        resolve_roster(
            deliveries_df, profiles_df, reviews_df.where(~in_holdout), renames_df
        )
    )
    assert accuracy >= 0.95
    assert accuracy > compute_accuracy(resolve_names_with_fallback(spark, large_folder))


@pytest.mark.parametrize(
    "model, shown", [(chase_chances, "over <= 10"), (forecast_totals, "true")]
)
def test_no_leakage_from_later_overs_of_held_out_matches(
    spark, sample_folder, model, shown
):
    deliveries_df = read_extract(spark, sample_folder, "deliveries")
    inning = 2 if model is chase_chances else 1
    is_later_over = (
        is_held_out("match_id") & (col("inning") == inning) & (col("over") > 10)
    )
    perturbed_df = deliveries_df.withColumn(
        "total_runs", when(is_later_over, 6).otherwise(col("total_runs"))
    )
    before, after = (
        [row[-1] for row in sorted(model(df).where(shown).collect())]
        for df in (deliveries_df, perturbed_df)
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_no_leakage_from_held_out_labels(spark, sample_folder):
    reviews_df, profiles_df = read_extracts(
        spark, sample_folder, "name_reviews", "players_info"
    )
    flipped_label = when(is_held_out("review_id"), 1 - col("is_same")).otherwise(
        col("is_same")
    )
    before, after = (
        [
            row.match_probability
            for row in sorted(score_reviews(df, profiles_df).collect())
        ]
        for df in (reviews_df, reviews_df.withColumn("is_same", flipped_label))
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_reviews_disambiguate_profiles_with_same_name(spark):
    profiles = [profile(id=person_id, full_name="John Roe") for person_id in (1, 2)]
    name_key = {"team_name": "Alpha", "player_name": "J Roe"}
    reviews = [
        name_key | {"review_id": n, "person_id": n, "is_same": n - 1} for n in (1, 2)
    ]
    resolved_df = resolve_roster(
        create_df(spark, DELIVERY_SCHEMA, ball(batsman="J Roe")),
        create_df(spark, PROFILE_SCHEMA, *profiles),
        create_df(spark, NAME_REVIEW_SCHEMA, *reviews),
        None,
    )
    assert to_multiset(resolved_df, "player_name", "person_id") == to_multiset(
        [("J Roe", 2), ("B Ball", None)]
    )


def test_common_surname_does_not_generate_all_candidate_pairs(spark):
    middle_initials = dict(enumerate(letter * 2 for letter in "ABCDEFGH"))
    profiles = [
        profile(id=n, full_name=f"Jon {a} {b} Roe")
        for n, (a, b) in middle_initials.items()
    ]
    deliveries = [
        ball(batsman=f"J{initials} Roe", bowler=None)
        for initials in middle_initials.values()
    ]
    input_dfs = create_df(spark, DELIVERY_SCHEMA, *deliveries), create_df(
        spark, PROFILE_SCHEMA, *profiles
    )
    resolved_df = resolve_roster(*input_dfs, create_df(spark, NAME_REVIEW_SCHEMA), None)
    assert to_multiset(resolved_df, "candidates") == to_multiset(
        [(1,)] * len(middle_initials)
    )


def test_adding_profiles_does_not_remove_candidates(spark):
    jonathan = profile(full_name="Jonathan Roe")
    james = profile(id=2, full_name="James Roe")
    renamed_profile = profile(full_name="Some One", country="Fiji")
    no_club_profiles = [
        profile(id=person_id, name="Jonny Roe", major_teams=None)
        for person_id in (3, 4)
    ]
    deliveries_df = create_df(spark, DELIVERY_SCHEMA, ball(batsman="Jonny Roe"))
    for profiles, expected_count in [
        ([jonathan], 1),
        ([jonathan, james, renamed_profile, *no_club_profiles], 4),
    ]:
        profiles_df = create_df(spark, PROFILE_SCHEMA, *profiles)
        reviews_df = create_df(spark, NAME_REVIEW_SCHEMA)
        jonny_row, unmatched_row = sorted(
            resolve_roster(deliveries_df, profiles_df, reviews_df, None).collect()
        )
        assert jonny_row.candidates == expected_count
        assert unmatched_row.candidates == 0 and unmatched_row.confidence < 1


def test_initial_and_surname_match_profile_from_another_club(spark):
    deliveries_df = create_df(
        spark, DELIVERY_SCHEMA, ball(batsman="J Roe", bowler=None)
    )
    profiles_df = create_df(
        spark, PROFILE_SCHEMA, profile(full_name="John Roe", major_teams="['Gamma']")
    )
    resolved_df = resolve_roster(
        deliveries_df, profiles_df, create_df(spark, NAME_REVIEW_SCHEMA), None
    )
    assert to_multiset(resolved_df, "person_id", "candidates") == to_multiset([(1, 1)])


def test_each_candidate_with_same_spelling_is_scored_once(spark, monkeypatch):
    club_log_odds = log(when(col("in_club"), 8.0).otherwise(2.0))
    monkeypatch.setattr(
        "matchmart.learning.roster.learn_log_odds", lambda reviews_df: club_log_odds
    )
    profiles = [
        profile(id=1, full_name="John Roe"),
        profile(id=2, full_name="Jim Roe", major_teams=None),
        profile(id=3, full_name="Joe Roe", major_teams="['Delta']", country="Fiji"),
        profile(id=4, full_name="Jay Roe", major_teams="['Delta']", country="Fiji"),
        profile(id=5, name="JRoe", major_teams=None),
    ]
    deliveries = [
        ball(batting_team=team, batsman="J Roe", bowler=None)
        for team in ("Alpha", "Beta", "Gamma")
    ]
    negative_review = dict(
        review_id=1, team_name="Gamma", player_name="J Roe", person_id=3, is_same=0
    )
    input_dfs = create_df(spark, DELIVERY_SCHEMA, *deliveries), create_df(
        spark, PROFILE_SCHEMA, *profiles
    )
    resolved_rows = sorted(
        resolve_roster(
            *input_dfs, create_df(spark, NAME_REVIEW_SCHEMA, negative_review), None
        ).collect()
    )
    assert [(row.person_id, row.candidates) for row in resolved_rows] == [
        (1, 5),
        (3, 5),
        (4, 5),
    ]
    assert [row.confidence for row in resolved_rows] == pytest.approx(
        [8 / 17, 2 / 11, 2 / (9 + 2 / 49)]
    )


def test_roster_confidence_is_calibrated_on_held_out_labels(spark, large_folder):
    reviews_df, profiles_df = read_extracts(
        spark, large_folder, "name_reviews", "players_info"
    )
    confirmed_df = reviews_df.where(is_held_out("review_id") & (col("is_same") == 1))
    labels_df = confirmed_df.join(
        profiles_df.select("id").distinct(), expr("id = person_id"), "left"
    )
    labels_df = labels_df.select(
        "team_name", without_marker("player_name").alias("player_name"), "id"
    )
    labeled_df = queries.learned_roster_resolution(spark, large_folder).join(
        labels_df, list(NAME)
    )
    results_pdf = labeled_df.selectExpr(
        "person_id <=> id AS right", "confidence"
    ).toPandas()
    assert len(results_pdf) >= 200 and results_pdf.right.mean() >= 0.9
    assert results_pdf.confidence.mean() == pytest.approx(
        results_pdf.right.mean(), abs=0.05
    )
    is_confident = results_pdf.confidence >= 0.9
    assert (
        results_pdf[is_confident].right.mean()
        >= 0.95
        > results_pdf[~is_confident].right.mean()
    )
