"""Test job idempotency, failure recovery, partial runs and incremental refreshes."""

import pytest
from matchmart.plans import history, mart
from matchmart.plans.drift import measure_drift
from matchmart.plans.drill import run_with_injected_failures
from matchmart.plans.publish import Publication
from matchmart.plans.run import DONE, FAILED, STARTED, Run
from matchmart.schemas import DELIVERY_SCHEMA, MATCH_SCHEMA, PROFILE_SCHEMA
from matchmart.storage.warehouse import Warehouse
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    to_multiset,
    ball,
    with_failing_task,
    create_df,
    match,
    profile,
)


def extracts(spark, deliveries=(), matches=(), profiles=()) -> dict:
    return {
        "deliveries": create_df(spark, DELIVERY_SCHEMA, *deliveries),
        "match_info": create_df(spark, MATCH_SCHEMA, *matches),
        "players_info": create_df(spark, PROFILE_SCHEMA, *profiles),
    }


@pytest.fixture
def raw(spark) -> dict:
    matches = [match(), match(), match(id=None, team2=None)]
    profiles = [profile(full_name="Al Bat"), profile(id=None)]
    return extracts(spark, [ball(), ball(), ball(match_id=None)], matches, profiles)


def snapshot_warehouse(warehouse) -> dict:
    return {
        name: to_multiset(table.read())
        for name, table in warehouse.tables().items()
        if table.exists()
    }


def test_layers_build_separately_and_rebuild_is_idempotent(warehouse, raw):
    mart.build_models(Run(warehouse, DAY1), only=mart.CDC_LAYER, extracts=raw)
    assert set(snapshot_warehouse(warehouse)) == set(mart.CDC_LAYER)
    mart.build_models(Run(warehouse, DAY1), only=mart.MART_LAYER)
    snapshot = snapshot_warehouse(warehouse)
    assert set(snapshot) == set(mart.MODELS) and all(snapshot.values())

    mart.build_models(Run(warehouse, DAY2), extracts=raw)
    assert snapshot_warehouse(warehouse) == snapshot
    mart.build_game_player(warehouse, mart.Options(append_roster=True))
    assert (
        to_multiset(warehouse.game_player.read())
        == snapshot["game_player"] + snapshot["game_player"]
    )


def test_cdc_failure_skips_mart_layer(warehouse, raw):
    run = Run(warehouse, DAY1)
    with pytest.raises(ExceptionGroup):
        mart.build_models(
            run, extracts=raw | {"match_info": with_failing_task(raw["match_info"])}
        )
    assert set(run.states()) == set(mart.CDC_LAYER)
    assert set(snapshot_warehouse(warehouse)) == {"deliveries_cdc", "players_info_cdc"}


def test_model_failure_skips_only_downstream_models(warehouse, raw):
    run = Run(warehouse, DAY1)
    models = ["players_info_cdc", "person", "team", "game_player"]
    with pytest.raises(ExceptionGroup):
        mart.build_models(run, only=models, extracts=raw)
    assert run.states() == {"players_info_cdc": DONE, "person": DONE, "team": FAILED}


def test_resumed_run_retries_only_interrupted_step(warehouse, raw):
    def run_job(run: Run) -> None:
        mart.build_models(run, only=["match_info_cdc", "game"], extracts=raw)

    run_with_injected_failures(run_job, warehouse, DAY1, ["game"])
    assert Run(warehouse, DAY1).history("match_info_cdc") == [STARTED, DONE]
    assert Run(warehouse, DAY1).history("game") == [STARTED, STARTED, DONE]
    assert to_multiset(warehouse.game.read(), "match_id") == to_multiset(
        zip([1, 1, None])
    )


def test_published_tables_reflect_latest_build_per_target(spark, tmp_path):
    for target, run_time in [("dev", DAY1), ("prod", DAY2), ("dev", DAY3)]:
        run = Run(
            Warehouse.of_target(spark, str(tmp_path), target),
            run_time.replace(microsecond=5),
        )
        options = mart.Options(publication=Publication("cricket", target))
        raw_extracts = extracts(spark, matches=[match(id=run_time.day)])
        mart.build_models(run, options, ["match_info_cdc", "game"], raw_extracts)

    client_session = spark.newSession()
    assert to_multiset(
        client_session.table("cricket_prod_modelled.game"), "match_id"
    ) == to_multiset([(2,)])
    for name in ("raw.match_info_cdc", "modelled.game"):
        published_df = client_session.table(f"cricket_dev_{name}")
        stored_df = run.warehouse.tables()[name.split(".")[1]].read()
        assert published_df.dtypes == stored_df.dtypes and to_multiset(
            published_df
        ) == to_multiset(stored_df)


def test_drift_reports_updates_and_deletes_without_modifying_warehouse(
    spark, warehouse, raw
):
    mart.build_models(Run(warehouse, DAY1), extracts=raw)
    snapshot = snapshot_warehouse(warehouse)
    updated_extracts = raw | {
        "players_info": create_df(spark, PROFILE_SCHEMA, profile(full_name="Alan Bat"))
    }
    drift = {
        row[0]: row[1:]
        for row in measure_drift(warehouse, extracts=updated_extracts).collect()
    }
    assert (drift["person"], drift["game_player"]) == ((2, 1, 2, 1), (1, 1, 1, 1))
    assert drift["game"] == (3, 3, 0, 0) and snapshot_warehouse(warehouse) == snapshot


def test_history_quarantines_ambiguous_profiles_and_is_idempotent(
    spark, warehouse, raw
):
    profiles = [
        profile(),
        profile(),
        profile(id=2),
        profile(id=2, name="Other"),
        profile(id=None),
    ]
    warehouse.players_info.replace(create_df(spark, PROFILE_SCHEMA, *profiles))
    warehouse.match_info.replace(raw["match_info"])
    for _ in range(2):
        history.update_history_tables(Run(warehouse, DAY1))
    assert to_multiset(warehouse.profiles.read(), "id") == to_multiset([(1,)])
    assert to_multiset(
        warehouse.profiles_quarantine.read(), "id", "reason"
    ) == to_multiset(
        [(2, "conflicting key"), (2, "conflicting key"), (None, "null key")]
    )
    assert to_multiset(
        warehouse.match_versions.read(), "id", "valid_to"
    ) == to_multiset([(1, None)])
    assert to_multiset(warehouse.points_history.read()) == to_multiset(
        [(DAY1, 2020, "Alpha", 6)]
    )
