"""End-to-end CLI tests, from source files to query results."""

import json

import pytest

from matchmart.cli import main
from tests.support import (
    to_multiset,
    ball,
    match,
    write_extracts,
    write_files,
    write_sqlite,
)


def test_daily_pipeline_end_to_end(spark, warehouse, tmp_path, capsys):
    profiles_csv = ",ID,Full name,Major teams\n0,7,Al Bat,\"['Alpha,', 'Gamma']\""
    sources = {
        "deliveries": write_sqlite(tmp_path / "scores.sqlite", [ball(total_runs=4)]),
        "matches": write_files(tmp_path / "matches", {"a.json": json.dumps([match()])}),
        "players": write_files(tmp_path / "players", {"a.csv": profiles_csv}),
    }
    options = [f"--{name}={location}" for name, location in sources.items()]
    main(["run", warehouse.root, "--time", "2025-01-01", *options])
    main(["load", warehouse.root, *options, "--only", "match_info"])
    main(["build", warehouse.root, "--full-refresh", "--only", "game"])
    main(["refresh", warehouse.root, "--only", "innings_totals"])
    main(["history", warehouse.root, "--only", "points_history"])
    main(["facts", warehouse.root])
    assert to_multiset(
        warehouse.delivery_facts.read(), "season", "batsman_id"
    ) == to_multiset([(2020, 7)])
    main(["check", warehouse.root])
    assert to_multiset(
        warehouse.deliveries_quarantine.read(), "broken_rules"
    ) == to_multiset([("bad_runs",)])

    query = """
        SELECT full_name, role, runs, total_points
        FROM game_player JOIN season USING (team_name) JOIN scorecard ON batting_team = team_name
    """
    main(["sql", warehouse.root, query, "--output", str(tmp_path / "answer")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "answer"))) == to_multiset(
        [("Al Bat", "BATSMAN", 4, 2)]
    )

    capsys.readouterr()
    main(["status", warehouse.root, "2025-01-01"])
    assert capsys.readouterr().out.count(" done\n") == 13
    main(["obsolete", warehouse.root])
    assert f"{warehouse.game.path}/write=00000001\n" in capsys.readouterr().out


def test_streams_json_files_from_folder(spark, warehouse, tmp_path, capsys):
    for filename, city in [("b.json", "Newport"), ("a.json", "Oldport")]:
        input_dir = write_files(
            tmp_path / "inbox", {filename: json.dumps([match(city=city)], indent=2)}
        )
        main(["stream", warehouse.root, "matches", input_dir])
    main(["compact", warehouse.root])
    main(["sql", warehouse.root, "SELECT city FROM live_matches"])
    stdout = capsys.readouterr().out
    assert "Newport" in stdout and "Oldport" not in stdout


def test_prints_predefined_query_result(spark, tmp_path, capsys):
    main(
        [
            "query",
            "head_to_head_records",
            write_extracts(tmp_path, {"match_info": [match()]}),
        ]
    )
    assert "|Alpha |Beta  |1" in capsys.readouterr().out


def test_rejects_unknown_step():
    with pytest.raises(SystemExit):
        main(["build", "anywhere", "--only", "scorcard"])
