"""Test that each load overwrites its raw table atomically and independently of other loads."""

import csv
import io
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from matchmart.plans import load, mart
from matchmart.plans.run import DONE, FAILED, Run
from matchmart.sources.csv_records import CsvFormat
from matchmart.sources.databases import ParquetTable
from matchmart.storage.table import SchemaMismatchError
from tests.support import (
    DAY1,
    DAY2,
    to_multiset,
    ball,
    with_failing_task,
    settings,
    write_extracts,
    write_files,
)

EXPECTED_LOAD_REPORT = to_multiset(
    [("deliveries", 2, 0), ("match_info", 1, 1), ("players_info", 2, 1)]
)


class FailingSourceTable(ParquetTable):
    """A source table that simulates a connection failure partway through a read."""

    def read(self, spark, schema):
        return with_failing_task(super().read(spark, schema))


@pytest.fixture
def sources(tmp_path) -> load.Sources:
    # One JSON file and one CSV line are intentionally malformed.
    match_files = {"good.json": '[{"id": 1}]', "bad.json": "[{"}
    lines = [
        ",ID,Full name,BOWLING_List A_SR,Cap no",
        '0,7,"Roe, Jon",-,12',
        "1,8,NA",
        '2,9,"Cut',
    ]
    player_files = {"a.csv": "\n".join(lines)}
    extracts_folder = write_extracts(tmp_path, {"deliveries": [ball()] * 2})
    return load.Sources(
        ParquetTable(f"{extracts_folder}/deliveries.parquet"),
        write_files(tmp_path / "matches", match_files),
        write_files(tmp_path / "players", player_files),
    )


def test_reload_overwrites_previous_load(warehouse, sources):
    for run_time in (DAY1, DAY2):
        load.load_sources(Run(warehouse, run_time), sources)
    assert to_multiset(load.build_load_report(warehouse)) == EXPECTED_LOAD_REPORT
    assert to_multiset(warehouse.deliveries.read(), "elt_update_ts") == to_multiset(
        [(DAY2,), (DAY2,)]
    )
    profiles = to_multiset(
        warehouse.players_info.read(), "row_id", "id", "full_name", "bowling_list_a_sr"
    )
    assert profiles == to_multiset([(0, 7, "Roe, Jon", "-"), (1, 8, None, None)])
    rejected_rows = to_multiset(warehouse.players_info_rejects.read())
    assert rejected_rows == to_multiset([("a.csv", 4, "unclosed quote", '2,9,"Cut')])
    assert to_multiset(
        warehouse.players_info.read(), "other_fields.cap_no"
    ) == to_multiset(zip(["12", None]))


def test_same_name_files_use_own_headers_and_invalid_files_are_reported(
    warehouse, sources
):
    files = {
        "day=1/p.csv": "NAME,COUNTRY\nAl,Peru",
        "day=2/p.csv": "COUNTRY,NAME\nFiji,Bo",
    }
    files |= {
        "empty.csv": "",
        "clash.csv": "Full name,Full-name",
        "both.csv": "ID,id\n1,1\n2,2",
    }
    load.load_matches(warehouse, sources.matches)
    load.load_players(
        warehouse, write_files(Path(sources.players).with_name("days"), files)
    )
    profiles = to_multiset(warehouse.players_info.read(), "name", "country")
    assert profiles == to_multiset([("Al", "Peru"), ("Bo", "Fiji")])
    assert to_multiset(
        load.build_load_report(warehouse, ["players_info"])
    ) == to_multiset([("players_info", 2, 2)])
    assert to_multiset(load.build_reject_report(warehouse)) == to_multiset(
        [
            ("match_info", "bad.json", "not a complete array of objects", 1),
            ("players_info", "empty.csv", "no header", 1),
            ("players_info", "clash.csv", "colliding column names", 1),
            ("players_info", "both.csv", "colliding column names", 2),
        ]
    )


def test_infers_columns_from_csv_headers(warehouse, tmp_path):
    files = {
        "a.csv": "ID,write,a.b (c),\n1,x,?\n2,x,NA",
        "b.csv": "id,file name",
        "c.csv": "z,Z",
    }
    csv_format = CsvFormat(
        StructType.fromDDL("id int"), ["?"], columns_from_headers=True
    )
    load.load_players(warehouse, write_files(tmp_path / "players", files), csv_format)
    raw_df = warehouse.players_info.read()
    assert raw_df.columns == ["a.b_(c)", "file_name", "id", "write"]
    assert to_multiset(raw_df) == to_multiset(
        [(None, None, 1, "x"), ("NA", None, 2, "x")]
    )
    assert to_multiset(load.build_column_report(warehouse)) == to_multiset(
        zip(raw_df.columns, [1, 1, 2, 1], [1, 0, 2, 2], [1, 2, 0, 0], [1, 0, 2, 1])
    )


def test_preserves_quoted_newlines_across_input_splits(spark, warehouse, tmp_path):
    values = ["a\nb", "c\r\n\r\n", '"\n",\n""', "\r", " plain\\ ", "\n"]
    records = list(enumerate(values * 50))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "name"), *records])
    folder = write_files(
        tmp_path / "players", {"a.csv": buffer.getvalue() + '1,"cut\noff'}
    )
    csv_format = CsvFormat(StructType.fromDDL("id int, name string"), multiline=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        load.load_players(warehouse, folder, csv_format)
    assert to_multiset(warehouse.players_info.read(), "id", "name") == to_multiset(
        records
    )
    rejected_rows = to_multiset(
        warehouse.players_info_rejects.read(), "reject_reason", "rejected_line"
    )
    assert rejected_rows == to_multiset([("unclosed quote", '1,"cut\noff')])


def test_load_failure_skips_models_but_not_other_loads(warehouse, sources, tmp_path):
    run = Run(warehouse, DAY1)
    with pytest.raises(ExceptionGroup):
        mart.run_pipeline(run, replace(sources, matches=str(tmp_path / "missing")))
    assert run.states() == {
        "deliveries": DONE,
        "match_info": FAILED,
        "players_info": DONE,
    }

    load.load_sources(run, sources, only=["match_info"])
    assert to_multiset(load.build_load_report(warehouse)) == EXPECTED_LOAD_REPORT
    assert len(run.history("deliveries")) == 2


def test_failed_reads_leave_raw_tables_unchanged(warehouse, sources, tmp_path):
    load.load_sources(Run(warehouse, DAY1), sources)
    missing_path = str(tmp_path / "missing")
    failing_sources = load.Sources(
        FailingSourceTable(sources.deliveries.path), missing_path, missing_path
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        load.load_sources(Run(warehouse, DAY2), failing_sources)
    assert len(exc_info.value.exceptions) == 3
    assert to_multiset(load.build_load_report(warehouse)) == EXPECTED_LOAD_REPORT
    assert to_multiset(warehouse.deliveries.read(), "elt_update_ts") == to_multiset(
        [(DAY1,), (DAY1,)]
    )


def test_staging_table_with_schema_mismatch_is_not_published(warehouse, sources):
    load.load_deliveries(Run(warehouse, DAY1), sources.deliveries)
    warehouse.deliveries_stage.replace(warehouse.deliveries.read().drop("fielder"))
    with pytest.raises(SchemaMismatchError):
        warehouse.deliveries.replace_from_stage()
    assert "fielder" in warehouse.deliveries.read().columns


def test_rejects_unknown_step_name(warehouse, sources):
    with pytest.raises(ValueError, match="matches"):
        load.load_sources(Run(warehouse, DAY1), sources, only=["matches"])
