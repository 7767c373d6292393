"""Tests for atomic table writes and the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from matchmart.operators.broadcasts import IdSet
from matchmart.storage.files import HadoopDirectory
from matchmart.storage.scratch import CHECKPOINT_DIR_KEY, get_shared_dir
from matchmart.storage.table import KeyedTable, SchemaMismatchError, Table
from tests.support import (
    DAY1,
    DAY2,
    to_multiset,
    with_failing_task,
    track_rows_scanned,
    create_df_from_tuples,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df_from_tuples(spark, "id int, value string", values)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"))


def test_first_write_creates_table_even_when_empty(table, rows):
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows())
    assert table.read().columns == ["id", "value"] and table.read().isEmpty()


def test_replace_from_same_table_keeps_previous_snapshot_readable(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert to_multiset(table.read()) == to_multiset([(2, "b")])
    assert to_multiset(snapshot_df) == to_multiset([(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "write", [KeyedTable.replace, KeyedTable.append, KeyedTable.merge]
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, write):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="broken off"):
        write(table, with_failing_task(rows((1, "b"), (2, "c"))))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_read_ignores_uncommitted_files(table, rows):
    table.append(rows((1, "a")))
    uncommitted_dir = f"{table.path}/write=00000002"
    rows((9, "half written")).write.parquet(uncommitted_dir)
    assert table.replaced_folders() == []
    table.append(rows((2, "b")))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])
    assert table.replaced_folders() == [uncommitted_dir]


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(SchemaMismatchError):
        table.append(rows((1, "a")).select("value", "id"))


def test_merge_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.merge(rows((1, "e"), (None, "f"), (None, "f")))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "e"), (2, "c"), (None, "f"), (None, "f")]
    )
    table.merge(rows((None, "g")))
    table.compact()
    assert to_multiset(table.read()) == to_multiset([(1, "e"), (2, "c"), (None, "g")])
    assert len(table.replaced_folders()) == 3


def test_small_writes_are_compacted_without_copying_large_write(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("matchmart.storage.table.MAX_WRITES", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected = dict.fromkeys(range(5000), "first")
    table.replace(rows(*expected.items()))
    for batch in range(6):
        expected[batch % 4] = f"turn {batch}"
        table.merge(rows((batch % 4, f"turn {batch}")))
    assert to_multiset(table.read()) == to_multiset(expected.items())
    active_dirs = {str(write_dir) for write_dir in tmp_path.glob("write=*")} - set(
        table.replaced_folders()
    )
    assert len(active_dirs) <= 3 and f"{table.path}/write=00000001" in active_dirs


def test_partition_column_position_and_type_are_preserved(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["at"])
    for timestamp in (DAY1, DAY2.replace(microsecond=5)):
        table.append(
            create_df_from_tuples(
                spark, "at timestamp_ntz, id int", [(timestamp, timestamp.day)]
            )
        )
    assert to_multiset(table.read()) == to_multiset(
        [(DAY1, 1), (DAY2.replace(microsecond=5), 2)]
    )


def test_overwriting_staging_table_preserves_published_rows(warehouse, rows):
    staging_table = warehouse.deliveries_stage
    raw_table = warehouse.deliveries
    staging_table.replace(rows((1, "a")))
    raw_table.replace_from_stage()
    staging_table.replace(rows((2, "b")))
    assert to_multiset(raw_table.read()) == to_multiset([(1, "a")])
    assert warehouse.obsolete_folders() == []

    raw_table.replace_from_stage()
    assert to_multiset(raw_table.read()) == to_multiset([(2, "b")])
    assert f"{staging_table.path}/write=00000001" in warehouse.obsolete_folders()
    assert not list(Path(raw_table.path).rglob("*.parquet"))


def test_append_avoids_directory_listing_with_long_version_history(
    spark, table, rows, monkeypatch
):
    table.append(rows((1, "a")))
    for version in range(2, 10_001):
        shutil.copy(f"{table.path}/_versions/1", f"{table.path}/_versions/{version}")
    original_has, has_calls = HadoopDirectory.has, []
    monkeypatch.setattr(
        HadoopDirectory,
        "has",
        lambda *args: has_calls.append(args) or original_has(*args),
    )
    monkeypatch.delattr(HadoopDirectory, "names")
    Table(spark, table.path).append(rows((2, "b")))
    assert len(has_calls) < 40 and Path(f"{table.path}/_versions/10001").exists()
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])


def test_lookup_avoids_full_scan_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], sort_by="id")
    for batch in (1, 2):
        table.merge(
            spark.range(0, 400_000, batch)
            .repartition(2)
            .selectExpr("id", f"{batch} turn")
        )
    lookup_ids = IdSet(
        create_df_from_tuples(spark, "id long", zip([1, 399_998, None])), "id"
    )
    for _ in range(2):
        with track_rows_scanned(spark) as rows_scanned:
            assert to_multiset(table.look_up(lookup_ids)) == to_multiset(
                [(1, 1), (399_998, 2)]
            )
        assert 0 < sum(rows_scanned) < 30_000
        table.compact()


def test_view_pins_snapshot_and_directories_until_reregistered(spark, warehouse):
    def create_games_df(*values):
        return create_df_from_tuples(spark, "match_id int, city string", values)

    warehouse.game.merge(create_games_df((1, "a"), (None, "b"), (2, "c")))
    warehouse.game.merge(create_games_df((1, "d"), (None, "e")))
    spark.sql(f"CREATE SCHEMA pinned LOCATION '{warehouse.root}/schema'")
    warehouse.game.register("pinned.game")
    warehouse.game.replace(create_games_df((3, "f")))
    assert to_multiset(spark.table("pinned.game")) == to_multiset(
        [(1, "d"), (None, "e"), (2, "c")]
    )
    assert warehouse.obsolete_folders() == []
    warehouse.game.register("pinned.game")
    assert to_multiset(spark.table("pinned.game")) == to_multiset([(3, "f")])
    assert len(warehouse.obsolete_folders()) == 2


def mock_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a minimal mock of a cluster SparkSession for resolving the shared directory."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(mock_cluster_session(**{CHECKPOINT_DIR_KEY: "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session())
