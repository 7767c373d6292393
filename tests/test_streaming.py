"""Tests that streaming results do not depend on arrival order, batching or restarts."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from matchmart.sources.extracts import EXTRACT_SCHEMAS, stream_extract
from matchmart.storage.table import Table
from matchmart.streaming import matches, sql
from tests.awkward import generate_edge_case_extracts
from tests.support import (
    create_arrow_table,
    assert_equals_sql,
    to_multiset,
    write_extracts,
)

NUM_PARTS = 3


class FileArrivalSimulator:
    """Simulate edge-case extracts arriving one part at a time, with rows in random order."""

    def __init__(self, root: Path, extract_names: list[str]):
        self.root = root
        self.names = extract_names
        self.parts = 0
        self.tables = generate_edge_case_extracts(seed=3)
        for name in extract_names:
            Random(0).shuffle(self.tables[name])

    def next_part(self) -> str:
        """Write the next file for each stream and return a directory of all data received so far."""
        self.parts += 1
        received_rows = {}
        for name in self.names:
            rows, input_dir = self.tables[name], self.root / f"{name}.parquet"
            start, end = (
                len(rows) * part // NUM_PARTS for part in (self.parts - 1, self.parts)
            )
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(rows[start:end], EXTRACT_SCHEMAS[name]),
                input_dir / f"{end}.parquet",
            )
            received_rows[name] = rows[:end]
        return write_extracts(
            self.root / f"after{self.parts}", self.tables | received_rows
        )


def inject_write_failure(table: Table, after_commit: bool) -> None:
    """Make the table's next write fail immediately before or after it commits."""
    original_commit = table._commit

    def failing_commit(*args) -> None:
        if after_commit:
            original_commit(*args)
        raise RuntimeError("stopped on purpose")

    table._commit = failing_commit


def test_new_file_with_old_modification_time_is_processed(spark, warehouse, tmp_path):
    simulator = FileArrivalSimulator(tmp_path, ["match_info"])
    job = matches.LivePointsTable(warehouse)
    simulator.next_part()
    stream = stream_extract(spark, str(tmp_path), "match_info")
    job.catch_up(stream)
    snapshot_dir = simulator.next_part()
    for path in (tmp_path / "match_info.parquet").iterdir():
        os.utime(path, (0, 0))
    assert_equals_sql(job.catch_up(stream), snapshot_dir, sql.STREAM_POINTS_TABLE)


def test_rejected_files_and_records_are_stored_with_reject_reason(
    spark, warehouse, tmp_path
):
    # The second file is intentionally truncated.
    bodies = {"a.json": '[{"id": 1}, {"season": 2020}]', "b.json": '[{"id": 2}'}
    files = [{"file_name": name, "body": body} for name, body in bodies.items()]
    input_dir = write_extracts(tmp_path, {"match_files": files})
    job = matches.NewestMatches(warehouse)
    assert to_multiset(
        job.catch_up(stream_extract(spark, input_dir, "match_files")), "id"
    ) == to_multiset([(1,)])
    rejected_df = warehouse.live_match_rejects.read()
    assert to_multiset(
        rejected_df, "file_name", "position", "reject_reason"
    ) == to_multiset(
        [("a.json", 2, "no id"), ("b.json", None, "not a complete array of objects")]
    )
