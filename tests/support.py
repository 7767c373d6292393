"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

import sqlite3
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchmart.functions.keys import quoted
from matchmart.schemas import BALL_SCHEMA, MATCH_SCHEMA, PROFILE_SCHEMA
from matchmart.sources.extracts import EXTRACT_SCHEMAS

DAY1, DAY2, DAY3 = (datetime(2025, 1, day) for day in (1, 2, 3))
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def ball(**overrides) -> dict:
    """Return a valid dot-ball record with the given field overrides applied."""
    position = {"match_id": 1, "inning": 1, "over": 1, "ball": 1, "is_super_over": 0}
    teams = {"batting_team": "Alpha", "bowling_team": "Beta"}
    players = {"batsman": "A Bat", "non_striker": "A Mate", "bowler": "B Ball"}
    runs = {name: 0 for name in BALL_SCHEMA.names if name.endswith("_runs")}
    audit_fields = {"elt_update_ts": DAY1}
    return (
        dict.fromkeys(BALL_SCHEMA.names)
        | position
        | teams
        | players
        | runs
        | audit_fields
        | overrides
    )


def match(**overrides) -> dict:
    defaults = {
        "id": 1,
        "season": 2020,
        "team1": "Alpha",
        "team2": "Beta",
        "winner": "Alpha",
    }
    return dict.fromkeys(MATCH_SCHEMA.names) | defaults | overrides


def profile(**overrides) -> dict:
    return (
        dict.fromkeys(PROFILE_SCHEMA.names)
        | {"id": 1, "major_teams": "['Alpha']"}
        | overrides
    )


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """A frame from tuples and a declaration like 'id int, name string'."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, *(dict(zip(schema.names, row)) for row in rows))


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails when the DataFrame is evaluated."""
    failing_df = df.sparkSession.range(1).where(raise_error("broken off").isNull())
    return df.union(failing_df.select(*(lit(None) for _ in df.columns)))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_extracts(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each extract as Parquet and return the folder. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_sqlite(path: Path, balls: list[dict]) -> str:
    """Write the rows to a SQLite ``deliveries`` table and return the database path."""
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            f"CREATE TABLE deliveries ({', '.join(map(quoted, BALL_SCHEMA.names))})"
        )
        placeholders = ", ".join(f":{name}" for name in BALL_SCHEMA.names)
        conn.executemany(f"INSERT INTO deliveries VALUES ({placeholders})", balls)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def _track_stage_metric(
    spark: SparkSession, figure: Callable[..., int]
) -> Iterator[list[int]]:
    sc, metrics = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # Long sessions evict skipped stages first, even recent ones. They ran no tasks, so ignore them.
        if sc.statusTracker().getStageInfo(stage_id).isDefined():
            metrics.append(figure(sc.statusStore().lastStageAttempt(stage_id)))


def track_rows_scanned(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage. The list is populated from Spark metrics on exit."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage. See ``track_rows_scanned``."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_bytes_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written per stage. See ``track_rows_scanned``."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


def track_rows_per_task(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track each stage's mean shuffle records read per task. See ``track_rows_scanned``."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleReadRecords() // max(stage.numTasks(), 1)
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def assert_equals_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, with a tolerance for doubles."""
    conn = connect_duckdb(folder)
    conn.register("result", result_df.toArrow())
    conn.sql("CREATE TABLE actual AS SELECT * FROM result")
    conn.sql(f"CREATE TABLE expected AS {sql}")

    def query_both_tables(query_template: str) -> list[list[tuple]]:
        table_pairs = ("actual", "expected"), ("expected", "actual")
        return [
            conn.sql(query_template.format(*tables)).fetchall()
            for tables in table_pairs
        ]

    columns, expected_columns = query_both_tables(
        "SELECT column_name, column_type FROM (DESCRIBE {0})"
    )
    assert columns == expected_columns
    exact_columns = ", ".join(
        f'"{name}"' for name, dtype in columns if dtype != "DOUBLE"
    )
    extra_rows, missing_rows = query_both_tables(
        f"SELECT {exact_columns} FROM {{0}} EXCEPT ALL SELECT {exact_columns} FROM {{1}}"
    )
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows[:5]}, missing: {missing_rows[:5]}"
    for name in (name for name, dtype in columns if dtype == "DOUBLE"):
        values, expected_values = query_both_tables(
            f'SELECT "{name}" FROM {{0}} ORDER BY {exact_columns}, "{name}"'
        )
        assert [row[0] for row in values] == pytest.approx(
            [row[0] for row in expected_values], abs=1e-8
        )
