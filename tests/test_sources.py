"""Tests for source readers using real directories and databases. Malformed files are synthetic."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql.functions import spark_partition_id

from matchmart.schemas import (
    BALL_SCHEMA,
    FILE_BODY_SCHEMA,
    FILE_LINE_SCHEMA,
    MATCH_SCHEMA,
)
from matchmart.sources.csv_records import explode_header_fields
from matchmart.sources.databases import CatalogTable, JdbcTable, SqliteTable
from matchmart.sources.json_records import parse_json_arrays, parse_json_lines
from matchmart.sources.text_files import read_whole_files, read_lines
from tests.support import (
    to_multiset,
    ball,
    create_df,
    settings,
    write_files,
    write_sqlite,
)

BALLS = [
    ball(match_id=match_id, batsman="É Dray")
    for match_id in [*range(-3, 40), 5, 5, None]
]


def values(balls: list[dict]) -> list[tuple]:
    return [tuple(row[name] for name in BALL_SCHEMA.names) for row in balls]


def test_json_array_files_are_validated_individually(spark, tmp_path):
    files = {
        "two + more.json": '[\n {"id": 1, "season": "2020"},\n {"id": "n/a", "other": 1}\n]',
        "none.json": "[]",
        "empty.json": "",
        "object.json": '{"id": 3}',
        "cut.json": '[{"id": 4}, {"id"',
        "trailing.json": '[{"id": 5}], null]',
    }
    records_df = parse_json_arrays(
        read_whole_files(spark, write_files(tmp_path, files)), MATCH_SCHEMA
    )
    assert to_multiset(
        records_df, "file_name", "reject_reason", "id", "season"
    ) == to_multiset(
        [
            ("two + more.json", None, 1, 2020),
            ("two + more.json", None, None, None),
            ("empty.json", "empty", None, None),
            ("object.json", "not an array", None, None),
            ("cut.json", "not a complete array of objects", None, None),
            ("trailing.json", "not a complete array of objects", None, None),
        ]
    )


def test_json_numbers_in_string_columns_preserve_formatting(spark):
    literals = [
        "1.50",
        "1e3",
        "-0.0E+00",
        "12345678901234567890.123",
        '[1.10,"2.20",{"k":3.0e1}]',
    ]
    cities = {value: value for value in literals} | {
        r'"a \": 1.50, \\"': 'a ": 1.50, \\'
    }
    files = [
        (value, f'[{{"id": 7.0, "season": -3, "city": {value} }}]') for value in cities
    ]
    files.append(
        ("long", "[" + '{"venue": "1.0,"},' * 50_000 + '{"season": -3, "city": 2.50}]')
    )
    records_df = parse_json_arrays(
        spark.createDataFrame(files, FILE_BODY_SCHEMA), MATCH_SCHEMA
    )
    assert to_multiset(
        records_df.filter("venue IS NULL"), "file_name", "id", "season", "city"
    ) == to_multiset(
        (name, None, -3, city) for name, city in (cities | {"long": "2.50"}).items()
    )


def test_files_with_malformed_json_numbers_are_rejected(spark):
    members = [
        '"city": 01.5',
        '"city": 1.',
        '"city": 1.5e',
        '"city": 1-2.5',
        '1.5: "city"',
    ]
    files_df = spark.createDataFrame(
        [(member, f"[{{{member}}}]") for member in members], FILE_BODY_SCHEMA
    )
    rejected_df = parse_json_arrays(files_df, MATCH_SCHEMA).filter(
        "reject_reason IS NOT NULL"
    )
    assert to_multiset(rejected_df, "file_name") == to_multiset(zip(members))


def test_only_malformed_json_lines_are_rejected(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.jsonl": '{"id": 1}\n\n{"id": \n{"id": 4}\n'})
    records_df = parse_json_lines(read_lines(spark, input_dir), MATCH_SCHEMA)
    assert to_multiset(records_df, "position", "reject_reason", "id") == to_multiset(
        [(1, None, 1), (3, "not a complete object", None), (4, None, 4)]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    long_file_lines = [f"line {i}" * (i % 4) for i in range(2000)] + ["end"]
    files = {
        "long.csv": "\n".join(long_file_lines),
        "short é.csv": "\ufeffhead\r\nrow\r\n",
        "empty.csv": "",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, write_files(tmp_path, files))
    expected = [
        ("long.csv", line_no, line)
        for line_no, line in enumerate(long_file_lines, start=1)
    ]
    expected += [
        ("short é.csv", 1, "head"),
        ("short é.csv", 2, "row"),
        ("empty.csv", 1, ""),
    ]
    assert to_multiset(lines_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "location, names",
    [
        ("", ["a/x", "b/x", "y"]),
        ("/*/x", ["a/x", "b/x"]),
        ("/a/x", ["x"]),
        ("/b/", ["x"]),
    ],
)
def test_file_names_are_relative_to_source_location(spark, tmp_path, location, names):
    input_dir = write_files(tmp_path / "in box", {"a/x": "[]", "b/x": "", "y": "[]"})
    assert to_multiset(
        read_whole_files(spark, input_dir + location), "file_name"
    ) == to_multiset(zip(names))


def test_detects_column_name_collisions_in_wide_header(spark):
    header = ",".join([*(f"figure {i}" for i in range(20_000)), "FIGURE-7"])
    fields_df = explode_header_fields(
        create_df(
            spark, FILE_LINE_SCHEMA, {"file_name": "a", "line_no": 1, "line": header}
        )
    )
    assert to_multiset(fields_df.filter("collides"), "position") == to_multiset(
        zip([8, 20_001])
    )


@pytest.mark.parametrize("balls", [BALLS, []], ids=["filled", "empty"])
def test_sqlite_parallel_read_returns_all_rows(spark, tmp_path, balls):
    source = SqliteTable(
        write_sqlite(tmp_path / "a.db", balls), "deliveries", 3, batch_rows=5
    )
    assert to_multiset(source.read(spark, BALL_SCHEMA)) == to_multiset(values(balls))


def test_sqlite_read_handles_integers_stored_as_floats(spark, tmp_path):
    path = write_sqlite(tmp_path / "a.db", [ball(total_runs=4.0), ball(total_runs="6")])
    assert to_multiset(
        SqliteTable(path, "deliveries").read(spark, BALL_SCHEMA), "total_runs"
    ) == to_multiset(zip([4, 6]))


def test_sqlite_read_fails_on_missing_column(spark, tmp_path):
    path = write_sqlite(tmp_path / "a.db", BALLS)
    with closing(sqlite3.connect(path)) as connection:
        connection.execute("ALTER TABLE deliveries DROP COLUMN fielder")
    with pytest.raises(Exception, match="fielder"):
        SqliteTable(path, "deliveries", 1).read(spark, BALL_SCHEMA).collect()


def test_catalog_read_returns_columns_in_schema_order(spark):
    create_df(spark, BALL_SCHEMA, *BALLS).select(
        *reversed(BALL_SCHEMA.names)
    ).createOrReplaceTempView("reversed")
    assert to_multiset(
        CatalogTable("reversed").read(spark, BALL_SCHEMA)
    ) == to_multiset(values(BALLS))


def test_jdbc_read_returns_all_rows_in_balanced_partitions_despite_outlier(
    spark, tmp_path
):
    # Derby is bundled with Spark and runs here as an in-memory database in the session's JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:scores;create=true"
    balls = [*BALLS, ball(match_id=10**17)]
    uppercase_df = create_df(spark, BALL_SCHEMA, *balls).toDF(
        *map(str.upper, BALL_SCHEMA.names)
    )
    uppercase_df.coalesce(1).write.jdbc(url, "deliveries")
    result_df = JdbcTable(url, "deliveries", "match_id", connections=4).read(
        spark, BALL_SCHEMA
    )
    assert (
        result_df.dtypes == create_df(spark, BALL_SCHEMA).dtypes
        and result_df.rdd.getNumPartitions() == 4
    )
    assert to_multiset(result_df) == to_multiset(values(balls))
    assert max(to_multiset(result_df.select(spark_partition_id())).values()) <= 13
