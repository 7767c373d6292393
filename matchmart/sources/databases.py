"""Source tables backed by JDBC, SQLite, the Spark catalog or Parquet files.

Each source is read in parallel and returns exactly the columns of the declared schema.
"""

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from matchmart.functions.keys import quoted

# Number of bins per histogram of a JDBC table's split column.
HISTOGRAM_BINS = 1024


class SourceTable(Protocol):
    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table with the columns of ``schema``. Fail if any of them is missing."""


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(c.name).cast(c.dataType).alias(c.name) for c in schema))


@dataclass(frozen=True)
class ParquetTable:
    path: str

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return _cast_to_schema(spark.read.parquet(self.path), schema)


@dataclass(frozen=True)
class CatalogTable:
    name: str

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return _cast_to_schema(spark.table(self.name), schema)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, range-partitioned on ``split_column`` into ``connections`` parallel reads.

    Partition boundaries come from histograms of that integer column, so row counts stay roughly
    balanced whatever its distribution. ``options`` (user, password and so on) are passed to
    Spark's JDBC source.
    """

    url: str
    table: str
    split_column: str
    connections: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        column = self.split_column
        boundaries = self._cuts(spark)
        predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        if boundaries:
            predicates += [
                f"{column} < {boundaries[0]} OR {column} IS NULL",
                f"{column} >= {boundaries[-1]}",
            ]
        reader = spark.read.options(**{"fetchsize": "10000", **self.options})
        return _cast_to_schema(
            reader.jdbc(self.url, self.table, predicates=predicates or None), schema
        )

    def _extents(
        self, spark: SparkSession, from_clause: str
    ) -> list[tuple[int, int, int]]:
        """Return sorted (min, max, count) tuples for the non-empty groups of ``from_clause``."""
        query = f"SELECT MIN(v) AS lowest, MAX(v) AS highest, COUNT(v) AS filled FROM {from_clause}"
        rows = spark.read.load(
            format="jdbc", url=self.url, query=query, **self.options
        ).collect()
        return sorted(tuple(map(int, row)) for row in rows if row[-1])

    def _cuts(self, spark: SparkSession) -> list[int]:
        """Compute the partition boundaries, subdividing any histogram bin with too many rows."""
        values_subquery = (
            f"(SELECT {self.split_column} AS v FROM {self.table}) split_values"
        )
        pending_bins = self._extents(spark, values_subquery)
        rows_per_partition = (
            sum(row_count for _, _, row_count in pending_bins) / self.connections
        )
        boundaries, cumulative_rows = {}, 0
        while pending_bins:
            low, high, row_count = pending_bins.pop(0)
            if row_count > rows_per_partition / 4 and low < high:
                bin_expr = f"FLOOR((v - ({(low + high) // 2})) / {(high - low) // HISTOGRAM_BINS + 1})"
                bin_query = f"SELECT v, {bin_expr} AS b FROM {values_subquery} WHERE v BETWEEN {low} AND {high}"
                pending_bins[:0] = self._extents(
                    spark, f"({bin_query}) binned GROUP BY b"
                )
            else:
                boundaries.setdefault(
                    (cumulative_rows + row_count / 2) // rows_per_partition, low
                )
                cumulative_rows += row_count
        return list(boundaries.values())[1:]


def _sqlite_text_expr(column: StructField) -> str:
    """Build a SQL expression that selects a column as text for Spark to cast.

    SQLite is dynamically typed, so a column may hold any type, such as 4.0 instead of 4.
    """
    value_expr = quoted(column.name)
    if isinstance(column.dataType, IntegralType):
        int_expr = f"CAST({value_expr} AS INTEGER)"
        value_expr = (
            f"CASE {value_expr} WHEN {int_expr} THEN {int_expr} ELSE {value_expr} END"
        )
    return f"CAST({value_expr} AS TEXT)"


@dataclass(frozen=True)
class SqliteTable:
    """A table in a SQLite file, which must be mounted at the same path on every executor.

    Reads are partitioned by rowid range to avoid key skew, and each task yields Arrow batches.
    """

    path: str
    table: str
    tasks: int | None = None
    batch_rows: int = 10_000

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        uri = f"{Path(self.path).resolve().as_uri()}?mode=ro"
        table = quoted(self.table)
        select_list = ", ".join(map(_sqlite_text_expr, schema))
        query = f"SELECT {select_list} FROM {table} WHERE rowid BETWEEN ? AND ?"
        bounds_query = (
            f"SELECT (SELECT min(rowid) FROM {table}), (SELECT max(rowid) FROM {table})"
        )
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            min_rowid, max_rowid = (
                bound or 0 for bound in connection.execute(bounds_query).fetchone()
            )

        num_partitions = self.tasks or spark.sparkContext.defaultParallelism
        stride = (max_rowid - min_rowid) // num_partitions + 1
        batch_rows = self.batch_rows
        string_schema = StructType()
        for name in schema.names:
            string_schema.add(name, "string")
        arrow_schema = to_arrow_schema(string_schema)

        def read_partition(
            start_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(sqlite3.connect(uri, uri=True)) as task_connection:
                for start in (
                    start
                    for batch in start_batches
                    for start in batch["id"].to_pylist()
                ):
                    cursor = task_connection.execute(
                        query, (start, min(start + stride - 1, max_rowid))
                    )
                    while rows := cursor.fetchmany(batch_rows):
                        yield pa.record_batch(
                            list(map(list, zip(*rows))), schema=arrow_schema
                        )

        range_starts = spark.range(min_rowid, max_rowid + 1, stride, num_partitions)
        return _cast_to_schema(
            range_starts.mapInArrow(read_partition, string_schema), schema
        )
