"""Versioned Parquet tables with atomic writes.

Spark's built-in ``overwrite`` deletes a table before rewriting it, and an interrupted ``append``
can leave partial output behind. Here each write goes to a new subdirectory and is committed only
once a small manifest references it::

    game/write=00000001/    a full snapshot
    game/write=00000002/    appended rows
    game/_versions/2        the manifest: holds the schema and lists both writes as active

A job can therefore read the table it is writing to, and readers never see a partial write.
Nothing is ever deleted; the warehouse lists obsolete directories for a retention policy.
Each table supports only one writer at a time.
"""

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from matchmart.functions.keys import quoted
from matchmart.operators.broadcasts import IdSet
from matchmart.operators.joins import join_null_safe
from matchmart.storage.files import HadoopDirectory

WRITE = "write"
VERSIONS = "_versions"
VIEWS = "_views"
# When a table has more active writes than this, the most recent ones are compacted.
MAX_WRITES = 16
# Lookups read whole Parquet pages, so sorted tables use small pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
# Snappy can't compress hex hashes, while the fastest Zstandard level nearly halves their size.
HASH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema doesn't match the target table's."""


class TableVersion(NamedTuple):
    """A table snapshot with its active ``writes``, oldest first. Version 0 precedes any write."""

    number: int
    writes: list[str]
    schema: StructType | None


class VersionedTable(ABC):
    """A directory with numbered manifests, the latest of which defines the table's contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = TableVersion(0, [], None)

    def exists(self) -> bool:
        return bool(self._current().writes)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the returned DataFrame."""
        return self._rows(self._existing())

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if the table has never been written."""
        return self.read() if self.exists() else None

    def check_columns(self, df: DataFrame) -> None:
        """Raise if the table exists and ``df`` differs in column names, order or types."""
        if schema := self._current().schema:
            expected = schema.simpleString()
            actual = df.schema.simpleString()
            if expected.lower() != actual.lower():
                raise SchemaMismatchError(f"{self.path} holds {expected}, not {actual}")

    def register(self, view_name: str) -> None:
        """Create or replace a persistent catalog view of the current snapshot, copying no data.

        The view is plain SQL over the active writes, which must be kept until it is re-registered.
        """
        version = self._existing()
        quoted_name = ".".join(map(quoted, view_name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} AS {self._query(version)}"
        )
        if not self._folder.has(marker := f"{VIEWS}/{view_name}/{version.number}"):
            self._folder.create(marker)

    @abstractmethod
    def needed_folders(self) -> list[str]:
        """Return the directories referenced by the current version or by a registered view."""

    @abstractmethod
    def _rows(self, version: TableVersion) -> DataFrame:
        """Read the table as of the given version."""

    @abstractmethod
    def _query(self, version: TableVersion) -> str:
        """Build the SQL query that reads the table as of the given version."""

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    def _version(self, number: int) -> TableVersion:
        manifest = json.loads(self._folder.text(f"{VERSIONS}/{number}"))
        return TableVersion(
            number, manifest["writes"], StructType.fromJson(manifest["schema"])
        )

    def _current(self) -> TableVersion:
        """Find the latest version by exponential search. Gapless numbering avoids a file listing."""

        def is_missing(offset: int) -> bool:
            return not self._folder.has(f"{VERSIONS}/{last_seen.number + offset}")

        last_seen = self._last_seen
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        if upper_bound > 1:
            latest_offset = (
                bisect_left(
                    range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
                )
                - 1
            )
            self._last_seen = last_seen = self._version(
                last_seen.number + latest_offset
            )
        return last_seen

    def _existing(self) -> TableVersion:
        if not (version := self._current()).writes:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _needed_writes(self) -> list[str]:
        markers = (
            self._folder.names(f"{VIEWS}/{view}") for view in self._folder.names(VIEWS)
        )
        view_versions = [
            self._version(max(map(int, numbers))) for numbers in markers if numbers
        ]
        return [
            write
            for version in (self._current(), *view_versions)
            for write in version.writes
        ]

    def _commit(self, writes: list[str], schema: StructType) -> None:
        manifest = json.dumps(
            {"writes": writes, "schema": schema.toNullable().jsonValue()}
        )
        self._folder.create_whole(f"{VERSIONS}/{self._current().number + 1}", manifest)


class Table(VersionedTable):
    """A table that supports overwrites and appends.

    If ``sort_by`` names an integer column, files are sorted by it to speed up ``look_up``.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = sort_by
        self.options = dict(options or {})

    def replace(self, df: DataFrame) -> None:
        self._write(df, beside=[])

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self.check_columns(df)
        self._write(df, beside=self._current().writes)
        if len(active_writes := self._current().writes) > MAX_WRITES:
            self._fold(self._small_tail(active_writes))

    def look_up(self, ids: IdSet) -> DataFrame | None:
        """Return the rows matching ``ids``, reading only the Parquet pages that may contain them."""
        version = self._current()
        return ids.pick(self._rows(version, ids.near())) if version.writes else None

    def has_written(self, condition: Column) -> bool:
        """Return whether any row in an active write matches, including superseded rows."""
        version = self._current()
        return bool(version.writes) and not self._scan(version, condition).isEmpty()

    def compact(self) -> None:
        """Compact all active writes into one to minimize read cost."""
        if len(self._current().writes) > 1:
            self._fold(0)

    def needed_folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self._needed_writes()]

    def replaced_folders(self) -> list[str]:
        """List replaced and orphaned write directories, excluding any that may be in progress."""
        referenced = self._needed_writes()
        writes = (name for name in self._folder.names() if name.startswith(f"{WRITE}="))
        older_writes = (
            name for name in writes if referenced and name < max(referenced)
        )
        return [
            f"{self.path}/{name}" for name in older_writes if name not in referenced
        ]

    def _small_tail(self, writes: list[str]) -> int:
        """Return the index of the first write to compact.

        Extends backwards from the last two writes, stopping at a write that is larger than all
        later ones combined to avoid rewriting it.
        """
        sizes = [self._folder.size(name) for name in writes]
        start_index = len(writes) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        return start_index

    def _fold(self, start_index: int) -> None:
        version = self._current()
        df = self._rows(version._replace(writes=version.writes[start_index:]))
        if self.sort_by:
            # Each file gets its own ID range; the row hash spreads a skewed ID across several files.
            df = df.repartitionByRange(self.sort_by, F.hash(*df.columns))
        self._write(df, beside=version.writes[:start_index])

    def _write(self, df: DataFrame, beside: list[str]) -> None:
        last_number = max(
            (int(name.split("=")[1]) for name in self._current().writes), default=0
        )
        candidate_names = (f"{WRITE}={number:08d}" for number in count(last_number + 1))
        write_dir = next(name for name in candidate_names if not self._folder.has(name))
        writer = df.write
        if self.sort_by:
            writer = df.sortWithinPartitions(self.sort_by).write.options(
                **SMALL_PAGE_OPTIONS
            )
        writer = writer.options(**self.options)
        writer.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by or None
        )
        self._commit([*beside, write_dir], df.schema)

    def _scan(
        self, version: TableVersion, condition: Column | None, with_write: bool = False
    ) -> DataFrame:
        schema, options = version.schema, {}
        if with_write or self.partition_by:
            schema = StructType([*schema]).add(WRITE, "string")
            options = {"basePath": self.path}
        paths = [f"{self.path}/{name}" for name in version.writes]
        df = (
            self.spark.read.schema(schema).options(**options).parquet(*paths).to(schema)
        )
        return df if condition is None else df.filter(condition)

    def _rows(
        self, version: TableVersion, condition: Column | None = None
    ) -> DataFrame:
        df = self._scan(version, condition)
        return df.drop(WRITE) if self.partition_by else df

    def _union(self, version: TableVersion, with_write: bool = False) -> str:
        def build_select(write: str | None) -> str:
            column_types = {
                quoted(field.name): field.dataType.simpleString()
                for field in version.schema
            }
            columns = [
                f"CAST({c if write else 'NULL'} AS {sql_type}) {c}"
                for c, sql_type in column_types.items()
            ]
            columns += [f"'{write}' {WRITE}"] * with_write
            source = (
                f"FROM parquet.{quoted(f'{self.path}/{write}')}"
                if write
                else "WHERE false"
            )
            return f"SELECT {', '.join(columns)} {source}"

        # An empty partitioned write has no files for Spark SQL to infer a schema from.
        non_empty_writes = [
            write for write in version.writes if self._folder.has_data(write)
        ]
        return " UNION ALL ".join(map(build_select, non_empty_writes or [None]))

    def _query(self, version: TableVersion) -> str:
        return self._union(version)


class KeyedTable(Table):
    """A merge-on-read table: upserted rows supersede all stored rows with the same key.

    A merge writes only the new rows and readers filter out the superseded ones, so its cost
    scales with the size of the change rather than the table. Key comparison is null-safe.
    Lookups are supported only on key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: str | None = None,
    ):
        super().__init__(spark, path, sort_by=sort_by)
        self.key = tuple(key)

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by key. This operation is idempotent."""
        self.append(df)

    def _rows(
        self, version: TableVersion, condition: Column | None = None
    ) -> DataFrame:
        if len(version.writes) == 1:
            return super()._rows(version, condition)
        df = self._scan(version, condition, with_write=True)
        upserts_df = self._scan(
            version._replace(writes=version.writes[1:]), condition, with_write=True
        )
        latest_writes_df = upserts_df.groupBy(*self.key).agg(
            F.max(WRITE).alias("_newest")
        )
        is_superseded = col(WRITE) < col("_newest")
        return join_null_safe(
            df, latest_writes_df, self.key, "left_anti", also=is_superseded
        ).drop(WRITE)

    def _query(self, version: TableVersion) -> str:
        if len(version.writes) == 1:
            return self._union(version)
        key_cols = [quoted(name) for name in self.key]
        upserts_sql = self._union(
            version._replace(writes=version.writes[1:]), with_write=True
        )
        return f"""
            SELECT * EXCEPT ({WRITE}) FROM ({self._union(version, with_write=True)}) stored
            LEFT ANTI JOIN (
                SELECT {", ".join(key_cols)}, max({WRITE}) AS newest FROM ({upserts_sql}) GROUP BY ALL
            ) merged
            ON {" AND ".join(f"stored.{name} <=> merged.{name}" for name in key_cols)}
            AND stored.{WRITE} < merged.newest
        """


class PublishedTable(VersionedTable):
    """A table that is only ever overwritten with a full snapshot of its staging table.

    Data files are immutable, so the manifest references the staged writes without copying them.
    """

    def __init__(self, spark: SparkSession, path: str, stage: Table):
        super().__init__(spark, path)
        self.stage = stage

    def replace_from_stage(self) -> None:
        staged_version = self.stage._existing()
        self.check_columns(self._rows(staged_version))
        self._commit(staged_version.writes, staged_version.schema)

    def needed_folders(self) -> list[str]:
        return [f"{self.stage.path}/{name}" for name in self._needed_writes()]

    def _rows(self, version: TableVersion) -> DataFrame:
        return self.stage._rows(version)

    def _query(self, version: TableVersion) -> str:
        return self.stage._query(version)
