"""Base class and shared helpers for streaming jobs.

Duplicates and corrections can arrive years late and must still be handled, so no watermark can
bound a job's state. Row-level state is therefore kept in Parquet tables, where storage is cheap
and bursts of duplicates collapse before the shuffle. These tables are sorted by ID, so each
micro-batch reads only the pages near its own IDs.

After a restart, Spark replays the unfinished micro-batch. Every write is atomic and
idempotent, so no row is lost or duplicated.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from matchmart.operators.broadcasts import IdSet
from matchmart.operators.changes import get_new_rows
from matchmart.schemas import BATCH_ID_COLUMN
from matchmart.storage.table import Table
from matchmart.storage.warehouse import Warehouse

# Keep aggregation state on disk instead of on the heap, unless the session overrides this.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batch_id_literal(batch_id: int) -> Column:
    return lit(batch_id).cast("long")


class StreamingJob(ABC):
    """Base class for a streaming job that maintains the warehouse table ``table_name``."""

    table_name: str
    output_mode = "append"
    # Internal columns of the table, used only by the job itself.
    bookkeeping: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.table = warehouse.tables()[self.table_name]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    def has_written(self, batch_id: int) -> bool:
        """Return whether the table has rows from this batch, which must not be appended twice."""
        return self.table.has_written(col(BATCH_ID_COLUMN) == batch_id)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as '1 minute'. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.absorb)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/progress/{self.table_name}",
            )
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(self.spark, STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the contents of the output table."""
        self.start(*streams).awaitTermination()
        if not self.table.exists():
            # No micro-batch runs without input, so process an empty one to create the tables.
            self.absorb(
                self.spark.createDataFrame([], self.prepare(*streams).schema), -1
            )
        return self.table.read().drop(*self.bookkeeping)


class BatchStateLookup:
    """A streaming job's state table, filtered to the IDs in one micro-batch."""

    def __init__(self, table: Table, ids: IdSet):
        self.table = table
        self.ids = ids
        self.before = table.look_up(ids)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows that were not in the state table before this batch."""
        return get_new_rows(df.distinct(), self.before, df.columns)

    def add(self, df: DataFrame) -> DataFrame:
        """Append the batch's new rows and return the updated state for its IDs."""
        self.table.append(df)
        return (
            self.table.read() if self.before is None else self.table.look_up(self.ids)
        )

    def first_seen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add new rows to the state and return those first seen in this batch, even on replay."""
        new_rows_df = self.unseen(df).withColumn(
            BATCH_ID_COLUMN, batch_id_literal(batch_id)
        )
        return (
            self.add(new_rows_df)
            .filter(col(BATCH_ID_COLUMN) == batch_id)
            .drop(BATCH_ID_COLUMN)
        )
