"""Shared streaming infrastructure: a source of new rows or changed keys, and an exactly-once micro-batch sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lawledger.sources.files import StorageFolder
from lawledger.sources.outbox import CHANGES
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from lawledger.sources.tables import COMMITS_DIR, Tables, open_tables
from lawledger.sources.warehouse import Transaction, Warehouse

CHECKPOINTS_DIR = "_streams"

MIN_STATE_PARTITIONS = 16
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Feed:
    """A streaming source and its trigger settings: a warehouse, or a landing directory with a NAME.parquet per table.

    Without `interval`, a query processes the available files and stops; on restart, it resumes with the files
    that have arrived since. With an interval such as "1 minute", it keeps running.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def is_warehouse(self, spark: SparkSession) -> bool:
        return StorageFolder(spark, self.path).exists(COMMITS_DIR)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table's files as a stream. A long-running query can wait for the table, but `path` must exist."""
        if self.is_warehouse(spark):
            raise ValueError(
                f"{self.path} is a warehouse, but this stream needs {table_name} as arriving files"
            )
        if not StorageFolder(spark, self.path).exists(
            "" if self.interval else f"{table_name}.parquet"
        ):
            raise FileNotFoundError(f"{self.path}/{table_name}.parquet")
        # Use a glob so that the path can be either a single file or a directory.
        return (
            self._reader(spark)
            .schema(SCHEMAS[table_name].ddl)
            .parquet(f"{self.path}/{{{table_name}.parquet}}")
        )

    def read_changes(self, spark: SparkSession, outbox: str) -> DataFrame:
        """Read the changed keys published from a warehouse outbox as a stream."""
        return (
            self._reader(spark)
            .schema(SCHEMAS[outbox].ddl)
            .parquet(f"{self.path}/{CHANGES}/{outbox}/*")
        )

    def follows(self, spark: SparkSession, table_name: str) -> bool:
        """Return whether the feed is a warehouse. Raise if that warehouse lacks the table and no `interval` is set."""
        if not self.is_warehouse(spark):
            return False
        if not self.interval and table_name not in open_tables(spark, self.path).parts:
            raise FileNotFoundError(f"{self.path} has no {table_name}")
        return True

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            **(
                {"maxFilesPerTrigger": self.files_per_batch}
                if self.files_per_batch
                else {}
            )
        )


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    feed: Feed,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch. The checkpoint is stored in the warehouse under `stream_name`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            warehouse.catch_up()
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            f"{warehouse.root.uri}/{CHECKPOINTS_DIR}/{stream_name}",
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_state_store_defaults(warehouse.spark):
        return writer.start()


def start_table_updates(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    feed: Feed,
    update_tables: Callable[[DataFrame, Transaction], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch exactly once by committing its batch ID with its changes and skipping replays."""

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too: the state store is only updated when the batch is fully computed.
        materialized_df = materialize(batch_df)
        if batch_id > warehouse.last_batch(stream_name):
            with warehouse.transaction() as transaction:
                update_tables(materialized_df, transaction)
                transaction.batches[stream_name] = batch_id

    return start_stream(
        warehouse, stream_name, stream_df, feed, apply_batch_once, output_mode
    )


def follow_changes(
    warehouse: Warehouse,
    stream_name: str,
    feed: Feed,
    outbox: str,
    change_handler: Callable[[DataFrame | None, Tables], object],
) -> StreamingQuery:
    """Call `change_handler` with each batch of changed keys and the latest snapshot of the source warehouse's tables.

    The first call passes None for the keys and requires a full load, because adopted rows are never published to
    the outbox. Keys are delivered at least once, so the handler must be idempotent. In exchange, the query needs
    no state beyond its checkpoint.
    """
    spark = warehouse.spark

    def process_changes(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys_df, metrics = (
            materialize_with_metrics(batch_df) if batch_id else (None, None)
        )
        if changed_keys_df is None or metrics["rows"]:
            change_handler(changed_keys_df, open_tables(spark, feed.path))

    if not StorageFolder(spark, feed.path).exists(f"{CHANGES}/{outbox}"):
        # No micro-batch runs until the first change is published, so do the initial full load here.
        with scratch_scope(spark):
            change_handler(None, open_tables(spark, feed.path))
    return start_stream(
        warehouse,
        f"{stream_name}-of-changes",
        feed.read_changes(spark, outbox),
        feed,
        process_changes,
    )


def run_trial(
    spark: SparkSession,
    path: str,
    start_query: Callable[[Warehouse, Feed], StreamingQuery],
    table_name: str,
) -> DataFrame:
    """Stream the files at `path` into a trial warehouse and return the given output table."""
    warehouse = Warehouse.trial(spark)
    start_query(warehouse, Feed(path)).awaitTermination()
    return warehouse.tables[table_name]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to off-heap RocksDB state partitioned across all cores, keeping explicit session settings.

    A query captures these settings on its first start and retains them across restarts.
    """
    defaults = {
        "spark.sql.shuffle.partitions": max(
            spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        ),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
