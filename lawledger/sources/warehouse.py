"""Parquet table storage with atomic multi-table commits.

Spark writes each change to a new folder, called a part. A commit is a small numbered manifest that lists the parts
of every table. Files are immutable, so readers never see partial writes and a failed job leaves the tables unchanged.
Inserts and updates cost only the rows written: updates are appended, and readers take the latest (merge-on-read).
"""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from lawledger.functions.keys import OBJECT_KEY_COLUMN, key_date
from lawledger.operators.frames import union_all
from lawledger.operators.merge import find_changed_rows, find_new_rows
from lawledger.sources.files import StorageFolder
from lawledger.sources.parts import (
    BUCKET,
    DATE_FOLDER,
    FILED,
    IS_UPDATE,
    PLAIN,
    SLOT,
    WRITE_NUMBER,
    holds_updates,
    is_filed,
    law_bucket,
    law_slot,
    part_date,
)
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.scratch import COMPRESSION, new_folder, observed
from lawledger.sources.tables import LAW_BUCKETS, Commit, Tables, open_tables

# Maximum number of rows, or raw pages, per file.
ROWS_PER_FILE = 5_000_000
PAGES_PER_FILE = 250_000
# Maximum number of rows per Parquet page in a sorted table. A page is the smallest unit that a lookup reads.
LOOKUP_ROWS = 1000

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has concurrently modified a table that this job is writing to."""


@dataclass(frozen=True)
class Merged:
    """Merge metrics for one table: the number of rows written and how many were treated as updates."""

    rows: int
    updated: int = 0

    @property
    def inserted(self) -> int:
        return self.rows - self.updated

    def __add__(self, other: "Merged") -> "Merged":
        return Merged(self.rows + other.rows, self.updated + other.updated)


class Warehouse:
    """A writer for the tables under `root`. It sees the snapshot it opened, which advances with its own commits.

    `n_buckets` sets the number of law buckets for a warehouse with no commits yet. It cannot be changed later.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = LAW_BUCKETS):
        if n_buckets < 1:
            raise ValueError("n_buckets must be positive")
        self.spark = spark
        self.root = StorageFolder(spark, root)
        self._commit = Commit(n_buckets=n_buckets)
        self.catch_up()

    @classmethod
    def trial(
        cls, spark: SparkSession, path: str | None = None, names: Collection[str] = ()
    ) -> "Warehouse":
        """Create a temporary warehouse in the scratch space, initialized from the named tables at `path`."""
        if path is None:
            return cls(spark, new_folder(spark, "warehouse"))
        warehouse = cls(
            spark, new_folder(spark, "warehouse"), open_tables(spark, path).n_buckets
        )
        warehouse.adopt(path, names)
        return warehouse

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self._commit.parts, self._commit.n_buckets)

    def catch_up(self) -> None:
        """Refresh to the latest commit, which may have been made by another job."""
        if (latest := Commit.latest(self.root)).number:
            self._commit = latest

    def adopt(self, path: str, names: Collection[str]) -> None:
        """Shallow-clone the named tables from `path`. The source files are read in place and never modified.

        A missing table starts empty and logs a warning. If all are missing, the path is assumed to be wrong and
        FileNotFoundError is raised.
        """
        source = open_tables(self.spark, path)
        found = {name: source.parts[name] for name in names if source.has(name)}
        if names and not found:
            raise FileNotFoundError(f"{path} has none of the tables {', '.join(names)}")
        if missing := [name for name in names if name not in found]:
            logger.warning("%s lacks %s, which start empty", path, ", ".join(missing))
        if source.n_buckets != self._commit.n_buckets and any(
            is_filed(p) for parts in found.values() for p in parts
        ):
            raise ValueError(
                f"{path} is filed in {source.n_buckets} buckets, not in {self._commit.n_buckets}"
            )
        with self.transaction() as transaction:
            if existing := [name for name in found if transaction.parts.get(name)]:
                raise ValueError(f"{self.root.uri} already has {', '.join(existing)}")
            transaction.parts.update(found)

    def unused_parts(self) -> list[str]:
        """List the folders that the current snapshot does not reference: superseded, or orphaned by a failed job.

        They can be deleted manually once no job is running and no reader is using an earlier snapshot.
        """
        depth = self.root.uri.count("/") + 3
        referenced = {
            "/".join(part.split("/")[:depth])
            for parts in self._commit.parts.values()
            for part in parts
        }
        all_folders = (
            f"{self.root.uri}/{name}/{entry}"
            for name in SCHEMAS
            for entry in self.root.modified(name)
        )
        return sorted(set(all_folders) - referenced)

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the last micro-batch that the stream committed to this warehouse, or -1 if none."""
        return self._commit.batches.get(stream_name, -1)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's changes atomically on exit. Nothing is committed if the block raises."""
        snapshot = self._commit
        transaction = Transaction(
            self.spark, self.root, dict(snapshot.parts), snapshot.n_buckets
        )
        yield transaction
        changed = {
            name: parts
            for name, parts in transaction.parts.items()
            if parts != snapshot.parts.get(name)
        }
        if changed or transaction.batches:
            self._publish(snapshot, changed, transaction.batches)

    def _publish(
        self, snapshot: Commit, changed: dict[str, list[str]], batches: dict[str, int]
    ) -> None:
        """Commit with optimistic concurrency: retry on top of newer commits unless they changed the same tables."""
        base = snapshot
        while True:
            commit = replace(
                base,
                number=base.number + 1,
                parts=base.parts | changed,
                batches=base.batches | batches,
            )
            if self.root.publish(
                commit.file_name, json.dumps(asdict(commit), indent=1)
            ):
                self._commit = commit
                return
            base = Commit.latest(self.root)
            if base.number < commit.number:
                raise OSError(f"Cannot write {self.root.uri}/{commit.file_name}")
            if conflicts := [
                name
                for name in changed
                if base.parts.get(name) != snapshot.parts.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"Another job has changed {', '.join(conflicts)}; run this one again"
                )


@dataclass
class Transaction:
    """Staged changes that are written but not yet committed. Different tables may be modified concurrently."""

    spark: SparkSession
    root: StorageFolder
    parts: dict[str, list[str]]
    n_buckets: int
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def tables(self) -> Tables:
        """A snapshot of the tables that includes this transaction's uncommitted changes."""
        return Tables(self.spark, dict(self.parts), self.n_buckets)

    def read(self, name: str) -> DataFrame:
        return self.tables[name]

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> dict:
        """Append rows with new keys. Returns the row count as `rows`, along with any additional metrics.

        History rows are bucketed by law if they include law_id and the table's lookup columns.
        """
        return self._add_part(name, rows, False, **metrics)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self.parts[name] = []
        self.append(name, rows)

    def put(
        self, name: str, rows: DataFrame, is_update: Column | None = None
    ) -> Merged:
        """Write rows, one per key, that supersede existing rows with the same key, without reading or copying those.

        `is_update` flags the rows whose key already exists. If omitted, any row may be an update.
        """
        update_flag = self._may_be_stored(name) if is_update is None else is_update
        write_as_update = True if self._may_have_withdrawals(name) else update_flag
        versioned_df = rows.withColumn(WRITE_NUMBER, lit(len(self.parts.get(name, []))))
        return Merged(
            **self._add_part(
                name, versioned_df, write_as_update, updated=count_if(lit(update_flag))
            )
        )

    def upsert(
        self, name: str, rows: DataFrame, target_df: DataFrame | None = None
    ) -> Merged:
        """Insert rows with new keys and update rows whose values differ. Unchanged rows are not written.

        Rows are compared with the whole table, or with `target_df`, a subset that must contain every matching key.
        """
        changes_df = find_changed_rows(
            rows, self.read(name) if target_df is None else target_df, SCHEMAS[name].key
        )
        return self.put(name, changes_df, col("is_update"))

    def insert_missing(
        self, name: str, rows: DataFrame, target_df: DataFrame | None = None
    ) -> Merged:
        """Insert rows with new keys and leave existing rows unchanged. See `upsert` for `target_df`."""
        new_df = find_new_rows(
            rows, self.read(name) if target_df is None else target_df, SCHEMAS[name].key
        )
        if self._may_have_withdrawals(name):
            return self.put(name, new_df, is_update=lit(False))
        return Merged(**self.append(name, new_df))

    def exchange(
        self,
        name: str,
        rows: DataFrame,
        target_df: DataFrame,
        scope_df: DataFrame | None = None,
    ) -> Merged:
        """Upsert `rows` and delete the rows of `target_df` whose key is not in `rows`.

        If `scope_df` is given, only its keys can be deleted. This avoids a join on the full rows of `target_df`.
        """
        schema = SCHEMAS[name]
        if not schema.withdrawn_without:
            raise ValueError(f"Rows of {name} cannot be withdrawn")
        deletes = find_new_rows(
            target_df.select(schema.key), rows, schema.key
        ).withColumn("is_update", lit(True))
        if scope_df is not None:
            deletes = deletes.join(scope_df.select(schema.key), schema.key, "left_semi")
        return self.put(
            name,
            union_all([find_changed_rows(rows, target_df, schema.key), deletes]),
            col("is_update"),
        )

    def _may_have_withdrawals(self, name: str) -> bool:
        """Return whether the table may have tombstones. A reinserted row must be written as an update to override one."""
        return bool(SCHEMAS[name].withdrawn_without) and any(
            map(holds_updates, self.parts.get(name, []))
        )

    def _may_be_stored(self, name: str) -> Column | bool:
        """Return whether a row's key may already exist, based only on the paths of the table's parts."""
        dates = set(map(part_date, self.parts.get(name, [])))
        if not dates or "" in dates:
            return bool(dates)
        return coalesce(
            key_date(OBJECT_KEY_COLUMN).cast("string").isin(dates), lit(True)
        )

    def _add_part(
        self, name: str, rows: DataFrame, is_update: Column | bool, **metrics: Column
    ) -> dict:
        """Write rows to a new folder and register its parts, unless there are no rows. Returns the observed metrics."""
        schema = SCHEMAS[name].extended(
            f"{WRITE_NUMBER} int" if WRITE_NUMBER in rows.columns else ""
        )
        lookup_schema = schema.extended(schema.lookup_ddl)
        by_law = schema.by_law and {"law_id", *lookup_schema.columns} <= set(
            rows.columns
        )
        if schema.lookup_ddl and not by_law and is_update is not False:
            raise ValueError(
                f"An update of {name} needs the columns law_id bigint, {schema.lookup_ddl}"
            )
        partition_cols = {IS_UPDATE: is_update} if isinstance(is_update, Column) else {}
        if by_law:
            schema, partition_cols[BUCKET] = lookup_schema.extended(
                f"{SLOT} bigint"
            ), law_bucket(self.n_buckets)
            rows = rows.withColumn(SLOT, law_slot(self.n_buckets))
        if schema.by_date:
            partition_cols[DATE_FOLDER] = key_date(OBJECT_KEY_COLUMN)
        rows = rows.withColumns(partition_cols)
        # Rebalance to write few files per bucket while still splitting a very large law's skewed bucket across tasks.
        # Observe after the rebalance, because AQE eliminates an empty shuffle along with its observed metrics.
        rows, observation = observed(
            rows.hint("rebalance", BUCKET) if by_law else rows, **metrics
        )
        cast_exprs = (
            f"cast({column} as {data_type}) {column}"
            for column, data_type in schema.types.items()
        )
        rows = rows.selectExpr(*cast_exprs, *partition_cols)
        options = {
            "compression": COMPRESSION,
            "maxRecordsPerFile": PAGES_PER_FILE if schema.by_date else ROWS_PER_FILE,
        }
        if sort_cols := (SLOT, *schema.key) if by_law else schema.sorted_by:
            rows, options["parquet.page.row.count.limit"] = (
                rows.sortWithinPartitions(*partition_cols, *sort_cols),
                LOOKUP_ROWS,
            )

        with self.root.temporary(f"{name}/{FILED if by_law else PLAIN}=") as folder:
            paths = [
                (
                    folder.name
                    if IS_UPDATE in partition_cols
                    else f"{folder.name}/{IS_UPDATE}={str(is_update).lower()}"
                )
            ]
            rows.write.options(**options).partitionBy(*partition_cols).parquet(
                f"{self.root.uri}/{paths[0]}"
            )
            for _ in partition_cols.keys() - {BUCKET}:
                paths = [
                    f"{part}/{entry}"
                    for part in paths
                    for entry in self.root.modified(part)
                    if "=" in entry
                ]
            if observation.get["rows"]:
                folder.keep()
                self.parts[name] = self.parts.get(name, []) + [
                    f"{self.root.uri}/{part}" for part in sorted(paths)
                ]
        return observation.get
