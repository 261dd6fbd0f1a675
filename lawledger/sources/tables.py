"""Read tables by name from a plain folder of NAME.parquet tables or from a warehouse's latest commit."""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lawledger.operators.frames import union_all
from lawledger.operators.merge import collect_distinct_ids
from lawledger.sources.files import StorageFolder
from lawledger.sources.parts import (
    SLOT,
    SLOTS_PER_BUCKET,
    WRITE_NUMBER,
    Buckets,
    Slots,
    holds_updates,
    is_filed,
    law_bucket,
    law_slot,
    part_date,
    read_parts,
    scan_parts,
)
from lawledger.sources.schemas import SCHEMAS

COMMITS_DIR = "_commits"
# A prime bucket count distributes laws evenly regardless of the stride between their IDs.
LAW_BUCKETS = 13


@dataclass(frozen=True)
class Commit:
    """A warehouse snapshot: each table's parts, each stream's last batch ID, and the number of law buckets."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    n_buckets: int = LAW_BUCKETS

    @classmethod
    def latest(cls, root: StorageFolder) -> "Commit":
        """Return the latest commit under `root`, or commit 0 if there is none. Relies on consecutive numbering."""
        number, step = 0, 1
        while step:
            exists = root.exists(cls(number + step).file_name)
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        manifest = json.loads(root.read_text(cls(number).file_name)) if number else {}
        return cls(
            **{f.name: manifest[f.name] for f in fields(cls) if f.name in manifest}
        )

    @property
    def file_name(self) -> str:
        return f"{COMMITS_DIR}/{self.number:012d}.json"


@dataclass(frozen=True)
class Tables:
    """A read-only snapshot of a set of tables. A table with no files is read as empty."""

    spark: SparkSession
    parts: dict[str, list[str]] = field(default_factory=dict)
    n_buckets: int = LAW_BUCKETS
    views: dict[str, DataFrame] = field(default_factory=dict)
    buckets: Buckets = None
    slots: Slots = None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.views:
            return self.views[name]
        return read_parts(
            self.spark,
            SCHEMAS[name],
            self.parts.get(name, []),
            self.buckets,
            self.slots,
        )

    def has(self, name: str) -> bool:
        """Return whether any files exist for the table."""
        return any(
            StorageFolder(self.spark, part).exists("")
            for part in self.parts.get(name, [])
        )

    def with_views(self, **views: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by DataFrames, such as filtered or catalog tables."""
        return replace(self, views=self.views | views)

    def of_dates(self, name: str, dates: Iterable[date] | None) -> DataFrame:
        """Read a table, pruning the partitions of other collection dates. If `dates` is None, read all of it."""
        if dates is None or name in self.views:
            return self[name]
        partition_dates = {"", *(day.isoformat() for day in dates)}
        parts = [
            part
            for part in self.parts.get(name, [])
            if part_date(part) in partition_dates
        ]
        return read_parts(self.spark, SCHEMAS[name], parts)

    def in_buckets(self, buckets: Collection[int]) -> "Tables":
        """Return a copy pruned to the given law buckets. Rows of laws in other buckets may be omitted."""
        return replace(self, buckets=sorted(buckets), slots=None)

    def of_laws(self, laws_df: DataFrame) -> "Tables":
        """Return a copy pruned to the law_id values in `laws_df`. Rows of other laws may be omitted.

        For a few dozen laws, reads touch roughly just their Parquet pages; for thousands, they scan whole buckets.
        """
        if not any(is_filed(part) for parts in self.parts.values() for part in parts):
            return self
        if (
            slots := collect_distinct_ids(
                laws_df.select(law_slot(self.n_buckets).alias(SLOT)), SLOT
            )
        ) is not None:
            return replace(
                self.in_buckets({slot // SLOTS_PER_BUCKET for slot in slots}),
                slots=slots,
            )
        return self.in_buckets(
            [
                bucket
                for (bucket,) in laws_df.select(law_bucket(self.n_buckets))
                .distinct()
                .collect()
            ]
        )

    def filed(self, name: str) -> DataFrame:
        """Read the table's law-bucketed rows, including their lookup columns."""
        parts = list(filter(is_filed, self.parts.get(name, [])))
        return read_parts(
            self.spark, SCHEMAS[name].as_filed(), parts, self.buckets, self.slots
        )

    def unfiled(self, name: str) -> DataFrame | None:
        """Read the unbucketed rows (e.g. from `adopt`) of a table with lookup columns, or None if there are none."""
        if not (
            parts := [part for part in self.parts.get(name, []) if not is_filed(part)]
        ):
            return None
        schema = SCHEMAS[name]
        return scan_parts(self.spark, schema, parts).join(
            self.updated_keys(name), schema.key, "left_anti"
        )

    def updated_keys(self, name: str) -> DataFrame:
        """Return the key of every update since the table was last compacted."""
        parts = list(filter(holds_updates, self.parts.get(name, [])))
        return scan_parts(self.spark, SCHEMAS[name], parts).select(SCHEMAS[name].key)

    def all_writes(self, name: str) -> DataFrame:
        """Read all row versions, including superseded ones, with a write_number that orders them per key."""
        schema = SCHEMAS[name].extended(f"{WRITE_NUMBER} int")
        return scan_parts(
            self.spark, schema, self.parts.get(name, []), self.buckets
        ).fillna({WRITE_NUMBER: 0})

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return table_name and row_count for each named table."""
        return union_all(
            self[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name in names
        )


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at `path`, which is either a warehouse or a folder with one NAME.parquet per table."""
    root = StorageFolder(spark, path)
    commit = Commit.latest(root)
    default_parts = {name: [f"{root.uri}/{name}.parquet"] for name in SCHEMAS}
    return Tables(
        spark, commit.parts if commit.number else default_parts, commit.n_buckets
    )
