"""Storage layout of a table's Parquet folders ("parts") and the merge-on-read logic that combines them.

    TABLE/rows=ID/is_update=false/                      rows inserted by one write
    TABLE/rows=ID/is_update=true/                       rows that replace earlier rows with the same key
    TABLE/rows=ID/is_update=.../collection_date=DATE/   raw pages, one part per date
    TABLE/by_law=ID/is_update=.../law_bucket=N/         history rows, partitioned by law bucket

Any other Parquet file or folder, such as one from an imported table, is treated as a part of inserted rows.

Within a bucket, rows are sorted by `law_slot`. A query for specific laws therefore opens only their buckets,
and the Parquet page index skips the other laws in those buckets, regardless of their size.
"""

import re
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, struct

from lawledger.operators.frames import create_empty_df, union_all
from lawledger.operators.merge import isin_with_pushdown
from lawledger.sources.files import StorageFolder
from lawledger.sources.schemas import Schema

PLAIN = "rows"
FILED = "by_law"
IS_UPDATE = "is_update"
BUCKET = "law_bucket"
DATE_FOLDER = "collection_date"
# Sequence column that determines the latest update of a row.
WRITE_NUMBER = "write_number"
# Sort column that orders laws across all buckets, and the size of each bucket's value range.
SLOT, SLOTS_PER_BUCKET = "law_slot", 2**40

# None selects all buckets or slots.
type Buckets = Collection[int] | None
type Slots = Collection[int] | None


def law_bucket(n_buckets: int) -> Column:
    """Return the bucket for a row's law_id. Orphan rows with a null law_id go to bucket 0."""
    return coalesce(pmod("law_id", lit(n_buckets)), lit(0)).cast("int")


def law_slot(n_buckets: int) -> Column:
    """Map law_id to a sort key in a range unique to its bucket. Laws that share a slot are read together.

    Raw law IDs interleave across buckets, so filtering on one would read a Parquet page in every bucket.
    """
    return law_bucket(n_buckets).cast("bigint") * SLOTS_PER_BUCKET + pmod(
        "law_id", lit(SLOTS_PER_BUCKET)
    )


def part_date(part: str) -> str:
    """Return a part's collection date, or an empty string if it is not partitioned by date."""
    match = re.search(rf"/{DATE_FOLDER}=([^/]+)(?:/part-[^/]+)?$", part)
    return match[1] if match else ""


def holds_updates(part: str) -> bool:
    return bool(re.search(rf"/{IS_UPDATE}=true(/{DATE_FOLDER}=[^/]+)?$", part))


def is_filed(part: str) -> bool:
    """Return whether a part is partitioned by law bucket."""
    return bool(re.search(rf"/{FILED}=\w+/{IS_UPDATE}=\w+$", part))


def read_parts(
    spark: SparkSession,
    schema: Schema,
    parts: list[str],
    buckets: Buckets = None,
    slots: Slots = None,
) -> DataFrame:
    """Return the current rows: inserts that were never updated, plus the latest update for each key.

    Only updates are aggregated, so any filter is pushed down to the insert scan, and key filters to every scan.
    """
    inserts = scan_parts(
        spark,
        schema,
        [part for part in parts if not holds_updates(part)],
        buckets,
        slots,
    )
    if not (update_parts := list(filter(holds_updates, parts))):
        return inserts
    # Rows in unbucketed parts are returned regardless of the bucket filter, so their updates must be too.
    update_buckets = buckets if all(map(is_filed, parts)) else None
    updates = scan_parts(
        spark, schema.extended(f"{WRITE_NUMBER} int"), update_parts, update_buckets
    )
    latest = updates.groupBy(schema.key).agg(
        max_by(struct(*schema.columns), WRITE_NUMBER).alias("row")
    )
    latest = latest.select(
        [
            column if column in schema.key else f"row.{column}"
            for column in schema.columns
        ]
    )
    if schema.withdrawn_without:
        latest = latest.where(col(schema.withdrawn_without).isNotNull())
    return latest.unionByName(
        inserts.join(updates.select(schema.key), schema.key, "left_anti")
    )


def scan_parts(
    spark: SparkSession,
    schema: Schema,
    parts: list[str],
    buckets: Buckets = None,
    slots: Slots = None,
) -> DataFrame:
    """Read parts without merging updates. Bucketed parts are pruned to the given buckets' files and slots' pages.

    A bucketed row with a null slot may belong to any law in its bucket, so it is kept.
    """
    unbucketed_parts = [part for part in parts if not is_filed(part)]
    scans = (
        [spark.read.schema(schema.ddl).parquet(*unbucketed_parts)]
        if unbucketed_parts
        else []
    )
    for table_path, bucketed_parts in groupby(
        filter(is_filed, parts), key=lambda part: part.rsplit("/", 2)[0]
    ):
        if not (
            paths := [
                path
                for part in bucketed_parts
                for path in _get_listing_paths(spark, part, buckets)
            ]
        ):
            continue
        partitioned_schema = schema.extended(
            f"{SLOT} bigint, {FILED} string, {IS_UPDATE} string, {BUCKET} int"
        )
        df = (
            spark.read.schema(partitioned_schema.ddl)
            .option("basePath", table_path)
            .parquet(*paths)
        )
        if slots is not None:
            df = df.where(col(SLOT).isNull() | isin_with_pushdown(SLOT, slots))
        scans.append(
            (df if buckets is None else df.where(col(BUCKET).isin(*buckets))).select(
                schema.columns
            )
        )
    return union_all(scans) if scans else create_empty_df(spark, schema.ddl)


def _get_listing_paths(spark: SparkSession, part: str, buckets: Buckets) -> list[str]:
    """Return the requested bucket folders of a part, or the part itself if it has fewer than twice as many entries.

    Spark lists a path recursively before pruning partitions, which would cost one request per bucket.
    """
    if (
        buckets is None
        or 2 * len(buckets) > (folder := StorageFolder(spark, part)).n_entries()
    ):
        return [part]
    return [
        f"{part}/{BUCKET}={bucket}"
        for bucket in buckets
        if folder.exists(f"{BUCKET}={bucket}")
    ]
