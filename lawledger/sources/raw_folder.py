"""Read and write the raw store in its exchange format, a folder tree with one text file per object.

Spark's built-in file sources list every file in a single process and skip empty files. Here the executors instead walk
the tree level by level, or take the keys from an inventory, which spreads even one date's listing across many tasks.
A root can be a local or mounted path, or any URI supported by `pyarrow.fs`.
"""

import math
import os
import posixpath
import sys
from collections.abc import Iterator
from datetime import date
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8, length, lit, try_validate_utf8

from lawledger.functions.keys import (
    PAGE_FILE,
    is_key_of_date,
    is_page_key,
    key_date,
    key_document_id,
)
from lawledger.functions.text import null_to_empty
from lawledger.operators.frames import create_empty_df, create_local_df
from lawledger.sources.files import StorageFolder
from lawledger.sources.scratch import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_PER_TASK = 20_000
_FILES_PER_BATCH = 1024


def write_raw_folder(objects: DataFrame, root: str) -> int:
    """Write each object's raw_text to a UTF-8 file at its raw_object_key and return the number of files.

    Null text produces an empty file. Writes are idempotent, so tasks can be retried safely.
    """
    root_uri = StorageFolder(objects.sparkSession, root).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root_uri)
        for batch in batches:
            for key, content in zip(
                batch["key"].to_pylist(), batch["content"].to_pylist()
            ):
                path = _join_path(base_path, key)
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content)
            yield batch.select(["key"])

    contents = objects.select(
        col("raw_object_key").alias("key"),
        null_to_empty(col("raw_text")).cast("binary").alias("content"),
    )
    return contents.mapInArrow(write_files, "key string").count()


def list_documents(
    spark: SparkSession, root: str, collection_date: date | None = None
) -> DataFrame:
    """List the `key` of each entry in the date folders under `root`, or for one date. A single task lists each date."""
    root_uri = StorageFolder(spark, root).uri

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root_uri)
        children = (
            f"{key}/{name}".lstrip("/")
            for key in _iter_keys(batches)
            for name in _iter_entry_names(filesystem, f"{base_path}/{key}")
        )
        for keys in batched(children, _FILES_PER_BATCH):
            yield pa.record_batch({"key": keys})

    dates = create_local_df(spark, [{"key": collection_date or ""}], "key string")
    if not collection_date:
        dates = dates.mapInArrow(list_children, "key string").repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
    return dates.mapInArrow(list_children, "key string")


def list_pages(
    spark: SparkSession, root: str, collection_date: date | None = None
) -> DataFrame:
    """List the `key` of each page file under `root`, or in one date's folder, without opening any files."""
    root_uri = _require_folder_uri(spark, root)

    def list_page_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": keys})
            for keys in _iter_page_key_batches(*_resolve_filesystem(root_uri), batches)
        )

    return _repartition_by_key_range(
        list_documents(spark, root, collection_date)
    ).mapInArrow(list_page_keys, "key string")


def find_inventory_drift(
    inventory: DataFrame, root: str, collection_date: date | None = None
) -> DataFrame:
    """Return raw_object_key and `problem` for each mismatch between an inventory and the page files under `root`.

    A page is `unlisted` if its file is missing from the inventory, so inventory-based loads will never see it, and
    `lost` if it is in the inventory but has no file. Duplicate keys count once.
    """
    file_keys = list_pages(inventory.sparkSession, root, collection_date).withColumn(
        "has_file", lit(True)
    )
    inventory_keys = _filter_inventory_pages(inventory, collection_date).withColumn(
        "has_file", lit(False)
    )
    presence = (
        file_keys.union(inventory_keys)
        .groupBy("key")
        .agg(F.min("has_file").alias("unlisted"), F.max("has_file").alias("found"))
    )
    problem_expr = "if(unlisted, 'unlisted', 'lost') as problem"
    return presence.where("unlisted or not found").selectExpr(
        "key as raw_object_key", problem_expr
    )


def reconcile_inventory(
    spark: SparkSession,
    inventory_path: str,
    root: str,
    collection_date: date | None = None,
) -> DataFrame:
    """Add the unlisted pages under `root` to an inventory, creating it if needed.

    Returns the result of `find_inventory_drift` from before the update. Keys of lost pages are kept, since loads
    skip them and the files may still be restored.
    """
    is_new = not StorageFolder(spark, inventory_path).exists("")
    inventory = (
        create_empty_df(spark, "key string")
        if is_new
        else spark.read.schema("key string").parquet(inventory_path)
    )
    drift = materialize(find_inventory_drift(inventory, root, collection_date))
    if not (unlisted := drift.where("problem = 'unlisted'")).isEmpty():
        write_inventory(unlisted, inventory_path)
    return drift


def write_inventory(objects: DataFrame, inventory_path: str) -> None:
    """Append object keys to an inventory, a Parquet folder with a single `key` column."""
    objects.select(col("raw_object_key").alias("key")).sortWithinPartitions(
        "key"
    ).write.parquet(inventory_path, "append")


def read_raw_folder(
    spark: SparkSession,
    root: str,
    collection_date: date | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Read the page files under `root`. If `collection_date` is given, only that date's folder is listed.

    Columns: raw_object_key, collection_date, document_id, size_bytes, raw_text and is_valid_utf8. A file that
    is not valid UTF-8 has is_valid_utf8 set to false and null text, so the load quarantines it.

    An `inventory` holds file paths relative to `root` in its `key` column, e.g. from `write_inventory` or an object
    store's daily report. It replaces the folder listing: each task reads a range of document ID prefixes. Duplicate
    keys and missing files are tolerated, but files absent from the inventory are not read.
    """
    root_uri = _require_folder_uri(spark, root)

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root_uri)
        for keys in _iter_page_key_batches(filesystem, base_path, batches):
            yield pa.record_batch(
                {
                    "key": keys,
                    "content": [
                        _read_bytes(filesystem, f"{base_path}/{key}") for key in keys
                    ],
                }
            )

    if inventory is None:
        keys_df = list_documents(spark, root, collection_date)
    else:
        keys_df = _filter_inventory_pages(inventory, collection_date).distinct()
    text = col("content").cast("string")
    return (
        _repartition_by_key_range(keys_df)
        .mapInArrow(read_pages, "key string, content binary")
        .select(
            col("key").alias("raw_object_key"),
            key_date("key").alias("collection_date"),
            key_document_id("key").alias("document_id"),
            length("content").cast("bigint").alias("size_bytes"),
            try_validate_utf8(text).alias("raw_text"),
            is_valid_utf8(text).alias("is_valid_utf8"),
        )
    )


def _require_folder_uri(spark: SparkSession, root: str) -> str:
    folder = StorageFolder(spark, root)
    if not folder.exists(""):
        raise FileNotFoundError(folder.uri)
    return folder.uri


def _filter_inventory_pages(
    inventory: DataFrame, collection_date: date | None
) -> DataFrame:
    date_filter = (
        is_key_of_date("key", collection_date) if collection_date else lit(True)
    )
    return inventory.where(is_page_key("key") & date_filter).select("key")


def _repartition_by_key_range(keys_df: DataFrame) -> DataFrame:
    documents, metrics = materialize_with_metrics(keys_df)
    n_tasks = max(
        keys_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["rows"] / DOCUMENTS_PER_TASK),
    )
    return documents.repartitionByRange(n_tasks, "key")


def _iter_page_key_batches(
    filesystem: fs.FileSystem, base_path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, ...]]:
    """Yield batches of keys for the page files at or under the input keys."""
    file_paths = (
        path
        for key in _iter_keys(batches)
        for path in _list_files(filesystem, _join_path(base_path, key))
    )
    page_keys = (
        path.removeprefix(f"{base_path}/")
        for path in file_paths
        if path.endswith(f"/{PAGE_FILE}")
    )
    return batched(page_keys, _FILES_PER_BATCH)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _join_path(base_path: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"The key {key!r} is not a path below the root")
    return f"{base_path}/{key}"


def _iter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (key for batch in batches for key in batch["key"].to_pylist())


def _iter_entry_names(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    """Yield a folder's entry names, or nothing if it is not a folder. Local listings are streamed to bound memory."""
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (entry.name for entry in entries)
    else:
        yield from (
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        )


def _list_files(filesystem: fs.FileSystem, path: str) -> list[str]:
    """Return `path` if it is a file, otherwise all files under it recursively. A missing path gives an empty list."""
    if filesystem.get_file_info(path).is_file:
        return [path]
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    return [entry.path for entry in entries if entry.is_file]


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as stream:
        return stream.read()
