"""Find the pages in the raw store that have not been loaded yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, datediff, expr

from lawledger.functions.dates import riyadh_date
from lawledger.functions.keys import (
    OBJECT_KEY_COLUMN,
    key_matches_any_date,
    is_page_key,
    key_date,
)
from lawledger.operators.ordered import with_row_number
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.tables import open_tables

# Maximum total size of the object keys to broadcast.
BROADCAST_KEY_BYTES = 64 * 2**20


def skip_processed(pages: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the pages whose key is not in `processed`.

    Keys are joined first, without the page text, so that pages can be filtered at the scan: by broadcasting the
    processed or the pending keys if either set is small, and otherwise by date. In that case, only the text of
    partially processed dates is shuffled.
    """
    keys, metrics = materialize_with_metrics(
        pages.select(OBJECT_KEY_COLUMN, key_date(OBJECT_KEY_COLUMN).alias("day")).join(
            processed.selectExpr(OBJECT_KEY_COLUMN, "true as is_done"),
            OBJECT_KEY_COLUMN,
            "left",
        ),
        done_bytes=expr(f"sum(if(is_done, octet_length({OBJECT_KEY_COLUMN}), 0))"),
        pending_bytes=expr(f"sum(if(is_done, 0, octet_length({OBJECT_KEY_COLUMN})))"),
        done_days=expr("collect_set(if(is_done, day, null))"),
        pending_days=expr("collect_set(if(is_done, null, day))"),
    )
    processed_keys = keys.where("is_done")
    pending_keys = keys.where("is_done is null")
    if not metrics["done_bytes"]:
        return pages
    if metrics["done_bytes"] <= BROADCAST_KEY_BYTES:
        return pages.join(broadcast(processed_keys), OBJECT_KEY_COLUMN, "left_anti")
    if metrics["pending_bytes"] <= BROADCAST_KEY_BYTES:
        return pages.join(broadcast(pending_keys), OBJECT_KEY_COLUMN, "left_semi")

    pending_days = set(metrics["pending_days"])
    processed_days = set(metrics["done_days"])
    needs_key_join = (
        key_matches_any_date(OBJECT_KEY_COLUMN, pending_days & processed_days)
        | key_date(OBJECT_KEY_COLUMN).isNull()
    )
    pending_by_key = pages.where(needs_key_join).join(
        pending_keys.where(needs_key_join), OBJECT_KEY_COLUMN, "left_semi"
    )
    return pages.where(
        key_matches_any_date(OBJECT_KEY_COLUMN, pending_days - processed_days)
    ).unionByName(pending_by_key)


def pending_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return the pages the load job has yet to process, with their processing order and how many days late they arrived."""
    tables = open_tables(spark, path)
    pages = (
        tables["bronze_objects"]
        .select(OBJECT_KEY_COLUMN, "stored_at")
        .where(is_page_key(OBJECT_KEY_COLUMN))
    )
    pending = pages.join(tables["processed_objects"], OBJECT_KEY_COLUMN, "left_anti")
    return with_row_number(pending, "processing_order", [OBJECT_KEY_COLUMN]).select(
        OBJECT_KEY_COLUMN,
        "processing_order",
        key_date(OBJECT_KEY_COLUMN).alias("collection_date"),
        datediff(riyadh_date("stored_at"), key_date(OBJECT_KEY_COLUMN)).alias(
            "days_late"
        ),
    )
