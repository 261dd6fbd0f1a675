"""Audit log of values overwritten by loads and backfills. Updates are appended, so old rows remain until compaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, arrays_zip, col, inline, lag, lit, row_number

from lawledger.operators.frames import union_all
from lawledger.parsing.effective import DIAGNOSIS_COLUMNS
from lawledger.sources.parts import WRITE_NUMBER
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.tables import Tables

# The only history columns that a job ever overwrites.
OVERWRITTEN_COLUMNS = {
    "law_versions": ("status_id", "effective_date"),
    "extraction_statuses": tuple(DIAGNOSIS_COLUMNS),
    "article_versions": ("content_hash", "is_changed"),
}


def build_update_log(history: Tables) -> DataFrame:
    """Return table_name, row_id, update_number (1-based), column_name, old_value and new_value per overwritten value."""
    return union_all(
        _get_table_updates(history, table_name, columns)
        for table_name, columns in OVERWRITTEN_COLUMNS.items()
    )


def _get_table_updates(
    history: Tables, table_name: str, columns: tuple[str, ...]
) -> DataFrame:
    new_values = array(*(col(column).cast("string") for column in columns)).alias(
        "new_values"
    )
    (id_column,) = HISTORY_SCHEMAS[table_name].key
    updated_row_writes = history.all_writes(table_name).join(
        history.updated_keys(table_name), id_column, "left_semi"
    )
    writes = updated_row_writes.select(
        col(id_column).alias("row_id"), WRITE_NUMBER, new_values
    )
    window = Window.partitionBy("row_id").orderBy(WRITE_NUMBER)
    with_old_values = writes.withColumns(
        {
            "update_number": row_number().over(window) - 1,
            "old_values": lag("new_values").over(window),
        }
    )
    unpivoted_values = inline(
        arrays_zip(lit(list(columns)), "old_values", "new_values")
    )
    updates = with_old_values.where("update_number > 0").select(
        lit(table_name).alias("table_name"),
        "row_id",
        "update_number",
        unpivoted_values.alias("column_name", "old_value", "new_value"),
    )
    return updates.where("not old_value <=> new_value")
