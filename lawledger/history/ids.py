"""High-water marks for the history's surrogate keys. New rows are assigned ids above these values."""

import hashlib
import json

from pyspark.sql.functions import col

from lawledger.operators.frames import create_local_df, union_all
from lawledger.sources.schemas import HISTORY_SCHEMAS, SCHEMAS
from lawledger.sources.tables import Tables
from lawledger.sources.warehouse import Transaction

ID_COLUMNS = SCHEMAS["last_ids"].columns[1:]
_ID_TABLES = [
    name for name, schema in HISTORY_SCHEMAS.items() if schema.key[0] in ID_COLUMNS
]


def find_last_ids(history: Tables) -> dict[str, int]:
    """Return the maximum of each id column, including foreign keys, so orphaned references never match a new row.

    The tables are scanned only if they were modified without a call to `record_last_ids`.
    """
    is_current = col("state") == _hash_table_state(history)
    if history.has("last_ids") and (
        cached_ids := history["last_ids"].where(is_current).select(ID_COLUMNS).first()
    ):
        return cached_ids.asDict()
    all_ids = union_all(
        history[name].select(*HISTORY_SCHEMAS[name].types.keys() & ID_COLUMNS)
        for name in _ID_TABLES
    )
    return (
        all_ids.selectExpr(
            *(f"greatest(max({column}), 0) as {column}" for column in ID_COLUMNS)
        )
        .first()
        .asDict()
    )


def record_last_ids(transaction: Transaction, last_ids: dict[str, int]) -> None:
    """Persist the id high-water marks along with a hash of the transaction's current table state."""
    row = {"state": _hash_table_state(transaction.tables), **last_ids}
    transaction.replace(
        "last_ids", create_local_df(transaction.spark, [row], SCHEMAS["last_ids"].ddl)
    )


def _hash_table_state(history: Tables) -> str:
    return hashlib.sha256(
        json.dumps([history.parts.get(name, []) for name in _ID_TABLES]).encode()
    ).hexdigest()
