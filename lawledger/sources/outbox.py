"""Transactional outbox that publishes changed keys as plain Parquet files for downstream jobs to stream.

Keys must not be visible before their rows are committed, nor be lost afterwards. A job therefore appends them to an
outbox, a regular table, in the transaction that changes the rows, and `announce` then copies them to the changes
folder. After a crash, the next call publishes the pending keys. Delivery is at-least-once and never precedes the commit.
"""

import uuid

from pyspark.sql import DataFrame

from lawledger.sources.parts import scan_parts
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.warehouse import Warehouse

CHANGES = "changes"


def announce(warehouse: Warehouse, *outboxes: str) -> None:
    """Move the pending keys of each outbox to its changes/OUTBOX folder.

    A folder's first file is written even if there are no keys, because it triggers a consumer's initial full load.
    """
    with warehouse.transaction() as transaction:
        pending_outboxes = list(filter(transaction.parts.get, outboxes))
        for name in outboxes:
            if name in pending_outboxes or not warehouse.root.exists(
                f"{CHANGES}/{name}"
            ):
                transaction.read(name).write.parquet(
                    f"{warehouse.root.uri}/{CHANGES}/{name}/{uuid.uuid4().hex}"
                )
        transaction.parts.update({name: [] for name in pending_outboxes})


def read_outbox_keys(warehouse: Warehouse, outbox: str) -> DataFrame:
    """Read all keys published from an outbox so far."""
    root = warehouse.root
    folder = f"{CHANGES}/{outbox}"
    published_paths = [f"{root.uri}/{folder}/{name}" for name in root.modified(folder)]
    return scan_parts(warehouse.spark, SCHEMAS[outbox], published_paths)
