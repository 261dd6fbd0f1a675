"""Repair job: deduplicate the history tables, remap foreign keys to the surviving rows, and remove orphans.

Repair actions are planned from IDs and natural keys only, parent tables first. The full-width rows are joined only
with the actions that change something.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, to_json

from lawledger.history.audits import duplicate_natural_keys, link_integrity, natural_key
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import skew_join, union_all
from lawledger.sources.schemas import HISTORY_SCHEMAS
from lawledger.sources.scratch import materialize, scratch_scope
from lawledger.sources.tables import Tables, open_tables
from lawledger.sources.warehouse import Warehouse

# Tables in dependency order, each mapped to the parent tables its foreign keys reference.
PARENT_TABLES = {
    "laws": (),
    "law_versions": ("laws",),
    "extraction_statuses": ("law_versions",),
    "chapters": ("laws",),
    "articles": ("chapters",),
    "article_versions": ("articles", "law_versions"),
}


def repair_history(history: Tables, target: Warehouse) -> DataFrame:
    """Write the six repaired tables to the `target` warehouse in one commit, and return its `repair_actions` table.

    A row that references a missing or removed row is an `orphan`, and a link that spans two laws is a `law_mismatch`.
    The remaining rows are deduplicated by natural key: the lowest ID survives and the rest are `merged`. A retained row
    whose foreign key is remapped to a survivor is `redirected`. Removed rows are written in full to `repair_quarantine`.
    All other values, including version numbers and change flags, are left unchanged. The repair is idempotent.
    """
    spark = history.spark
    with scratch_scope(spark):
        repair_plans: dict[str, DataFrame] = {}
        while ready_tables := [
            name
            for name in PARENT_TABLES
            if name not in repair_plans
            and repair_plans.keys() >= set(PARENT_TABLES[name])
        ]:
            repair_plans |= run_concurrently(
                spark,
                {
                    name: partial(_fates, name, history[name], repair_plans)
                    for name in ready_tables
                },
            )
        materialize_tasks = {
            name: partial(materialize, repair_plans[name].where("action is not null"))
            for name in PARENT_TABLES
        }
        actions = run_concurrently(spark, materialize_tasks)

        tables = {
            name: _apply_repair_actions(name, history[name], actions[name])
            for name in PARENT_TABLES
        }
        tables["repair_actions"] = union_all(actions.values())
        tables["repair_quarantine"] = union_all(
            _get_removed_rows(name, history[name], actions[name])
            for name in PARENT_TABLES
        )
        with target.transaction() as transaction:
            run_concurrently(
                spark,
                {
                    name: partial(transaction.replace, name, df)
                    for name, df in tables.items()
                },
            )

    audits = {
        audit.__name__: audit(spark, target.root.uri).count
        for audit in (duplicate_natural_keys, link_integrity)
    }
    if any((violation_counts := run_concurrently(spark, audits)).values()):
        raise RuntimeError(
            f"The repaired history at {target.root.uri} is still broken: {violation_counts}"
        )
    return target.tables["repair_actions"]


def history_repair(spark: SparkSession, path: str) -> DataFrame:
    """Repair the history at `path` into a trial warehouse, and return the action taken for each affected row."""
    return repair_history(open_tables(spark, path), Warehouse.trial(spark))


def _id_of(table: str) -> str:
    return HISTORY_SCHEMAS[table].columns[0]


def _fates(name: str, table: DataFrame, fates: dict[str, DataFrame]) -> DataFrame:
    """Return each row_id with its repair action, final ID (if any), law and remapped foreign keys."""
    rows = table.select(
        col(_id_of(name)).alias("row_id"), natural_key(name).alias("key")
    )
    foreign_keys = [_id_of(parent) for parent in PARENT_TABLES[name]]
    remapped_key = col("key")
    for parent, column in zip(PARENT_TABLES[name], foreign_keys):
        id_mapping = fates[parent].selectExpr(
            f"row_id as {column}",
            f"final_id as new_{column}",
            f"law as law_of_{column}",
        )
        rows = rows.withColumn(column, col("key")[column]).join(
            id_mapping, column, "left"
        )
        remapped_key = remapped_key.withField(column, col(f"new_{column}"))

    def any_foreign_key(condition: str) -> str:
        return (
            " or ".join(condition.format(column) for column in foreign_keys) or "false"
        )

    law_expr = (
        f"law_of_{foreign_keys[0]}" if foreign_keys else "coalesce(first_id, row_id)"
    )
    violation_expr = (
        f"case when {any_foreign_key('new_{0} is null')} then 'orphan'"
        f" when {any_foreign_key('law_of_{0} != ' + law_expr)} then 'law_mismatch' end"
    )
    checked_rows = materialize(
        rows.withColumns({"key": remapped_key, "fault": expr(violation_expr)})
    )
    valid_rows = checked_rows.where("fault is null")
    key_groups = valid_rows.groupBy("key").agg(
        F.min("row_id").alias("first_id"), count("*").alias("n_rows")
    )
    return materialize(
        skew_join(
            checked_rows, key_groups.where("n_rows > 1"), "key", "left"
        ).selectExpr(
            f"'{name}' as table_name",
            "row_id",
            "case when fault is not null then fault when first_id < row_id then 'merged'"
            f" when {any_foreign_key('new_{0} != {0}')} then 'redirected' end as action",
            "if(first_id < row_id, first_id, null) as survivor_id",
            "if(fault is null, coalesce(first_id, row_id), null) as final_id",
            f"{law_expr} as law",
            *(f"new_{column}" for column in foreign_keys),
        )
    )


def _apply_repair_actions(name: str, table: DataFrame, actions: DataFrame) -> DataFrame:
    foreign_keys = map(_id_of, PARENT_TABLES[name])
    return (
        table.join(actions, col(_id_of(name)) == col("row_id"), "left")
        .where("action is null or action = 'redirected'")
        .withColumns(
            {column: coalesce(f"new_{column}", column) for column in foreign_keys}
        )
        .select(table.columns)
    )


def _get_removed_rows(name: str, table: DataFrame, actions: DataFrame) -> DataFrame:
    row_json = to_json(struct(*table.columns), {"ignoreNullFields": "false"}).alias(
        "row_json"
    )
    removed = table.join(
        actions.where("action != 'redirected'"), col(_id_of(name)) == col("row_id")
    )
    return removed.select("table_name", "row_id", "action", "survivor_id", row_json)
