"""Compare the repair job with a row-by-row reference implementation."""

import json

from lawledger.plans.repair import history_repair, repair_history
from lawledger.sources.tables import open_tables
from lawledger.sources.warehouse import Warehouse
from tests.plain.history import NATURAL_KEYS, ID_COLUMNS
from tests.support import assert_rows_equal, read_rows

TABLE_ORDER = (
    "laws",
    "law_versions",
    "extraction_statuses",
    "chapters",
    "articles",
    "article_versions",
)


def reference_repair(path: str) -> tuple[dict[str, list[tuple]], list[tuple]]:
    survivor_ids = {}
    law_id_by_row = {}
    tables = {}
    actions = []
    for table in TABLE_ORDER:
        id_column, rows_by_natural_key = ID_COLUMNS[table], {}
        for row in sorted(
            read_rows(path, table), key=lambda row: getattr(row, id_column)
        ):
            row_id = getattr(row, id_column)
            old_foreign_keys = {
                ID_COLUMNS[name]: getattr(row, ID_COLUMNS[name])
                for name in TABLE_ORDER
                if name != table and hasattr(row, ID_COLUMNS[name])
            }
            new_foreign_keys = {
                column: survivor_ids.get((column, value))
                for column, value in old_foreign_keys.items()
            }
            law_ids = {
                law_id_by_row.get(foreign_key)
                for foreign_key in new_foreign_keys.items()
            } or {row_id}
            vars(row).update(new_foreign_keys)
            if None in law_ids or len(law_ids) > 1:
                actions.append(
                    (
                        table,
                        row_id,
                        "orphan" if None in law_ids else "law_mismatch",
                        None,
                    )
                )
                continue
            survivor_id = getattr(
                rows_by_natural_key.setdefault(NATURAL_KEYS[table](row), row), id_column
            )
            survivor_ids[id_column, row_id], law_id_by_row[id_column, row_id] = (
                survivor_id,
                law_ids.pop(),
            )
            if survivor_id != row_id:
                actions.append((table, row_id, "merged", survivor_id))
            elif new_foreign_keys != old_foreign_keys:
                actions.append((table, row_id, "redirected", None))
        tables[table] = [
            tuple(vars(row).values()) for row in rows_by_natural_key.values()
        ]
    return tables, actions


def test_repaired_tables_actions_and_quarantine_match_reference(spark, path, awkward):
    tables, actions = reference_repair(path)
    target = Warehouse.trial(spark)
    assert_rows_equal(repair_history(open_tables(spark, path), target), actions)
    for name, rows in tables.items():
        assert_rows_equal(target.tables[name], rows)

    quarantined_rows = target.tables["repair_quarantine"].collect()
    assert_rows_equal(
        [row[:4] for row in quarantined_rows],
        [action for action in actions if action[2] != "redirected"],
    )
    source_rows = {
        (name, getattr(row, ID_COLUMNS[name])): vars(row)
        for name in TABLE_ORDER
        for row in read_rows(path, name)
    }
    assert all(
        json.loads(row.row_json)
        == json.loads(json.dumps(source_rows[row[:2]], default=str))
        for row in quarantined_rows
    )
    if path == awkward:
        assert {action[2] for action in actions} == {
            "orphan",
            "law_mismatch",
            "merged",
            "redirected",
        }
        assert history_repair(spark, target.root.uri).isEmpty()
