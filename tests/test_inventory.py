"""Tests for reconciling a directory tree against its key inventory, using synthetic files."""

from datetime import date

import pytest
from lawledger.sources.raw_folder import reconcile_inventory, find_inventory_drift
from tests.support import assert_rows_equal

PAGE_KEYS = [
    "2026-10-01/a/raw.txt",
    "2026-10-01/b/raw.txt",
    "2026-10-02/a/raw.txt",
    "backup/old/c/raw.txt",
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tree")
    for key in [*PAGE_KEYS, "2026-10-01/a/translated.pdf"]:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).touch()
    return str(root)


def test_inventory_drift_distinguishes_unlisted_and_lost_pages(spark, tree):
    keys = [
        PAGE_KEYS[0],
        PAGE_KEYS[0],
        "2026-10-01/z/raw.txt",
        "2026-10-01/z/raw.txt",
        "2026-10-01/z/translated.pdf",
        None,
    ]
    inventory = spark.createDataFrame(
        [(key, 1) for key in keys], "key string, has_file int"
    )
    first_day_drift = [(PAGE_KEYS[1], "unlisted"), ("2026-10-01/z/raw.txt", "lost")]
    assert_rows_equal(
        find_inventory_drift(inventory, tree, date(2026, 10, 1)), first_day_drift
    )
    assert_rows_equal(
        find_inventory_drift(inventory, tree),
        first_day_drift + [(key, "unlisted") for key in PAGE_KEYS[2:]],
    )
    assert_rows_equal(find_inventory_drift(inventory, tree, date(2026, 10, 9)), [])


def test_missing_root_raises_instead_of_reporting_all_pages_lost(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        reconcile_inventory(
            spark, str(tmp_path / "inventory"), str(tmp_path / "nowhere")
        )
