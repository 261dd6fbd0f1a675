"""Test helpers for writing small Parquet tables, reading them as Python rows and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lawledger.sources.schemas import CRAWL_SCHEMAS, HISTORY_SCHEMAS, SCHEMAS

INPUT_TABLES = (*CRAWL_SCHEMAS, "bronze_objects", "amended_objects", *HISTORY_SCHEMAS)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(file_path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema. Missing columns are written as null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].types.items()
        }
    )
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(path: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{path}/{table_name}.parquet").to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


class ConcurrentResults:
    """Run reports concurrently, which is much faster for small tables. Errors are raised on result access."""

    def __init__(self, spark, path: str, reports: Iterable[Callable[..., DataFrame]]):
        def run_report(report) -> tuple[list[str], list[tuple]]:
            df = report(spark, path)
            return df.columns, collect_rows(df)

        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                report: pool.submit(run_report, report) for report in reports
            }

    def columns(self, report) -> list[str]:
        return self._futures[report].result()[0]

    def rows(self, report) -> list[tuple]:
        return self._futures[report].result()[1]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_to_comparable, row))
            for row in (collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected, such as {sorted(unexpected, key=str)[:2]};\n"
        f"{missing.total()} missing, such as {sorted(missing, key=str)[:2]}"
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value
