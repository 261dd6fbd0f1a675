"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "x",
    "12345 ...",
    "\x00\x01",
    "😀 漢字 نظام ÄÖ",
    "word " * 30_000,
    "ab" * 600,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "rejected",
    "line",
    "place",
    "document",
    "dropped",
    "kept",
    "bucket",
    "count",
    "ids",
)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of doc_id and text, plus conflicting columns that must not affect results."""
    rows = list(rows)
    texts = pa.array([text for _, text in rows], pa.string())
    table = pa.table(
        {"doc_id": pa.array([i for i, _ in rows], pa.int64()), "text": texts}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    rows = list(rows)
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": pa.array([i for i, _ in rows], pa.int64()), "embedding": vectors}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def stored(path: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{path}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def words(
    rng: random.Random, count: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def runs_python(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )
