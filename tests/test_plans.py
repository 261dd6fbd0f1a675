"""Check physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from lawledger.catalog import reports
from lawledger.parsing.pages import parse_pages, read_pages
from tests.support import settings

TINY_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def written_plans(monkeypatch) -> list:
    """Capture the initial physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def collect_plan_nodes(plan) -> list:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return collect_plan_nodes(plan.initialPlan())
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in collect_plan_nodes(children.apply(i))
        ),
    ]


def test_parsing_has_no_shuffle_or_python_udf(spark, archive):
    with settings(spark, TINY_PARTITIONS_CONF):
        plan = get_executed_plan(parse_pages(read_pages(spark, archive)))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, archive):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(
            parse_pages(read_pages(spark, archive)).where(
                "rejection is null and effective_date is null"
            )
        )
    assert (
        plan.count("لانقضاء") == 2
    ), "one test for the formula and one extraction of its delay"
    assert plan.count(r"الحالة\s*\n") == 1
