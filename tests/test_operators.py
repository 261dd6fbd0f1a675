import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
)

from lawledger.operators import graph, ordered
from lawledger.operators.concurrency import run_concurrently
from lawledger.operators.frames import skew_join
from lawledger.operators.merge import find_changed_rows, identify
from tests.plain import graphs
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so that small shuffles span several tasks, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark


@pytest.fixture
def events(scattered):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 4 + ["a", "b", None]),
            rng.randint(-2, 20) * 256 + n % 3,
            n - 99,
            rng.choice([None, *range(9)]),
        )
        for n in range(1500)
    ]
    return scattered.createDataFrame(rows, "key string, step int, id int, value int")


@pytest.fixture(params=["roomy", "crowded"])
def blocks(request, monkeypatch):
    """For "crowded", lower the limits so the hot key's blocks count as skewed and are split within tied values."""
    if request.param == "crowded":
        for name, value in {
            "BLOCK_WIDTH": 4,
            "CROWDED_ROWS": 14,
            "PROBE_RATE": 2,
        }.items():
            monkeypatch.setattr(ordered, name, value)


def test_running_aggregates_match_native_window_functions(events, blocks):
    window = Window.partitionBy("key").orderBy("step", "id")
    value = col("value")
    row = struct("step", "id", "value")
    actual = ordered.along(
        events,
        ["key"],
        "step",
        "id",
        total=ordered.cumulative_sum(value),
        rest=ordered.reverse_cumulative_sum(value),
        peak=ordered.cumulative_max(value),
        previous=ordered.max_preceding(row),
        next=ordered.min_following(row),
    )
    expected = events.select(
        "id",
        F.sum(value).over(window),
        F.sum(value).over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.max(value).over(window),
        lag(value).over(window),
        lead(value).over(window),
    )
    assert_rows_equal(
        actual.selectExpr(
            "id", "total", "rest", "peak", "previous.value as lag", "next.value as lead"
        ),
        expected,
    )


def test_max_preceding_by_range_excludes_ties(events, blocks):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    actual = ordered.along(
        events, ["key"], "step", "id", best=ordered.max_preceding_by_range(col("id"))
    )
    assert_rows_equal(
        actual, events.withColumn("best", F.max("id").over(preceding_window))
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_with_row_number_matches_native_row_number(events, by):
    order = [desc("step"), asc_nulls_last("value"), "id"]
    expected = events.withColumn(
        "n", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert_rows_equal(ordered.with_row_number(events, "n", order, by), expected)


def test_new_ids_are_unique_unused_and_deterministic(scattered):
    incoming_df = scattered.range(200_000).selectExpr("string(id) as name")
    existing_df = scattered.createDataFrame(
        [("5", 70), ("5", 30), ("x", 99)], "name string, row_id bigint"
    )
    ids = dict(
        collect_rows(
            identify(incoming_df, existing_df, ["name"], "row_id", 99).select(
                "name", "row_id"
            )
        )
    )
    repartitioned_ids = dict(
        collect_rows(
            identify(
                incoming_df.repartition(3), existing_df, ["name"], "row_id", 99
            ).select("name", "row_id")
        )
    )
    assert ids == repartitioned_ids
    assert ids.pop("5") == 30
    assert len(set(ids.values())) == 199_999 and min(ids.values()) > 99


def test_skew_join_splits_hot_key(scattered):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = scattered.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, -1) as key"
    )
    with settings(scattered, skew_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_find_changed_rows_is_null_safe(spark):
    existing_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a")], "id int, value string"
    )
    incoming_df = spark.createDataFrame(
        [(1, None), (2, "b"), (3, None), (4, None)], "id int, value string"
    )
    assert_rows_equal(
        find_changed_rows(incoming_df, existing_df, ["id"]),
        [(2, "b", True), (3, None, True), (4, None, False)],
    )


def test_connected_components_with_long_chains_and_hot_key(scattered):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 2500), 3000)
    chain_edges = [*pairwise(nodes[:800]), *pairwise(sorted(nodes[800:1400]))]
    keys = [(node, f"pair {n}") for n, pair in enumerate(chain_edges) for node in pair]
    keys += [(node, "hot") for node in nodes[1400:2400]] + [
        (rng.choice(nodes[2400:]), str(n % 150)) for n in range(300)
    ]
    components_df = graph.group_by_shared_keys(
        scattered.createDataFrame([(node,) for node in nodes], "node bigint"),
        scattered.createDataFrame(keys, "node bigint, key string"),
    )
    expected = [
        (node, *component) for node, component in graphs.components(nodes, keys).items()
    ]
    assert_rows_equal(components_df.select("node", "component", "size"), expected)


def test_resolve_pointer_chains_finds_terminal_nodes_and_detects_cycles(scattered):
    rng = random.Random(4)
    pointers = (
        {n: n + 1 for n in range(300)}
        | {400 + n: 400 + (n + 1) % 7 for n in range(7)}
        | {500: 500, 501: None}
    )
    pointers |= {n: rng.choice([None, *range(395, 700)]) for n in range(510, 680)}
    chains_df = graph.resolve_pointer_chains(
        scattered.createDataFrame(list(pointers.items()), "node bigint, target bigint")
    )
    actual = {
        node: (target, hops) if has_end else None
        for node, target, hops, has_end in collect_rows(chains_df)
    }
    assert actual == {node: graphs.follow_pointers(pointers, node) for node in pointers}


def test_find_nearest_goals_with_cycles_and_long_path(scattered):
    rng = random.Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(260)] + [
        (n + 1, n) for n in range(200, 900)
    ]
    edges += [(850, 300), (400, 100)]
    goals = {3, 4, 77, 200}
    nearest_df = graph.find_nearest_goals(
        scattered.createDataFrame(edges, "source bigint, target bigint"),
        scattered.createDataFrame([(goal,) for goal in goals], "node bigint"),
    )
    expected = graphs.nearest(edges, goals) | {goal: (0, goal) for goal in goals}
    assert_rows_equal(
        nearest_df, [(node, *hops_and_goal) for node, hops_and_goal in expected.items()]
    )


def test_each_iteration_over_branching_chain_writes_only_its_frontier(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(graph, "new_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(graph, "_PASSES_BEFORE_FOLDING", 4)
    edges = [(n, n - step) for n in range(1, 41) for step in (1, 2) if n >= step]
    nearest_df = graph.find_nearest_goals(
        spark.createDataFrame(edges, "source int, target int"),
        spark.sql("select 0 node"),
    )
    assert_rows_equal(nearest_df, [(n, (n + 1) // 2, 0) for n in range(41)])
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 41
    )


def test_run_concurrently_raises_only_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "works": lambda: counts.append(spark.range(5).count()),
            },
        )
    assert counts == [5]
