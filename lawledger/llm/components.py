"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a min aggregation followed by a join, so adjacency lists are never collected, and a star containing
a third of all nodes is just a skewed join. Each iteration is materialized to shared scratch storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lawledger.llm.frames import hint_join_by_rows, repartition_for_write
from lawledger.sources.scratch import materialize_with_metrics


def find_connected_components(
    links: DataFrame, n_links: int | None = None
) -> DataFrame:
    """Return doc_id and component_id (the smallest id in the component) for every linked id except component roots.

    `links` has two id columns in either order. Self-loops, duplicates and links with a null endpoint are ignored.
    Pass `n_links`, if known, to skip the initial count.
    """
    pairs = links.toDF("a", "b").where("a != b")
    edges = pairs.selectExpr("greatest(a, b) as node", "least(a, b) as parent")
    n_edges = n_changed = edges.count() if n_links is None else n_links
    while n_changed:
        next_edges = _small_star(_large_star(edges, n_edges), n_edges)
        edges, metrics = materialize_with_metrics(
            repartition_for_write(next_edges, n_edges), moved=count_if("moved")
        )
        n_edges = metrics["rows"]
        n_changed = metrics["moved"]
    return edges.selectExpr("node as doc_id", "parent as component_id")


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(
        _min_neighbours(edges, n_edges).toDF("parent", "smallest"), "parent", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(smallest, parent) as parent", "smallest is not null as moved"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked = edges.join(_min_neighbours(edges, n_edges), "node").selectExpr(
        "if(parent = smallest, node, parent) as node",
        "smallest as parent",
        "moved or parent != smallest as moved",
    )
    return relinked.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def _min_neighbours(edges: DataFrame, n_edges: int) -> DataFrame:
    return hint_join_by_rows(
        edges.groupBy("node").agg(F.min("parent").alias("smallest")), n_edges
    )
