"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees for exact Hamming range search.

Fingerprints are deduplicated before the search, so a group of copies costs a single point. A small tree partitions
the fingerprint space into shards. Each fingerprint is indexed in its home shard and sent as a query to the later
shards whose boundaries are within the search radius. Each shard builds a tree of its own points, self-joins them,
and then streams its queries (the is_visitor rows) through the tree. It emits only enough edges to connect the
matches it found. Texts are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct
from xxhash import xxh64_intdigest

from lawledger.llm.components import find_connected_components
from lawledger.llm.frames import (
    hint_join_by_rows,
    frees_scratch,
    repartition_for_write,
    materialize_for_join,
    repartition_if_small,
)
from lawledger.llm.vantage_tree import FINGERPRINT_BITS, PointIndex, VantageTree
from lawledger.sources.scratch import materialize, materialize_with_metrics

# Approximate bounds on the number of indexed points per shard. Within these bounds, there are four shards per core.
POINTS_PER_SHARD = 2**20
MIN_POINTS_PER_SHARD = 2**10
_SAMPLES_PER_SHARD = 32
_HASH_BATCH_SIZE = 2**15


def simhash(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the unsigned SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and A to Z are lowercased. A shingle is `shingle_words` consecutive words
    joined by single spaces, or all words if there are fewer, and is weighted by its frequency. A text with no words
    hashes to 0.
    """
    words = (text or b"").lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return doc_id and fingerprint, the 64-bit `simhash` of the full text as a bigint, for every row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (simhash(text.as_py(), shingle_words, seed) for text in batch["text"]),
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string").cast("binary")
    )
    return repartition_if_small(texts).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


@frees_scratch
def simhash_groups(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    seed: int = 42,
    max_sample: int = 2**21,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id, the smallest doc_id in the connected component, for every row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. A text that is null or has no
    words gets fingerprint 0 and is matched like any other. Duplicate rows are preserved, and sharing a doc_id does
    not connect rows. component_id is null only if no row in the component has a doc_id. Other columns are ignored,
    and empty input gives empty output. Shard boundaries are fitted to a sample of at most `max_sample`
    fingerprints; they affect load balancing but never the result.
    """
    _validate_max_distance(max_distance)
    fingerprints = materialize(fingerprint_documents(documents, shingle_words, seed))
    distinct_df, distinct_metrics = _deduplicate_fingerprints(fingerprints)
    edges = _find_spanning_edges(
        distinct_df.select("fingerprint"),
        distinct_metrics["rows"],
        max_distance,
        max_sample,
    )
    edges, edge_metrics = materialize_with_metrics(
        repartition_for_write(edges, distinct_metrics["rows"])
    )

    non_root_nodes = find_connected_components(edges, edge_metrics["rows"]).toDF(
        "fingerprint", "root"
    )
    node_roots = non_root_nodes.union(non_root_nodes.select("root", "root").distinct())
    members, member_metrics = materialize_with_metrics(
        distinct_df.join(
            hint_join_by_rows(node_roots, 2 * edge_metrics["rows"]),
            "fingerprint",
            "left",
        )
        .where("copies > 1 or root is not null")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    min_ids = hint_join_by_rows(
        members.groupBy("root").agg(F.min("first_id").alias("smallest")),
        member_metrics["rows"],
    )
    labels = materialize_for_join(
        members.join(min_ids, "root").select("fingerprint", "smallest")
    )
    component_id = coalesce("smallest", "doc_id").alias("component_id")
    return fingerprints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


@frees_scratch
def simhash_pairs(
    prints: DataFrame, max_distance: int = 2, max_sample: int = 2**21
) -> DataFrame:
    """Return doc_id, the larger other_id and distance for each pair of distinct fingerprints within `max_distance`.

    `prints` is the output of `fingerprint_documents` and records which documents share a fingerprint. Each
    fingerprint is represented by its smallest doc_id, so copies and duplicate rows add no pairs. Two fingerprints
    with the same doc_id produce a pair with equal ids. Rows with a null doc_id or fingerprint are skipped, other
    columns are ignored, and empty input gives empty output.
    """
    _validate_max_distance(max_distance)
    distinct_df, metrics = _deduplicate_fingerprints(prints.dropna(subset=["doc_id"]))
    pairs = _find_pairs_within_distance(
        distinct_df, distinct_df, metrics["rows"], max_distance, max_sample
    ).where("a < b")
    for side in "ab":
        ids = distinct_df.selectExpr(f"fingerprint as {side}", f"first_id as {side}_id")
        pairs = pairs.join(hint_join_by_rows(ids, metrics["rows"]), side)
    return pairs.selectExpr(
        "least(a_id, b_id) as doc_id", "greatest(a_id, b_id) as other_id", "distance"
    )


@frees_scratch
def match_known(
    prints: DataFrame, known: DataFrame, max_distance: int = 2, max_sample: int = 2**21
) -> DataFrame:
    """Match each row of `prints` to the nearest `known` row within `max_distance` bits.

    Returns doc_id, known_id and distance; the last two are null if there is no match. Use this to check a new batch
    against a corpus for which only the `fingerprint_documents` output was stored. Neither table is compared with
    itself. Ties are broken by the smaller known_id, and duplicate rows are preserved. Null fingerprints and known
    rows with a null doc_id never match. Other columns are ignored, and either table may be empty.
    """
    _validate_max_distance(max_distance)
    prints = materialize(prints.select("doc_id", "fingerprint"))
    (queries, _), (distinct_known, metrics) = _deduplicate_fingerprints(
        prints
    ), _deduplicate_fingerprints(known.dropna(subset=["doc_id"]))
    nearest = (
        _find_pairs_within_distance(
            queries, distinct_known, metrics["rows"], max_distance, max_sample
        )
        .join(
            hint_join_by_rows(
                distinct_known.selectExpr("fingerprint as b", "first_id as known_id"),
                metrics["rows"],
            ),
            "b",
        )
        .groupBy(col("a").alias("fingerprint"))
        .agg(F.min(struct("distance", "known_id")).alias("best"))
    )
    return prints.join(materialize_for_join(nearest), "fingerprint", "left").select(
        "doc_id", "best.known_id", "best.distance"
    )


def drop_simhash_duplicates(
    documents: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id in each `simhash_groups` group, with all its columns unchanged.

    Texts that are null or have no words form one group. Rows that share a doc_id are all kept if it is the smallest
    in any group, and rows with a null doc_id are always kept. Empty input gives empty output.
    """
    groups = simhash_groups(documents, max_distance, shingle_words)
    duplicates = (
        groups.groupBy("doc_id")
        .agg(expr("every(doc_id != component_id) as goes"))
        .where("goes")
    )
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    return rows.join(
        materialize_for_join(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")


def _validate_max_distance(max_distance: int) -> None:
    if not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS}")


def _deduplicate_fingerprints(prints: DataFrame) -> tuple[DataFrame, dict]:
    groups = prints.dropna(subset=["fingerprint"]).groupBy("fingerprint")
    return materialize_with_metrics(
        groups.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )


def _find_spanning_edges(
    points: DataFrame, n_points: int, reach: int, max_sample: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `reach` bits."""
    # Two close points are each within range of the other's shard, so only one of them needs to be replicated.
    assignments = _assign_shards(
        points, _build_shard_tree(points, n_points, max_sample), reach
    ).where("shard >= home")
    return _search_shards(
        assignments.withColumn("is_visitor", expr("shard != home")),
        partial(_Shard, reach=reach),
    )


def _find_pairs_within_distance(
    queries: DataFrame, known: DataFrame, n_known: int, reach: int, max_sample: int
) -> DataFrame:
    """Return each query fingerprint a and known fingerprint b within `reach` bits, with their distance.

    Both inputs must already be deduplicated.
    """
    shard_tree = _build_shard_tree(known.select("fingerprint"), n_known, max_sample)
    index_rows = _assign_shards(known, shard_tree, 0).withColumn(
        "is_visitor", lit(False)
    )
    query_rows = _assign_shards(queries, shard_tree, reach).withColumn(
        "is_visitor", lit(True)
    )
    pairs = _search_shards(
        index_rows.union(query_rows), partial(_ShardLookup, reach=reach)
    )
    return pairs.withColumn("distance", expr("bit_count(a ^ b)"))


def _assign_shards(points: DataFrame, shard_tree: VantageTree, reach: int) -> DataFrame:
    """Return one row per fingerprint and shard within `reach` bits of it, along with the fingerprint's home shard."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _to_uint64(batch["fingerprint"])
            query_idx, shards = shard_tree.leaves_near(fingerprints, reach)
            home_shards = shard_tree.leaves_of(fingerprints)[query_idx]
            yield pa.record_batch(
                {
                    "shard": shards,
                    "fingerprint": fingerprints[query_idx].view(np.int64),
                    "home": home_shards,
                }
            )

    return points.select("fingerprint").mapInArrow(
        route_batches, "shard bigint, fingerprint bigint, home bigint"
    )


def _search_shards(
    assignments: DataFrame, shard_factory: Callable[[np.ndarray], "_Shard | _Lookup"]
) -> DataFrame:
    """Return the edges (a, b) that each shard finds among its indexed points and from its queries to those points."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = current_shard_id = None
        for (shard_id, is_query), chunks in groupby(
            _split_batches_by_shard(batches), key=itemgetter(0)
        ):
            if not is_query:
                shard, current_shard_id = (
                    shard_factory(
                        np.concatenate([fingerprints for _, fingerprints in chunks])
                    ),
                    shard_id,
                )
                yield shard.own_links()
            elif shard_id == current_shard_id:
                yield from (
                    edges
                    for _, fingerprints in chunks
                    for edges in shard.links_to(fingerprints)
                )

    routed_df = assignments.select("shard", "fingerprint", "is_visitor")
    sorted_df = routed_df.repartition("shard").sortWithinPartitions(
        "shard", "is_visitor"
    )
    return sorted_df.mapInArrow(search_partition, "a bigint, b bigint")


class _ShardLookup:
    """An index of a shard's points that only answers queries, without a self-join."""

    def __init__(self, points: np.ndarray, reach: int):
        self._index = PointIndex(points)
        self._reach = reach

    def own_links(self) -> pa.RecordBatch:
        return pa.record_batch(dict.fromkeys("ab", np.empty(0, np.int64)))

    def links_to(self, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each query to every indexed point within the search radius, including exact matches."""
        for query_idx, match_idx in self._index.close_pairs(queries, self._reach):
            yield pa.record_batch(
                {
                    "a": queries[query_idx].view(np.int64),
                    "b": self._index.points[match_idx].view(np.int64),
                }
            )


class _Shard:
    """An index of a shard's points and their local connected components, each identified by a root point."""

    def __init__(self, points: np.ndarray, reach: int):
        self._index = PointIndex(points)
        self._reach = reach
        parents = np.arange(len(points))
        for query_idx, match_idx in self._index.close_pairs(points, reach):
            _union_components(parents, query_idx, match_idx)
        self._roots = _find_roots(parents, np.arange(len(points)))

    def own_links(self) -> pa.RecordBatch:
        """Return an edge from each non-root point to its component's root."""
        return self._links(self._index.points, self._roots)

    def links_to(self, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each query to the root of every component with a point within the search radius."""
        n_points = len(self._roots)
        for query_idx, match_idx in self._index.close_pairs(queries, self._reach):
            query_idx, roots = np.divmod(
                np.unique(query_idx * n_points + self._roots[match_idx]), n_points
            )
            yield self._links(queries[query_idx], roots)

    def _links(self, fingerprints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        a = fingerprints.view(np.int64)
        b = self._index.points[roots].view(np.int64)
        return pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Split sorted batches wherever shard or is_visitor changes, yielding ((shard, is_visitor), fingerprints)."""
    for batch in batches:
        keys, starts = np.unique(
            2 * np.asarray(batch["shard"]) + np.asarray(batch["is_visitor"]),
            return_index=True,
        )
        yield from zip(
            (divmod(key, 2) for key in keys),
            np.split(_to_uint64(batch["fingerprint"]), starts[1:]),
        )


def _build_shard_tree(points: DataFrame, n_points: int, max_sample: int) -> VantageTree:
    """Build a vantage-point tree from a sample of the points, with one leaf per shard."""
    target_parallelism = min(
        4 * points.sparkSession.sparkContext.defaultParallelism,
        n_points // MIN_POINTS_PER_SHARD,
    )
    n_shards = max(math.ceil(n_points / POINTS_PER_SHARD), target_parallelism, 1)
    sample = np.empty(0, np.uint64)
    if n_shards > 1:
        fraction = min(_SAMPLES_PER_SHARD * n_shards, max_sample, n_points) / n_points
        sample = _to_uint64(
            points.sample(fraction=fraction, seed=0)
            .limit(max_sample)
            .toArrow()["fingerprint"]
        )
    return VantageTree.build(sample, math.ceil(len(sample) / n_shards))


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair (a[i], b[i]) in a union-find forest, in place."""
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parents, b, a)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to `parents` in place."""
    while ((grandparents := parents[parents[nodes]]) != nodes).any():
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes
