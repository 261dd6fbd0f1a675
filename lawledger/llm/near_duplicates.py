"""Near-duplicate detection with MinHash: LSH banding, signature filtering, exact verification, connected components.

Buckets are never expanded into all pairs. Documents with identical shingle sets are deduplicated first. The most
central member of each bucket becomes its leader, and the other members (followers) are compared only with it, which
resolves a cluster of near duplicates in linear time. Two documents in the same bucket share a leader, so any missing
link must be between followers of one leader that are not yet known to be connected. These are compared in tiles of
bounded size, which emit only enough links to connect the components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from lawledger.llm.components import find_connected_components
from lawledger.llm.frames import (
    hint_join_by_rows,
    frees_scratch,
    repartition_for_write,
    materialize_for_join,
    repartition_if_small,
)
from lawledger.llm.shingles import (
    MINHASH_DTYPE,
    MinHashScheme,
    verify_candidate_pairs,
    filter_by_signature_agreement,
)
from lawledger.sources.scratch import materialize, materialize_with_metrics

# Approximate limits on the number of documents and shingles in a block (one side of a tile).
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2**18
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
)
_TILE_KEY = ["leader", "left", "right"]
_LINKABLE_FILTER = "n_shingles > 0 and doc_id is not null"


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in the connected component) and kept for each row.

    Text that is null or has no words yields an empty shingle set and is never linked. Rows with a null doc_id are
    never linked either, and are kept. Rows that share a doc_id are treated as one document with the links of all
    their texts, and are all returned. Other columns are ignored, and empty input produces empty output.
    """
    scheme = scheme or MinHashScheme()
    texts = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string").cast("binary")
    )
    sketches = materialize(
        repartition_if_small(texts).mapInArrow(scheme.sketch, _SKETCH_SCHEMA)
    )
    distinct_sets, set_metrics = materialize_with_metrics(
        sketches.where(_LINKABLE_FILTER)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    followers, n_rows = _assign_bucket_leaders(
        distinct_sets, set_metrics["rows"], scheme
    )
    signatures = distinct_sets.select("doc_id", "signature")

    group_sizes = followers.groupBy("leader").agg(
        count("*").alias("n_led"), _block_count(lit(True)).alias("n_blocks")
    )
    leaders = materialize_for_join(repartition_for_write(group_sizes, n_rows))
    leader_tiles = hint_join_by_rows(
        _build_leader_tiles(followers, leaders), 2 * n_rows
    )
    links = _verify_candidate_pairs(
        signatures.join(leader_tiles, "doc_id"), n_rows, texts, scheme
    )

    conflicting_ids, n_conflicting_rows = _find_conflicting_ids(
        sketches, set_metrics["rows"]
    )
    conflicting_ids = hint_join_by_rows(conflicting_ids, n_conflicting_rows)
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_followers(followers, leaders, links, n_rows),
        most=F.max("n_followers"),
    )
    if metrics["rows"]:
        if metrics["most"] > BLOCK_DOCUMENTS:
            unresolved = materialize(
                _prune_unmatchable_followers(
                    unresolved, metrics["rows"], texts, conflicting_ids, scheme
                )
            )
        follower_tiles = _build_follower_tiles(unresolved, signatures, metrics["rows"])
        links = links.union(
            _verify_candidate_pairs(follower_tiles, metrics["rows"], texts, scheme)
        )

    if n_conflicting_rows:
        conflicting_sets = (
            sketches.join(conflicting_ids, "doc_id")
            .select("fingerprint", "doc_id")
            .distinct()
        )
        links = links.union(
            conflicting_sets.join(
                distinct_sets.selectExpr("fingerprint", "doc_id as b"), "fingerprint"
            )["doc_id", "b"]
        )

    set_components = (
        distinct_sets.join(
            hint_join_by_rows(
                find_connected_components(links), 2 * (n_rows + n_conflicting_rows)
            ),
            "doc_id",
            "left",
        )
        .where("copies > 1 or component_id is not null")
        .selectExpr("fingerprint", "coalesce(component_id, doc_id) as smallest")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("smallest", "doc_id"))
    return sketches.join(
        materialize_for_join(set_components), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all columns unchanged.

    If several rows share that doc_id, one that contains words is chosen deterministically by content. Rows with a
    null doc_id and documents without words belong to no group and are always kept.
    """
    groups = near_duplicate_groups(documents, scheme)
    duplicate_ids = (
        groups.where(_LINKABLE_FILTER)
        .groupBy("doc_id", "kept")
        .count()
        .where("not kept or count > 1")
    )
    duplicate_ids, metrics = materialize_with_metrics(
        repartition_for_write(duplicate_ids, groups.count()), repeated=count_if("kept")
    )
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduplicated = rows.join(
        hint_join_by_rows(duplicate_ids.select("doc_id"), metrics["rows"]),
        "doc_id",
        "left_anti",
    )
    if metrics["repeated"]:
        repeated_rows = rows.join(
            hint_join_by_rows(
                duplicate_ids.where("kept").select("doc_id"), metrics["repeated"]
            ),
            "doc_id",
        )
        has_words = col("row.text").cast("string").rlike(r"\S")
        preferred_row = max_by("row", struct(has_words, xxhash64(to_json("row"))))
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(preferred_row)
        )
    return deduplicated.select("row.*")


def _find_conflicting_ids(sketches: DataFrame, n_sets: int) -> tuple[DataFrame, int]:
    """Return the doc_ids that map to more than one shingle set, and their total row count."""
    fingerprint_hash = xxhash64("fingerprint")
    conflicting_ids = (
        sketches.where(_LINKABLE_FILTER)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            (F.min(fingerprint_hash) < F.max(fingerprint_hash)).alias("is_reused"),
        )
        .where("is_reused")
    )
    conflicting_ids, metrics = materialize_with_metrics(
        repartition_for_write(conflicting_ids, n_sets),
        reusing=coalesce(F.sum("n_rows"), lit(0)),
    )
    return conflicting_ids.select("doc_id"), metrics["reusing"]


def _assign_bucket_leaders(
    distinct_sets: DataFrame, n_sets: int, scheme: MinHashScheme
) -> tuple[DataFrame, int]:
    """Pair each document with the leaders of its LSH buckets, and return the pairs and their count.

    A bucket's leader is the member with the most collisions across all of its buckets.
    """
    band_bytes = scheme.band_rows * MINHASH_DTYPE.itemsize
    bands = distinct_sets.select(
        "*", explode(sequence(lit(0), lit(scheme.n_bands - 1))).alias("band")
    )
    entries = bands.selectExpr(
        "doc_id",
        "n_shingles",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) as bucket",
    )
    shared_buckets, metrics = materialize_with_metrics(
        repartition_for_write(
            entries.groupBy("bucket").count().where("count > 1"), n_sets
        ),
        members=coalesce(F.sum("count"), lit(0)),
    )
    n_buckets = metrics["rows"]
    n_members = metrics["members"]
    n_collisions = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    members = entries.join(
        hint_join_by_rows(shared_buckets, n_buckets), "bucket"
    ).withColumn("company", n_collisions)
    members = materialize(repartition_for_write(members, n_members))
    leaders = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("leader")
    )
    non_leaders = members.join(hint_join_by_rows(leaders, n_buckets), "bucket").where(
        "doc_id != leader"
    )
    followers = non_leaders.select("leader", "doc_id", "n_shingles").distinct()
    followers, metrics = materialize_with_metrics(
        repartition_for_write(followers, n_members)
    )
    return followers, metrics["rows"]


def _find_unresolved_followers(
    followers: DataFrame, leaders: DataFrame, links: DataFrame, n_rows: int
) -> DataFrame:
    """Return the followers of every leader whose followers are not yet all known to be connected.

    A document's `anchor` is its linked leader with the most followers; documents with the same anchor are connected.
    `is_core` flags those known to be connected to the row's leader.
    """
    largest_leader = F.max(struct("n_led", "leader"))["leader"].alias("anchor")
    leader_links = links.toDF("leader", "doc_id").join(leaders, "leader")
    anchors = materialize_for_join(
        repartition_for_write(
            leader_links.groupBy("doc_id").agg(largest_leader), n_rows
        )
    )
    labelled = (
        followers.join(anchors, "doc_id", "left")
        .join(anchors.toDF("leader", "core"), "leader", "left")
        .withColumns(
            {"anchor": coalesce("anchor", "doc_id"), "core": coalesce("core", "leader")}
        )
        .withColumn("anchor", expr("if(anchor = leader, core, anchor)"))
    )
    unresolved_leaders = (
        labelled.groupBy("leader")
        .agg(
            count("*").alias("n_followers"),
            expr("min(anchor) < max(anchor) as is_mixed"),
        )
        .where("is_mixed")
    )
    return labelled.join(
        hint_join_by_rows(unresolved_leaders, n_rows), "leader"
    ).selectExpr(
        *followers.columns, "anchor", "n_followers", "anchor = core as is_core"
    )


def _prune_unmatchable_followers(
    unresolved: DataFrame,
    n_rows: int,
    texts: DataFrame,
    conflicting_ids: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Drop members of large follower groups that have too many unique shingles to match any other member.

    The bound is exact, and it prunes groups that only share a common passage without any pairwise comparison.
    It holds only for a single shingle set, so `conflicting_ids`, which map to several, are always kept.
    """

    def compute_shingles(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                rows = batch.slice(start, BLOCK_DOCUMENTS)
                shingle_sets = [
                    scheme.shingles(text).view("int64")
                    for text in rows["text"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                    }
                )

    is_large_group = col("n_followers") > BLOCK_DOCUMENTS
    large_group_members = hint_join_by_rows(
        unresolved.where(is_large_group).select("doc_id", "n_shingles"), n_rows
    )
    unmatchable_ids = (
        texts.join(large_group_members, "doc_id", "left_semi")
        .mapInArrow(compute_shingles, "doc_id bigint, shingles array<bigint>")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
        .join(conflicting_ids, "doc_id", "left_anti")
        .join(large_group_members, "doc_id")
        .where(f"100 * (n_shingles - n_own) < {scheme.min_percent} * n_shingles")
        .selectExpr("doc_id as loner")
    )
    return unresolved.join(
        hint_join_by_rows(unmatchable_ids, n_rows),
        is_large_group & (col("doc_id") == col("loner")),
        "left_anti",
    )


def _build_leader_tiles(followers: DataFrame, leaders: DataFrame) -> DataFrame:
    """Build one tile per block of a leader's followers, with the leader on the left side."""
    left = leaders.selectExpr(
        "leader", "leader as doc_id", "explode(sequence(0, n_blocks - 1)) as right"
    )
    right = followers.join(leaders, "leader").selectExpr(
        "leader", "doc_id", "pmod(xxhash64(doc_id), n_blocks)"
    )
    return left.union(right).selectExpr(
        "*",
        "0L as left",
        "doc_id as anchor",
        "doc_id = leader as is_left",
        "doc_id != leader as is_right",
    )


def _build_follower_tiles(
    unresolved: DataFrame, signatures: DataFrame, n_rows: int
) -> DataFrame:
    """Build one tile per pair of a leader's follower blocks, skipping pairs where both hold only core followers."""
    block_counts = unresolved.groupBy("leader").agg(
        _block_count(~col("is_core")).alias("n_outer"),
        _block_count(col("is_core")).alias("n_core"),
    )
    block = expr(
        "if(is_core, n_outer + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_outer))"
    )
    paired_blocks = expr("sequence(0, n_outer + if(is_core, 0, n_core) - 1)")
    return (
        signatures.join(hint_join_by_rows(unresolved, n_rows), "doc_id")
        .join(hint_join_by_rows(block_counts.where("n_outer > 0"), n_rows), "leader")
        .select(
            "leader",
            "doc_id",
            "anchor",
            "signature",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .selectExpr(
            "* except (block, partner)",
            "least(block, partner) as left",
            "greatest(block, partner) as right",
            "block <= partner as is_left",
            "block >= partner as is_right",
        )
    )


def _block_count(condition: Column) -> Column:
    block_fraction = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)), lit(1.0)
    )
    return ceil(F.sum(when(condition, block_fraction).otherwise(0)))


def _verify_candidate_pairs(
    signature_tiles: DataFrame, n_rows: int, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the verified links in each tile. Text is joined only for documents that pass the signature filter."""
    min_agreement = scheme.min_agreement
    candidates = signature_tiles.groupBy(_TILE_KEY).applyInArrow(
        lambda tile: filter_by_signature_agreement(tile, min_agreement),
        signature_tiles.drop("signature").schema.toNullable(),
    )
    tiles = texts.join(
        materialize_for_join(repartition_for_write(candidates, n_rows)), "doc_id"
    ).groupBy(_TILE_KEY)
    links = tiles.applyInArrow(
        lambda tile: verify_candidate_pairs(tile, scheme), "a bigint, b bigint"
    )
    return materialize(repartition_for_write(links, n_rows))
