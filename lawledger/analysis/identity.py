"""Entity resolution: find records in the history at `path` that refer to the same law or provision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lower, sha2, when

from lawledger.functions.keys import key_document_id
from lawledger.functions.text import normalize_layout
from lawledger.history.links import get_article_keys
from lawledger.operators.graph import group_by_shared_keys
from lawledger.sources.scratch import materialize
from lawledger.sources.tables import open_tables


def law_identity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group laws into connected components linked by a shared document id or a shared title and issue date."""
    history = open_tables(spark, path)
    laws = history["laws"].withColumnRenamed("law_id", "node")
    documents = (
        history["law_versions"]
        .select(
            col("law_id").alias("node"),
            lower(key_document_id("raw_object_key")).alias("document_id"),
        )
        .where("document_id != ''")
        .join(laws, "node", "left_semi")
    )
    # Title keys always have a date and document id keys never do, so the two key types cannot collide.
    keys = laws.selectExpr("node", "(title_ar as name, issue_date) as key").union(
        documents.selectExpr(
            "node", "(document_id as name, date(null) as issue_date) as key"
        )
    )
    groups = group_by_shared_keys(laws.select("node"), keys)
    return groups.selectExpr(
        "node as law_id", "component as group_id", "size as group_size"
    )


def article_lineage(
    spark: SparkSession, path: str, min_wording_length: int = 40
) -> DataFrame:
    """Trace each provision of a law through rewordings, renumberings and chapter moves.

    Revisions are linked if they share a location (chapter and article title) or normalized text. Texts shorter
    than `min_wording_length` are boilerplate such as "repealed" and are not used for matching.
    """
    history = open_tables(spark, path)
    content = normalize_layout(col("content_ar"))
    content_hash = when(
        length(content) >= min_wording_length, sha2(content, 256)
    ).alias("wording")
    article_keys = get_article_keys(
        history["articles"], history["chapters"], content_hash
    )
    revisions = materialize(article_keys.withColumnRenamed("article_id", "node"))
    location_keys = revisions.where("article_title is not null").selectExpr(
        "node", "(law_id, chapter_title, article_title as name) as key"
    )
    content_keys = revisions.where("wording is not null").selectExpr(
        "node", "(law_id, string(null) as chapter_title, wording as name) as key"
    )
    lineages = group_by_shared_keys(
        revisions.select("node", "law_id"), location_keys.union(content_keys)
    )
    return lineages.selectExpr(
        "node as article_id",
        "law_id",
        "component as lineage_id",
        "size as lineage_size",
    )
