"""Write a merge to the history tables. Writes are idempotent: replaying a batch changes nothing."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from lawledger.functions.text import unpack_fingerprint
from lawledger.history.merge import HistoryMerge
from lawledger.history.versions import EFFECTIVE_DATE_FIELD
from lawledger.operators.frames import create_empty_df, union_all
from lawledger.parsing.chapters import translate_chapter_title
from lawledger.parsing.metadata import translate_status
from lawledger.sources.schemas import SCHEMAS
from lawledger.sources.warehouse import Merged, Transaction


@dataclass(frozen=True)
class LinkMergeResult(Merged):
    """A merge result that also counts the new links flagged as changed."""

    flagged: int = 0


def write_statuses(merge: HistoryMerge, transaction: Transaction) -> Merged:
    inserts = merge.statuses.where("is_new").withColumn(
        "status_en", translate_status(col("status_ar"))
    )
    return _append(transaction, "law_statuses", inserts)


def write_laws(merge: HistoryMerge, transaction: Transaction) -> Merged:
    return _append(
        transaction,
        "laws",
        merge.laws.where("is_new").selectExpr("*", "first.*", "null as title_en"),
    )


def write_versions(merge: HistoryMerge, transaction: Transaction) -> Merged:
    """Upsert versions: insert new ones, and update only the status of existing ones."""
    insert_only_columns = ("effective_date", "raw_object_key", "collected_at")
    upserts = _versions_to_upsert(merge).selectExpr(
        "*",
        "if(is_new, version_number > 1, stored.is_changed) as is_changed",
        *(
            f"if(is_new, first.{name}, stored.{name}) as {name}"
            for name in insert_only_columns
        ),
    )
    return transaction.put("law_versions", upserts, is_update=~col("is_new"))


def write_diagnoses(merge: HistoryMerge, transaction: Transaction) -> Merged:
    return put_diagnoses(merge.diagnoses, transaction)


def put_diagnoses(matched: DataFrame, transaction: Transaction) -> Merged:
    """Upsert the rows from `match_diagnoses` that are new or differ from the stored row."""
    upserts = matched.where("is_new or is_update").withColumn(
        "field_name", lit(EFFECTIVE_DATE_FIELD)
    )
    return transaction.put("extraction_statuses", upserts, is_update=col("is_update"))


def write_chapters(merge: HistoryMerge, transaction: Transaction) -> Merged:
    title = col("chapter_title")
    inserts = merge.chapters.where("is_new").withColumns(
        {"title_ar": title, "title_en": translate_chapter_title(title)}
    )
    return _append(transaction, "chapters", inserts)


def write_revisions(merge: HistoryMerge, transaction: Transaction) -> Merged:
    inserts = _unpack_content_hash(merge.new_revisions()).selectExpr(
        "law_id",
        "content_hash",
        "article_id",
        "chapter_id",
        "null as title_en",
        "article_title as title_ar",
        "null as content_en",
        "wording as content_ar",
    )
    return _append(transaction, "articles", inserts)


def write_links(merge: HistoryMerge, transaction: Transaction) -> LinkMergeResult:
    inserts = _unpack_content_hash(merge.new_links())
    return LinkMergeResult(
        **transaction.append(
            "article_versions", inserts, flagged=count_if("is_changed")
        )
    )


def build_outbox_rows(merge: HistoryMerge, tables: Collection[str]) -> DataFrame:
    """Build the `changed_history` outbox rows for the keys that a merge writes to the given tables."""
    key_builders = {
        "laws": lambda: merge.laws.where("is_new").select("law_id"),
        "law_versions": lambda: _versions_to_upsert(merge).select(
            "law_id", "law_version_id"
        ),
        "articles": lambda: merge.revisions.where("is_new").select(
            "law_id", "article_id"
        ),
        "article_versions": lambda: merge.links.where("is_new").select(
            "law_id", "law_version_id"
        ),
    }
    empty_df = create_empty_df(merge.history.spark, SCHEMAS["changed_history"].ddl)
    return union_all(
        [empty_df, *(key_builders[name]() for name in key_builders if name in tables)]
    ).distinct()


def _versions_to_upsert(merge: HistoryMerge) -> DataFrame:
    return merge.versions.where("is_new or not stored.status_id <=> status_id")


def _unpack_content_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("content_hash", unpack_fingerprint(col("content_hash")))


def _append(transaction: Transaction, table_name: str, df: DataFrame) -> Merged:
    return Merged(transaction.append(table_name, df)["rows"])


WRITERS: dict[str, Callable[[HistoryMerge, Transaction], Merged]] = {
    "law_statuses": write_statuses,
    "laws": write_laws,
    "law_versions": write_versions,
    "extraction_statuses": write_diagnoses,
    "chapters": write_chapters,
    "articles": write_revisions,
    "article_versions": write_links,
}

# The tables that each table references by foreign key.
PARENT_TABLES = {
    "law_versions": ("laws", "law_statuses"),
    "extraction_statuses": ("law_versions",),
    "chapters": ("laws",),
    "articles": ("chapters",),
    "article_versions": ("articles", "law_versions"),
}


def include_parent_tables(tables: Iterable[str]) -> set[str]:
    """Return the given tables and all their ancestors, which must be written together to avoid orphaned rows."""
    return {
        name
        for table in tables
        for name in (table, *include_parent_tables(PARENT_TABLES.get(table, ())))
    }
