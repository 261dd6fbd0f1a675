"""Column and primary key definitions for every table that the library reads or writes."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Schema:
    """A table schema defined as DDL. The primary key is `key_columns`, defaulting to the first column.

    `by_date` partitions the table by the collection date in its raw object keys. `by_law` buckets it by law and also
    stores `lookup_ddl`, denormalized columns that save a join or a hash computation during loads. If
    `withdrawn_without` names a column, an update with null in that column is a tombstone that deletes the row. Files
    are sorted by `sorted_by`, the columns that jobs use for lookups.
    """

    ddl: str
    key_columns: tuple[str, ...] = ()
    by_date: bool = False
    by_law: bool = False
    lookup_ddl: str = ""
    withdrawn_without: str = ""
    sorted_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return list(self.key_columns) or self.columns[:1]

    def extended(self, ddl: str) -> "Schema":
        """Return a copy of this schema with any missing columns from `ddl` appended."""
        types = self.types | (Schema(ddl).types if ddl else {})
        return replace(
            self,
            ddl=", ".join(
                f"{column} {data_type}" for column, data_type in types.items()
            ),
        )

    def as_filed(self) -> "Schema":
        """Return the schema of law-bucketed rows, which adds the lookup columns and law_bucket."""
        return self.extended(self.lookup_ddl).extended("law_bucket int")


CRAWL_SCHEMAS = {
    "listing_pages": Schema(
        "listing_id bigint, category_id bigint, page_number int, fetched_at timestamp, html string"
    ),
    "law_pages": Schema(
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, fetch_error string, html string"
    ),
}

RAW_STORE_SCHEMAS = {
    # fetch_id is null for objects that were not stored by this library.
    "bronze_objects": Schema(
        "raw_object_key string, stored_at timestamp, content_type string, raw_text string, fetch_id bigint",
        by_date=True,
    ),
    # Pages with paragraph- and phrase-level amendment notes, one row per write. Not read by any load.
    "amended_objects": Schema(
        "object_id bigint, raw_object_key string, stored_at timestamp, raw_text string"
    ),
    "complete_dates": Schema("collection_date date"),
    "unreadable_files": Schema("raw_object_key string, size_bytes bigint"),
    "quarantine": Schema(
        "raw_object_key string, reason string, raw_text string",
        withdrawn_without="reason",
    ),
    "failed_fetches": Schema(
        "fetch_id bigint, url string, fetched_at timestamp, http_status int, fetch_error string, error string"
    ),
}

HISTORY_SCHEMAS = {
    "law_sources": Schema("source_id bigint, name_en string"),
    "law_statuses": Schema("status_id bigint, status_en string, status_ar string"),
    "laws": Schema(
        "law_id bigint, source_id bigint, title_en string, title_ar string, issue_date date,"
        "issue_date_hijri string, publication_date date, publication_date_hijri string, collected_at date",
        sorted_by=("law_id",),
    ),
    "law_versions": Schema(
        "law_version_id bigint, law_id bigint, version_number int, status_id bigint, effective_date date,"
        "page_hash string, raw_object_key string, is_changed boolean, collected_at date",
        by_law=True,
    ),
    "extraction_statuses": Schema(
        "extraction_id bigint, law_version_id bigint, field_name string, extraction_status string,"
        "reason string, detected_rule string",
        by_law=True,
    ),
    "chapters": Schema(
        "chapter_id bigint, law_id bigint, title_en string, title_ar string",
        by_law=True,
    ),
    "articles": Schema(
        "article_id bigint, chapter_id bigint, title_en string, title_ar string, content_en string,"
        "content_ar string",
        by_law=True,
        lookup_ddl="content_hash string",
    ),
    "article_versions": Schema(
        "article_version_id bigint, article_id bigint, law_version_id bigint, content_hash string,"
        "is_changed boolean, status_id bigint",
        by_law=True,
        lookup_ddl="version_number int",
    ),
    "processed_objects": Schema("raw_object_key string", sorted_by=("raw_object_key",)),
}
LAW_BUCKETED_TABLES = [
    name for name, schema in HISTORY_SCHEMAS.items() if schema.by_law
]

# Completed daily runs, ID high-water marks for a history snapshot, and outbox tables for the keys of changed rows.
BOOKKEEPING_SCHEMAS = {
    "finished_days": Schema("collection_date date, n_fetches bigint"),
    "last_ids": Schema(
        "state string, status_id bigint, law_id bigint, law_version_id bigint, extraction_id bigint,"
        "chapter_id bigint, article_id bigint, article_version_id bigint"
    ),
    "changed_objects": Schema("raw_object_key string"),
    "changed_dates": Schema("collection_date date"),
    # Each row is a new law, a new or updated version, a version with new or corrected links, or a new revision.
    "changed_history": Schema(
        "law_id bigint, law_version_id bigint, article_id bigint"
    ),
}

STAR_SCHEMAS = {
    "dim_regulations": Schema(
        "regulation_id bigint, title_ar string, title_en string, issue_date date, publication_date date,"
        "issue_date_hijri string, publication_date_hijri string, current_version int, effective_date date,"
        "status_en string, status_ar string",
        sorted_by=("regulation_id",),
    ),
    "dim_articles": Schema(
        "article_id bigint, title_ar string, title_en string, content_ar string, content_en string,"
        "chapter_id bigint, chapter_title_ar string, chapter_title_en string, regulation_id bigint",
        sorted_by=("article_id",),
    ),
    "dim_date": Schema(
        "date_key int, full_date date, year int, month int, month_name string, day int, weekday string"
    ),
    "dim_change_type": Schema("change_type_key int, change_type string"),
    "fact_article_changes": Schema(
        "regulation_id bigint, article_id bigint, law_version_id bigint, date_key int, change_type_key int",
        key_columns=("article_id", "law_version_id", "change_type_key"),
        withdrawn_without="regulation_id",
        sorted_by=("law_version_id", "article_id"),
    ),
}

REPORT_SCHEMAS = {
    "quality_checks": Schema(
        "check_name string, observed bigint, expected bigint, passed boolean"
    ),
    "quality_violations": Schema(
        "check_name string, regulation_id bigint, article_id bigint, law_version_id bigint, change_type_key int,"
        "occurrences bigint, expected bigint",
        key_columns=(
            "check_name",
            "regulation_id",
            "article_id",
            "law_version_id",
            "change_type_key",
        ),
    ),
    "repair_actions": Schema(
        "table_name string, row_id bigint, action string, survivor_id bigint",
        key_columns=("table_name", "row_id"),
    ),
    "repair_quarantine": Schema(
        "table_name string, row_id bigint, action string, survivor_id bigint, row_json string",
        key_columns=("table_name", "row_id"),
    ),
    "star_row_counts": Schema("table_name string, row_count bigint"),
    "regulation_register": Schema(
        "regulation_id bigint, position bigint, title_ar string, source_name string, issue_date date,"
        "publication_date date, effective_date date, status_en string, current_version int, last_changed date"
    ),
}

DASHBOARD_SCHEMAS = {
    "dashboard_total": Schema("n_regulations bigint"),
    "dashboard_status": Schema("status_en string, n_regulations bigint"),
    "dashboard_publication": Schema("month string, n_regulations bigint"),
    "dashboard_articles": Schema("regulation_id bigint, n_articles bigint"),
    "dashboard_changes": Schema("month string, n_changes bigint"),
    "dashboard_register": Schema(
        STAR_SCHEMAS["dim_regulations"].ddl + ", n_changes bigint"
    ),
    "dashboard_change_listing": Schema(
        "position bigint, regulation string, article string, version_number int, change_type string, date_key int,"
        "article_id bigint, law_version_id bigint, regulation_id bigint"
    ),
}

LIVE_SCHEMAS = {
    "live_change_facts": Schema(
        "regulation_id bigint, article_id bigint, law_version_id bigint, date_key int, change_type_key int",
        key_columns=("article_id", "law_version_id"),
        withdrawn_without="regulation_id",
        sorted_by=("law_version_id", "article_id"),
    ),
    "live_change_counts": Schema(
        "regulation_id bigint, n_changes bigint, n_versions bigint, n_undated bigint, last_changed date",
        withdrawn_without="n_changes",
        sorted_by=("regulation_id",),
    ),
    "live_current_versions": Schema(
        "law_id bigint, law_version_id bigint, version_number int, effective_date date, status_en string,"
        "n_versions bigint, is_stale boolean",
        sorted_by=("law_id",),
    ),
    "live_crawl_health": Schema(
        "window_start timestamp, n_fetches bigint, n_no_response bigint, n_http_errors bigint,"
        "failure_rate double, html_bytes bigint"
    ),
    "live_page_hashes": Schema(
        "document_id string, collection_date date, page_hash string",
        key_columns=("document_id", "collection_date"),
        sorted_by=("document_id", "collection_date"),
    ),
    "live_page_changes": Schema(
        "document_id string, collection_date date, previous_date date, page_hash string, change_kind string",
        key_columns=("document_id", "collection_date"),
        withdrawn_without="change_kind",
        sorted_by=("document_id", "collection_date"),
    ),
}

SCHEMAS = (
    CRAWL_SCHEMAS
    | RAW_STORE_SCHEMAS
    | HISTORY_SCHEMAS
    | BOOKKEEPING_SCHEMAS
    | STAR_SCHEMAS
    | REPORT_SCHEMAS
    | DASHBOARD_SCHEMAS
    | LIVE_SCHEMAS
)
