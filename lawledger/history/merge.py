"""Match a batch of parsed pages against the stored history.

The result is the same as loading the pages one by one in `load_order`, but each level (law, version, chapter,
revision, link) takes one aggregation of the batch and one join with the stored table. First-write-wins is
implemented as a minimum over the load order, and last-write-wins as a maximum.

Once the batch's laws are known, reads of the other tables are pruned to those laws, and revisions are matched on
their stored content hashes. Parts that are not bucketed by law, such as adopted ones, need a full scan, but rows of
other laws are filtered out before any hashing or shuffle.
"""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    lit,
    struct,
    transform,
    unhex,
    xxhash64,
)

from lawledger.functions.text import fingerprint, pack_fingerprint
from lawledger.history.links import ARTICLE_KEY, flag_changes, with_previous_appearance
from lawledger.history.versions import EFFECTIVE_DATE_FIELD
from lawledger.operators.concurrency import run_concurrently, shared_property
from lawledger.operators.frames import skew_join, union_all
from lawledger.operators.merge import IdSet, identify, prefilter_by_keys
from lawledger.operators.ordered import with_row_number
from lawledger.parsing.effective import DIAGNOSIS_COLUMNS
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import Tables

LAW_KEY = ["title_ar", "issue_date"]
VERSION_KEY = ["page_hash", *LAW_KEY]
CHAPTER_KEY = ["law_id", "chapter_title"]
REVISION_KEY = ["content_hash", "law_id", *ARTICLE_KEY]
LINK_COLUMNS = ["article_version_id", "article_id", "law_version_id"]
# Locates an article's text in the batch: its page, and its index among that page's articles.
ORIGIN_COLUMNS = ["page_id", "position"]

# Revisions collect their page_ids only if their law has at most this many pages in the batch.
LISTED_PAGES = 1024


@dataclass
class HistoryMerge:
    """The rows derived from a batch at each level, each with its id, `is_new` and the matching `stored` row.

    `pages` holds `n_pages` loadable pages from `parse_pages`, each with a distinct `load_order` and a unique numeric
    `page_id`. `source_id` is the publisher's id; if it is None, no law matches a stored one. New ids are greater than
    `last_ids`. Each level is computed lazily and materialized to a scratch table, so all later steps see the same
    ids. The content_hash of revisions and links is in the `pack_fingerprint` format.
    """

    pages: DataFrame
    n_pages: int
    history: Tables
    source_id: int | None
    last_ids: dict[str, int]
    _measures: dict[str, dict] = field(default_factory=dict)

    @shared_property
    def statuses(self) -> DataFrame:
        """One row per status_ar."""
        incoming = self.pages.groupBy("status_ar").agg(_count_pages())
        stored = self.history["law_statuses"].drop("status_en")
        return self._settle(
            self._identify(incoming, stored, ["status_ar"], "status_id"), "status_id"
        )

    @shared_property
    def laws(self) -> DataFrame:
        """One row per title and issue date, with the dates of its `first` page."""
        first_page = _first_by_load_order(
            "issue_date_hijri",
            "publication_date",
            "publication_date_hijri",
            "collected_at",
        )
        incoming = self.pages.groupBy(LAW_KEY).agg(_count_pages(), first_page)
        source_id = lit(self.source_id).cast("bigint")
        stored = prefilter_by_keys(
            self.history["laws"], self.pages, LAW_KEY, self.n_pages
        ).where(col("source_id") == source_id)
        laws = self._identify(
            incoming, stored.select("law_id", *LAW_KEY), LAW_KEY, "law_id"
        ).withColumn("source_id", source_id)
        return self._settle(laws, "law_id", most_pages=F.max("n_pages"))

    @shared_property
    def versions(self) -> DataFrame:
        """One row per law and page text, with its `first` and `last` page, version_number and status_id.

        A text is matched against all of the law's versions, so reverting to an earlier text creates no new version.
        """
        last_page = F.max(
            struct("load_order", "status_ar", *DIAGNOSIS_COLUMNS, "status_id")
        ).alias("last")
        max_version_numbers = (
            self._stored("law_versions")
            .groupBy("law_id")
            .agg(expr("max(version_number) as last_number"))
        )
        laws = self.laws.selectExpr(*LAW_KEY, "law_id", "is_new as is_new_law").join(
            max_version_numbers, "law_id", "left"
        )
        law_columns = (
            any_value(name).alias(name)
            for name in (*LAW_KEY, "is_new_law", "last_number")
        )
        # Group pages by the join key of the stored versions, so the join needs no extra shuffle.
        join_key = ["page_hash", "law_id"]
        incoming = (
            self.pages.join(laws, LAW_KEY)
            .join(self._status_ids(), "status_ar")
            .groupBy(join_key)
            .agg(
                _first_by_load_order(
                    "raw_object_key", "collected_at", "effective_date"
                ),
                last_page,
                *law_columns,
            )
            .selectExpr("*", "last.status_ar", "last.status_id")
        )
        stored = prefilter_by_keys(
            self._local["law_versions"], self.pages, ["page_hash"], self.n_pages
        )
        versions = self._identify(incoming, stored, join_key, "law_version_id")
        ranked = with_row_number(
            versions,
            "rank",
            ["first.load_order"],
            ["law_id", "is_new"],
            at_most=self._most_pages(),
        )
        version_number_expr = "coalesce(stored.version_number, int(coalesce(last_number, 0) + rank)) as version_number"
        return self._settle(
            ranked.selectExpr("*", version_number_expr), "law_version_id"
        )

    @shared_property
    def diagnoses(self) -> DataFrame:
        """One row per version with its last page's diagnosis; `is_update` is true if the stored one differs."""
        incoming = self.versions.selectExpr(
            *VERSION_KEY,
            "law_id",
            "law_version_id",
            *(f"last.{name}" for name in DIAGNOSIS_COLUMNS),
        )
        stored = prefilter_by_keys(
            self._local["extraction_statuses"],
            self.versions,
            ["law_version_id"],
            self.n_pages,
        )
        return self._settle(
            match_diagnoses(incoming, stored, self.last_ids["extraction_id"]),
            "extraction_id",
        )

    @shared_property
    def chapters(self) -> DataFrame:
        """One row per law and chapter_title, including the fallback chapter where an article needs it."""
        incoming = (
            self.pages.selectExpr(
                *LAW_KEY,
                "explode(array_union(chapter_titles, articles.chapter_title)) as chapter_title",
            )
            .groupBy(*LAW_KEY, "chapter_title")
            .agg(_count_pages())
            .join(self.laws.selectExpr(*LAW_KEY, "law_id"), LAW_KEY)
        )
        stored = self._stored("chapters").selectExpr(
            "chapter_id", "law_id", "title_ar as chapter_title"
        )
        return self._settle(
            self._identify(incoming, stored, CHAPTER_KEY, "chapter_id"), "chapter_id"
        )

    @shared_property
    def revisions(self) -> DataFrame:
        """One row per REVISION_KEY, with the ORIGIN_COLUMNS of its first page. Content is compared by hash only.

        `page_ids` lists all pages that contain the revision, or is empty if its law has more than LISTED_PAGES pages.
        """
        incoming = (
            self._page_articles(self.pages, self.laws)
            .groupBy(REVISION_KEY)
            .agg(
                _first_by_load_order(*ORIGIN_COLUMNS),
                expr(
                    f"collect_list(if(n_pages <= {LISTED_PAGES}, page_id, null)) as page_ids"
                ),
            )
            .select(*REVISION_KEY, "first.page_id", "first.position", "page_ids")
        )
        stored = (
            self._stored_revisions[0]
            .where("is_reusable")
            .select("article_id", *REVISION_KEY)
        )
        revisions = self._identify(
            incoming, stored, REVISION_KEY, "article_id", prefer="max"
        )
        return self._settle(revisions.drop("stored"), "article_id")

    def new_revisions(self) -> DataFrame:
        """Return the revisions to insert, each with its chapter_id and the `wording` from its first page."""
        inserts = self.revisions.where("is_new").drop("page_ids")
        return inserts.join(
            self.chapters.select(*CHAPTER_KEY, "chapter_id"), CHAPTER_KEY
        ).join(self._wordings_near(inserts), ORIGIN_COLUMNS)

    @shared_property
    def links(self) -> DataFrame:
        """One row per version and revision that share a page, with the status_id of the first such page.

        The version and the revision are both inner-joined through the same page's law, so a link can never reference
        a missing article or version, or span two laws. Links have by far the most rows, so they hold only numeric
        columns; `described` adds the rest.
        """
        self._prepare("revisions", "_stored_links")
        link_key = ["law_version_id", "article_id"]
        version_number_key = ["law_id", "version_number"]
        min_load_order_expr = "min(first.load_order) over (partition by law_id, version_number) as opening"
        # Pages are compared only within a version number, and most are the first page of theirs.
        # Use null for those: it sorts first and takes no space.
        load_order_expr = "nullif(load_order, opening) as load_order"
        incoming = (
            self.pages.select(*VERSION_KEY, "status_ar", "load_order", "page_id")
            .join(
                self.versions.selectExpr(
                    *VERSION_KEY,
                    *version_number_key,
                    "law_version_id",
                    min_load_order_expr,
                ),
                VERSION_KEY,
            )
            .join(self._status_ids(), "status_ar")
            .selectExpr(
                *version_number_key,
                "law_version_id",
                load_order_expr,
                "status_id",
                "page_id",
            )
            .join(self._page_revisions(), "page_id")
            .groupBy(link_key)
            .agg(_first_by_load_order("status_id", *version_number_key))
            .select(*link_key, "first.*")
        )
        stored = self._stored_links.where("ends is not null").selectExpr(
            "first_id as article_version_id", "ends.*"
        )
        # When several links tie for an article's last appearance, the one loaded last gets the highest id.
        links = self._identify(
            incoming,
            stored,
            link_key,
            "article_version_id",
            id_order=(version_number_key, "load_order"),
        )
        return self._settle(links.drop("load_order", "stored"), "article_version_id")

    def described(
        self, links: DataFrame, revisions: DataFrame | None = None
    ) -> DataFrame:
        """Add each link's ARTICLE_KEY and content_hash from its revision, keeping only links to `revisions` if given."""
        revisions = self.revisions if revisions is None else revisions
        return links.join(
            revisions.select("article_id", *ARTICLE_KEY, "content_hash"), "article_id"
        )

    def new_links(self) -> DataFrame:
        """Return the links to insert, with is_changed computed against their articles' stored and other new links."""
        appearances = union_all(
            [self.described(self.links.where("is_new")), self._earlier_links()]
        )
        flagged = flag_changes(
            appearances, "is_changed", may_repeat=False, numbers=self._numbers()
        )
        return flagged.where("is_new")

    def rewordings(self) -> DataFrame:
        """Return the changed `new_links`, with the previous appearance's version_number and article_id in `last`.

        Most articles never change text and cannot be flagged, so their links are filtered out before any shuffle.
        That filter groups by a hash of the article key, so a collision can only let extra rows through.
        """
        self._prepare("links")
        article_key_hash = xxhash64("law_id", *ARTICLE_KEY).alias("place")
        earlier_links = materialize(self._earlier_links())
        hashes = self.revisions.select(article_key_hash, "content_hash").union(
            earlier_links.select(article_key_hash, "content_hash")
        )
        content_differs = expr("min(content_hash) != max(content_hash) as differs")
        changed_keys, metrics = materialize_with_metrics(
            hashes.groupBy("place").agg(content_differs).where("differs")
        )
        revisions, earlier_links = (
            prefilter_by_keys(
                df.select("*", article_key_hash),
                changed_keys,
                ["place"],
                metrics["rows"],
            )
            for df in (self.revisions, earlier_links)
        )
        links = prefilter_by_keys(self.links.where("is_new"), revisions, ["article_id"])
        appearances = union_all(
            [self.described(links, revisions), earlier_links.drop("place")]
        )
        with_previous = with_previous_appearance(
            appearances, "article_id", may_repeat=False, numbers=self._numbers()
        )
        return with_previous.where("is_new and last.content_hash != content_hash")

    def wordings(self, revisions: DataFrame) -> DataFrame:
        """Look up wording and is_stored by article_id for the given revisions of the batch's laws."""
        stored = self._local["articles"].selectExpr(
            "article_id", "content_ar as wording", "true as is_stored"
        )
        requested_ids = IdSet(revisions, "article_id")
        new_revisions = requested_ids.select(
            self.revisions.where("is_new"), "article_id"
        )
        new_wordings = new_revisions.join(
            self._wordings_near(new_revisions), ORIGIN_COLUMNS
        ).selectExpr("article_id", "wording", "false as is_stored")
        return requested_ids.select(stored, "article_id").union(new_wordings)

    def highest_ids(self) -> dict[str, int]:
        """Return `last_ids`, updated with the highest ids assigned by the levels computed so far."""
        max_assigned_ids = {
            column: metrics["highest"] or 0
            for column, metrics in self._measures.items()
        }
        return {
            column: max(last_id, max_assigned_ids.get(column, 0))
            for column, last_id in self.last_ids.items()
        }

    @shared_property
    def _local(self) -> Tables:
        """The history pruned to the batch's laws that are already stored."""
        return self.history.of_laws(self.laws.where("not is_new"))

    @shared_property
    def _stored_revisions(self) -> tuple[DataFrame, int]:
        """The article_id and REVISION_KEY of the revisions stored under the batch's chapter titles, and their count.

        If a stored chapter has duplicates, a revision `is_reusable` only in the copy that the batch was matched to.
        """
        stored_chapters = self._stored("chapters").selectExpr(
            "chapter_id", "law_id", "title_ar as chapter_title"
        )
        chapters = stored_chapters.join(
            self.chapters.selectExpr(*CHAPTER_KEY, "chapter_id as matched_id"),
            CHAPTER_KEY,
        )
        articles = self._local.filed("articles")
        if (unbucketed := self._local.unfiled("articles")) is not None:
            unbucketed = prefilter_by_keys(unbucketed, stored_chapters, ["chapter_id"])
            articles = union_all(
                [
                    articles,
                    unbucketed.withColumn(
                        "content_hash", fingerprint(col("content_ar"))
                    ),
                ]
            )
        packed_hash_expr = "unhex(content_hash) as content_hash"
        revisions, metrics = materialize_with_metrics(
            articles.selectExpr(
                "article_id",
                "chapter_id",
                "title_ar as article_title",
                packed_hash_expr,
            )
            .join(chapters, "chapter_id")
            .selectExpr(
                "article_id", *REVISION_KEY, "chapter_id = matched_id as is_reusable"
            )
        )
        return revisions, metrics["rows"]

    @shared_property
    def _stored_links(self) -> DataFrame:
        """The stored links relevant to the batch, read in a single scan of their ids.

        At or above a law's lowest version number in the batch, there is one row per `ends` (a version and revision
        pair), with the lowest link id as first_id. An article's older links are aggregated into one row, since only
        the `last` of them can be the previous appearance of a new link.
        """
        self._prepare("versions", "_stored_revisions")
        revisions, n_revisions = self._stored_revisions
        bucketed = self._local.filed("article_versions").select(
            *LINK_COLUMNS, "version_number"
        )
        links = prefilter_by_keys(bucketed, revisions, ["article_id"], n_revisions)
        if (unbucketed := self._local.unfiled("article_versions")) is not None:
            unbucketed, metrics = materialize_with_metrics(
                prefilter_by_keys(
                    unbucketed.select(LINK_COLUMNS),
                    revisions,
                    ["article_id"],
                    n_revisions,
                )
            )
            # An invalid link may reference a version in any bucket.
            version_numbers = self.history["law_versions"].select(
                "law_version_id", "version_number"
            )
            version_numbers = prefilter_by_keys(
                version_numbers, unbucketed, ["law_version_id"], metrics["rows"]
            )
            links = union_all(
                [links, unbucketed.join(version_numbers, "law_version_id")]
            )
        min_version_numbers = self.versions.groupBy("law_id").agg(
            expr("min(version_number) as lowest")
        )
        link_key = expr(
            "if(version_number >= lowest, struct(law_version_id, article_id), null) as ends"
        )
        return materialize(
            links.where("version_number is not null")
            .join(
                skew_join(
                    revisions.select("article_id", "law_id", *ARTICLE_KEY),
                    min_version_numbers,
                    "law_id",
                ),
                "article_id",
            )
            .groupBy("law_id", *ARTICLE_KEY, link_key)
            .agg(
                F.max(struct("version_number", *LINK_COLUMNS)).alias("last"),
                F.min("article_version_id").alias("first_id"),
            )
        )

    def _earlier_links(self) -> DataFrame:
        """Return the stored links that can be the previous appearance of a new link.

        The content_hash stored with each link is looked up only for this small subset.
        """
        latest_links = self._stored_links.groupBy(
            "law_id", *ARTICLE_KEY, "last.version_number"
        ).agg(F.max("last").alias("last"))
        link_struct = struct(*LINK_COLUMNS).alias("link")
        stored = prefilter_by_keys(
            self._local["article_versions"],
            self._stored_links.select("last.*"),
            ["article_version_id"],
        )
        hashes = stored.select(
            link_struct, pack_fingerprint(col("content_hash")).alias("content_hash")
        )
        return (
            latest_links.select("law_id", *ARTICLE_KEY, "last.*")
            .select("*", link_struct)
            .join(hashes, "link")
            .drop("link")
        )

    def _numbers(self) -> DataFrame:
        """Return every law_id and version_number that occurs in the new links or `_earlier_links`."""
        stored = self._stored_links.select("law_id", "last.version_number")
        return self.versions.select("law_id", "version_number").union(stored)

    @staticmethod
    def _page_articles(pages: DataFrame, laws: DataFrame) -> DataFrame:
        """Explode the given laws' pages into articles, with REVISION_KEY, ORIGIN_COLUMNS, load_order and the law's n_pages."""
        articles = transform(
            "articles",
            lambda article: article.withField(
                "content_hash", unhex(article.content_hash)
            ),
        )
        return (
            pages.select(*LAW_KEY, "page_id", "load_order", articles.alias("articles"))
            .join(laws.select(*LAW_KEY, "law_id", "n_pages"), LAW_KEY)
            .selectExpr(
                "law_id",
                "n_pages",
                "page_id",
                "load_order",
                "posexplode(articles) as (position, article)",
            )
            .select("law_id", "n_pages", "load_order", *ORIGIN_COLUMNS, "article.*")
        )

    def _page_revisions(self) -> DataFrame:
        """Return the page_id and article_id of each article in each page.

        Only the pages of laws that are too large for `page_ids` are joined to their revisions again.
        """
        small_law_pairs = self.revisions.selectExpr(
            "explode(page_ids) as page_id", "article_id"
        )
        if self._most_pages() <= LISTED_PAGES:
            return small_law_pairs
        large_laws = self.laws.where(f"n_pages > {LISTED_PAGES}")
        max_large_laws = self.n_pages / LISTED_PAGES
        articles = self._page_articles(
            prefilter_by_keys(self.pages, large_laws, LAW_KEY, max_large_laws),
            large_laws,
        )
        large_law_revisions = prefilter_by_keys(
            self.revisions.select(*REVISION_KEY, "article_id"),
            large_laws,
            ["law_id"],
            max_large_laws,
        )
        return small_law_pairs.union(
            articles.join(large_law_revisions, REVISION_KEY).select(
                "page_id", "article_id"
            )
        )

    def _wordings_near(self, revisions: DataFrame) -> DataFrame:
        """Return ORIGIN_COLUMNS and wording for a superset of the articles that the given revisions come from."""
        wordings = self.pages.selectExpr(
            "page_id", "posexplode(wordings) as (position, wording)"
        )
        # Compressed page size is a poor estimate of text size, so force a sort-merge join to avoid a broadcast.
        return prefilter_by_keys(wordings, revisions, ORIGIN_COLUMNS).hint("merge")

    def _stored(self, table: str) -> DataFrame:
        """Prefilter a table by law_id to the batch's laws. Rows of other laws may remain."""
        return prefilter_by_keys(
            self._local[table], self.laws, ["law_id"], at_most=self.n_pages
        )

    def _prepare(self, *levels: str) -> None:
        """Compute the given levels concurrently."""
        run_concurrently(
            self.history.spark,
            {level: partial(getattr, self, level) for level in levels},
        )

    def _identify(
        self,
        incoming: DataFrame,
        stored: DataFrame,
        join_key: list[str],
        id_column: str,
        **options,
    ) -> DataFrame:
        return identify(
            incoming, stored, join_key, id_column, self.last_ids[id_column], **options
        )

    def _settle(self, df: DataFrame, id_column: str, **metrics: Column) -> DataFrame:
        df, self._measures[id_column] = materialize_with_metrics(
            df, highest=F.max(id_column), **metrics
        )
        return df

    def _most_pages(self) -> int:
        """Return the maximum number of pages per law in the batch."""
        self._prepare("laws")
        return self._measures["law_id"]["most_pages"] or 0

    def _status_ids(self) -> DataFrame:
        return self.statuses.select("status_ar", "status_id")


def match_diagnoses(incoming: DataFrame, stored: DataFrame, last_id: int) -> DataFrame:
    """Add extraction_id, is_new and is_update to versions that have the DIAGNOSIS_COLUMNS of their effective date."""
    date_diagnoses = stored.where(col("field_name") == EFFECTIVE_DATE_FIELD).drop(
        "field_name"
    )
    is_unchanged = " and ".join(
        f"stored.{name} <=> {name}" for name in DIAGNOSIS_COLUMNS
    )
    matched = identify(
        incoming, date_diagnoses, ["law_version_id"], "extraction_id", last_id
    )
    return matched.selectExpr("*", f"not is_new and not ({is_unchanged}) as is_update")


def _first_by_load_order(*columns: str) -> Column:
    return expr(f"min(struct(load_order, {', '.join(columns)})) as first")


def _count_pages() -> Column:
    return expr("count(*) as n_pages")
