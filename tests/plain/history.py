"""In-memory reference implementation of the history tables, loaded one page and one row at a time."""

from collections import Counter, defaultdict
from itertools import count
from types import SimpleNamespace

from tests.plain.page import NO_CHAPTERS, Page, digest
from tests.support import read_rows

ID_COLUMNS = {
    "law_statuses": "status_id",
    "laws": "law_id",
    "law_versions": "law_version_id",
    "extraction_statuses": "extraction_id",
    "chapters": "chapter_id",
    "articles": "article_id",
    "article_versions": "article_version_id",
}
NATURAL_KEYS = {
    "law_statuses": lambda row: row.status_ar,
    "laws": lambda row: (row.source_id, row.title_ar, row.issue_date),
    "law_versions": lambda row: (row.law_id, row.page_hash),
    "extraction_statuses": lambda row: (row.law_version_id, row.field_name),
    "chapters": lambda row: (row.law_id, row.title_ar),
    "articles": lambda row: (row.chapter_id, row.title_ar, digest(row.content_ar)),
    "article_versions": lambda row: (row.article_id, row.law_version_id),
}
# Only these statuses have an English translation.
STATUS_TRANSLATIONS = {
    "ساري": "Active",
    "لاغي": "Repealed",
    "جاري العمل على النظام": "In Progress",
    "ساري بعد مدة 180 يوم من تاريخ النشر": "Active After 180 Days From Publication",
}
FIRST_NEW_ID = 10**15


def is_new(row_id: int) -> bool:
    return row_id >= FIRST_NEW_ID


def stored_id(row_id: int) -> int | None:
    return None if is_new(row_id) else row_id


class History:
    def __init__(self, path: str, from_scratch: bool = False):
        def read_existing(table: str) -> list[SimpleNamespace]:
            return [] if from_scratch else read_rows(path, table)

        source_ids = [
            row.source_id
            for row in read_rows(path, "law_sources")
            if row.name_en == "Central Legal Portal"
        ]
        self.source_id = min(source_ids, default=None)
        self.processed = {
            row.raw_object_key for row in read_existing("processed_objects")
        }
        self.rows = {
            table: {getattr(row, column): row for row in read_existing(table)}
            for table, column in ID_COLUMNS.items()
        }
        self.loaded: list[SimpleNamespace] = []
        self.rejected: list[Page] = []
        self.changes: list[tuple[SimpleNamespace, SimpleNamespace]] = []
        self._ids = count(FIRST_NEW_ID)
        self._known = {
            table: {
                NATURAL_KEYS[table](rows[i]): rows[i]
                for i in sorted(rows, reverse=table != "articles")
            }
            for table, rows in self.rows.items()
        }
        self._appearances = defaultdict(list)
        for link in self.rows["article_versions"].values():
            self._record_appearance(link)

    def load(self, pages: list[Page]) -> "History":
        for page in sorted(pages, key=lambda page: page.key):
            if page.key not in self.processed:
                self.rejected.append(page) if page.rejection else self._load_page(page)
        return self

    def growth(self) -> list[tuple]:
        """Return one summary row per loaded law.

        Each row holds the title, issue date, page count, counts of new versions, chapters and
        article revisions, and the latest version number.
        """
        versions = self.rows["law_versions"]
        chapters = self.rows["chapters"]
        metrics = [
            Counter(result.law.law_id for result in self.loaded),
            Counter(row.law_id for i, row in versions.items() if is_new(i)),
            Counter(row.law_id for i, row in chapters.items() if is_new(i)),
            Counter(
                chapters[row.chapter_id].law_id
                for i, row in self.rows["articles"].items()
                if is_new(i)
            ),
            dict(sorted((row.law_id, row.version_number) for row in versions.values())),
        ]
        laws = (self.rows["laws"][law_id] for law_id in metrics[0])
        return [
            (law.title_ar, law.issue_date, *(metric[law.law_id] for metric in metrics))
            for law in laws
        ]

    def _load_page(self, page: Page) -> None:
        status = self._ensure(
            "law_statuses",
            status_ar=page.status,
            status_en=STATUS_TRANSLATIONS.get(page.status, page.status),
        )
        law = self._ensure(
            "laws",
            source_id=self.source_id,
            title_en=None,
            title_ar=page.title,
            issue_date=page.issued,
            issue_date_hijri=page.issue_hijri,
            publication_date=page.published,
            publication_date_hijri=page.publication_hijri,
            collected_at=page.collected_at,
        )
        version_numbers = [
            row.version_number
            for row in self.rows["law_versions"].values()
            if row.law_id == law.law_id
        ]
        next_version_number = max(version_numbers, default=0) + 1
        version = self._ensure(
            "law_versions",
            law_id=law.law_id,
            version_number=next_version_number,
            effective_date=page.effect.day,
            page_hash=digest(page.text),
            raw_object_key=page.key,
            is_changed=next_version_number > 1,
            collected_at=page.collected_at,
        )
        version.status_id = status.status_id
        extraction = self._ensure(
            "extraction_statuses",
            law_version_id=version.law_version_id,
            field_name="effective_date",
        )
        vars(extraction).update(
            extraction_status=page.effect.status,
            reason=page.effect.reason,
            detected_rule=page.effect.rule,
        )
        chapters = {
            title: self._ensure(
                "chapters",
                law_id=law.law_id,
                title_ar=title,
                title_en="No Chapters" if title == NO_CHAPTERS else None,
            )
            for title in [*page.chapters, *map(page.chapter_of, page.articles)]
        }
        links = [
            self._link(version, chapters[page.chapter_of(article)], article)
            for article in page.articles
        ]
        self.processed.add(page.key)
        self.loaded.append(
            SimpleNamespace(
                page=page,
                status=status,
                law=law,
                version=version,
                diagnosis=extraction,
                chapters=chapters,
                links=links,
            )
        )

    def _link(
        self,
        version: SimpleNamespace,
        chapter: SimpleNamespace,
        article: SimpleNamespace,
    ) -> tuple:
        revision = self._ensure(
            "articles",
            chapter_id=chapter.chapter_id,
            title_en=None,
            title_ar=article.title,
            content_en=None,
            content_ar=article.content,
        )
        link = self._ensure(
            "article_versions",
            article_id=revision.article_id,
            law_version_id=version.law_version_id,
            content_hash=digest(article.content),
            is_changed=None,
            status_id=version.status_id,
        )
        self._record_appearance(link)
        return chapter, revision, link

    def flag_new_links(self) -> "History":
        """Set is_changed on each unflagged link by comparing it with the article's previous version.

        Call this only after all links for the run have been created.
        """
        for appearances in self._appearances.values():
            for version_number, _, link in appearances:
                if link.is_changed is None:
                    earlier = [
                        entry for entry in appearances if entry[0] < version_number
                    ]
                    previous_link = max(
                        earlier, key=lambda entry: entry[:2], default=(0, 0, link)
                    )[2]
                    link.is_changed = previous_link.content_hash != link.content_hash
                    self.changes += [(previous_link, link)] * link.is_changed
        return self

    def _record_appearance(self, link: SimpleNamespace) -> None:
        version = self.rows["law_versions"].get(link.law_version_id)
        article = self.rows["articles"].get(link.article_id)
        chapter = article and self.rows["chapters"].get(article.chapter_id)
        if version and chapter:
            article_key = (chapter.law_id, chapter.title_ar, article.title_ar)
            self._appearances[article_key].append(
                (version.version_number, link.article_version_id, link)
            )

    def _ensure(self, table: str, **columns) -> SimpleNamespace:
        row = SimpleNamespace(**{ID_COLUMNS[table]: next(self._ids)}, **columns)
        stored_row = self._known[table].setdefault(NATURAL_KEYS[table](row), row)
        return self.rows[table].setdefault(
            getattr(stored_row, ID_COLUMNS[table]), stored_row
        )


def normalize_generated_ids(tables: dict[str, list[dict]], path: str) -> list[tuple]:
    """Return all history rows, replacing each ID absent from the tables at `path` with the row it references."""
    existing_ids = {
        column: {getattr(row, column) for row in read_rows(path, table)}
        for table, column in ID_COLUMNS.items()
    }
    by_id = {
        column: {row[column]: row for row in tables[table]}
        for table, column in ID_COLUMNS.items()
    }

    def normalize_row(row: dict, primary_key: str) -> tuple:
        def normalize_value(column: str):
            if (
                column not in by_id
                or row[column] in existing_ids[column]
                or row[column] not in by_id[column]
            ):
                return row[column]
            return (
                "new"
                if column == primary_key
                else normalize_row(by_id[column][row[column]], column)
            )

        return tuple(normalize_value(column) for column in sorted(row))

    assert all(
        len(by_id[column]) == len(tables[table]) for table, column in ID_COLUMNS.items()
    ), "an id is used twice"
    return [
        (table, *normalize_row(row, column))
        for table, column in ID_COLUMNS.items()
        for row in tables[table]
    ]
