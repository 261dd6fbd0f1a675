"""Reference implementation of crawl processing, using the standard library's HTML parser and ElementTree."""

import re
from collections import defaultdict
from datetime import date, datetime
from html.parser import HTMLParser
from types import SimpleNamespace
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement
from zoneinfo import ZoneInfo

from tests.support import read_rows

BASE_URL = "https://portal.example/"
METADATA_LABELS = (
    "الاسم",
    "تاريخ الإصدار",
    "تاريخ النشر",
    "الحالة",
    "أدوات إصدار النظام",
)


class Document(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)
        self.close()
        self.root = self.open[0]
        self.parents = {
            child: parent for parent in self.root.iter() for child in parent
        }
        self.nodes = list(self.root.itertext())
        self.text = text_of(self.root)

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "input", "meta", "img", "hr"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if data.strip() and self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text-node").text = data.strip()

    def value(self, caption: str) -> str | None:
        values = (
            "".join(map(text_of, parent.findall(".//span")[:1]))
            or text_of(parent).replace(label_text, "", 1).strip()
            for label_text, parent in self._labels(caption)
        )
        return next(filter(None, values), None)

    def descriptions(self) -> tuple:
        containers = [
            inner
            for outer in _find_divs_by_class(self.root, "system_brief")[:1]
            for inner in _find_divs_by_class(outer, "HTMLContainer")[:1]
        ]
        anchors = [
            anchor
            for _, parent in self._labels("Issue Tools")
            for anchor in parent.findall(".//a")
        ]
        return (
            self.value(METADATA_LABELS[0])
            or self._search(r"Law\s*name\s*(.*?)\s*Law\s*description"),
            "".join(map(text_of, containers))
            or self._search(r"Law\s*description\s*(.*?)\s*Law\s*Name"),
            self.value(METADATA_LABELS[4]) or next(map(text_of, anchors), None),
        )

    def dates_and_status(self) -> tuple:
        pattern = (
            r"(?i)(?:Corresponding\s*To|الموافق)\s*:?\s*(\d{1,2})/(\d{1,2})/(\d{4})"
        )
        date_matches = (
            re.search(pattern, self.value(caption) or "")
            for caption in METADATA_LABELS[1:3]
        )
        status = self.value(METADATA_LABELS[3]) or self._search(
            r"Law\s*Status\s*(Active|Repealed)"
        )
        for prefix_pattern, name in (
            ("active|ساري", "Active"),
            ("repealed|لاغي|ملغي", "Repealed"),
        ):
            status = (
                name
                if re.match(prefix_pattern, status or "", re.IGNORECASE)
                else status
            )
        return (
            *(
                match and f"{match[3]}-{match[2]:0>2}-{match[1]:0>2}"
                for match in date_matches
            ),
            status,
        )

    def translation(self) -> str | None:
        anchors = self.root.findall(".//a[@href]")
        hrefs = [
            a.get("href")
            for a in anchors
            if re.search("translated document|الوثيقة المترجمة", text_of(a).lower())
        ]
        return urljoin(BASE_URL, hrefs[0]) if hrefs else None

    def law_urls(self) -> list[str]:
        hrefs = [anchor.get("href") for anchor in self.root.findall(".//a[@href]")]
        return [
            urljoin(BASE_URL, href) for href in hrefs if "/Laws/LawDetails/" in href
        ]

    def _labels(self, caption: str) -> list[tuple[str, Element]]:
        return [
            (text_of(label), self.parents[label])
            for label in self.root.iter("label")
            if caption in text_of(label)
        ]

    def _search(self, pattern: str) -> str | None:
        match = re.search(pattern, self.text, re.IGNORECASE)
        return match and match[1].strip()


def text_of(element: Element) -> str:
    return " ".join(element.itertext())


def to_riyadh_date(timestamp: datetime) -> date:
    return timestamp.astimezone(ZoneInfo("Asia/Riyadh")).date()


def build_object_key(fetch: SimpleNamespace, filename: str = "raw.txt") -> str | None:
    match = re.search(r"/LawDetails/([0-9a-fA-F-]+)/", fetch.url)
    return match and f"{to_riyadh_date(fetch.fetched_at)}/{match[1]}/{filename}"


def fetches(path: str) -> list[SimpleNamespace]:
    """Return fetches deduplicated by fetch_id, ordered from oldest to newest."""
    rows_by_id = {row.fetch_id: row for row in read_rows(path, "law_pages")}
    return sorted(rows_by_id.values(), key=lambda row: (row.fetched_at, row.fetch_id))


def read_successful_fetches(path: str) -> list[SimpleNamespace]:
    return [
        row
        for row in fetches(path)
        if row.html is not None and (row.http_status or 400) < 400
    ]


def discover_urls(path: str) -> dict[date, dict[str, tuple[int, int]]]:
    """Return each date's URLs in discovery order, mapped to their category and page number."""
    urls_by_page = {}
    for row in sorted(
        read_rows(path, "listing_pages"),
        key=lambda row: (row.fetched_at, row.listing_id),
    ):
        if row.html is not None:
            urls_by_page[
                to_riyadh_date(row.fetched_at), row.category_id, row.page_number
            ] = Document(row.html).law_urls()
    urls_by_date = defaultdict(dict)
    exhausted_listings = set()
    for (day, category, page_number), urls in sorted(urls_by_page.items()):
        if not urls:
            exhausted_listings.add((day, category))
        for url in () if (day, category) in exhausted_listings else urls:
            urls_by_date[day].setdefault(url, (category, page_number))
    return dict(urls_by_date)


def collect(path: str) -> list[SimpleNamespace]:
    latest_fetches = {
        (to_riyadh_date(row.fetched_at), row.url): row
        for row in read_successful_fetches(path)
    }
    log, last_entry_by_key = [], {}
    for day, urls in discover_urls(path).items():
        for url in urls:
            fetch = latest_fetches.get((day, url))
            key = fetch and build_object_key(fetch)
            error = None if key else "no_document_id" if fetch else "fetch_failed"
            text = key and "\n".join(Document(fetch.html).nodes)
            last_entry_by_key[key] = SimpleNamespace(
                day=day, url=url, error=error, key=key, text=text
            )
            log.append(last_entry_by_key[key])
    for entry in log:
        entry.is_stored = (
            entry.key is not None and last_entry_by_key[entry.key] is entry
        )
    return log


def _find_divs_by_class(element: Element, class_name: str) -> list[Element]:
    return [
        div
        for div in element.findall(".//div")
        if class_name in div.get("class", "").split()
    ]
