"""Reading HTML, the one step of the crawl that Spark's built-in functions cannot express.

The helpers only report a page's text and structure, in Arrow batches; what these mean is decided by
Spark expressions in `lawledger.crawl`. The module travels with its functions, so the package need not be
installed on the executors.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from operator import attrgetter
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lawledger.functions.text import WHITE_SPACE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Splitting at _MARKUP gives a text and then the pattern's three groups, over and over.
_TEXTS = slice(0, None, 4)
_TAGS = slice(2, None, 4)
_TAG_ATTRIBUTES = slice(3, None, 4)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, "&copy=1" is a query parameter and not a character.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&#\w+;?|&\w+;", re.ASCII)

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# How many pages are Python objects at a time. As such, they and their results take several times their Arrow size.
_PAGES_PER_BATCH = 64

_LABEL_TYPE = pa.struct(
    {name: pa.string() for name in ("text", "parent_text", "span_text", "anchor_text")}
)
_OUTLINE_TYPE = pa.struct(
    {
        "page_text": pa.string(),
        "labels": pa.list_(_LABEL_TYPE),
        "links": pa.list_(pa.string()),
        "box_text": pa.string(),
    }
)


def flatten(html: Column | str) -> Column:
    """struct<raw_text, n_nodes>: the page's non-empty text nodes, decoded and stripped, one per line."""

    def flatten_page(page: str) -> tuple[str, int]:
        nodes = [node for node in _clean_texts(_MARKUP_PATTERN.split(page)) if node]
        return "\n".join(nodes), len(nodes)

    return _apply_page_udf(
        flatten_page, pa.struct({"raw_text": pa.string(), "n_nodes": pa.int32()}), html
    )


def extract_link_urls(html: Column | str, containing: str, base_url: str) -> Column:
    """The absolute addresses of the anchors whose href contains some text, in document order."""

    def page_links(page: str) -> list[str]:
        pieces = _MARKUP_PATTERN.split(page)
        tags = zip(pieces[_TAGS], pieces[_TAG_ATTRIBUTES])
        hrefs = (
            _get_attribute(attributes, "href")
            for tag, attributes in tags
            if tag in ("a", "A")
        )
        return [
            _resolve_url(base_url, href)
            for href in hrefs
            if href and containing in href
        ]

    return _apply_page_udf(page_links, pa.list_(pa.string()), html)


def extract_outline(
    html: Column | str,
    label_text: str,
    link_text: str,
    box_classes: tuple[str, ...],
    base_url: str,
) -> Column:
    """The parts of a page that hold metadata, as a struct.

    - page_text: all of the page's text.
    - labels: for each label whose text matches the regex `label_text`, that text, its parent's, and that of the
      parent's first span and first anchor.
    - links: the absolute addresses of the anchors whose text matches the regex `link_text`.
    - box_text: the text of the div reached by descending to the first div of each of `box_classes` in turn.
    """
    is_wanted_label = re.compile(label_text).search
    is_wanted_link = re.compile(link_text).search

    def page_outline(html_text: str) -> tuple:
        page = _ParsedPage(html_text)
        labels = [
            (
                text,
                page.text(label.parent),
                page.first_text(label.parent, "span"),
                page.first_text(label.parent, "a"),
            )
            for label in page.find(page.root, "label")
            if is_wanted_label(text := page.text(label))
        ]
        hrefs = (
            _get_attribute(a.attributes, "href")
            for a in page.find(page.root, "a")
            if is_wanted_link(page.text(a))
        )
        box = page.root
        for name in box_classes:
            box = box and next(
                (div for div in page.find(box, "div") if _has_class(div, name)), None
            )
        links = [_resolve_url(base_url, href) for href in hrefs if href is not None]
        return page.text(page.root), labels, links, box and page.text(box)

    return _apply_page_udf(page_outline, _OUTLINE_TYPE, html)


class _Element:
    """An element that holds its page's text nodes from `start` to before `end`."""

    __slots__ = ("tag", "attributes", "parent", "start", "end")

    def __init__(
        self, tag: str, attributes: str, parent: "_Element | None", start: int, end: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = end


class _ParsedPage:
    """A page's text nodes and elements. An end tag closes the innermost open element of its name and all inside."""

    def __init__(self, html: str):
        pieces = _MARKUP_PATTERN.split(html)
        self._texts = _clean_texts(pieces)
        self._by_tag: dict[str, list[_Element]] = defaultdict(list)
        self.root = current = _Element("", "", None, 0, len(self._texts))
        n_open: dict[str, int] = defaultdict(int)
        for position, (tag, attributes) in enumerate(
            zip(pieces[_TAGS], pieces[_TAG_ATTRIBUTES]), 1
        ):
            if tag is None or (tag := tag.lower()) in _VOID_TAGS:
                continue
            if tag[0] != "/":
                is_empty = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
                element = _Element(
                    tag,
                    attributes,
                    current,
                    position,
                    position if is_empty else self.root.end,
                )
                self._by_tag[tag].append(element)
                if not is_empty:
                    current = element
                    n_open[tag] += 1
            elif n_open[name := tag[1:]]:
                closed = None
                while closed != name:
                    closed, current.end, current = current.tag, position, current.parent
                    n_open[closed] -= 1

    def text(self, element: _Element) -> str:
        return " ".join(filter(None, self._texts[element.start : element.end]))

    def find(self, within: _Element, tag: str) -> list[_Element]:
        elements = self._by_tag[tag]
        start = attrgetter("start")
        return elements[
            bisect_right(elements, within.start, key=start) : bisect_left(
                elements, within.end, key=start
            )
        ]

    def first_text(self, within: _Element, tag: str) -> str | None:
        return next(map(self.text, self.find(within, tag)), None)


def _clean_texts(pieces: list[str]) -> list[str]:
    return [
        (_decode_entities(text) if "&" in text else text).strip(WHITE_SPACE)
        for text in pieces[_TEXTS]
    ]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A character number of thousands of digits, which Python refuses to read.
        return text


def _has_class(element: _Element, name: str) -> bool:
    return (
        name in element.attributes
        and name in (_get_attribute(element.attributes, "class") or "").split()
    )


def _get_attribute(attributes: str, wanted: str) -> str | None:
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == wanted:
            return _ATTRIBUTE_ENTITY_PATTERN.sub(
                lambda entity: _decode_entities(entity[0]), "".join(value)
            )
    return None


def _resolve_url(base_url: str, href: str) -> str:
    try:
        return urljoin(base_url, href)
    except ValueError:
        return href


def _apply_page_udf(
    read: Callable[[str], object], result: pa.DataType, html: Column | str
) -> Column:
    def read_slice(pages: pa.Array) -> pa.Array:
        return pa.array(
            [None if page is None else read(page) for page in pages.to_pylist()], result
        )

    def read_batch(pages: pa.Array) -> pa.Array:
        starts = range(0, max(len(pages), 1), _PAGES_PER_BATCH)
        return pa.concat_arrays(
            [read_slice(pages.slice(start, _PAGES_PER_BATCH)) for start in starts]
        )

    read_batch.__name__ = read.__name__
    return arrow_udf(read_batch, from_arrow_type(result))(html)
