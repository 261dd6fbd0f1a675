"""Python workers hold only a few pages in memory, however many a task reads. Pages and URLs are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lawledger.catalog import reports
from lawledger.crawl.portal import DEFAULT_PORTAL
from lawledger.functions.markup import flatten
from tests.samples import NIGHT_TIMESTAMP, SOURCES, articles, page
from tests.support import settings, write_tables

N_PAGES, BATCH_BYTES = 400, 20_000
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS = [page(*articles("أ"), title=f"نظام {n}") for n in range(N_PAGES)]
PADDING = f"<!--{'x' * 10_000}-->"


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    urls = [
        f"{DEFAULT_PORTAL.base_url}{DEFAULT_PORTAL.law_path}{n:x}/1"
        for n in range(N_PAGES)
    ]
    fetches = [
        {
            "fetch_id": n,
            "url": url,
            "fetched_at": NIGHT_TIMESTAMP,
            "http_status": 200,
            "html": f"<p>{TEXTS[n]}</p>{PADDING}",
        }
        for n, url in enumerate(urls)
    ]
    listings = [
        {
            "listing_id": n,
            "category_id": n,
            "page_number": 1,
            "fetched_at": NIGHT_TIMESTAMP,
            "html": f'<a href="{url}">{PADDING}',
        }
        for n, url in enumerate(urls)
    ]
    folder = tmp_path_factory.mktemp("crawl")
    return write_tables(
        folder, law_pages=fetches, listing_pages=listings, law_sources=SOURCES
    )


@pytest.fixture
def cramped(spark, monkeypatch):
    """Yield a session with no Arrow batch size set, whose UDFs fail on batches over twice the library's limit."""
    arrow_udf = F.arrow_udf

    def size_limited_arrow_udf(func, return_type):
        def call_with_size_check(pages: pa.Array) -> pa.Array:
            if pages.nbytes > 2 * BATCH_BYTES:
                raise MemoryError(f"a batch of {len(pages)} pages")
            return func(pages)

        return arrow_udf(call_with_size_check, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_arrow_udf)
    monkeypatch.setattr("lawledger.operators.arrow_batches.BATCH_BYTES", BATCH_BYTES)
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield spark


def test_large_batch_is_not_converted_to_python_objects_at_once(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    text = "نص" * 1000
    pages = pa.array([None if n % 7 == 0 else f"<p>{n}</p>{text}" for n in range(3000)])
    assert len(flatten(pages[:0])) == 0
    tracemalloc.start()
    try:
        flattened = flatten(pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < pages.nbytes / 4
    assert flattened.to_pylist() == [
        None if n % 7 == 0 else {"raw_text": f"{n}\n{text}", "n_nodes": 2}
        for n in range(3000)
    ]
