import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lawledger.functions import dates, markup, text
from lawledger.functions.diff import longest_common_subsequence
from lawledger.functions.durations import add_duration, parse_duration
from lawledger.functions.hijri import hijri_to_gregorian
from lawledger.functions.ordinals import ARTICLE_NUMBERING, CHAPTER_NUMBERING
from tests.plain import graphs, page
from tests.samples import NO_BREAK_SPACE


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_normalize_layout_and_fingerprint_match_reference_on_random_whitespace(spark):
    rng = random.Random(1)
    alphabet = [
        " ",
        " ",
        "\t",
        "\r",
        "\n",
        "\r\n",
        NO_BREAK_SPACE,
        "\N{LINE SEPARATOR}",
        "\x85",
        "ب",
        "😀",
    ]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(3000)),
    ]
    assert evaluate(spark, text.normalize_layout, texts) == list(map(page.tidy, texts))
    assert evaluate(spark, text.fingerprint, texts) == list(map(page.digest, texts))


def test_normalize_arabic_removes_only_diacritics(spark):
    arabic_block = "".join(map(chr, range(0x600, 0x700)))
    assert evaluate(
        spark, text.normalize_arabic, [arabic_block, "أ \t \N{ARABIC FATHA}   ب\r\n"]
    ) == [page.bare(arabic_block), "أ ب\r\n"]


def test_parse_digits_supports_any_script(spark):
    inputs = [
        "007",
        "١٨٠",
        "۴۵",
        "१२",
        "\N{MATHEMATICAL BOLD DIGIT SEVEN}",
        "2147483647",
        "2147483648",
        "",
        None,
    ]
    assert evaluate(spark, text.parse_digits, inputs) == [
        7,
        180,
        45,
        12,
        7,
        2147483647,
        None,
        None,
        None,
    ]


def test_ordinals():
    assert [
        ARTICLE_NUMBERING.spell(number) for number in range(1, 1000)
    ] == page.FEMININE_ORDINALS
    assert [
        CHAPTER_NUMBERING.spell(number) for number in range(1, 100)
    ] == page.MASCULINE_ORDINALS
    assert ARTICLE_NUMBERING.spell(221) == "الحادية والعشرون بعد المائتان"
    for numbering, number in (
        (ARTICLE_NUMBERING, 0),
        (ARTICLE_NUMBERING, 1000),
        (CHAPTER_NUMBERING, 100),
    ):
        with pytest.raises(ValueError):
            numbering.spell(number)


def test_add_duration_from_end_of_january(spark):
    def add_parsed_duration(phrase):
        return add_duration(lit(date(2024, 1, 31)), parse_duration(phrase))

    phrases = ["شهر", "أربعة أشهر", "(6) أشهر", "عامين", "سنتين"]
    expected = [
        date(2024, 2, 29),
        date(2024, 2, 29),
        date(2024, 2, 6),
        date(2025, 1, 31),
        None,
    ]
    assert evaluate(spark, add_parsed_duration, phrases) == expected


def test_hijri_to_gregorian_matches_icu_for_every_month(spark, calendar):
    hijri_dates = [
        (year, month, day)
        for year in range(1342, 1502)
        for month in range(14)
        for day in (0, 1, 30, 31)
    ]
    converted = evaluate(
        spark,
        lambda ymd: hijri_to_gregorian(ymd[0], ymd[1], ymd[2]),
        hijri_dates,
        "array<int>",
    )
    assert converted == [calendar.convert(*ymd) for ymd in hijri_dates]


def test_riyadh_date_rolls_over_at_2100_utc(spark):
    timestamps = [
        datetime(2026, 10, 2, 20, 59, 59, 999999, UTC),
        datetime(2026, 10, 2, 21, tzinfo=UTC),
    ]
    assert evaluate(spark, dates.riyadh_date, timestamps, "timestamp") == [
        date(2026, 10, 2),
        date(2026, 10, 3),
    ]
    is_october_3 = dates.is_on_riyadh_date("value", date(2026, 10, 3))
    assert evaluate(spark, lambda _: is_october_3, timestamps, "timestamp") == [
        False,
        True,
    ]


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    inputs = [
        "2024-02-29",
        "2026-02-29",
        "2026-1-01",
        "2026-01-01 ",
        "2026-01-01\n",
        "0000-01-01",
        "٢٠٢٦-01-01",
    ]
    assert evaluate(spark, dates.parse_iso_date, inputs) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_flatten_handles_malformed_html(spark):
    # Synthetic, deliberately malformed markup.
    cases = {
        "a < b <3 <p>c": "a < b <3\nc",
        "<p title=it's>a</p><p>b's</p>": "a\nb's",
        "a<!-->b<!-- never closed <p>c": "a\nb",
        "a<SCRIPT src='>'>if (1 < 2) '</p>'</script >b<script>never closed": "a\nb",
        "<scripture>a</scripture><?xml x?>b<p never closed": "a\nb",
        " &nbsp;<b>&#x62A;\r\n&amp;lt; &bogus;</b>": "ت\r\n&lt; &bogus;",
        "": "",
        None: None,
    }
    assert evaluate(spark, lambda html: markup.flatten(html).raw_text, cases) == list(
        cases.values()
    )


def test_extract_link_urls_keeps_query_parameters_and_tolerates_invalid_urls(spark):
    html = """<a data-href="/law/0" HREF = /law/1?a&copy=2&amp;b><a href="http://[/law/2"><abbr href="/law/3">"""
    urls = evaluate(
        spark,
        lambda col: markup.extract_link_urls(col, "/law/", "https://site.example/x/"),
        [html],
    )
    assert urls == [["https://site.example/law/1?a&copy=2&b", "http://[/law/2"]]


@given(
    st.lists(st.sampled_from("abcd"), max_size=40),
    st.lists(st.sampled_from("abcd"), max_size=40),
    st.integers(1, 50),
)
def test_lcs_matches_reference_for_any_chunk_size(left, right, chunk_size):
    assert longest_common_subsequence(left, right, chunk_size) == graphs.lcs_length(
        left, right
    )
