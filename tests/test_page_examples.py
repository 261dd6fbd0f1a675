"""Small synthetic pages, one per rule and parser edge case, with hand-computed expected results."""

from datetime import date

import pytest

from lawledger.parsing.effective_rules import RULES
from lawledger.parsing.pages import parse_pages
from tests.plain.page import FEMININE_ORDINALS, NO_CHAPTERS
from tests.samples import CLAUSES, page

# Expected effective date or failure reason for each rule, in order, given a two-month delay and a page issued on
# 10 January 2024 and published on 31 January 2024.
EXPECTED_OUTCOMES = (
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 4, 1),
    "EXECUTIVE_REGULATION_DATE_MISSING",
    date(2024, 3, 31),
    date(2024, 1, 10),
    *["RATIFICATION_DATE_MISSING"] * 2,
    *["RATIFICATION_DEPOSIT_DATE_MISSING"] * 2,
    *["APPROVAL_DATE_MISSING"] * 2,
    *["REFERENCE_EVENT_DATE_MISSING"] * 3,
    date(2023, 7, 19),
)
AFTER_PUBLICATION = "AFTER_PUBLICATION"
EFFECTIVE_DATE_CASES = {
    rule.name: (
        page(clause.format(delay="شهرين", hijri="1/1/1445")),
        rule.name,
        outcome,
    )
    for rule, clause, outcome in zip(RULES, CLAUSES, EXPECTED_OUTCOMES, strict=True)
} | {
    "no clause": (page(), None, "NO_RECOGNIZED_RULE"),
    "stated as a noun": (
        page("نفاذ الضوابط من تاريخ نشرها"),
        "FROM_PUBLICATION",
        date(2024, 1, 31),
    ),
    "past tense": (
        page("عمل به بعد ٣ أيام من نشره"),
        AFTER_PUBLICATION,
        date(2024, 2, 3),
    ),
    "not published": (
        page(CLAUSES[0], published=None),
        "FROM_PUBLICATION",
        "PUBLICATION_DATE_MISSING",
    ),
    "unreadable delay": (
        page(CLAUSES[4].format(delay="حين"), published=None),
        AFTER_PUBLICATION,
        "DURATION_PARSE_FAILED",
    ),
    "beyond the calendar": (
        page(CLAUSES[4].format(delay="3000000 يوم")),
        AFTER_PUBLICATION,
        "DURATION_PARSE_FAILED",
    ),
    "falls through": (
        page(CLAUSES[13].format(delay="حين")),
        None,
        "NO_RECOGNIZED_RULE",
    ),
    "priority beats position": (
        page(CLAUSES[5], CLAUSES[0]),
        "FROM_PUBLICATION",
        date(2024, 1, 31),
    ),
    "hamza matters": (
        page(CLAUSES[9].replace("ايداع", "إيداع")),
        None,
        "NO_RECOGNIZED_RULE",
    ),
    "no such day": (
        page(CLAUSES[15].format(hijri="30/1/1445")),
        "EXPLICIT_HIJRI_DATE",
        "HIJRI_DATE_CONVERSION_FAILED",
    ),
}

ARTICLE_CASES = {
    "heading styles": (
        "مادة ١:\nأ\nالمادة ( 2 ) :\nب\n(المادة الثالثة):\nج",
        {1: "أ", 2: "ب", 3: "ج"},
    ),
    "longest ordinal": ("المادة الثانية عشرة:\nأ", {12: "أ"}),
    "words end at thirty": ("المادة الثانية والثلاثون:\nأ", {2: "أ"}),
    "no colon loses a line": ("المادة الأولى\nأ\nب", {1: "ب"}),
    "selector list": (
        "مادة 1:\nأ\nمادة 2:\nب\nمادة 1:\nمادة 2:\nمادة 3:\nج",
        {1: "أ", 2: "ب"},
    ),
    "chapter heading stays in the text": (
        "مادة 1:\nأ\nالفصل 2\nمادة 2:\nب",
        {1: "أ\nالفصل 2", 2: "ب"},
    ),
    "form captions in list order": (
        "مادة 1:\nيجوز تعليق العمل إذا تغير الاسم",
        {1: "يجوز تعليق العمل إذا تغير"},
    ),
    "parentheses": ("مادة 1:\n( أ ).\nمادة 2:\n(1) ب", {1: "أ", 2: "1) ب"}),
    "last replacement": (
        "مادة 2:\nأ\nتعديلات المادة\nلتكون بالنص التالي: ب\nمادة 2:\nويكون نص المادة كما يلي :- ج\nمادة 2:\nعدلت",
        {2: "ج"},
    ),
}

CHAPTER_CASES = {
    "none": ("مادة 1:\nأ", [NO_CHAPTERS]),
    "article before the first": (
        "مادة 1:\nأ\nالفصل (٢) : عام .\nمادة 2:\nب",
        [NO_CHAPTERS, "الفصل الثاني: عام"],
    ),
    "parts stand in": ("الباب الأول\nمادة 1:\nأ", ["الفصل الأول"]),
    "chapters beat parts": ("الفصل 3\nالباب 4\nمادة 1:\nأ", ["الفصل الثالث"]),
    "table of contents": ("الفصل 1\nالفصل 2\nالفصل 1\nمادة 1:\nأ", ["الفصل الثاني"]),
}

REJECTION_CASES = {
    "error page": ("حدث خطأ", "missing_label"),
    "impossible issue date": (page(issued="30/02/2024"), "bad_metadata"),
    "impossible publication date": (page(published="31/04/2024"), "bad_metadata"),
    "cut off at the status": (page(status=""), "no_status"),
    "article zero": (page("مادة ۰:"), "bad_number"),
    "article one thousand": (page("المادة رقم (١٠٠٠):"), "bad_number"),
    "chapter one hundred": (page("الباب\n( 100 )"), "bad_number"),
    "highest numbers": (page("الفصل 099", "مادة 999:"), None),
    "bad number at the unused level": (page("الباب 100", "الفصل 1"), None),
    "bad number in the selector list": (page("مادة 2:", "مادة 1:", "مادة 0:"), None),
}


@pytest.fixture(scope="module")
def parsed(spark):
    texts = {
        name: case[0] for name, case in (EFFECTIVE_DATE_CASES | REJECTION_CASES).items()
    }
    texts |= {
        name: page(body) for name, (body, _) in (ARTICLE_CASES | CHAPTER_CASES).items()
    }
    rows = [(name, "2026-10-01/a/raw.txt", text) for name, text in texts.items()]
    pages_df = spark.createDataFrame(
        rows, "name string, raw_object_key string, raw_text string"
    )
    return {row.name: row for row in parse_pages(pages_df).collect()}


@pytest.mark.parametrize("name", EFFECTIVE_DATE_CASES)
def test_effective_date(parsed, name):
    assert (
        parsed[name].detected_rule,
        parsed[name].effective_date or parsed[name].reason,
    ) == EFFECTIVE_DATE_CASES[name][1:]


@pytest.mark.parametrize("name", ARTICLE_CASES)
def test_articles(parsed, name):
    actual = {
        article.article_title: text
        for article, text in zip(parsed[name].articles, parsed[name].wordings)
    }
    assert actual == {
        f"المادة {FEMININE_ORDINALS[number - 1]}": text
        for number, text in ARTICLE_CASES[name][1].items()
    }


@pytest.mark.parametrize("name", CHAPTER_CASES)
def test_chapters(parsed, name):
    assert [
        article.chapter_title for article in parsed[name].articles
    ] == CHAPTER_CASES[name][1]


@pytest.mark.parametrize("name", REJECTION_CASES)
def test_rejection(parsed, name):
    assert parsed[name].rejection == REJECTION_CASES[name][1]
