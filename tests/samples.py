"""Synthetic pages and tables for tests. None of the legal text is real, and much of it is deliberately malformed."""

import random
from datetime import UTC, date, datetime, timedelta
from html import escape

from tests.plain.page import FEMININE_ORDINALS, MASCULINE_ORDINALS, NO_CHAPTERS, digest

SOURCES = [{"source_id": 4, "name_en": "Central Legal Portal"}]
NIGHT_TIMESTAMP = datetime(2026, 10, 2, 22, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

TITLES = (
    "نظام الموانئ",
    "نظام الحدائق",
    "لائحة الأسواق",
    "نظام 😀",
    "نظام \N{ARABIC LIGATURE ALLAH ISOLATED FORM}",
)
DELAYS = (
    "تسعين يومًا",
    "(30) يوما",
    "١٨٠ يوما",
    "۴۵ يوما",
    "ستة أشهر",
    "أربعة أشهر",
    "شهرين",
    "سنة",
    "سنتين",
    "مدة",
    "مئة وعشرين يوما",
    "ثمانية عشر شهرًا",
    "3000000 يوم",
    "2147483647 يوم",
    "2147483648 يوم",
    "0 يوم",
)
# One clause per effective-date rule, in priority order.
CLAUSES = (
    "يُعمل بهذا النظام من تاريخ نشره.",
    "يسري هذا القانون اعتبارًا من اليوم التالي لتاريخ نشره.",
    "يعمل به ابتداء من اول الشهر التالي لانقضاء {delay} من تاريخ نشره.",
    "يبدا تنفيذه بعد {delay} من صدور اللائحة التنفيذية.",
    "يكون نافذًا بعد مضي {delay} من تاريخ نشره.",
    "ينفذ من تاريخ صدور هذا المرسوم.",
    "يسري مفعول النظام من تاريخ تصديقه و نشره.",
    "يدخل هذا النظام حيز النفاذ بمضي {delay} من مصادقة جميع الدول الاعضاء.",
    "يدخل الاتفاق حيز النفاذ بعد مرور {delay} من تاريخ ايداع وثيقة التصديق.",
    "يدخل الاتفاق حيز النفاذ من تاريخ ايداع وثيقة التصديق.",
    "يعمل به بعد {delay} من تاريخ إقراره.",
    "يصبح هذا النظام نافذا من تاريخ الموافقة عليه.",
    "يعمل به من تاريخ نفاذ نظام الحدائق.",
    "يكون ساريا بعد {delay} من بداية الموسم.",
    "تنفذ أحكامه من التاريخ الذي يحدده الوزير.",
    "يعمل به اعتبارًا من {hijri}هـ.",
)
HIJRI_DATES = (
    "1/1/1445",
    "٣٠ / ٢ / ١٤٤٥ ",
    "30/1/1445",
    "1/13/1440",
    "0/5/1440",
    "1/1/1342",
    "29/12/1500",
    "5/5/999",
)
ARTICLE_TEXTS = (
    "تصدر رخصة الميناء بعد دفع رسوم القيد في سجل الميناء.",
    "تفرض غَرامة على من يمنع تفتيش السفينة  أو يخفي عقد نقلها.",
    "سطر أول \t\nسطر ثان يكفي طوله لأن يربط بين مادتين.",
    "سطر أول\nسطر ثان يكفي طوله لأن يربط بين مادتين.",
    "(1) بند مرقم",
    "( نص بين قوسين ).",
    "يجوز تعليق الرخصة إذا تغير الاسم.",
    "ملغاة. 😀",
    "",
)


def page(
    *body: str,
    title=TITLES[0],
    issued="10/01/2024",
    published="31/01/2024",
    status="ساري",
    views=1,
) -> str:
    """Build raw page text from a metadata header followed by the given body lines."""
    publication = f"1445/07/19 هـ الموافق : {published} م" if published else "غير مدون"
    header = [
        "عداد الزيارات",
        str(views),
        "الاسم",
        title,
        "تاريخ الإصدار",
        f"1445/06/28 هـ الموافق : {issued} م",
    ]
    return "\n".join([*header, "تاريخ النشر", publication, "الحالة", status, *body])


def articles(*texts: str | None) -> list[str]:
    """Format texts as articles numbered from 1. Pass None to skip a number."""
    return [
        f"المادة {ordinal}:\n{text}"
        for ordinal, text in zip(FEMININE_ORDINALS, texts)
        if text is not None
    ]


def stored(day: int, document_id: str, text: str | None, delay_days: int = 0) -> dict:
    """Build a `bronze_objects` row for the given day of October 2026."""
    stored_at = NIGHT_TIMESTAMP + timedelta(day - 3 + delay_days)
    return {
        "raw_object_key": f"2026-10-{day:02}/{document_id}/raw.txt",
        "stored_at": stored_at,
        "raw_text": text,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the input tables from low-cardinality values so ties, duplicates, orphans and nulls are common."""
    rng = random.Random(seed)
    texts = [_generate_edge_case_page(rng) for _ in range(160)]
    objects = [
        stored(
            rng.randint(1, 5),
            f"{rng.choice('abAB')}{n % 9}",
            _vary_line_endings(rng, rng.choice(texts)),
            rng.randint(-1, 3),
        )
        for n in range(600)
    ]
    edge_case_keys = [
        f"{folder}/x/raw.txt"
        for folder in ("manual", "2026-02-30", "2026-10-3", "2026-10-03/deeper")
    ]
    edge_case_keys += [
        f"2026-10-03/{name}"
        for name in ("raw.txt", "x/RAW.TXT", "x/old_raw.txt", "_x y%20/raw.txt")
    ]
    objects += [
        {**stored(3, "x", page()), "raw_object_key": key} for key in edge_case_keys
    ]
    objects += [
        stored(4, f"broken{n}", text)
        for n, text in enumerate([None, "", "خطأ", page(status=""), page(status=" ")])
    ]
    objects += [stored(2, f"own{n}", text) for n, text in enumerate(texts)]
    objects = list({row["raw_object_key"]: row for row in objects}.values())
    object_keys = [row["raw_object_key"] for row in objects]
    return {
        "bronze_objects": objects,
        "processed_objects": [
            {"raw_object_key": key}
            for key in [*rng.sample(object_keys, 40), "2025-01-01/gone/raw.txt"]
        ],
        **_generate_edge_case_history(rng, texts, object_keys),
        **_generate_edge_case_crawl(rng, texts),
    }


def _generate_edge_case_page(rng: random.Random) -> str:
    def generate_article_heading(number: int) -> str:
        ordinal = FEMININE_ORDINALS[number - 1]
        digits = str(number).translate(str.maketrans("0123456789", "٠١٢٣٤٥٦٧٨٩"))
        styles = [
            f"المادة {ordinal}",
            f"مادة {digits}",
            f"المادة ( {number} )",
            f"(المادة {ordinal})",
        ]
        styles += [f"المادة رقم ({number})", f"المادة\n{ordinal}"]
        return rng.choice(styles) + rng.choice(
            [":", ":", ":", " :", f"{NO_BREAK_SPACE}:", " مكرر", ""]
        )

    def generate_chapter_heading() -> str:
        number = rng.choice(
            [
                *MASCULINE_ORDINALS[:2] * 9,
                MASCULINE_ORDINALS[11],
                MASCULINE_ORDINALS[31],
                "(٢)",
                "1",
                "100",
            ]
        )
        name = rng.choice(
            [
                "",
                ": أحكام",
                " ( : أحكام  عامة . )",
                ": أحكام عامة :",
                f" أ{NO_BREAK_SPACE}، ب\rج",
                " (",
            ]
        )
        return f"{rng.choice(['الفصل', 'الفصل', 'الباب'])} {number}{name}"

    def generate_clause() -> str:
        text = rng.choice(CLAUSES).format(
            delay=rng.choice(DELAYS), hijri=rng.choice(HIJRI_DATES)
        )
        return text.replace(" ", rng.choice([" ", " ", " \t ", NO_BREAK_SPACE, "\n"]))

    def generate_amendment_note() -> str:
        markers = (
            "لتكون بالنص التالي",
            "ويكون نص المادة\nبعد ذلك كما يلى",
            "وبهذا يصبح نص المادة كالتالي",
            "عدلت",
        )
        return " ".join(
            f"{rng.choice(markers)} :- {rng.choice(ARTICLE_TEXTS)}"
            for _ in range(rng.randint(1, 3))
        )

    lines = [
        rng.choice(
            [generate_clause(), generate_clause(), "ويسري ذلك على الجميع بلا استثناء"]
        )
    ]
    article_numbers = sorted(
        rng.sample([1, 2, 3, 4, 12, 21, 32, 101], rng.randint(0, 5))
    )
    for number in article_numbers:
        lines += [generate_chapter_heading()] * (rng.random() < 0.3) + [
            generate_article_heading(number),
            rng.choice([*ARTICLE_TEXTS, generate_clause()]),
        ]
        if rng.random() < 0.3:
            lines += rng.choice(
                [
                    ["تعديلات المادة"],
                    ["تعديلات المادة", generate_article_heading(number)],
                    [generate_article_heading(article_numbers[0])],
                ]
            )
            lines.append(generate_amendment_note())
    lines += rng.choice(
        [
            [],
            ["الإسم", "تعليق"],
            *[list(map(generate_article_heading, article_numbers))] * 12,
            ["مادة 0:"],
            ["مادة 99999999999"],
        ]
    )
    return page(
        *lines,
        title=rng.choice([*TITLES, f" {TITLES[0]}{NO_BREAK_SPACE}"]),
        issued=rng.choice(
            ["10/01/2024"] * 20 + ["11/01/2024"] * 5 + ["30/02/2024", "01/01/0000"]
        ),
        published=rng.choice(
            ["31/01/2024"] * 15 + ["30/12/2023", None, None, None, "31/04/2024"]
        ),
        status=rng.choice(["ساري", "ساري", "لاغي", "معلق", "جاري العمل على النظام"]),
    )


def _vary_line_endings(rng: random.Random, text: str) -> str:
    """Randomize line endings. A lone carriage return preserves the content hash but breaks heading detection."""
    variants = (
        text.replace("\n", "\r\n"),
        text.replace("\n", " \t\n"),
        text.replace("\nالمادة", "\rالمادة", 1),
    )
    return rng.choice([text, text + f"\n{NO_BREAK_SPACE}", *variants])


def _generate_edge_case_history(
    rng: random.Random, texts: list[str], object_keys: list[str]
) -> dict[str, list[dict]]:
    def generate_rows(id_column: str, n_rows: int, **column_values) -> list[dict]:
        ids = rng.sample(range(1, n_rows + n_rows // 8 + 2), n_rows)
        return [
            {id_column: i}
            | {name: rng.choice(values) for name, values in column_values.items()}
            for i in ids
        ]

    dates = [
        date(2025, 10, 1) + timedelta(n)
        for n in (0, 91, 92, 150, 181, 182, 250, 272, 273, 364)
    ]
    law_ids = [*range(1, 31), *[3] * 12]
    citing_texts = [
        f"يعمل به من تاريخ نفاذ {title} . وفق «{cited_title}» و«» «{title}»"
        for title in TITLES
        for cited_title in TITLES
    ]
    tables = {
        "law_sources": [
            *SOURCES,
            {"source_id": 9, "name_en": "Central Legal Portal"},
            {"source_id": 1},
        ],
        "law_statuses": [
            {"status_id": i, "status_en": english, "status_ar": arabic}
            for i, english, arabic in [
                (1, "Active", "ساري"),
                (2, "Repealed", "لاغي"),
                (3, "In force", "ساري"),
            ]
        ],
        "laws": generate_rows(
            "law_id",
            24,
            source_id=[4, 4, 4, 9, 77, None],
            title_en=[None, "Ports"],
            title_ar=[*TITLES[:4], "آخر", "غيره"],
            issue_date=[
                date(2024, 1, 10),
                date(2024, 1, 10),
                date(2024, 1, 11),
                date(2023, 5, 1),
            ],
            issue_date_hijri=[
                "1445/06/28 هـ",
                "1445/01/30",
                "1445/02/30 هـ",
                "1342/12/29",
                "1445/00/10",
                "45/1/1",
                "",
            ],
            publication_date=[
                None,
                date(2024, 1, 31),
                date(2022, 11, 30),
                date(2024, 3, 1),
            ],
            publication_date_hijri=[None, "1500/12/30 هـ", "1343/01/01", "١٤٤٥/٠٧/١٩"],
            collected_at=dates,
        ),
        "law_versions": generate_rows(
            "law_version_id",
            260,
            law_id=law_ids,
            version_number=[1, 2, 2, 3, 5, 8, 1023, 1024, 1024, 1025, 5000],
            status_id=[1, 1, 2, 3, 4, None],
            effective_date=[None, None, *dates[:6]],
            is_changed=[True, False],
            page_hash=[digest(text) for text in texts[:25]],
            raw_object_key=[*object_keys, "bare", "a//raw.txt"],
            collected_at=dates,
        ),
        "extraction_statuses": generate_rows(
            "extraction_id",
            400,
            law_version_id=range(1, 300),
            field_name=["effective_date"] * 4 + ["title"],
            extraction_status=["EXTRACTED", "NOT_FOUND"],
            reason=[None, "NO_RECOGNIZED_RULE"],
            detected_rule=[None, "FROM_PUBLICATION"],
        ),
        "chapters": generate_rows(
            "chapter_id",
            60,
            law_id=law_ids,
            title_en=[None, "Kept"],
            title_ar=[
                NO_CHAPTERS,
                NO_CHAPTERS,
                "الفصل الأول",
                "الفصل الأول: أحكام",
                "الفصل الثاني عشر :",
            ],
        ),
        "articles": generate_rows(
            "article_id",
            500,
            chapter_id=range(1, 72),
            title_en=[None, "Kept"],
            content_en=[None, "Kept"],
            title_ar=[
                None,
                "تمهيد",
                *(f"المادة {FEMININE_ORDINALS[n]}" for n in (0, 1, 2, 11)),
            ],
            content_ar=[
                None,
                *ARTICLE_TEXTS * 3,
                *(text + " \r\n" for text in ARTICLE_TEXTS),
                *citing_texts,
            ],
        ),
        "article_versions": generate_rows(
            "article_version_id",
            1500,
            article_id=range(1, 570),
            law_version_id=range(40, 300),
            content_hash=[digest(text) for text in ARTICLE_TEXTS[:5]],
            is_changed=[True, False, False],
            status_id=[1, 5, None],
        ),
    }
    # Point most links at an article of the same law, as a real load would.
    law_id_by_version = {
        row["law_version_id"]: row["law_id"] for row in tables["law_versions"]
    }
    law_id_by_chapter = {row["chapter_id"]: row["law_id"] for row in tables["chapters"]}
    for link in tables["article_versions"][:1200]:
        law_id = law_id_by_version.get(link["law_version_id"])
        law_article_ids = [
            row["article_id"]
            for row in tables["articles"]
            if law_id_by_chapter.get(row["chapter_id"]) == law_id
        ]
        link["article_id"] = rng.choice(law_article_ids or [link["article_id"]])
    return tables


def _generate_edge_case_crawl(
    rng: random.Random, texts: list[str]
) -> dict[str, list[dict]]:
    hrefs = [
        f"/Laws/LawDetails/{document_id}{suffix}"
        for document_id in ("aa", "AA", "b-1", "c2", "d3", "e4", "zz")
        for suffix in ("/1", "/2", "/1?x=1&y=2", "")
    ]
    timestamps = [
        NIGHT_TIMESTAMP + timedelta(days=day, minutes=minutes)
        for day in (8, 10)
        for minutes in (-60, -46, 14, 15, 130)
    ]
    ignored_markup = "<!-- <a href='/Laws/LawDetails/ff/1'> --><script>x = '<a href=\"/Laws/LawDetails/fe/1\">';</script>"
    html_fragments = (
        "<div><LABEL title='a > b'>أدوات <b>إصدار</b> النظام</LABEL><span> </span> قرار&nbsp;&#1633;</div>",
        "<p><label>الحالة</label></p><p><label>الحالة :</label><i><SPAN>ملغي جزئيا</SPAN></i></p>",
        "<p><label>الاسم</label><span>أ<br/>ب</span><span>ج</span></p>",
        "<p><label>تاريخ النشر</label>Corresponding to 31/2/2020</p>"
        "<p><label>تاريخ الإصدار</label>الموافق: ٣/٤/٢٠٢٠</p>",
        "<h4>LAW NAME</h4>Ports<h4>Law description</h4><p>Law Name</p><p>Law Status</p>repealed",
        "<p><label>Issue Tools</label></p><p><label>Issue Tools</label><a></a><a>Order</a></p>",
        "<div class='x system_brief'><div class=HTMLContainer>ملخص<!-- c -->آخر</div></div>",
        "<div class='system_brief_old'><div class='HTMLContainer'>لا</div></div>",
        "<a>Translated document</a><A HREF='../f?a=1&amp;b=2'>TRANSLATED <b>Document</b></A>",
        "<a href=''>الوثيقة المترجمة</a><style>a > b {}</style>&lt;b&gt; &amp;amp;",
    )

    def generate_listing_html() -> str:
        anchors = (
            f'<a href="{escape(href)}">x</a>'
            for href in rng.sample(hrefs, rng.choice([0, 5, 5, 5, 5, 5]))
        )
        return (
            ignored_markup + "<a href='/laws/lawdetails/1/1'>x</a>" + "".join(anchors)
        )

    def generate_law_html() -> str:
        body = "<br>".join(map(escape, rng.choice(texts).split("\n")))
        return (
            f"<!DOCTYPE html><title>عنوان</title>{ignored_markup}<div>{body}</div>"
            + "".join(rng.sample(html_fragments, 4))
        )

    listings = [
        {
            "listing_id": n,
            "category_id": rng.randint(1, 3),
            "page_number": rng.choice([1, 2, 4, 10]),
            "fetched_at": rng.choice(timestamps),
            "html": rng.choice([generate_listing_html()] * 5 + [None]),
        }
        for n in range(50)
    ]
    listings.append(
        {
            "listing_id": 99,
            "category_id": 1,
            "page_number": 1,
            "fetched_at": NIGHT_TIMESTAMP + timedelta(9),
            "html": "",
        }
    )
    fetches = [
        {
            "fetch_id": n,
            "url": "https://portal.example" + rng.choice(hrefs),
            "fetched_at": rng.choice(timestamps),
            "http_status": rng.choice([200] * 6 + [399, 400, None]),
            "html": rng.choice([generate_law_html()] * 8 + ["", None]),
        }
        for n in range(120)
    ]
    return {
        "listing_pages": listings + listings[:5],
        "law_pages": fetches + fetches[:15],
    }
