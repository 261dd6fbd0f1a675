"""Compare parsed notes, edits and paragraphs with a Python regex reference implementation. Examples are synthetic."""

import re
from datetime import date

from lawledger.parsing.notes import amendment_edits, amendment_notes
from lawledger.parsing.paragraphs import article_paragraphs
from tests.plain.notes import parse_edits, label_of, read_notes
from tests.support import assert_rows_equal, read_rows, write_tables


def test_notes_and_edits_match_reference(spark, path, calendar):
    notes, citations = read_notes(path, calendar), []
    for *_, text in notes:
        number_match = re.search(r"\sرقم\s*\(([^()]+)\)", text)
        date_match = re.search(
            r"تاريخ\s*(\d{1,4})\s*/\s*(\d{1,2})\s*/\s*(\d{1,4})\s*ه", text
        )
        date_parts = (
            date_match
            and list(map(int, date_match.groups()))[
                :: 1 if len(date_match[1]) == 4 else -1
            ]
        )
        citations.append(
            (
                number_match and number_match[1].strip(),
                date_parts and calendar.convert(*date_parts),
            )
        )
    assert_rows_equal(
        amendment_notes(spark, path),
        [note + citation for note, citation in zip(notes, citations)],
    )
    expected = [
        (*note_key, n, *edit)
        for *note_key, text in notes
        for n, edit in enumerate(parse_edits(text), start=1)
    ]
    assert_rows_equal(amendment_edits(spark, path), expected)


def test_notes_and_edits_use_latest_page_write(spark, tmp_path):
    key = "2026-10-01/a/raw.txt"
    header = "المادة 7:\nنص\nتعديلات المادة\n"
    note = "حذف الفقرتين (٠٢) و (جـ)، وحذف كلمة (عام) من الفقرة (1) بموجب المرسوم رقم ( م/5 ) وتاريخ ١/٩/١٤٤٥هـ."
    texts = {2: f"{header}- {note}\n-\n- للعلم\n الاسم \n- حقل", 1: f"{header}- قديم"}
    path = write_tables(
        tmp_path,
        bronze_objects=[{"raw_object_key": key, "raw_text": f"{header}- أقدم"}],
        amended_objects=[
            {"object_id": n, "raw_object_key": key, "raw_text": text}
            for n, text in texts.items()
        ],
    )
    notes = [
        (key, 7, 1, note, "م/5", date(2024, 3, 11)),
        (key, 7, 2, "للعلم", None, None),
    ]
    assert_rows_equal(amendment_notes(spark, path), notes)
    edits = [
        (1, 1, "delete", ("2", "ج"), None),
        (1, 2, "remove", ("1",), "عام"),
        (2, 1, "unknown", (), None),
    ]
    assert_rows_equal(
        amendment_edits(spark, path), [(key, 7, *edit, None) for edit in edits]
    )


def test_paragraphs_match_reference(spark, archive, tmp_path):
    contents = [
        "مقدمة\n(٠١) أولا:\r\n أ- بند\nجـ) بند\n2 –\n2- ب- مكرر",
        "ب- حرف\n1- بند\nهـ- آخر",
        "00-",
        "",
        None,
    ]
    rows = [*map(vars, read_rows(archive, "articles"))]
    rows += [
        {"article_id": -n, "content_ar": content}
        for n, content in enumerate(contents, start=1)
    ]
    expected = []
    for row in rows:
        paragraphs = []
        for line in (row["content_ar"] or "").split("\n"):
            match = re.match(r"[ \t]*\(?[ \t]*(\d+|[أ-ي]ـ?)[ \t]*[-–)]", line)
            if match and (
                not paragraphs or paragraphs[0][0].isdecimal() == match[1].isdecimal()
            ):
                paragraphs.append([label_of(match[1]), line[match.end() :], 0])
            elif paragraphs:
                paragraphs[-1][1:] = f"{paragraphs[-1][1]}\n{line}", paragraphs[-1][
                    2
                ] + bool(match)
        expected += [
            (row["article_id"], i, label, text.strip(), n)
            for i, (label, text, n) in enumerate(paragraphs, start=1)
        ]
    hand_computed_rows = [
        (-1, 1, "1", "أولا:\r\n أ- بند\nجـ) بند", 2),
        (-1, 2, "2", "", 0),
        (-1, 3, "2", "ب- مكرر", 0),
    ]
    assert set(hand_computed_rows) < set(expected)
    assert_rows_equal(
        article_paragraphs(spark, write_tables(tmp_path, articles=rows)), expected
    )
