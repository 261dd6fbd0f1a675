"""Reference parser for a single raw page, using Python regexes."""

import hashlib
import re
from calendar import monthrange
from datetime import date, timedelta
from functools import cached_property
from types import SimpleNamespace

import regex

from tests.support import read_rows

NO_CHAPTERS = "بدون فصول"


def _build_ordinals(units: str, compound_one: str, teen_suffix: str) -> list[str]:
    simple = units.split()
    compound = [compound_one, *simple[1:9]]
    words = simple + [f"{unit} {teen_suffix}" for unit in compound]
    for (
        ten
    ) in "العشرون الثلاثون الأربعون الخمسون الستون السبعون الثمانون التسعون".split():
        words += [ten, *(f"{unit} و{ten}" for unit in compound)]
    for (
        hundred
    ) in "المائة المائتان الثلاثمائة الأربعمائة الخمسمائة الستمائة السبعمائة الثمانمائة التسعمائة".split():
        words += [hundred, *(f"{remainder} بعد {hundred}" for remainder in words[:99])]
    return words


FEMININE_ORDINALS = _build_ordinals(
    "الأولى الثانية الثالثة الرابعة الخامسة السادسة السابعة الثامنة التاسعة العاشرة",
    "الحادية",
    "عشرة",
)
MASCULINE_ORDINALS = _build_ordinals(
    "الأول الثاني الثالث الرابع الخامس السادس السابع الثامن التاسع العاشر",
    "الحادي",
    "عشر",
)[:99]

# Effective-date patterns in priority order. Macros: V is the verb "applies", A is "after" and D is the delay.
EFFECTIVE_DATE_PATTERNS = {
    "FROM_PUBLICATION": "(V|(ينفذ|يسري) (هذا )?(النظام|التنظيم)"
    "|نفاذ (النظام|التنظيم|اللائحة|الترتيبات|القواعد|الضوابط)) من تاريخ نشره",
    "NEXT_DAY_FROM_PUBLICATION": "(V|(ينفذ|يسري) (هذا )?(النظام|التنظيم|القانون))"
    " (اعتبارا )?من اليوم التالي (ل|لتاريخ |من تاريخ )نشره",
    "FIRST_MONTH_AFTER_PUBLICATION_DELAY": r"يعمل (به|بها|بهذا \S+|بهذه \S+|بالنظام|بالتنظيم)"
    " ابتداء من اول الشهر التالي لانقضاء D من تاريخ نشره",
    "AFTER_EXECUTIVE_REGULATION": "(يعمل|يسري|ينفذ|يبدا تنفيذه|يكون نافذا|يدخل حيز النفاذ).{0,60}?"
    "A D (من )?(تاريخ )?(صدور|نشر) (لائحته|لائحتها|اللائحة) التنفيذية",
    "AFTER_PUBLICATION": "(يعمل|عمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ|يبدا تنفيذه).{0,60}?A D من (تاريخ )?نشر",
    "FROM_ISSUANCE": "(يعمل|يسري|ينفذ).{0,50}?(اعتبارا )?من تاريخ صدور(ه| هذا (المرسوم|النظام|القرار))",
    "FROM_RATIFICATION_AND_PUBLICATION": r"(يسري( مفعول)?|يعمل|يدخل (هذا \S+ )?حيز النفاذ).{0,50}?"
    r"من تاريخ (تصديقه|تصديقها) و\s*نشره",
    "AFTER_ALL_STATES_RATIFICATION": "يدخل (هذا )?(النظام|القانون) حيز النفاذ A D من مصادقة جميع الدول الاعضاء",
    "AFTER_RATIFICATION_DEPOSIT": "يدخل.{0,50}?حيز النفاذ A D من تاريخ ايداع وثيقة التصديق",
    "FROM_RATIFICATION_DEPOSIT": "يدخل.{0,50}?حيز النفاذ من تاريخ ايداع وثيقة التصديق",
    "AFTER_APPROVAL": "(يعمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ).{0,60}?"
    "A D من تاريخ (إقراره|اقراره|اعتماده|الموافقة عليه)",
    "FROM_APPROVAL": "(يعمل|يسري|ينفذ|يصبح .{0,30}? نافذا|يدخل .{0,30}? حيز النفاذ).{0,60}?"
    "من تاريخ (الموافقة عليه|اعتماده|اقراره)",
    "FROM_REFERENCE_EVENT": "(يعمل|يسري).{0,70}?من تاريخ نفاذ (نظام|قانون|لائحة|تنظيم)",
    "AFTER_REFERENCE_EVENT": "(يعمل|يسري|يدخل|يكون).{0,60}?A D من (بداية|بدء) .{1,80}",
    "DATE_DETERMINED_BY_AUTHORITY": "(تنفذ|ينفذ|يعمل|يسري).{0,50}?من التاريخ الذي يحدده",
    "EXPLICIT_HIJRI_DATE": "(يعمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ).{0,60}?"
    r"اعتبارا من (?P<d>\d{1,2})\s*/\s*(?P<m>\d{1,2})\s*/\s*(?P<y>\d{3,4})\s*ه",
}
PATTERN_MACROS = {
    ord("V"): r"يعمل (به|بها|بهذا \S+|بهذه \S+|بالنظام|بالتنظيم|باللائحة)",
    ord("A"): "(بعد( مضي| مرور)?|بمضي)",
    ord("D"): "(?P<delay>.{1,50}?)",
}
UNDATED_REASONS = {
    (1, 2, 3, 5): "PUBLICATION_DATE_MISSING",
    (4,): "EXECUTIVE_REGULATION_DATE_MISSING",
    (7, 8): "RATIFICATION_DATE_MISSING",
    (9, 10): "RATIFICATION_DEPOSIT_DATE_MISSING",
    (11, 12): "APPROVAL_DATE_MISSING",
    (13, 14, 15): "REFERENCE_EVENT_DATE_MISSING",
    (16,): "HIJRI_DATE_CONVERSION_FAILED",
}
# Patterns for spelled-out delays. Order matters: the first match is used.
DELAY_PATTERNS = {
    "مائة وثمانين|مئة وثمانين|مائة وثمانيين": ("days", 180),
    "مائة وعشرين|مئة وعشرين": ("days", 120),
    "ثلاثين": ("days", 30),
    "ستين": ("days", 60),
    "تسعين": ("days", 90),
    "مائتين": ("days", 200),
    "ثمانية عشر شهرا": ("months", 18),
    "ستة أشهر|ستة اشهر": ("months", 6),
    "ثلاثة أشهر|ثلاثة اشهر": ("months", 3),
    "شهرين": ("months", 2),
    "شهر": ("months", 1),
    "سنة|عام": ("months", 12),
}


def tidy(text: str | None) -> str:
    return "\n".join(
        line.rstrip(" \t") for line in re.split("\r\n|\r|\n", text or "")
    ).strip()


def digest(text: str | None) -> str:
    return hashlib.sha256(tidy(text).encode()).hexdigest()


def bare(text: str | None) -> str:
    diacritics = [
        *range(0x610, 0x61B),
        *range(0x64B, 0x660),
        0x670,
        *range(0x6D6, 0x6EE),
    ]
    return (text or "").translate(dict.fromkeys(diacritics))


def extract_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", bare(text))


def real_date(year: str, month: str, day: str) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_key_date(key: str) -> date | None:
    match = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})/", key)
    return match and real_date(*match.groups())


def parse_delay(phrase: str) -> tuple[str, int] | None:
    if numbers := re.findall(r"\d+", phrase):
        return ("days", int(numbers[0])) if int(numbers[0]) < 2**31 else None
    return next(
        (
            delay
            for pattern, delay in DELAY_PATTERNS.items()
            if re.search(pattern, phrase)
        ),
        None,
    )


def add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def read_pages(path: str, calendar) -> list["Page"]:
    objects = read_rows(path, "bronze_objects")
    return [
        Page(o.raw_object_key, o.raw_text, calendar)
        for o in objects
        if o.raw_object_key.endswith("/raw.txt")
    ]


class Page:
    def __init__(self, key: str, text: str | None, calendar):
        self.key = key
        self.text = text or ""
        self.calendar = calendar
        self.collected_at = parse_key_date(key)
        title = self._field("الاسم", "تاريخ الإصدار")
        self.title = title and title.strip()
        self.issue_hijri, self.issued = self._dates(
            self._field("تاريخ الإصدار", "تاريخ النشر")
        )
        self.publication_hijri, self.published = self._dates(
            self._field("تاريخ النشر", "الحالة")
        )
        status = re.search(r"الحالة\s*\n([^\n]+)", self.text)
        self.status = status and status[1].strip()

    @cached_property
    def rejection(self) -> str | None:
        rejection_checks = {
            "missing_label": any(
                label not in self.text
                for label in ("الاسم", "تاريخ الإصدار", "تاريخ النشر", "الحالة")
            ),
            "bad_key": not self.collected_at,
            "bad_metadata": None
            in (self.title, self.issued, self._field("تاريخ النشر", "الحالة"))
            or (self.publication_hijri and not self.published),
            "no_status": self.status is None,
            "bad_number": any(
                not 1 <= heading.number <= 999 for heading in self.headings
            )
            or any(not 1 <= heading.number <= 99 for heading in self.chapter_headings),
        }
        return next(
            (reason for reason, applies in rejection_checks.items() if applies), None
        )

    @cached_property
    def headings(self) -> list[SimpleNamespace]:
        pattern = r"^((المادة|مادة)\s*(W|\(\s*\d+\s*\)|\d+)|\(المادة\s+W\)|المادة\s+رقم\s*\(\d+\))\s*:?.*$"
        headings = []
        for heading in self._scan(pattern, FEMININE_ORDINALS):
            if headings and heading.number == 1 < headings[-1].number:
                break
            heading.is_repeat = any(
                previous.number == heading.number for previous in headings
            )
            original, caption, notes = heading.section.partition("تعديلات المادة")
            heading.original = None if heading.is_repeat else original.strip()
            heading.has_notes = heading.is_repeat or bool(caption)
            marker_pattern = r"(?:وبهذا\s*يصبح|ويكون)\s*نص\s*المادة.*?(?:كما\s*يل[ىي]|كالتال[ىي])|لتكون\s*بالنص\s*التالي"
            _, *replacements = re.split(
                marker_pattern,
                heading.section if heading.is_repeat else notes,
                flags=re.DOTALL,
            )
            heading.n_markers = len(replacements)
            heading.replacement = (
                re.sub(r"\A[\s:;,،.-]+", "", "".join(replacements[-1:])).rstrip()
                or None
            )
            headings.append(heading)
        return headings

    @cached_property
    def articles(self) -> list[SimpleNamespace]:
        return [
            self._article(heading) for heading in self.headings if not heading.is_repeat
        ]

    @cached_property
    def chapter_headings(self) -> list[SimpleNamespace]:
        chapters, parts = (
            self._scan(
                rf"^(({level})\s*(W|\(\s*\d+\s*\)|\d+))(?P<rest>.*)$",
                MASCULINE_ORDINALS,
            )
            for level in ("الفصل", "الباب")
        )
        return chapters or parts

    @cached_property
    def chapters(self) -> dict[str, int]:
        start_offsets = {}
        for heading in self.chapter_headings:
            name = heading.match["rest"].strip().removeprefix(":").strip()
            name = name[1:-1].strip() if name[:1] + name[-1:] == "()" else name
            name = " ".join(
                re.sub(r"\s+(?=[:,.،؛])", "", name.removeprefix(":")).split()
            )
            name = name.removesuffix(".").strip().removesuffix(":").strip()
            start_offsets.setdefault(
                f"الفصل {MASCULINE_ORDINALS[heading.number - 1]}"
                + (name and f": {name}"),
                heading.start,
            )
        return start_offsets or {NO_CHAPTERS: 0}

    def chapter_of(self, article: SimpleNamespace) -> str:
        preceding_titles = [
            title for title, start in self.chapters.items() if start <= article.start
        ]
        return max(preceding_titles, key=self.chapters.get, default=NO_CHAPTERS)

    @cached_property
    def clauses(self) -> list[SimpleNamespace]:
        text = re.sub("[ \t]+", " ", bare(self.text))
        candidates = (
            self._clause(priority, rule, match)
            for priority, (rule, pattern) in enumerate(
                EFFECTIVE_DATE_PATTERNS.items(), 1
            )
            if (
                match := re.search(
                    pattern.translate(PATTERN_MACROS).replace(" ", r"\s+"), text
                )
            )
        )
        return [
            clause
            for clause in candidates
            if (clause.priority, clause.status) != (14, "ERROR")
        ]

    @cached_property
    def effect(self) -> SimpleNamespace:
        not_found = SimpleNamespace(
            rule=None, day=None, status="NOT_FOUND", reason="NO_RECOGNIZED_RULE"
        )
        return next(iter(self.clauses), not_found)

    def _clause(self, priority: int, rule: str, match: re.Match) -> SimpleNamespace:
        phrase = match["delay"].strip() if "delay" in match.groupdict() else None
        clause = SimpleNamespace(priority=priority, rule=rule, phrase=phrase, day=None)
        clause.status, clause.reason = "ERROR", "DURATION_PARSE_FAILED"
        if phrase is not None and not parse_delay(phrase):
            return clause
        try:
            clause.day = self._start(priority, phrase, match)
        except (OverflowError, ValueError):
            return clause
        clause.status = "EXTRACTED" if clause.day else "NOT_COMPUTABLE"
        clause.reason = (
            None
            if clause.day
            else next(
                reason
                for priorities, reason in UNDATED_REASONS.items()
                if priority in priorities
            )
        )
        return clause

    def _start(self, priority: int, phrase: str | None, match: re.Match) -> date | None:
        if priority == 6:
            return self.issued
        if priority == 16:
            return self.calendar.convert(
                int(match["y"]), int(match["m"]), int(match["d"])
            )
        if priority not in (1, 2, 3, 5) or not self.published:
            return None
        unit, amount = ("days", priority - 1) if phrase is None else parse_delay(phrase)
        day = (
            self.published + timedelta(amount)
            if unit == "days"
            else add_months(self.published, amount)
        )
        return add_months(day.replace(day=1), 1) if priority == 3 else day

    def _article(self, first_heading: SimpleNamespace) -> SimpleNamespace:
        article_headings = [
            heading
            for heading in self.headings
            if heading.number == first_heading.number
        ]
        revisions = [
            first_heading.original,
            *(
                heading.replacement
                for heading in article_headings
                if heading.replacement
            ),
        ]
        content = revisions[-1]
        form_labels = [
            label
            for label in ("الإسم", "الاسم", "البريد الإلكتروني", "رقم الجوال", "تعليق")
            if label in content
        ]
        content = (
            content.partition(form_labels[0])[0].strip() if form_labels else content
        )
        if parenthesized := re.fullmatch(r"\((.*?)(\)\.?)?", content, re.DOTALL):
            content = parenthesized[1].strip()
        return SimpleNamespace(
            number=first_heading.number,
            title=(
                f"المادة {FEMININE_ORDINALS[first_heading.number - 1]}"
                if 1 <= first_heading.number <= 999
                else None
            ),
            start=first_heading.start,
            content=content,
            is_replaced=len(revisions) > 1,
            has_notes=any(heading.has_notes for heading in article_headings),
        )

    def _scan(self, pattern: str, ordinals: list[str]) -> list[SimpleNamespace]:
        ordinal_pattern = (
            "(?:" + "|".join(sorted(ordinals[:30], key=len, reverse=True)) + ")"
        )
        matches = list(
            re.finditer(pattern.replace("W", ordinal_pattern), self.text, re.MULTILINE)
        )
        end_offsets = [*(match.start() for match in matches[1:]), len(self.text)]
        headings = []
        for position, (match, end) in enumerate(zip(matches, end_offsets), 1):
            number_text = re.search(rf"{ordinal_pattern}|\d+", match[1])[0]
            number = (
                min(int(number_text), 2**31 - 1)
                if number_text.isdecimal()
                else ordinals.index(number_text) + 1
            )
            section = self.text[match.end() : end].strip()
            headings.append(
                SimpleNamespace(
                    position=position,
                    number=number,
                    start=match.start(),
                    section=section,
                )
            )
            headings[-1].match = match
        return headings

    def _field(self, label: str, next_label: str) -> str | None:
        match = re.search(rf"{label}\s*\n(.+?)\s*\n{next_label}", self.text)
        return match and match[1]

    @staticmethod
    def _dates(field: str | None) -> tuple[str | None, date | None]:
        match = re.search(
            r"([0-9]{4}/[0-9]{2}/[0-9]{2})\s*هـ.*?([0-9]{2})/([0-9]{2})/([0-9]{4})\s*م",
            field or "",
        )
        return (
            (f"{match[1]} هـ", real_date(match[4], match[3], match[2]))
            if match
            else (None, None)
        )
