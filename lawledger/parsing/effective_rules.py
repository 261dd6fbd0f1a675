"""Regex rules for detecting a law's effective-date clause, listed in priority order."""

import re
from dataclasses import dataclass
from enum import StrEnum


class StartType(StrEnum):
    """The date or event from which a rule derives the effective date."""

    PUBLICATION = "publication"
    DAY_AFTER_PUBLICATION = "day_after_publication"
    DELAY_AFTER_PUBLICATION = "delay_after_publication"
    MONTH_AFTER_DELAY = "month_after_delay"
    ISSUE = "issue"
    HIJRI_DATE = "hijri_date"
    RATIFICATION = "ratification"
    APPROVAL = "approval"
    OTHER_EVENT = "other_event"


# Regex fragments shared by the rules. The `value` group captures a delay or a date.
APPLIES_PATTERN = r"يعمل (به|بها|بهذا \S+|بهذه \S+|بالنظام|بالتنظيم|باللائحة)"
DELAY_PATTERN = r"(?<value>.{1,50}?)"
AFTER_DELAY_PATTERN = rf"(بعد( مضي| مرور)?|بمضي) {DELAY_PATTERN}"
STATED_DATE_PATTERN = r"(?<value>\d{1,2}\s*/\s*\d{1,2}\s*/\s*\d{3,4})"

# Captures the word after "from" or "from the date of", which identifies the clause's reference event.
CUE_PATTERN = r"من(?=\s+(?:تاريخ\s+)?(\S+))"


@dataclass(frozen=True)
class EffectiveDateRule:
    """A rule that matches one type of effective-date clause.

    `formula` is a regex over normalized text in which a space matches any whitespace. `missing` is the reason code
    reported when a match yields no date. If `needs_readable_delay` is set, a match with an unparseable delay is
    treated as a non-match instead of an error.

    `cue` and `initials` are only optimizations. Every match has a word captured by CUE_PATTERN that matches `cue`,
    so other pages skip the regex. Every match starts with one of `initials`, so the regex is only tried there.
    """

    name: str
    start: StartType
    formula: str
    cue: str
    missing: str
    initials: str = "ي"
    needs_readable_delay: bool = False

    @property
    def priority(self) -> int:
        return RULES.index(self) + 1

    @property
    def has_delay(self) -> bool:
        return DELAY_PATTERN in self.formula

    @property
    def has_value(self) -> bool:
        return "(?<value>" in self.formula

    @property
    def pattern(self) -> str:
        """The expanded `formula` regex, with `value` as its only capturing group."""
        return f"(?=[{self.initials}])" + re.sub(
            r"\((?!\?)", "(?:", self.formula
        ).replace(" ", r"\s+")


RULES = (
    EffectiveDateRule(
        "FROM_PUBLICATION",
        StartType.PUBLICATION,
        rf"({APPLIES_PATTERN}|(ينفذ|يسري) (هذا )?(النظام|التنظيم)"
        r"|نفاذ (النظام|التنظيم|اللائحة|الترتيبات|القواعد|الضوابط)) من تاريخ نشره",
        cue="نشره",
        missing="PUBLICATION_DATE_MISSING",
        initials="ين",
    ),
    EffectiveDateRule(
        "NEXT_DAY_FROM_PUBLICATION",
        StartType.DAY_AFTER_PUBLICATION,
        rf"({APPLIES_PATTERN}|(ينفذ|يسري) (هذا )?(النظام|التنظيم|القانون))"
        r" (اعتبارا )?من اليوم التالي (ل|لتاريخ |من تاريخ )نشره",
        cue="اليوم",
        missing="PUBLICATION_DATE_MISSING",
    ),
    EffectiveDateRule(
        "FIRST_MONTH_AFTER_PUBLICATION_DELAY",
        StartType.MONTH_AFTER_DELAY,
        r"يعمل (به|بها|بهذا \S+|بهذه \S+|بالنظام|بالتنظيم)"
        rf" ابتداء من اول الشهر التالي لانقضاء {DELAY_PATTERN} من تاريخ نشره",
        cue="اول",
        missing="PUBLICATION_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_EXECUTIVE_REGULATION",
        StartType.OTHER_EVENT,
        r"(يعمل|يسري|ينفذ|يبدا تنفيذه|يكون نافذا|يدخل حيز النفاذ).{0,60}?"
        rf"{AFTER_DELAY_PATTERN} (من )?(تاريخ )?(صدور|نشر) (لائحته|لائحتها|اللائحة) التنفيذية",
        cue="",
        missing="EXECUTIVE_REGULATION_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_PUBLICATION",
        StartType.DELAY_AFTER_PUBLICATION,
        r"(يعمل|عمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ|يبدا تنفيذه).{0,60}?"
        rf"{AFTER_DELAY_PATTERN} من (تاريخ )?نشر",
        cue="نشر",
        missing="PUBLICATION_DATE_MISSING",
        initials="يع",
    ),
    EffectiveDateRule(
        "FROM_ISSUANCE",
        StartType.ISSUE,
        r"(يعمل|يسري|ينفذ).{0,50}?(اعتبارا )?من تاريخ صدور(ه| هذا (المرسوم|النظام|القرار))",
        cue="صدور",
        missing="ISSUE_DATE_MISSING",
    ),
    EffectiveDateRule(
        "FROM_RATIFICATION_AND_PUBLICATION",
        StartType.RATIFICATION,
        r"(يسري( مفعول)?|يعمل|يدخل (هذا \S+ )?حيز النفاذ).{0,50}?من تاريخ (تصديقه|تصديقها) و\s*نشره",
        cue="تصديقه",
        missing="RATIFICATION_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_ALL_STATES_RATIFICATION",
        StartType.RATIFICATION,
        rf"يدخل (هذا )?(النظام|القانون) حيز النفاذ {AFTER_DELAY_PATTERN} من مصادقة جميع الدول الاعضاء",
        cue="مصادقة",
        missing="RATIFICATION_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_RATIFICATION_DEPOSIT",
        StartType.RATIFICATION,
        rf"يدخل.{{0,50}}?حيز النفاذ {AFTER_DELAY_PATTERN} من تاريخ ايداع وثيقة التصديق",
        cue="ايداع",
        missing="RATIFICATION_DEPOSIT_DATE_MISSING",
    ),
    EffectiveDateRule(
        "FROM_RATIFICATION_DEPOSIT",
        StartType.RATIFICATION,
        r"يدخل.{0,50}?حيز النفاذ من تاريخ ايداع وثيقة التصديق",
        cue="ايداع",
        missing="RATIFICATION_DEPOSIT_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_APPROVAL",
        StartType.APPROVAL,
        r"(يعمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ).{0,60}?"
        rf"{AFTER_DELAY_PATTERN} من تاريخ (إقراره|اقراره|اعتماده|الموافقة عليه)",
        cue="قراره|اعتماده|الموافقة",
        missing="APPROVAL_DATE_MISSING",
    ),
    EffectiveDateRule(
        "FROM_APPROVAL",
        StartType.APPROVAL,
        r"(يعمل|يسري|ينفذ|يصبح .{0,30}? نافذا|يدخل .{0,30}? حيز النفاذ).{0,60}?"
        r"من تاريخ (الموافقة عليه|اعتماده|اقراره)",
        cue="قراره|اعتماده|الموافقة",
        missing="APPROVAL_DATE_MISSING",
    ),
    EffectiveDateRule(
        "FROM_REFERENCE_EVENT",
        StartType.OTHER_EVENT,
        r"(يعمل|يسري).{0,70}?من تاريخ نفاذ (نظام|قانون|لائحة|تنظيم)",
        cue="نفاذ",
        missing="REFERENCE_EVENT_DATE_MISSING",
    ),
    EffectiveDateRule(
        "AFTER_REFERENCE_EVENT",
        StartType.OTHER_EVENT,
        rf"(يعمل|يسري|يدخل|يكون).{{0,60}}?{AFTER_DELAY_PATTERN} من (بداية|بدء) .{{1,80}}",
        cue="بداية|بدء",
        missing="REFERENCE_EVENT_DATE_MISSING",
        needs_readable_delay=True,
    ),
    EffectiveDateRule(
        "DATE_DETERMINED_BY_AUTHORITY",
        StartType.APPROVAL,
        r"(تنفذ|ينفذ|يعمل|يسري).{0,50}?من التاريخ الذي يحدده",
        cue="التاريخ",
        missing="REFERENCE_EVENT_DATE_MISSING",
        initials="تي",
    ),
    EffectiveDateRule(
        "EXPLICIT_HIJRI_DATE",
        StartType.HIJRI_DATE,
        rf"(يعمل|يسري|ينفذ|يكون نافذا|يدخل حيز النفاذ).{{0,60}}?اعتبارا من {STATED_DATE_PATTERN}\s*ه",
        cue=r"\d",
        missing="HIJRI_DATE_CONVERSION_FAILED",
    ),
)


def get_rules_by_start_type(*start_types: StartType) -> tuple[EffectiveDateRule, ...]:
    """Return the rules with the given start types, in priority order."""
    return tuple(rule for rule in RULES if rule.start in start_types)
