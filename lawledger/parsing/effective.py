"""Match effective-date rules against a page and compute the resulting date."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    date_add,
    get,
    last_day,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    year,
)

from lawledger.functions.durations import add_duration, parse_duration
from lawledger.functions.expressions import built_once, typed_literal, let, make_struct
from lawledger.functions.hijri import hijri_to_gregorian
from lawledger.functions.text import (
    UNICODE_FLAGS,
    normalize_arabic,
    parse_digits,
    strip,
)
from lawledger.parsing.effective_rules import (
    CUE_PATTERN,
    RULES,
    EffectiveDateRule,
    StartType,
)

EXTRACTED = "EXTRACTED"
NOT_COMPUTABLE = "NOT_COMPUTABLE"
ERROR = "ERROR"
NOT_FOUND = "NOT_FOUND"

UNREADABLE_DELAY = "DURATION_PARSE_FAILED"
NO_RULE = "NO_RECOGNIZED_RULE"

DIAGNOSIS_COLUMNS = ("extraction_status", "reason", "detected_rule")
MAX_YEAR = 9999


@built_once
def first_clause(text: str) -> Column:
    """Return struct<priority, value> for the first matching rule, or null. Later rules are not evaluated."""
    return _apply_rules(text, RULES, coalesce)


@built_once
def all_clauses(text: str, rules: tuple[EffectiveDateRule, ...]) -> Column:
    """Return one struct<priority, value> per matching rule."""
    return array_compact(_apply_rules(text, rules, array))


@built_once
def clause_effect() -> Column:
    """Derive the effective date and extraction status from the priority, value, issue_date and publication_date columns.

    Returns struct<detected_rule, duration_text, effective_date, extraction_status, reason>, even if no rule matched.
    """
    rules = typed_literal(
        [
            {
                "rule": r.name,
                "start": r.start,
                "missing": r.missing,
                "has_delay": r.has_delay,
            }
            for r in RULES
        ],
        "array<struct<rule:string, start:string, missing:string, has_delay:boolean>>",
    )
    rule = get(rules, col("priority") - 1)
    value = col("value")

    def build_result(delay: Column, effective_date: Column) -> Column:
        is_invalid_delay = rule.has_delay & (
            delay.isNull() | (year(effective_date) > MAX_YEAR)
        )
        status = (
            when(rule.isNull(), NOT_FOUND)
            .when(is_invalid_delay, ERROR)
            .when(effective_date.isNull(), NOT_COMPUTABLE)
            .otherwise(EXTRACTED)
        )
        reason = (
            when(rule.isNull(), NO_RULE)
            .when(is_invalid_delay, UNREADABLE_DELAY)
            .when(effective_date.isNull(), rule.missing)
        )
        return make_struct(
            detected_rule=rule.rule,
            duration_text=when(rule.has_delay, value),
            effective_date=when(status == EXTRACTED, effective_date),
            extraction_status=status,
            reason=reason,
        )

    def resolve_clause(delay: Column) -> Column:
        date_expr = _compute_effective_date(
            rule.start, value, delay, col("issue_date"), col("publication_date")
        )
        return let(
            date_expr, lambda effective_date: build_result(delay, effective_date)
        )

    return let(when(rule.has_delay, parse_duration(value)), resolve_clause)


def _apply_rules(
    text: str, rules: tuple[EffectiveDateRule, ...], combine: Callable[..., Column]
) -> Column:
    def match_rules(page_text: Column) -> Column:
        cue_words = array_join(
            regexp_extract_all(page_text, lit(UNICODE_FLAGS + CUE_PATTERN), 1), " "
        )
        return let(
            cue_words,
            lambda cues: combine(
                *(_match_rule(page_text, cues, rule) for rule in rules)
            ),
        )

    return let(normalize_arabic(col(text)), match_rules)


def _match_rule(page_text: Column, cues: Column, rule: EffectiveDateRule) -> Column:
    pattern = UNICODE_FLAGS + rule.pattern
    is_match = cues.rlike(UNICODE_FLAGS + rule.cue) & page_text.rlike(pattern)
    value = strip(regexp_extract(page_text, pattern, 1)) if rule.has_value else lit("")
    if rule.needs_readable_delay:
        is_match &= let(value, parse_duration).isNotNull()
    return when(is_match, make_struct(priority=lit(rule.priority), value=value))


def _compute_effective_date(
    start_type: Column,
    value: Column,
    delay: Column,
    issue_date: Column,
    publication_date: Column,
) -> Column:
    """Return the date the law takes effect, or null if it depends on an event whose date is not on the page."""
    delayed_date = add_duration(publication_date, delay)
    stated_date = let(
        transform(regexp_extract_all(value, lit(r"\p{Nd}+"), 0), parse_digits),
        lambda date_parts: hijri_to_gregorian(
            year=date_parts[2], month=date_parts[1], day=date_parts[0]
        ),
    )
    dates_by_start_type = {
        StartType.PUBLICATION: publication_date,
        StartType.DAY_AFTER_PUBLICATION: date_add(publication_date, 1),
        StartType.DELAY_AFTER_PUBLICATION: delayed_date,
        StartType.MONTH_AFTER_DELAY: date_add(last_day(delayed_date), 1),
        StartType.ISSUE: issue_date,
        StartType.HIJRI_DATE: stated_date,
    }
    return coalesce(
        *(
            when(start_type == kind.value, date)
            for kind, date in dates_by_start_type.items()
        )
    )
