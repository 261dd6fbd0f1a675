"""License scans by ordered signature rules, as one map stage of built-in expressions.

A text's words are looked up in the rules' keywords once, and only the rules whose keyword occurs are matched, so
most texts meet no regular expression at all. The rules are data in the plan, which does not grow with their number.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from lawledger.functions.expressions import typed_literal, let, make_struct
from lawledger.llm.frames import repartition_if_small, select_texts
from lawledger.llm.license_rules import SIGNATURES, LicenseSignature
from lawledger.operators.frames import compute_once

# Digits, ASCII letters and everything beyond ASCII. Capitals are lowered before this applies.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_TYPE = "array<struct<priority: int, label: string, keywords: array<string>, pattern: string, confidence: double>>"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """doc_id, n_words, detections, labels and score for every row's whole text; a null text counts as empty.

    A detection has first_word and last_word (from 0), its rule's priority (its place in `signatures`), label and
    confidence, and `suppressed`. It is suppressed if it lies within another, where of two with the same words the
    earlier rule wins; or if it overlaps the detection of an earlier rule that does not itself lie within another.
    `labels` are the distinct, sorted labels of the rest, and `score` is their highest confidence, or 0.
    A repeated row is returned as often, other columns are ignored, and no rows give no rows.
    """
    rules = typed_literal(
        [
            {
                **rule._asdict(),
                "priority": priority,
                "pattern": f"(?<= )(?:{rule.pattern})(?= )",
            }
            for priority, rule in enumerate(signatures)
        ],
        _RULES_TYPE,
    )
    keywords = typed_literal(
        sorted({keyword for rule in signatures for keyword in rule.keywords}),
        "array<string>",
    )

    def scan(words: Column) -> Column:
        def matches(present: Column) -> Column:
            gated = F.filter(
                rules, lambda rule: arrays_overlap(rule["keywords"], present)
            )
            stream = concat(lit(" "), array_join(words, " "), lit(" "))
            found = let(
                stream,
                lambda text: flatten(
                    transform(gated, lambda rule: _match_rule(text, rule))
                ),
            )
            return when(size(present) > 0, array_sort(found)).otherwise(array())

        found = let(array_intersect(words, keywords), matches)
        return make_struct(
            n_words=size(words).cast("bigint"), detections=let(found, _resolve_overlaps)
        )

    lowered = translate(
        coalesce("text", lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    scanned = compute_once(
        repartition_if_small(select_texts(documents)),
        scan=let(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0), scan),
    )
    standing = F.filter(
        "scan.detections", lambda one: ~one["suppressed"] & one["label"].isNotNull()
    )
    return scanned.select(
        "doc_id",
        "scan.*",
        array_sort(array_distinct(standing["label"])).alias("labels"),
        coalesce(array_max(standing["confidence"]), lit(0.0)).alias("score"),
    )


def _match_rule(stream: Column, rule: Column) -> Column:
    """One rule's matches. Brackets, which no word can hold, mark them, so that one more split numbers their words."""

    def numbered(words: Column) -> Column:
        firsts = array_compact(
            transform(words, lambda word, i: when(word.startswith("<"), i - 1))
        )
        lasts = array_compact(
            transform(words, lambda word, i: when(word.endswith(">"), i - 1))
        )
        facts = {name: rule[name] for name in ("priority", "label", "confidence")}
        return zip_with(
            firsts,
            lasts,
            lambda first, last: make_struct(first_word=first, last_word=last, **facts),
        )

    return let(
        regexp_replace(stream, rule["pattern"], lit("<$0>")),
        lambda marked: when(
            marked != stream, let(split(marked, " "), numbered)
        ).otherwise(array()),
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Add `suppressed` to detections that are sorted by their first word."""

    def contains(other: Column, one: Column) -> Column:
        spare = (
            one["first_word"] - other["first_word"],
            other["last_word"] - one["last_word"],
        )
        return (least(*spare) >= 0) & (
            (greatest(*spare) > 0) | (other["priority"] < one["priority"])
        )

    def outranks(other: Column, one: Column) -> Column:
        overlaps = (other["first_word"] <= one["last_word"]) & (
            one["first_word"] <= other["last_word"]
        )
        return one["suppressed"] | (
            overlaps & ~other["suppressed"] & (other["priority"] < one["priority"])
        )

    # At most one detection per rule starts at a word, so only this many neighbours on either side can overlap one.
    longest = array_max(
        transform(detections, lambda one: one["last_word"] - one["first_word"] + 1)
    )
    neighbours = least(
        longest.cast("bigint") * size(array_distinct(detections["priority"])),
        size(detections),
    )
    return let(
        neighbours.cast("int"),
        lambda reach: let(
            _suppress(detections, reach, contains),
            lambda rest: _suppress(rest, reach, outranks),
        ),
    )


def _suppress(
    detections: Column, reach: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    def judged(one: Column, i: Column) -> Column:
        nearby = F.slice(detections, greatest(i - reach, lit(0)) + 1, 2 * reach + 1)
        return one.withField(
            "suppressed", exists(nearby, lambda other: beats(other, one))
        )

    return transform(detections, judged)
