"""Effective-date queries over the raw store, overall and by rule family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    count,
    explode,
    inline,
    transform,
    when,
)

from lawledger.functions.durations import parse_duration
from lawledger.functions.expressions import let
from lawledger.functions.keys import OBJECT_KEY_COLUMN
from lawledger.functions.text import fingerprint, words
from lawledger.operators.frames import expand_struct
from lawledger.operators.merge import prefilter_by_keys
from lawledger.parsing.effective import (
    DIAGNOSIS_COLUMNS,
    all_clauses,
    clause_effect,
    first_clause,
)
from lawledger.parsing.effective_rules import StartType, get_rules_by_start_type
from lawledger.parsing.pages import (
    filter_loadable_pages,
    read_pages,
    with_effective_date,
)
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import open_tables

_DELAYED_START_TYPES = (StartType.DELAY_AFTER_PUBLICATION, StartType.MONTH_AFTER_DELAY)

# Verbs that start an effective-date clause.
CLAUSE_VERBS = ("يعمل", "يسري", "ينفذ", "يدخل")
WORDS_PER_PHRASE = 4


def effective_dates(spark: SparkSession, path: str) -> DataFrame:
    """Return each loadable page's effective date from the first matching rule, or the reason it has none."""
    pages_df = with_effective_date(filter_loadable_pages(read_pages(spark, path)))
    return pages_df.select(OBJECT_KEY_COLUMN, "effective_date", *DIAGNOSIS_COLUMNS)


def effective_date_drift(spark: SparkSession, path: str) -> DataFrame:
    """Return stored versions whose effective date the current rules do not confirm, as `drifted` or `unchecked`.

    Loads never update a stored version's date, so rule changes can cause drift. Each version is joined by
    fingerprint to the first matching loadable page in the raw store, and the rules are evaluated on those pages
    only. Versions with no matching page cannot be checked.
    """
    versions_df = open_tables(spark, path)["law_versions"]
    pages_df = read_pages(spark, path)
    # Pages with the same fingerprint can differ in loadability because of their keys or a lone carriage return.
    hashes_df = (
        filter_loadable_pages(pages_df)
        .groupBy(fingerprint(col("raw_text")).alias("page_hash"))
        .agg(F.min(OBJECT_KEY_COLUMN).alias(OBJECT_KEY_COLUMN))
    )
    first_keys_df = materialize(hashes_df.join(versions_df, "page_hash", "left_semi"))
    derived_df = with_effective_date(
        filter_loadable_pages(
            prefilter_by_keys(pages_df, first_keys_df, [OBJECT_KEY_COLUMN])
        )
    ).selectExpr(OBJECT_KEY_COLUMN, "effective_date as derived_date", "detected_rule")
    stored_df = versions_df.selectExpr(
        "law_version_id", "law_id", "page_hash", "effective_date as stored_date"
    )
    joined_df = stored_df.join(
        derived_df.join(first_keys_df, OBJECT_KEY_COLUMN), "page_hash", "left"
    )
    return joined_df.where(
        f"{OBJECT_KEY_COLUMN} is null or not stored_date <=> derived_date"
    ).selectExpr(
        "law_version_id",
        "law_id",
        OBJECT_KEY_COLUMN,
        "stored_date",
        "derived_date",
        "detected_rule",
        f"if({OBJECT_KEY_COLUMN} is null, 'unchecked', 'drifted') as outcome",
    )


def effective_from_publication(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses that make a law effective on its publication date or the following day."""
    return _find_matching_clauses(
        spark, path, StartType.PUBLICATION, StartType.DAY_AFTER_PUBLICATION
    ).drop("duration_text")


def effective_after_publication(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses that make a law effective a number of days or months after publication."""
    return _find_matching_clauses(spark, path, *_DELAYED_START_TYPES)


def effective_on_stated_date(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses that make a law effective on its issue date or an explicit Hijri date."""
    return _find_matching_clauses(
        spark, path, StartType.ISSUE, StartType.HIJRI_DATE
    ).drop("duration_text")


def effective_on_ratification(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses whose effective date depends on a ratification date that is not on the page."""
    return _find_matching_clauses(spark, path, StartType.RATIFICATION).drop(
        "duration_text", "effective_date"
    )


def effective_on_approval(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses whose effective date depends on an approval or will be set by an authority."""
    return _find_matching_clauses(spark, path, StartType.APPROVAL).drop(
        "duration_text", "effective_date"
    )


def effective_on_other_event(spark: SparkSession, path: str) -> DataFrame:
    """Return clauses whose effective date depends on an executive regulation, another law or another event."""
    return _find_matching_clauses(spark, path, StartType.OTHER_EVENT).drop(
        "duration_text", "effective_date"
    )


def effective_durations(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct post-publication delay phrase with its parsed duration and page count."""
    phrases = array_distinct(
        all_clauses("raw_text", get_rules_by_start_type(*_DELAYED_START_TYPES)).value
    )
    counts_df = (
        filter_loadable_pages(read_pages(spark, path))
        .select(explode(phrases).alias("duration_text"))
        .groupBy("duration_text")
        .agg(count("*").alias("n_pages"))
    )
    return expand_struct(counts_df, parse_duration(col("duration_text"))).select(
        "duration_text", "unit", "amount", "n_pages"
    )


def unrecognized_clause_phrases(
    spark: SparkSession, path: str, min_share: float = 0.0075
) -> DataFrame:
    """Find candidates for new rules: frequent phrases starting with a clause verb on pages that match no rule.

    A phrase is frequent if it accounts for at least `min_share` of all occurrences. The counts are exact, since
    counting after a map-side combine is cheap compared with evaluating the rules.
    """

    def extract_phrases(tokens: Column) -> Column:
        clause_verb_pattern = f"(?:{'|'.join(CLAUSE_VERBS)})\\z"
        return transform(
            tokens,
            lambda token, i: when(
                token.rlike(clause_verb_pattern)
                & (i + WORDS_PER_PHRASE <= array_size(tokens)),
                array_join(F.slice(tokens, i + 1, WORDS_PER_PHRASE), " "),
            ),
        )

    pages_df = expand_struct(
        filter_loadable_pages(read_pages(spark, path)), first_clause("raw_text")
    )
    phrases = array_compact(let(words(col("raw_text")), extract_phrases))
    occurrences_df = pages_df.where("priority is null").select(
        explode(phrases).alias("phrase")
    )
    counts_df, metrics = materialize_with_metrics(
        occurrences_df.groupBy("phrase").agg(count("*").alias("approx_count")),
        all=F.sum("approx_count"),
    )
    return counts_df.where(col("approx_count") >= min_share * (metrics["all"] or 0))


def _find_matching_clauses(
    spark: SparkSession, path: str, *start_types: StartType
) -> DataFrame:
    """Return one row per loadable page and matching rule of the given start types, regardless of other matches."""
    matches = all_clauses("raw_text", get_rules_by_start_type(*start_types))
    pages_df = filter_loadable_pages(read_pages(spark, path))
    clauses_df = expand_struct(
        pages_df.select(
            OBJECT_KEY_COLUMN, "issue_date", "publication_date", inline(matches)
        ),
        clause_effect(),
    )
    return clauses_df.select(
        OBJECT_KEY_COLUMN,
        "detected_rule",
        "priority",
        "duration_text",
        "effective_date",
        "extraction_status",
        "reason",
    )
