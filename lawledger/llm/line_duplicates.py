"""Corpus-wide removal of exact and near-duplicate lines by edit distance, without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from lawledger.functions.expressions import count_where, let, make_struct
from lawledger.llm.frames import (
    frees_scratch,
    materialize_for_join,
    repartition_if_small,
)
from lawledger.llm.similar_lines import segment_keys, find_near_duplicate_lines
from lawledger.operators.frames import compute_once
from lawledger.sources.scratch import materialize

_TRIM_CHARS = " \t\r"


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 1
) -> DataFrame:
    """Return doc_id, the text with duplicate lines removed, n_kept, n_repeated and n_similar for each row.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Lines are
    ordered by doc_id (nulls first), then by position. A line is dropped if an earlier line is identical (n_repeated) or
    within edit distance `max_edits` (n_similar), even if that earlier line is also dropped. Lines shorter than
    `min_length` are exempt from near-duplicate matching only. Blank lines are always kept and not counted, and null
    text stays null. Rows with the same doc_id and text are treated as one document and get the same result. Other
    columns are ignored, and empty input returns an empty result.
    """
    deduplicated = _with_deduplicated_text(
        documents.select("doc_id", "text"), max_edits, min_length
    )
    n_kept = count_where(split("text", "\n"), lambda line: _trim_line(line) != "")
    counts = {
        "n_kept": n_kept,
        "n_repeated": col("n_repeated"),
        "n_similar": col("n_similar"),
    }
    return deduplicated.select(
        "row.doc_id",
        "text",
        *(coalesce(n, lit(0)).cast("bigint").alias(name) for name, n in counts.items()),
    )


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 1
) -> DataFrame:
    """Deduplicate text as in `deduplicate_lines`, keeping other columns and dropping rows that lose all their lines."""
    deduplicated = _with_deduplicated_text(documents, max_edits, min_length)
    remaining = deduplicated.where(
        col("dropped").isNull() | col("text").rlike(f"[^{_TRIM_CHARS}\n]")
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each input row as a `row` struct, with its deduplicated text and dropped line positions and counts."""
    if max_edits < 0 or min_length < 1:
        raise ValueError(
            "max_edits must not be negative, and min_length must be positive"
        )
    text = col("text").cast("string")
    # The hash distinguishes different texts with the same doc_id, and the struct makes the join key null-safe.
    document_key = make_struct(
        doc_id=col("doc_id").cast("bigint"), version=F.hash(text)
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), document_key.alias("document"), text.alias("original")
    )
    duplicates = _find_duplicate_positions(
        keyed_rows.select("document", "original"), max_edits, min_length
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    original_text = col("row.text").cast("string")
    deduplicated_text = when(col("dropped").isNull(), original_text).otherwise(
        let(split(original_text, "\n"), remove_dropped_lines)
    )
    joined = keyed_rows.drop("original").join(
        materialize_for_join(duplicates, weight=size("dropped")), "document", "left"
    )
    return compute_once(joined, text=deduplicated_text)


@frees_scratch
def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop and the exact and near-duplicate counts for each document with duplicates."""
    occurrences = materialize(
        repartition_if_small(texts, "document")
        .select(
            "document",
            posexplode(transform(split("original", "\n"), _trim_line)).alias(
                "position", "line"
            ),
        )
        .where(col("line") != "")
        .select(
            struct("document", "position").alias("place"),
            "line",
            length("line").alias("length"),
        )
        .select(
            "place",
            xxhash64("line").alias("hash"),
            crc32("line").alias("checksum"),
            segment_keys(col("line"), col("length"), max_edits, min_length).alias(
                "keys"
            ),
        )
    )
    fingerprint_cols = ["hash", "checksum"]
    line_counts = occurrences.groupBy(fingerprint_cols).agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    lines = occurrences.join(
        materialize_for_join(line_counts.where("count > 1").drop("count")),
        fingerprint_cols,
        "left",
    )

    def fetch_line_text(locations: DataFrame) -> DataFrame:
        positions_by_doc = locations.groupBy("place.document").agg(
            collect_set("place.position").alias("positions")
        )

        def extract_lines(all_lines: Column) -> Column:
            return transform(
                "positions",
                lambda pos: make_struct(position=pos, line=_trim_line(all_lines[pos])),
            )

        return (
            texts.join(
                materialize_for_join(positions_by_doc, weight=size("positions")),
                "document",
            )
            .select("document", inline(let(split("original", "\n"), extract_lines)))
            .select(struct("document", "position").alias("place"), "line")
        )

    exact_duplicates = lines.where("place > first").select(
        "place", lit(True).alias("is_repeated")
    )
    near_duplicates = find_near_duplicate_lines(
        lines.where("first is null or place = first"), fetch_line_text, max_edits
    )
    return (
        exact_duplicates.union(near_duplicates.withColumn("is_repeated", lit(False)))
        .groupBy("place.document")
        .agg(
            collect_set("place.position").alias("dropped"),
            size(collect_set(when(~col("is_repeated"), col("place.position")))).alias(
                "n_similar"
            ),
        )
        .withColumn("n_repeated", size("dropped") - col("n_similar"))
    )


def _trim_line(line: Column) -> Column:
    return trim(line, lit(_TRIM_CHARS))
