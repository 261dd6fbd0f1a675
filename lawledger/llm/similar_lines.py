"""Edit-distance self-join of lines by segment partitioning (Li et al., 2011), using only DataFrame operations.

Each line is split into max_edits + 1 segments, so a similar line must contain one of them unedited and only
slightly shifted. Segments are indexed by their number and width, which is derived from the line's length, and each
line probes with only those substrings that could match such a segment. Only the keys are shuffled; text is then
fetched for the lines that share a key.

This pigeonhole argument holds for any split points. Lines in an oversized bucket, such as a template with a varying
number, are therefore re-split at the positions where they differ until the buckets are small. Buckets are never
expanded into all their pairs: the join filters on the lines' sketches and keeps only the best candidate per line
for verification. Only lines whose best candidate fails are verified against all others that pass the filter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from lawledger.functions.expressions import let, make_struct
from lawledger.llm.edit_distance import bounded_edit_distance
from lawledger.llm.frames import (
    hint_join_by_rows,
    materialize_for_join,
    hint_materialized_join,
)
from lawledger.llm.line_sketches import (
    SKETCH_COLUMNS,
    parity_hamming_distance,
    may_be_similar,
    sketch_columns,
    window_columns,
)
from lawledger.operators.frames import expand_struct, union_all
from lawledger.sources.scratch import materialize, materialize_with_metrics

# Buckets with more segments are re-split at positions chosen from a sample of lines. This never affects the result.
CROWDED_SEGMENTS = 2048
_LINE_SAMPLE_SIZE = 32
# Each join key gets about this many probes per segment of its capacity.
_PROBES_PER_SEGMENT = 8
_SKETCH_BYTES = 64


def segment_keys(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return a line's probe keys. The first max_edits + 1 are its own segments, under which it is indexed.

    A similar line has some unedited segment i with at most i edits before it and max_edits - i after it.
    Segments are anchored to the nearer end of the line, so the smaller of the two counts bounds the shift.
    """
    segment_shifts = [
        (i, shift)
        for i in range(max_edits + 1)
        for shift in _offsets_by_distance(min(i, max_edits - i))
    ]

    def keys_for_width(width: Column) -> Column:
        def segment_key(i: int, shift: int) -> Column:
            start = (
                i * width
                if 2 * i <= max_edits
                else length - (max_edits + 1 - i) * width
            )
            return xxhash64(width, lit(i), F.substring(line, start + shift + 1, width))

        return array(
            *(
                segment_key(i, shift)
                for i, shift in sorted(segment_shifts, key=lambda pair: abs(pair[1]))
            )
        )

    lengths = (
        greatest(length + delta, lit(min_length))
        for delta in _offsets_by_distance(max_edits)
    )
    widths = array(
        *(
            (_length_bucket(other_length) / (max_edits + 1)).cast("int")
            for other_length in lengths
        )
    )
    return when(
        length >= min_length,
        array_distinct(flatten(transform(array_distinct(widths), keys_for_width))),
    )


def find_near_duplicate_lines(
    lines: DataFrame, fetch_lines: Callable[[DataFrame], DataFrame], max_edits: int
) -> DataFrame:
    """Return the `place` of every line that is within `max_edits` edits of an earlier line.

    `lines` has the columns place and keys, the output of `segment_keys`. `fetch_lines` looks up the text for a
    DataFrame of places and returns the columns place and line.
    """
    exploded_keys = lines.select("place", posexplode("keys").alias("number", "bucket"))
    entries, entry_metrics = _filter_shared_buckets(
        exploded_keys.selectExpr(
            "place", "bucket", f"number <= {max_edits} as is_segment"
        )
    )
    # Ids increase with place because partitions are numbered in sort order.
    lines_with_ids = (
        fetch_lines(entries)
        .distinct()
        .orderBy("place")
        .withColumn("id", monotonically_increasing_id())
    )
    sketched_lines, line_metrics = materialize_with_metrics(
        lines_with_ids.withColumns(sketch_columns(col("line"), max_edits)),
        bytes=F.sum(octet_length("line") + 32),
    )
    texts = hint_materialized_join(
        sketched_lines.select("id", "line"), line_metrics["bytes"] or 0
    )
    sketches = hint_materialized_join(
        sketched_lines.drop("line"), _SKETCH_BYTES * line_metrics["rows"]
    )
    entries = materialize(entries.join(sketches, "place").drop("place"))
    finalized_entries = []
    while entry_metrics["to_cut"]:
        finalized_entries.append(entries.where("not to_cut"))
        entries, entry_metrics = _filter_shared_buckets(
            _split_oversized_buckets(
                entries.where("to_cut").join(texts, "id"), max_edits
            ),
            col("n_before"),
        )
    entries = union_all([*finalized_entries, entries])

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(
            texts.toDF("earlier_id", "earlier_line"), "earlier_id"
        ).join(texts, "id")
        distance = bounded_edit_distance(col("line"), col("earlier_line"), max_edits)
        return text_pairs.select("id", (distance <= max_edits).alias("is_similar"))

    best_candidate = min_by("earlier_id", parity_hamming_distance("earlier_")).alias(
        "earlier_id"
    )
    best_pairs = (
        _find_candidate_pairs(entries, entries, max_edits, in_all_blocks=False)
        .groupBy("id")
        .agg(best_candidate)
    )
    first_pass, first_pass_metrics = materialize_with_metrics(
        verify_pairs(best_pairs), failed=count_if(~col("is_similar"))
    )
    matched_ids = first_pass.where("is_similar").select("id")
    failed_entries = entries.join(
        hint_join_by_rows(
            first_pass.where("not is_similar"), first_pass_metrics["failed"]
        ),
        "id",
        "left_semi",
    )
    multi_block_entries = entries.where(col("n_segments") > CROWDED_SEGMENTS)
    unresolved_entries = failed_entries.unionByName(
        multi_block_entries.join(
            hint_join_by_rows(matched_ids, first_pass_metrics["rows"]),
            "id",
            "left_anti",
        )
    )
    fallback_pairs = (
        _find_candidate_pairs(
            unresolved_entries, entries, max_edits, in_all_blocks=True
        )
        .select("id", "earlier_id")
        .distinct()
    )
    duplicate_ids = matched_ids.union(
        verify_pairs(fallback_pairs).where("is_similar").select("id").distinct()
    )
    return sketched_lines.join(
        materialize_for_join(duplicate_ids), "id", "left_semi"
    ).select("place")


def _offsets_by_distance(reach: int) -> list[int]:
    return sorted(range(-reach, reach + 1), key=abs)


def _length_bucket(length: Column) -> Column:
    """Round a length down to its four most significant bits, so that similar lengths usually give the same width."""
    return length - length % call_function(
        "shiftleft", lit(1), greatest(F.length(F.bin(length)) - 4, lit(0))
    )


def _filter_shared_buckets(
    entries: DataFrame, prev_n_segments: Column | None = None
) -> tuple[DataFrame, dict]:
    """Keep the entries of buckets with a segment and at least one other entry, adding n_segments and n_lines.

    The `to_cut` column flags the entries of oversized buckets, and the metric of the same name counts them. A bucket
    is not flagged if the last split failed to shrink it below `prev_n_segments`.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        count_if("is_segment").alias("n_segments"), F.count("*").alias("n_lines")
    )
    shared_entries = entries.join(
        materialize_for_join(bucket_sizes.where("n_segments > 0 and n_lines > 1")),
        "bucket",
    )
    has_shrunk = (
        lit(True) if prev_n_segments is None else col("n_segments") < prev_n_segments
    )
    flagged_entries = shared_entries.withColumn(
        "to_cut", has_shrunk & (col("n_segments") > CROWDED_SEGMENTS)
    )
    return materialize_with_metrics(flagged_entries, to_cut=count_if("to_cut"))


def _split_oversized_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Redistribute the entries of oversized buckets into sub-buckets. `entries` must include the line column."""
    cuts = col("cuts")
    length_diff = col("length") - col("indexed_length")
    is_indexed = col("is_segment") & (length_diff == 0)

    def make_entry(is_segment: Column, *key_parts: Column) -> Column:
        return make_struct(
            bucket=xxhash64("bucket", "indexed_length", *key_parts),
            is_segment=is_segment,
        )

    def make_probe(i: int, shift: int) -> Column:
        substring = F.substring("line", cuts[i] + shift + 1, cuts[i + 1] - cuts[i])
        return when(
            F.abs(length_diff - shift) <= max_edits - i,
            make_entry(is_indexed & (shift == 0), lit(i), substring),
        )

    probes = array(
        *(
            make_probe(i, shift)
            for i in range(max_edits + 1)
            for shift in _offsets_by_distance(i)
        )
    )
    sub_bucket_entries = when(cuts.isNull(), array(make_entry(is_indexed))).otherwise(
        array_distinct(array_compact(probes))
    )
    with_plans = entries.join(
        materialize_for_join(
            _plan_bucket_splits(entries.where("is_segment"), max_edits)
        ),
        ["bucket", "length"],
    )
    recentred = with_plans.withColumns(
        window_columns(col("line"), max_edits, col("off_centre"))
    )
    return recentred.select(
        "id",
        *SKETCH_COLUMNS,
        col("n_segments").alias("n_before"),
        inline(sub_bucket_entries),
    )


def _plan_bucket_splits(segments: DataFrame, max_edits: int) -> DataFrame:
    """Compute split points (`cuts`) per bucket and indexed_length that spread the varying positions over segments.

    Each row is repeated for every `length` that can match. cuts is null if too few positions vary, which means that
    the bucket's lines are mostly similar to each other. `off_centre` is the offset that centres the sketch windows
    on the varying positions.
    """
    sample_rank = row_number().over(
        Window.partitionBy("bucket", "length").orderBy(xxhash64("bucket", "line"))
    )
    sampled_segments = segments.withColumn("draw", sample_rank).where(
        col("draw") <= _LINE_SAMPLE_SIZE
    )
    samples = sampled_segments.groupBy(
        "bucket", col("length").alias("indexed_length")
    ).agg(collect_list(split("line", "")).alias("sample"))
    length = col("indexed_length")
    first_line = col("sample")[0]

    def varies_at(position: Column) -> Column:
        return exists(
            "sample", lambda line: get(line, position) != get(first_line, position)
        )

    def build_split_plan(positions: Column) -> Column:
        inner_cuts = (
            positions[(size(positions) * i / (max_edits + 1)).cast("int")]
            for i in range(1, max_edits + 1)
        )
        cuts = when(size(positions) > max_edits, array(lit(0), *inner_cuts, length))
        median = get(positions, shiftright(size(positions), 1))
        return make_struct(
            cuts=cuts, off_centre=coalesce(median - shiftright(length, 1), lit(0))
        )

    plans = expand_struct(
        samples,
        let(F.filter(sequence(lit(0), length - 1), varies_at), build_split_plan),
    ).drop("sample")
    return plans.withColumn(
        "length", explode(sequence(length - max_edits, length + max_edits))
    )


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, max_edits: int, in_all_blocks: bool
) -> DataFrame:
    """Join each probe to the segments of earlier lines in its bucket, keeping pairs that pass the sketch filter.

    Segments in an oversized bucket that could not be split are hashed into blocks, and each probe joins either one
    block or all of them. If a bucket has far more probes than segments, the probes are salted (the lane column) to
    reduce skew.
    """
    n_blocks = ceil(col("n_segments") / CROWDED_SEGMENTS)
    n_salts = ceil(col("n_lines") / (n_blocks * CROWDED_SEGMENTS * _PROBES_PER_SEGMENT))
    hashed_block = pmod(xxhash64("id"), n_blocks)
    salt = pmod(F.hash("id"), n_salts)
    all_blocks, all_salts = (
        explode(sequence(lit(0), count - 1)) for count in (n_blocks, n_salts)
    )
    block = all_blocks if in_all_blocks else hashed_block
    probe_df = probes.select(
        "bucket", block.alias("block"), salt.alias("lane"), "id", *SKETCH_COLUMNS
    )
    earlier_columns = (
        col(name).alias(f"earlier_{name}") for name in ("id", *SKETCH_COLUMNS)
    )
    index_df = entries.where("is_segment").select(
        "bucket", hashed_block.alias("block"), all_salts.alias("lane"), *earlier_columns
    )
    joined_df = probe_df.join(index_df.hint("merge"), ["bucket", "block", "lane"])
    return joined_df.where(
        (col("earlier_id") < col("id")) & may_be_similar("earlier_", max_edits)
    )
