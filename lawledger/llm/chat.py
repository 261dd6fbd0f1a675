"""Chat formatting that produces one training dialogue per participant, with that participant as the assistant.

The other participants appear as named users, and only the assistant's messages are trained on. Messages are shuffled
once, unless their conversation must be split, and rendered with column expressions; only tokenization runs in Python.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from lawledger.functions.expressions import let, offsets, make_struct
from lawledger.llm.frames import (
    hint_join_by_rows,
    materialize_for_join,
    lengths_to_offsets,
)
from lawledger.llm.tokens import TextTokenizer
from lawledger.operators.ordered import along, max_preceding_by_range
from lawledger.sources.scratch import materialize, materialize_with_metrics

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Approximate per-message overhead in addition to the text: markers, role, name and span.
MESSAGE_BYTES = 64
_SLICE_KEY = ["conv_id", "first_turn", "slice"]
_MESSAGE_ORDER = ["turn", "tiebreak", "speaker", "text"]


def build_participant_dialogues(
    turns: DataFrame,
    speaker: str = "role",
    part_bytes: int = 2**18,
    context_messages: int = 8,
) -> DataFrame:
    """Return one row per conversation and participant: conv_id, first_turn, slice, assistant and messages.

    `turns` needs conv_id, turn, text and the column named by `speaker`; other columns are ignored. Each message has a
    role, a name (users only), content and is_trained. The speaker `system` keeps that role and never becomes the
    assistant, so a conversation or part with no other speaker produces no row. A null or blank speaker becomes
    `unknown`, a null text becomes empty, a null turn becomes 0, and all rows with a null conv_id form one conversation.
    Exact duplicates are removed; other rows with the same turn are all kept, ordered deterministically by content.

    A conversation is not split if it fits in `part_bytes`, counting each message as its text plus MESSAGE_BYTES. A
    longer one is split into parts at message boundaries, with one row per part and participant who speaks in it.
    `slice` is the part's start offset in units of `part_bytes`, and first_turn is its first turn by a participant.
    Each later part is prefixed with untrained context: up to `context_messages` preceding participant messages, plus
    the first and the latest system message so far. Every participant message is therefore trained on exactly once.
    """
    if min(part_bytes, context_messages) < 1:
        raise ValueError("part_bytes and context_messages must be positive")
    speaker_name = regexp_replace(
        trim(col(speaker).cast("string")), r"(?U)[\s<|>]+", "_"
    )
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(0)).alias("turn"),
        coalesce(
            nullif(make_valid_utf8(speaker_name), lit("")), lit(UNKNOWN_SPEAKER)
        ).alias("speaker"),
        coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text"),
    ).withColumn("tiebreak", shiftrightunsigned(xxhash64("speaker", "text"), 32))
    is_trainable = (col("speaker") != SYSTEM) & ~col("is_context")
    parts = (
        _slice_with_context(messages, part_bytes, context_messages)
        .groupBy(col("conversation.conv_id").alias("conv_id"), "slice")
        .agg(
            F.min(when(is_trainable, col("turn"))).alias("first_turn"),
            collect_set(when(is_trainable, col("speaker"))).alias("participants"),
            sort_array(collect_set(struct(*_MESSAGE_ORDER, "is_context"))).alias(
                "said"
            ),
        )
    )

    def to_chat_message(message: Column) -> Column:
        is_assistant = message["speaker"] == col("assistant")
        non_user_role = when(is_assistant, "assistant").when(
            message["speaker"] == SYSTEM, SYSTEM
        )
        return make_struct(
            role=coalesce(non_user_role, lit("user")),
            name=when(non_user_role.isNull(), message["speaker"]),
            content=message["text"],
            is_trained=is_assistant & ~message["is_context"],
        )

    return parts.select("*", explode("participants").alias("assistant")).select(
        *_SLICE_KEY, "assistant", transform("said", to_chat_message).alias("messages")
    )


def render_dialogues(
    dialogues: DataFrame, tokenizer: TextTokenizer | None = None
) -> DataFrame:
    """Replace the messages from `build_participant_dialogues` with their ChatML text and the loss_spans to train on.

    Each span holds the 0-based start and end character offsets of a trained message's content and end marker. Passing
    a tokenizer adds input_ids and loss_mask. The two markers get the first two ids after its vocabulary. Markers and
    special tokens inside the content are encoded as plain text, so content cannot inject another message.
    """

    def to_frame(message: Column) -> Column:
        header = concat(
            concat_ws(" name=", message["role"], message["name"]), lit("\n")
        )
        return make_struct(
            header=header, content=message["content"], is_trained=message["is_trained"]
        )

    def render_frame(frame: Column) -> Column:
        return concat(lit(START), frame["header"], frame["content"], lit(END + "\n"))

    def build_loss_spans(frame_offsets: Column) -> Column:
        def build_span(frame: Column, i: Column) -> Column:
            start = frame_offsets[i] + len(START) + length(frame["header"])
            return when(
                frame["is_trained"],
                make_struct(start=start, end=frame_offsets[i + 1] - 1),
            )

        return array_compact(transform("frames", build_span))

    frames = dialogues.select(
        *_SLICE_KEY, "assistant", transform("messages", to_frame).alias("frames")
    )
    rendered = frames.withColumns(
        {
            "n_messages": size("frames"),
            "text": array_join(transform("frames", render_frame), ""),
            "loss_spans": let(
                offsets(transform("frames", lambda frame: length(render_frame(frame)))),
                build_loss_spans,
            ),
        }
    )
    if tokenizer:
        rendered = rendered.withColumn(
            "tokens", _tokenize_messages(col("frames"), tokenizer)
        ).select("*", "tokens.*")
    return rendered.drop("frames", "tokens")


def _slice_with_context(
    messages: DataFrame, part_bytes: int, context_messages: int
) -> DataFrame:
    """Return one row per message and `slice` it appears in, with is_context set on the context copies."""
    sizes = messages.groupBy("conversation").agg(F.sum(_size()).alias("size"))
    long_conversations, metrics = materialize_with_metrics(
        sizes.where(col("size") > part_bytes).select("conversation")
    )
    unsliced = messages.withColumns(
        {"slice": lit(0).cast("bigint"), "is_context": lit(False)}
    )
    if not metrics["rows"]:
        return unsliced
    long_conversations = hint_join_by_rows(long_conversations, metrics["rows"])
    sliced = _assign_slices_by_size(
        messages.join(long_conversations, "conversation", "left_semi").distinct(),
        part_bytes,
    )
    return (
        unsliced.join(long_conversations, "conversation", "left_anti")
        .unionByName(sliced.withColumn("is_context", lit(False)))
        .unionByName(
            _build_context_messages(sliced, context_messages).withColumn(
                "is_context", lit(True)
            )
        )
    )


def _size() -> Column:
    return octet_length("text").cast("bigint") + MESSAGE_BYTES


def _assign_slices_by_size(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Add each message's `slice`, based on the cumulative size of the preceding messages.

    Sizes are summed per range partition and offset by earlier partitions' totals, so a conversation can span tasks.
    """
    range_partitioned = messages.repartitionByRange("conversation", "turn", "tiebreak")
    with_partition_id = materialize(
        range_partitioned.withColumn("run", spark_partition_id())
    )
    partition_totals = with_partition_id.groupBy("conversation", "run").agg(
        F.sum(_size()).alias("total")
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy("conversation").orderBy("run")
    ) - col("total")
    cumulative_window = (
        Window.partitionBy("conversation", "run")
        .orderBy(*_MESSAGE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_partition_id.join(
            materialize_for_join(
                partition_totals.withColumn("run_start", partition_offset)
            ),
            ["conversation", "run"],
        )
        .withColumn(
            "start", col("run_start") + F.sum(_size()).over(cumulative_window) - _size()
        )
        .selectExpr(*messages.columns, f"start div {part_bytes} as slice")
    )


def _build_context_messages(sliced: DataFrame, context_messages: int) -> DataFrame:
    """Return copies of the earlier messages that prefix each slice. Source slices are chosen without the message text."""

    def collect_boundary_messages(
        condition: Column, limit: int, from_start: bool = False
    ) -> Column:
        return F.slice(
            sort_array(
                collect_list(when(condition, struct(*_MESSAGE_ORDER))), asc=from_start
            ),
            1,
            limit,
        )

    is_system = col("speaker") == SYSTEM
    context_kinds = (
        collect_boundary_messages(is_system, 1, from_start=True),
        collect_boundary_messages(is_system, 1),
        collect_boundary_messages(~is_system, context_messages),
    )
    boundary_messages = sliced.groupBy("conversation", "slice").agg(
        array(*context_kinds).alias("kinds")
    )
    candidates = boundary_messages.select(
        "conversation", "slice", posexplode("kinds").alias("kind", "lent")
    )
    # Pick the preceding slice with the highest `claim`: the earliest for kind 0 (first system message), else the latest.
    candidates = materialize(
        candidates.withColumn(
            "claim", expr("if(size(lent) > 0, if(kind = 0, -slice, slice), null)")
        )
    )
    with_source_slice = along(
        candidates.drop("lent"),
        ["conversation", "kind"],
        "slice",
        None,
        winner=max_preceding_by_range(col("claim")),
    )
    source_keys = with_source_slice.selectExpr(
        "conversation", "kind", "slice", "winner as claim"
    )
    context = source_keys.join(
        candidates.drop("slice").hint("merge"), ["conversation", "kind", "claim"]
    )
    return context.select("conversation", "slice", inline("lent"))


def _tokenize_messages(frames: Column, tokenizer: TextTokenizer) -> Column:
    """Tokenize headers and contents separately, so that no token crosses a loss mask boundary."""

    @arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.encoder(special_as_text=True)
        (start_ids, end_ids), newline_ids = np.array(
            [[tokenizer.size], [tokenizer.size + 1]], np.uint32
        ), encode("\n")
        for dialogues in batches:
            segments, is_trained, row_ends = [newline_ids[:0]], [False], [0]
            for dialogue in dialogues:
                for frame in dialogue.as_py():
                    segments += [
                        start_ids,
                        encode(frame["header"]),
                        encode(frame["content"]),
                        end_ids,
                        newline_ids,
                    ]
                    is_trained += [
                        False,
                        False,
                        frame["is_trained"],
                        frame["is_trained"],
                        False,
                    ]
                row_ends.append(len(segments))
            lengths = [len(segment) for segment in segments]
            row_offsets = pa.array(lengths_to_offsets(lengths)[row_ends], pa.int32())
            values = np.concatenate(segments).view(np.int32), np.repeat(
                is_trained, lengths
            )
            columns = [
                pa.ListArray.from_arrays(row_offsets, pa.array(column))
                for column in values
            ]
            yield pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    return tokenize(frames)
