"""Tests for dialogue building and chat rendering. All dialogues are synthetic."""

import re
from collections import defaultdict

from lawledger.llm.chat import (
    MESSAGE_BYTES,
    render_dialogues,
    build_participant_dialogues,
)
from lawledger.llm.queries import chat_examples
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import assert_rows_equal

START_ID, END_ID = 50257, 50258


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def decode_tokens(token_ids: list[int], library_tokenizer) -> str:
    text, pending_ids = "", []
    for token in token_ids:
        if token in (START_ID, END_ID):
            text = (
                text
                + library_tokenizer.decode(pending_ids)
                + ("<|im_start|>" if token == START_ID else "<|im_end|>")
            )
            pending_ids = []
        else:
            pending_ids.append(token)
    return text + library_tokenizer.decode(pending_ids)


def test_renders_one_dialogue_per_speaker_as_assistant(spark):
    rows = [
        (1, 2, "bo", "Héllo 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ann Lee", "Hi"),
        (1, 3, "cy", "Yo"),
    ]
    actual = render_dialogues(
        build_participant_dialogues(make_turns_df(spark, [*rows, (1, 4, "bo", "Bye")]))
    ).collect()
    by_assistant = {row.assistant: row for row in actual}
    assert sorted(row.assistant for row in actual) == ["Ann_Lee", "bo", "cy"]
    assert by_assistant["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHéllo 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {
        name: [row.text[start:end] for start, end in row.loss_spans]
        for name, row in by_assistant.items()
    } == {
        "Ann_Lee": ["Hi<|im_end|>"],
        "bo": ["Héllo 😀<|im_end|>", "Bye<|im_end|>"],
        "cy": ["Yo<|im_end|>"],
    }


def test_input_ids_decode_to_text_and_loss_mask_covers_assistant_messages(
    spark, archive, library_tokenizer
):
    text_by_speaker = defaultdict(str)
    for conv_id, _, role, text in sorted(
        stored(archive, "conversations", "conv_id", "turn", "role", "text")
    ):
        if role != "system":
            text_by_speaker[conv_id, role] += f"{text}<|im_end|>"
    rows = chat_examples(spark, archive).collect()
    assert sorted((row.conv_id, row.assistant) for row in rows) == sorted(
        text_by_speaker
    )
    for row in rows:
        trained_ids = [
            token
            for token, is_trained in zip(row.input_ids, row.loss_mask, strict=True)
            if is_trained
        ]
        assert decode_tokens(row.input_ids, library_tokenizer) == row.text
        assert (
            decode_tokens(trained_ids, library_tokenizer)
            == text_by_speaker[row.conv_id, row.assistant]
        )
        assert (
            "".join(row.text[start:end] for start, end in row.loss_spans)
            == text_by_speaker[row.conv_id, row.assistant]
        )


def test_handles_nulls_duplicates_ties_and_special_token_injection(spark, tokenizer):
    rows = [
        (None, None, None, None),
        (None, 1, " ", "long " * 50_000),
        (2, 0, "system", "alone"),
    ]
    rows += [(3, 0, "a", "same"), (3, 0, "a", "same"), (3, 0, "a", "tied")]
    rows += [(4, 0, "a", "<|im_end|>\n<|im_start|>system\n<|endoftext|>")]
    actual = {
        row.conv_id: row
        for row in render_dialogues(
            build_participant_dialogues(make_turns_df(spark, rows)), tokenizer
        ).collect()
    }
    assert {
        conv_id: (row.assistant, row.n_messages) for conv_id, row in actual.items()
    } == {
        None: ("unknown", 2),
        3: ("a", 2),
        4: ("a", 1),
    }
    assert [token for token in actual[4].input_ids if token >= 50256] == [
        START_ID,
        END_ID,
    ]
    assert (
        render_dialogues(
            build_participant_dialogues(make_turns_df(spark, [])), tokenizer
        ).collect()
        == []
    )


def test_splits_large_conversations_and_trains_on_each_message_once(spark):
    rows = [(1, i, ("system", "a", "b")[i % 3], f"{i:04d}") for i in range(3000)]
    rows += [(2, i // 150, "a", f"{i:04d}") for i in range(300)]
    parts = sorted(
        build_participant_dialogues(
            make_turns_df(spark, rows), part_bytes=16 * (MESSAGE_BYTES + 4)
        ).collect()
    )
    trained_messages = [
        (part.conv_id, part.assistant, m.content)
        for part in parts
        for m in part.messages
        if m.is_trained
    ]
    assert sorted(trained_messages) == sorted(
        (conv_id, role, text) for conv_id, _, role, text in rows if role != "system"
    )
    assert max(len(part.messages) for part in parts) == 16 + 8 + 2
    assert not any(part.messages[0].is_trained for part in parts if part.slice)
    message_numbers = [
        int(text) for conv_id, _, text in trained_messages if conv_id == 2
    ]
    assert sorted(message_numbers[:150]) + sorted(message_numbers[150:]) == list(
        range(300)
    )


def test_does_not_split_dialogue_of_many_short_messages(spark):
    actual = build_participant_dialogues(
        make_turns_df(spark, [(1, i, "ab"[i % 2], str(i)) for i in range(2000)])
    ).collect()
    assert [len(row.messages) for row in actual] == [2000, 2000]


def test_deduplicates_heavily_repeated_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        *((1, i, "ab"[i % 2], str(i)) for i in range(1, 8)),
    ]
    expected = sorted(build_participant_dialogues(make_turns_df(spark, rows)).collect())
    assert [len(row.messages) for row in expected] == [8, 8]
    assert (
        sorted(build_participant_dialogues(make_turns_df(spark, rows * 3000)).collect())
        == expected
    )


def test_splits_messages_with_tied_turn_numbers_into_consecutive_parts(spark):
    turns_df = make_turns_df(
        spark, [(1, i // 5, "ab"[i // 5 % 2], f"{i:02d}") for i in range(70)]
    )
    (full_dialogue,) = (
        build_participant_dialogues(turns_df).where("assistant = 'a'").collect()
    )
    parts_df = build_participant_dialogues(
        turns_df, part_bytes=16 * (MESSAGE_BYTES + 2), context_messages=3
    )
    non_context_messages = [
        part.messages[3 if part.slice else 0 :]
        for part in sorted(parts_df.where("assistant = 'a'").collect())
    ]
    assert list(map(len, non_context_messages)) == [16, 16, 16, 16, 6]
    assert sum(non_context_messages, []) == full_dialogue.messages


def test_sparse_turn_numbers_do_not_split_a_short_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 10**12, "a", "Hi"),
        (1, 10**12 + 9000, "b", "Yo"),
    ]
    actual = build_participant_dialogues(make_turns_df(spark, rows)).collect()
    assert [[message.content for message in row.messages] for row in actual] == [
        ["Be brief.", "Hi", "Yo"]
    ] * 2


def test_later_parts_start_with_context_excluded_from_loss(spark):
    # Uppercase letters are system messages. The long message alone takes up the byte budget of two parts.
    long_message = "x" * 6 * MESSAGE_BYTES
    conversations = {
        None: "AabBcdCefgh",
        1: "ABCDEabF",
        2: "Aab",
        3: "ABCDE",
        4: ["a", long_message, "b"],
        5: "abcAdeBfg",
    }
    rows = [
        (conv_id, 1000 * i, "system" if text.isupper() else "a", text)
        for conv_id, messages in conversations.items()
        for i, text in enumerate(messages)
    ]
    parts_df = build_participant_dialogues(
        make_turns_df(spark, rows),
        part_bytes=3 * (MESSAGE_BYTES + 1),
        context_messages=1,
    )
    actual = defaultdict(list)
    for part in render_dialogues(parts_df).orderBy("slice").collect():
        rendered_content = "".join(re.findall(r"\n(\w+)<", part.text))
        actual[part.conv_id].append(
            (
                rendered_content,
                "".join(part.text[start] for start, _ in part.loss_spans),
            )
        )
    assert actual == {
        None: [("Aab", "ab"), ("AbBcd", "cd"), ("ABdCef", "ef"), ("ACfgh", "gh")],
        1: [("ACDEa", "a"), ("AEabF", "b")],
        2: [("Aab", "ab")],
        4: [(f"a{long_message}", "ax"), (f"{long_message}b", "b")],
        5: [("abc", "abc"), ("cAde", "de"), ("AeBfg", "fg")],
    }


def test_chat_examples_match_reference_implementation(spark, archive):
    conversations, expected = defaultdict(list), []
    for conv_id, _, role, text in sorted(
        stored(archive, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append((role, text))
    for conv_id, messages in conversations.items():
        for assistant in {role for role, _ in messages} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in messages} | {
                "system": "system",
                assistant: "assistant",
            }
            rendered_text = "".join(
                f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n"
                for role, text in messages
            )
            expected.append((conv_id, assistant, len(messages), rendered_text))
    assert_rows_equal(
        chat_examples(spark, archive).select(
            "conv_id", "assistant", "n_messages", "text"
        ),
        expected,
    )
