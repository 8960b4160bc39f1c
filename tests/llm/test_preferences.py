"""Tests for preference pair formatting against a turn-by-turn reference. All chat turns are synthetic."""

from __future__ import annotations

from itertools import compress, takewhile
from random import Random

from duetlens.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    plain_tokenizer,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(header="[{role}]", footer=";")


def collect_formatted_preferences(spark, chosen, rejected, **kwargs) -> list:
    turn_dfs = (
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
        for rows in (chosen, rejected)
    )
    return sorted(format_preferences(*turn_dfs, **kwargs).collect())


def decode_tokens(ids) -> str:
    return plain_tokenizer().decode(list(ids), skip_special_tokens=False)


def test_prompt_is_longest_common_prefix_and_only_assistant_responses_are_unmasked(
    spark,
):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS[1:], random_text(rng, 5000)]

    def generate_turns() -> list[tuple]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randrange(4))
        ]

    def render_chatml(turns: list[tuple]) -> str:
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    pairs = {
        conv_id: (
            (shared_turns := generate_turns()) + generate_turns(),
            shared_turns + generate_turns(),
        )
        for conv_id in range(60)
    }
    rows_by_side = (
        [
            (conv_id, i, *turn)
            for conv_id, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    actual = collect_formatted_preferences(spark, *rows_by_side)
    assert [row.conv_id for row in actual] == [
        conv_id for conv_id, pair in pairs.items() if any(pair)
    ]
    for row in actual:
        chosen, rejected = pairs[row.conv_id]
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected, strict=False),
                )
            )
        )
        assert row.prompt_turns == prefix_len and row.prompt == decode_tokens(
            row.prompt_ids
        ) == render_chatml(chosen[:prefix_len])
        for side, completion in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            ids = row[f"{side}_ids"]
            mask = row[f"{side}_mask"]
            assert row[side] == decode_tokens(ids) == render_chatml(completion) and len(
                mask
            ) == len(ids)
            responses = (
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            )
            assert decode_tokens(compress(ids, mask)) == "".join(responses)
        assert row.is_trainable == (any(row.chosen_mask) and any(row.rejected_mask))


def test_handles_nulls_duplicate_rows_and_tied_turn_numbers(spark):
    shared_turns = [
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "user", "stray"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, None, "assistant", "last"),
        (1, 2, "assistant", "yes"),
    ]
    (row,) = collect_formatted_preferences(
        spark,
        chosen,
        [*shared_turns, (1, 2, "assistant", "no")],
        template=SIMPLE_TEMPLATE,
    )
    assert row.prompt == "[unknown];[user]a;[user]b;"
    assert (row.chosen, row.rejected) == (
        "[assistant]yes;[assistant]last;",
        "[assistant]no;",
    )


def test_long_conversation_parts_concatenate_to_unsplit_result(spark):
    chosen, rejected = (
        [(1, i, "assistant", f"{i}" if i < 13 else side) for i in range(25)]
        for side in "ab"
    )
    (unsplit_row,), parts = collect_formatted_preferences(
        spark, chosen, rejected
    ), collect_formatted_preferences(spark, chosen, rejected, turns_per_part=10)
    assert [part.part for part in parts] == [0, 1, 2]
    for column in ("prompt", "chosen", "rejected_ids", "rejected_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_row[column]
        )


def test_only_template_can_emit_special_tokens(spark):
    (row,) = collect_formatted_preferences(
        spark,
        [(1, 0, "assistant", "<|endoftext|>")],
        [],
        template=ChatTemplate(footer="<|endoftext|>"),
    )
    assert row.chosen_ids.count(plain_tokenizer().token_to_id("<|endoftext|>")) == 1


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_preferences(spark, [], []) == []
