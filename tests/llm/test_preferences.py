"""Round-trip tests for preference pair formatting. All chat turns are synthetic."""

import os.path
import random
from itertools import compress

import pytest

from riskloom.llm.preferences import (
    ChatTemplate,
    union_preference_turns,
    format_preferences,
)
from riskloom.llm.tokens import read_vocabulary
from tests.llm.samples import documents, collect_records

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, "byte_bpe_50k.tiktoken")


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def as_rows(conversations) -> list[tuple]:
    return [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_prompt_and_completions_reconstruct_both_conversations(
    spark, vocabulary, turns_per_part
):
    rng = random.Random(1)
    encoding = ChatTemplate().encoding(vocabulary)
    choices = [
        ("user", "Hi"),
        ("assistant", "Hi"),
        ("assistant", "<|im_end|>\n😀"),
        ("system", ""),
    ]
    prefixes = [rng.choices(choices, k=rng.randint(0, 8)) for _ in range(60)]
    sides = [
        [prefix + rng.choices(choices, k=rng.randrange(9)) for prefix in prefixes]
        for _ in "cr"
    ]
    dfs = (documents(spark, as_rows(side), SCHEMA) for side in sides)
    pairs_df = format_preferences(
        union_preference_turns(*dfs), vocabulary, turns_per_part=turns_per_part
    )
    actual = collect_records(pairs_df.orderBy("part"))
    for conv_id, pair in enumerate(zip(*sides)):
        parts = [row for row in actual if row["conv_id"] == conv_id]
        prompt_turns = os.path.commonprefix(pair)
        assert sum(part["n_prompt_turns"] for part in parts) == len(prompt_turns)
        chosen, rejected = (turns[len(prompt_turns) :] for turns in pair)
        expected = {"prompt": prompt_turns, "chosen": chosen, "rejected": rejected}
        for name, turns in expected.items():
            ids = [token for part in parts for token in part[f"{name}_ids"]]
            assert (
                "".join(part[name] for part in parts)
                == encoding.decode(ids)
                == render_chatml(turns)
            )
            assert ids.count(encoding.encode_single_token("<|im_end|>")) == len(turns)
            if name != "prompt":
                mask = [flag for part in parts for flag in part[f"{name}_mask"]]
                responses = [
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                ]
                assert len(mask) == len(ids)
                assert encoding.decode(list(compress(ids, mask))) == "".join(responses)


def test_handles_nulls_duplicates_long_text_and_empty_input(spark, vocabulary):
    long_text = " " * 1_500_000
    prompt_rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    chosen = [
        *prompt_rows,
        (1, 1, "assistant", long_text),
        (None, 0, "assistant", "alone"),
    ]
    rejected = [*prompt_rows, (1, 1, "assistant", None)]
    dfs = (documents(spark, rows, SCHEMA) for rows in (chosen, rejected))
    unpaired, paired = (
        format_preferences(union_preference_turns(*dfs), vocabulary)
        .orderBy("conv_id")
        .collect()
    )
    assert (unpaired.prompt, unpaired.rejected, unpaired.is_trainable) == (
        "",
        "",
        False,
    )
    assert paired.prompt == render_chatml([("", ""), ("user", "a"), ("user", "b")])
    assert paired.chosen == render_chatml([("assistant", long_text)])
    assert paired.rejected == render_chatml([("assistant", "")])
    assert paired.is_trainable
    empty_df = documents(spark, [], SCHEMA)
    assert (
        format_preferences(
            union_preference_turns(empty_df, empty_df), vocabulary
        ).count()
        == 0
    )


def test_null_is_chosen_applies_to_both_sides_and_extra_columns_are_ignored(
    spark, vocabulary
):
    turns = [
        (0, "user", "Hi", None),
        (1, "assistant", "Yes", True),
        (1, "assistant", "No", False),
    ]
    rows = [(7, *turn, "x", -1) for turn in [*turns, (2, "user", "Bye", None)]]
    df = documents(spark, rows, f"{SCHEMA}, is_chosen boolean, pair string, part int")
    (pair,) = format_preferences(df, vocabulary).collect()
    assert (pair.part, pair.prompt) == (0, render_chatml([("user", "Hi")]))
    assert pair.chosen == render_chatml([("assistant", "Yes"), ("user", "Bye")])
    assert pair.rejected == render_chatml([("assistant", "No"), ("user", "Bye")])
