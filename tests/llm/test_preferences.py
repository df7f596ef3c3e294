"""Test preference formatting against a pure-Python reference. All chat turns are synthetic."""

import random
import re

import pytest

from payatlas.literals import create_literal_df
from payatlas.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import group_rows_by

BRACKET_TEMPLATE = ChatTemplate("[", ":", "]")


def make_turns_df(spark, rows):
    schema = "pair_id long, chosen boolean, turn long, role string, text string"
    return create_literal_df(spark, rows, schema)


def render_conversation(conversation):
    return "".join(f"[{role}:{text}]" for role, text in conversation)


def test_formats_pair_with_default_template(spark):
    rows = [(1, is_chosen, 0, "user", "Hi") for is_chosen in (True, False)]
    rows += [(1, True, 1, "assistant", "Hello"), (1, False, 1, "assistant", "No")]
    formatted_df = format_preferences(make_turns_df(spark, rows))
    assert not re.search("Python|Arrow", get_executed_plan(formatted_df))
    assert formatted_df.first().asDict(recursive=True) == {
        "pair_id": 1,
        "part": 0,
        "prompt_turns": 1,
        "prompt": "<|im_start|>user\nHi<|im_end|>\n",
        "chosen": "<|im_start|>assistant\nHello<|im_end|>\n",
        "rejected": "<|im_start|>assistant\nNo<|im_end|>\n",
        "chosen_mask": [{"start": 22, "end": 38}],
        "rejected_mask": [{"start": 22, "end": 35}],
    }


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_random_pairs_match_reference_implementation(spark, part_turns):
    rng = random.Random(1)

    def generate_turns(turn_limit):
        roles = ["user", "assistant"]
        texts = ["yes", "yes!", "é😀]", ""]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randrange(turn_limit))
        ]

    pairs = []
    for _ in range(150):
        prefix = generate_turns(8)
        suffix = [*generate_turns(5), ("user", "bye")]
        pairs.append(
            {
                "chosen": prefix + generate_turns(3) + suffix,
                "rejected": prefix + generate_turns(3) + suffix,
            }
        )
    rows = [
        (pair_id, side == "chosen", turn, *message)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in pair.items()
        for turn, message in enumerate(conversation)
    ]
    formatted_df = format_preferences(
        make_turns_df(spark, rng.sample(rows, len(rows))), BRACKET_TEMPLATE, part_turns
    )
    parts_by_pair = group_rows_by(formatted_df.orderBy("part").collect(), "pair_id")
    for pair_id, pair in enumerate(pairs):
        parts = parts_by_pair[pair_id]
        prefix_length = [*(a == b for a, b in zip(*pair.values())), False].index(False)
        assert sum(part.prompt_turns for part in parts) == prefix_length
        assert "".join(part.prompt for part in parts) == render_conversation(
            pair["chosen"][:prefix_length]
        )
        for side, conversation in pair.items():
            completion = conversation[prefix_length:]
            assert "".join(part[side] for part in parts) == render_conversation(
                completion
            )
            loss_spans = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}]" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "x" * 1_000_000
    rows = [
        *[(1, None, None, None, None), (1, True, 1, "assistant", long_text)],
        (None, True, 0, "user", "?"),
        *[
            (2, True, 0, "user", "a"),
            (2, True, 0, "user", "a"),
            (2, False, 0, "user", "a"),
        ],
        *[(3, False, 5, "user", "b"), (3, False, 5, "user", "a")],
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "part", "entry", "fork", "rejected", "prompt"
    )
    formatted_rows = (
        format_preferences(turns_df, BRACKET_TEMPLATE).orderBy("pair_id").collect()
    )
    assert [(row.prompt, row.chosen, row.rejected) for row in formatted_rows] == [
        ("[unknown:]", f"[assistant:{long_text}]", ""),
        ("[user:a]", "", ""),
        ("", "", "[user:a][user:b]"),
    ]


def test_handles_empty_input(spark):
    assert format_preferences(make_turns_df(spark, [])).collect() == []
