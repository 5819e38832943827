"""Test chat formatting: exact round trips, loss masking and role order validation. All turns are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from graphsets.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleMarkers,
    format_conversations,
    concat_segments,
    parse_turns,
    audit_conversations,
    unescape_markers,
)
from tests.llm.corpus import CLASHING_COLUMNS
from tests.support import assert_rows_equal, make_df, get_executed_plan, read_table_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
COLUMNS = ("conv_id", "turn", "role", "text")


def make_turns(spark, rows):
    return make_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    ).withColumns({name: lit(0) for name in CLASHING_COLUMNS})


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        INSTRUCT_TEMPLATE.escape,
        "1;",
        "0;",
        "<",
        "<<",
        "/s>",
        "[",
        "INST]",
        "\n",
        "\\",
        "é😀",
        "",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice([*ROLES.values(), generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    conversations.append([("user", "long " * 200_000), ("assistant", "</s>" * 50_000)])
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    segments = col("segments")
    parsed_df = format_conversations(
        make_turns(spark, rng.sample(rows, len(rows)))
    ).select(
        "conv_id",
        parse_turns(concat_segments(segments)),
        unescape_markers(concat_segments(segments, loss_only=True)),
    )
    assert_rows_equal(
        parsed_df,
        [
            (
                conv_id,
                turns,
                "".join(text for role, text in turns if role == "assistant"),
            )
            for conv_id, turns in enumerate(conversations)
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(parsed_df))


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_state_machine_accepts_exactly_the_valid_role_sequences(spark, turns_per_part):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, position - 2, ROLES[role_code], "text")
        for conv_id, sequence in enumerate(sequences)
        for position, role_code in enumerate(sequence)
    ]
    expected = []
    for conv_id, sequence in enumerate(sequences):
        valid_prefix_len = re.match("s?(ua)*u?", sequence).end()
        is_valid = valid_prefix_len == len(sequence)
        expected.append(
            (
                conv_id,
                len(sequence),
                is_valid,
                is_valid and sequence[-1] == "a",
                None if is_valid else valid_prefix_len,
            )
        )
    assert_rows_equal(
        format_conversations(make_turns(spark, rows), turns_per_part=turns_per_part)
        .drop("part", "segments")
        .distinct(),
        expected,
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", None),
        (None, 0, "user", "b"),
        (None, 1, None, "?"),
    ]
    parts_df = (
        format_conversations(make_turns(spark, rows))
        .orderBy("part")
        .select("conv_id", concat_segments(col("segments")), "n_turns", "first_invalid")
    )
    first_part = "[INST][/INST][INST]b[/INST][INST]b[/INST][ROLE][TEXT]?[/ROLE]"
    assert list(map(tuple, parts_df.collect())) == [
        (None, first_part, 5, 1),
        (None, "<s>last</s>", 5, 1),
    ]
    assert_rows_equal(format_conversations(make_turns(spark, [])), [])


def test_custom_template_sets_markers_and_loss_mask(spark):
    roles = {
        "user": RoleMarkers("<|user|>", "<|end|>"),
        "assistant": RoleMarkers("<|bot|>", "<|end|>", True, True),
    }
    formatted_df = format_conversations(
        make_turns(spark, [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "hi")]),
        replace(INSTRUCT_TEMPLATE, roles=roles, escape="&"),
    )
    user_segments = [("<|user|>", False), ("&5;", False), ("<|end|>", False)]
    assert_rows_equal(
        formatted_df.select("segments"),
        [([*user_segments, ("<|bot|>", False), ("hi", True), ("<|end|>", True)],)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "<"},
        {"final_states": ("nowhere",)},
        {"roles": {"user": RoleMarkers("##", "<e>")}},
    ],
)
def test_rejects_ambiguous_or_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_sample_conversations_round_trip_across_parts(spark, data_root):
    rows = read_table_rows(data_root / "sf0.001", "conversations", *COLUMNS)
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    audit_df = audit_conversations(
        format_conversations(make_turns(spark, rows), turns_per_part=2)
    ).select("conv_id", "turns", "trained")
    assistant_texts = (
        "".join(text for role, text in turns if role == "assistant")
        for turns in conversations.values()
    )
    assert_rows_equal(
        audit_df, zip(conversations, conversations.values(), assistant_texts)
    )
