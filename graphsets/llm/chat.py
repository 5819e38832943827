"""Chat formatting from a declarative template, in built-in functions only.

A finite-state machine over the roles validates the order of turns, and each turn emits an opening,
a text and a closing segment, each with its own loss flag.

A conversation is never gathered into one row. Its turns are formatted in parts; each part is run
through the machine from every possible state, and only those small outcomes are chained.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from graphsets.plans.joins import lookup_join
from graphsets.plans.scratch import snapshot

_REJECTED_STATE = -1


@dataclass(frozen=True)
class RoleMarkers:
    """What stands around a role's text, and which segments a model is trained on."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format.

    `transitions` maps each state to the roles that may follow and the states they lead to. The
    first state is the start, and a conversation is complete if it ends in one of `final_states`.
    A role without markers is written as `other_role` has it: opening, name, separator, text, closing.

    Inside a text, `escape` becomes `<escape>0;` and the n-th marker `<escape>n;`, so no text can
    fake a turn. No marker may contain or overlap another, which makes reading back unambiguous.
    """

    roles: Mapping[str, RoleMarkers]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        reached = {
            *self.final_states,
            *(state for moves in self.transitions.values() for state in moves.values()),
        }
        if not reached <= set(self.transitions):
            raise ValueError(
                f"unknown states: {sorted(reached - set(self.transitions))}"
            )
        starts = [
            *(markers.opening for markers in self.roles.values()),
            *self.other_role[:2],
        ]
        if len(set(starts) - set(self.closings)) < len(starts):
            raise ValueError("every opening must differ from all other markers")
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "escape must be one character other than a digit or a semicolon"
            )
        for first, second in product(self.controls, repeat=2):
            overlap = any(
                first.endswith(second[:length]) for length in range(1, len(second))
            )
            like_a_code = not first or first[0] in "0123456789;" or self.escape in first
            if like_a_code or overlap or (first != second and first in second):
                raise ValueError(
                    f"the markers {first!r} and {second!r} could be misread"
                )

    @property
    def closings(self) -> list[str]:
        """The markers that end a turn."""
        return list(
            dict.fromkeys(
                [
                    *(markers.closing for markers in self.roles.values()),
                    self.other_role[2],
                ]
            )
        )

    @property
    def controls(self) -> list[str]:
        """All markers."""
        return [
            *(markers.opening for markers in self.roles.values()),
            *self.other_role[:2],
            *self.closings,
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleMarkers("<<SYS>>", "<</SYS>>"),
        "user": RoleMarkers("[INST]", "[/INST]"),
        "assistant": RoleMarkers("<s>", "</s>", loss_on_text=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)
"""An optional system turn, then user and assistant in alternation, with loss on the assistant's texts."""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """`(conv_id, part, segments, n_turns, valid, complete, first_invalid)` from rows `(conv_id, turn, role, text)`.

    `segments` is a list of `(text, loss)`. A conversation has one row for each stretch of
    `turns_per_part` turn numbers, so usually one; its format is their segments in order of `part`.
    The other columns describe the whole conversation: `first_invalid` is the position, from 0, of
    the first turn that the machine rejects. Invalid conversations are flagged and still formatted.

    A null text or role counts as empty, and null ids are one conversation. Null turn numbers come
    last, ties are ordered by role and text, and repeated rows are repeated turns. Texts of any
    length stay whole, other columns are ignored, and an empty table gives no rows.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        f"nvl(turn DIV {turns_per_part}, {2**63 - 1}L) AS part",
        "turn IS NULL AS unnumbered",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    ).groupBy("conversation", "part")
    roles = rows.agg(
        expr("sort_array(collect_list(struct(unnumbered, turn, role))).role AS roles")
    )
    parts = rows.agg(
        expr("sort_array(collect_list(struct(unnumbered, turn, role, text))) AS turns")
    )
    segments = flatten(
        transform(
            "turns",
            lambda turn: _build_turn_segments(turn["role"], turn["text"], template),
        )
    )
    formatted = parts.select("conversation", "part", segments.alias("segments"))
    return lookup_join(
        formatted,
        {"conversation": snapshot(_validate_role_transitions(roles, template))},
    ).select(
        "conversation.conv_id",
        "part",
        "segments",
        "n_turns",
        "valid",
        "complete",
        "first_invalid",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """`(conv_id, formatted, turns, trained, valid, complete, first_invalid)` from `format_conversations`.

    This audits a format: `turns` is parsed from the whole `formatted` string, and `trained` is the
    unescaped text under the loss mask. Each conversation has to fit in one row for that.
    """
    segments = expr(
        "flatten(sort_array(collect_list(struct(part, segments))).segments) AS segments"
    )
    verdict = ("valid", "complete", "first_invalid")
    whole = formatted.groupBy("conv_id", *verdict).agg(segments)
    return whole.withColumn("formatted", concat_segments(col("segments"))).select(
        "conv_id",
        "formatted",
        parse_turns(col("formatted"), template).alias("turns"),
        unescape_markers(
            concat_segments(col("segments"), loss_only=True), template
        ).alias("trained"),
        *verdict,
    )


def concat_segments(segments: Column, loss_only: bool = False) -> Column:
    """The segments as one string, or only those under the loss mask."""
    return array_join(
        (
            F.filter(segments, lambda segment: segment["loss"])
            if loss_only
            else segments
        )["text"],
        "",
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """The list of `(role, text)` that a formatted string was made from."""
    opening, separator, _ = template.other_role

    def parse(turn: Column) -> Column:
        def after(marker: str) -> Column:
            return substr(turn, lit(len(marker) + 1))

        role, text = (
            substring_index(after(opening), separator, side) for side in (1, -1)
        )
        role = unescape_markers(role, template)
        for name, markers in template.roles.items():
            role = when(turn.startswith(markers.opening), name).otherwise(role)
            text = when(
                turn.startswith(markers.opening), after(markers.opening)
            ).otherwise(text)
        return struct(
            role.alias("role"), unescape_markers(text, template).alias("text")
        )

    pieces = split(formatted, "|".join(map(re.escape, template.closings)))
    return transform(array_remove(pieces, ""), parse)


def escape_markers(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """The text without any of the template's markers in it."""
    return reduce(
        lambda done, code: replace(done, lit(code[0]), lit(code[1])),
        _get_escape_codes(template),
        text,
    )


def unescape_markers(
    text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """The inverse of `escaped`."""
    return reduce(
        lambda done, code: replace(done, lit(code[1]), lit(code[0])),
        reversed(_get_escape_codes(template)),
        text,
    )


def _get_escape_codes(template: ChatTemplate) -> list[tuple[str, str]]:
    return [
        (plain, f"{template.escape}{number};")
        for number, plain in enumerate([template.escape, *template.controls])
    ]


def _build_turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def three(opening: Column, markers: RoleMarkers) -> Column:
        texts = (opening, escape_markers(text, template), lit(markers.closing))
        losses = (False, markers.loss_on_text, markers.loss_on_closing)
        return array(
            *(
                struct(part.alias("text"), lit(loss).alias("loss"))
                for part, loss in zip(texts, losses)
            )
        )

    opening, separator, closing = template.other_role
    emitted = three(
        concat(lit(opening), escape_markers(role, template), lit(separator)),
        RoleMarkers(opening, closing),
    )
    for name, markers in template.roles.items():
        emitted = when(role == name, three(lit(markers.opening), markers)).otherwise(
            emitted
        )
    return emitted


def _validate_role_transitions(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the machine over each conversation's `roles`. A run is its state and the turns it has accepted."""
    numbers = {state: number for number, state in enumerate(template.transitions)}

    def run(state: Column, accepted: Column) -> Column:
        return struct(state.alias("state"), accepted.cast("long").alias("accepted"))

    def read_role(before: Column, role: Column) -> Column:
        after = run(lit(_REJECTED_STATE), before["accepted"])
        for state, moves in template.transitions.items():
            for name, target in moves.items():
                applies = (before["state"] == numbers[state]) & (role == name)
                after = when(
                    applies, run(lit(numbers[target]), before["accepted"] + 1)
                ).otherwise(after)
        return after

    def read_part(before: Column, outcomes: Column) -> Column:
        outcome = get(outcomes, before["state"])
        return when(before["state"] == _REJECTED_STATE, before).otherwise(
            run(outcome["state"], before["accepted"] + outcome["accepted"])
        )

    outcomes = transform(
        lit(list(numbers.values())),
        lambda state: aggregate("roles", run(state, lit(0)), read_role),
    )
    chained = (
        parts.select(
            "conversation",
            size("roles").alias("size"),
            struct("part", outcomes.alias("outcomes")).alias("step"),
        )
        .groupBy("conversation")
        .agg(
            F.sum("size").alias("n_turns"),
            sort_array(collect_list("step")).alias("steps"),
        )
        .withColumn("last", aggregate("steps.outcomes", run(lit(0), lit(0)), read_part))
    )
    return chained.select(
        "conversation",
        "n_turns",
        (col("last.state") != _REJECTED_STATE).alias("valid"),
        col("last.state")
        .isin([numbers[state] for state in template.final_states])
        .alias("complete"),
        when(col("last.state") == _REJECTED_STATE, col("last.accepted")).alias(
            "first_invalid"
        ),
    )
