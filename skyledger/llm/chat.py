"""Render chat turns as training text using a declarative template and a finite-state machine over roles.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by turn
number, nulls last, and then by role and text. A null role or text is treated as empty, and rows with a null
``conv_id`` form one conversation. Only built-in Spark functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

REJECTED_STATE = "refused"
_TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Segment:
    """One part of a rendered turn. ``{role}`` and ``{text}`` in ``layout`` are replaced with escaped values.

    The segment contributes to the training loss only when the turn's role is in ``loss_roles``.
    """

    layout: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The ``segments`` to render for each turn and a state machine that validates the role order.

    ``transitions[state][role]`` is the next state; a role with no transition is rejected. A conversation is valid if
    it leads from ``start`` to one of the ``accepting`` states. Only the template can emit ``control_strings``:
    occurrences in the input are escaped with a backslash.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )
        referenced_states = {
            self.start,
            *(
                state
                for by_role in self.transitions.values()
                for state in by_role.values()
            ),
        }
        if (
            REJECTED_STATE in self.transitions
            or not referenced_states <= self.transitions.keys()
        ):
            raise ValueError(
                f"every state needs an entry in transitions, and none may be called {REJECTED_STATE}"
            )


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>"),
    transitions={
        "opening": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="opening",
    accepting=("answered",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return one row per conversation with its :func:`validate_turn_order` result, ``segments`` and ``text``.

    Every turn is rendered in full, including duplicates and turns of invalid conversations; filtering is left to the
    caller. Each conversation must fit in a single row. :func:`render_turn_segments` has no such limit.
    """
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "segments"))
    )
    segments = flatten(sorted_turns["segments"]).alias("segments")
    formatted_df = (
        render_turn_segments(turns, template).groupBy(_conversation_key()).agg(segments)
    )
    validation_df = validate_turn_order(turns, template).withColumn(
        "conversation", _conversation_key()
    )
    joined_df = validation_df.join(formatted_df, "conversation").drop("conversation")
    return joined_df.withColumn("text", array_join("segments.text", ""))


def render_turn_segments(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and the (text, loss) ``segments`` for each row, without a shuffle."""
    role = coalesce("role", lit(""))
    fields = {
        "role": replace(escape(role, template), lit("\n"), lit("\\\n")),
        "text": escape(coalesce("text", lit("")), template),
    }

    def render_segment(segment: Segment) -> Column:
        parsed = Formatter().parse(segment.layout)
        parts = [
            concat(lit(literal), fields[name] if name else lit(""))
            for literal, name, _, _ in parsed
        ]
        return struct(
            concat(*parts).alias("text"), role.isin(*segment.loss_roles).alias("loss")
        )

    segments = array(*map(render_segment, template.segments))
    return turns.select(
        "conv_id", "turn", role.alias("role"), segments.alias("segments")
    )


def validate_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return ``n_turns``, ``accepted_turns`` (before any rejection), ``final_state`` and ``valid`` per ``conv_id``.

    A null or duplicate turn number is rejected because its position is ambiguous. Gaps in the numbering are allowed.

    Each chunk of turns is evaluated from every possible state, producing a map from start state to end state.
    The maps are then applied in order, so even a very large conversation is distributed across tasks.
    """
    transition_map = create_map(
        *(
            part
            for state, by_role in template.transitions.items()
            for role, next_state in by_role.items()
            for part in (lit([state, role]), lit(next_state))
        )
    )

    def make_accumulator(state: Column, accepted: Column) -> Column:
        return struct(
            coalesce(state, lit(REJECTED_STATE)).alias("state"),
            accepted.cast("long").alias("accepted"),
        )

    def apply_role(acc: Column, role: Column) -> Column:
        next_state = transition_map[array(acc["state"], role)]
        return make_accumulator(
            next_state, acc["accepted"] + isnotnull(next_state).cast("int")
        )

    def apply_chunk(acc: Column, chunk_map: Column) -> Column:
        outcome = chunk_map[acc["state"]]
        return make_accumulator(
            outcome["state"], acc["accepted"] + coalesce(outcome["accepted"], lit(0))
        )

    unambiguous_role = when((count("*") == 1) & isnotnull("turn"), F.min("role"))
    per_turn_df = turns.groupBy("conv_id", "turn").agg(
        count("*").alias("rows"), unambiguous_role.alias("role")
    )
    chunks_df = per_turn_df.groupBy(
        "conv_id", floor(col("turn") / _TURNS_PER_CHUNK).alias("stretch")
    ).agg(
        F.sum("rows").alias("rows"),
        sort_array(collect_list(struct("turn", "role")))["role"].alias("roles"),
    )
    states = lit(list(template.transitions))
    outcomes = transform(
        states,
        lambda state: aggregate("roles", make_accumulator(state, lit(0)), apply_role),
    )
    sorted_chunks = sort_array(
        collect_list(struct(isnull("stretch"), "stretch", outcomes.alias("outcomes")))
    )
    chunk_maps = transform(
        sorted_chunks["outcomes"], lambda row: map_from_arrays(states, row)
    )
    result = aggregate(
        chunk_maps, make_accumulator(lit(template.start), lit(0)), apply_chunk
    )
    return (
        chunks_df.groupBy("conv_id")
        .agg(F.sum("rows").alias("n_turns"), result.alias("run"))
        .select(
            "conv_id",
            "n_turns",
            col("run.accepted").alias("accepted_turns"),
            col("run.state").alias("final_state"),
            col("run.state").isin(*template.accepting).alias("valid"),
        )
    )


def escape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Insert a backslash before every backslash and before the second character of every control string."""
    control_patterns = [
        f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
        for control in template.control_strings
    ]
    return regexp_replace(text, "|".join([r"(?=\\)", *control_patterns]), r"\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _conversation_key() -> Column:
    """Build a null-safe join key so the conversation with a null ``conv_id`` is not dropped."""
    return struct("conv_id").alias("conversation")
