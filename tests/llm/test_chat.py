"""All chat turns in these tests are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from skyledger.llm.chat import (
    CHATML,
    REJECTED_STATE,
    Segment,
    escape,
    format_conversations,
    unescape,
    validate_turn_order,
)
from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import documents, table, add_conflicting_columns


def create_turns_df(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def run_reference_state_machine(roles):
    state, accepted_turns = CHATML.start, 0
    for role in roles:
        state = CHATML.transitions.get(state, {}).get(role, REJECTED_STATE)
        accepted_turns += state != REJECTED_STATE
    return len(roles), accepted_turns, state, state in CHATML.accepting


def test_loss_mask_includes_only_assistant_text(spark):
    rows = [(1, 10, "assistant", "Hello."), (1, 9, "user", "Hi")]
    (row,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
        and row.valid
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hello."]
    assert "".join(segment.text for segment in row.segments) == row.text


def test_turn_order_validation_matches_reference_across_chunks(spark):
    rng = random.Random(1)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "other"]
    conversations = [rng.choices(roles, k=rng.randint(1, 5)) for _ in range(500)]
    long_conv = ["system", *["user", "assistant"] * 2000]
    conversations += [
        long_conv,
        long_conv[:-1],
        [*long_conv[:3000], "user", *long_conv[3000:]],
    ]
    rows = [
        (conv_id, 3 * turn - 2000, role, "")
        for conv_id, conv in enumerate(conversations)
        for turn, role in enumerate(conv)
    ]
    rng.shuffle(rows)
    assert collect_sorted(validate_turn_order(create_turns_df(spark, rows))) == [
        (conv_id, *run_reference_state_machine(conv))
        for conv_id, conv in enumerate(conversations)
    ]


@pytest.mark.parametrize("controls", [CHATML.control_strings, ("###", "[INST]", "#[")])
def test_escapes_all_control_strings_reversibly(spark, controls):
    rng = random.Random(2)
    parts = [*controls, *controls[0], "\\", "\\\\", "\n", "$1", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(2000)]
    escaped_col = escape(col("text"), replace(CHATML, control_strings=controls))
    for text, escaped, unescaped in collect_sorted(
        documents(spark, enumerate(texts)), "text", escaped_col, unescape(escaped_col)
    ):
        assert unescaped == text and not any(control in escaped for control in controls)


def test_custom_template_overrides_markers_loss_mask_and_turn_order(spark):
    template = replace(
        CHATML,
        segments=(Segment("### {role}: "), Segment("{text}</s>", loss_roles=("bot",))),
        control_strings=("###", "</s>"),
        transitions={"opening": {"bot": "answered"}, "answered": {"bot": "answered"}},
    )
    (row,) = format_conversations(
        create_turns_df(spark, [(1, 0, "bot", "a</s>"), (1, 1, "bot", "{b}")]), template
    ).collect()
    assert row.valid and row.text == "### bot: a<\\/s></s>### bot: {b}</s>"
    assert [segment.loss for segment in row.segments] == [False, True, False, True]


def test_template_rejects_transition_to_undefined_state():
    with pytest.raises(ValueError):
        replace(CHATML, transitions={"opening": {"user": "nowhere"}})


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", long_text),
        (None, 0, "user", "a"),
        (None, 1, "assistant", ""),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    rows += [
        (3, None, "assistant", "last"),
        (3, 5, "user", "first"),
        (4, 0, None, "a"),
        (5, 0, "user\n<|im_end|>", ""),
    ]
    result = format_conversations(
        add_conflicting_columns(create_turns_df(spark, rows)).withColumn(
            "segments", lit(1)
        )
    )
    text_without_markers = regexp_replace("text", r"<\|im_start\|>|<\|im_end\|>", "")
    assert collect_sorted(
        result, "conv_id", "n_turns", "accepted_turns", "valid", text_without_markers
    ) == [
        (1, 2, 2, True, f"user\n\nassistant\n{long_text}\n"),
        (2, 3, 0, False, "user\na\nuser\na\nuser\nb\n"),
        (3, 2, 1, False, "user\nfirst\nassistant\nlast\n"),
        (4, 1, 0, False, "\na\n"),
        (5, 1, 0, False, "user\\\n<\\|im_end|>\n\n"),
        (None, 2, 2, True, "user\na\nassistant\n\n"),
    ]
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


def test_formatting_plan_has_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        format_conversations(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas", plan)
