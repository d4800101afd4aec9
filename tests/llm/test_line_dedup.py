import random

import pytest

from skyledger.llm.line_dedup import MinRunLength, deduplicate_line_runs
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    add_conflicting_columns,
)


def deduplicate_brute_force(texts, min_run_length):
    """Enumerate all runs of non-blank lines and delete repeats that meet the line or character threshold."""
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        deleted = set()
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                run = tuple(line for _, line in non_blank_lines[start:end])
                if run in seen and (
                    len(run) >= min_run_length.lines
                    or sum(map(len, run)) >= min_run_length.chars
                ):
                    deleted.update(
                        range(
                            non_blank_lines[start][0], non_blank_lines[end - 1][0] + 1
                        )
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        ), len(deleted)


@pytest.mark.parametrize(
    "least", [MinRunLength(3, 30), MinRunLength(1, 1), MinRunLength(5, 45)]
)
def test_deduplication_matches_brute_force(spark, least):
    rng = random.Random(least.lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "e",
        "é" * 14,
        "g" * 16,
        "h" * 29,
        "i" * 30,
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(120)]
    result = deduplicate_line_runs(
        documents(spark, enumerate(texts)).repartition(5), least
    )
    assert collect_sorted(result) == sort_rows(deduplicate_brute_force(texts, least))


def test_removes_entire_duplicate_run_and_preserves_surrounding_lines(spark):
    run = [f"line {line_no}" for line_no in range(40)]
    texts = [
        ["one", *run, "two"],
        ["three", "", *run[5:20], "", *run[20:], "", "four"],
        ["five", *run[:2], "six"],
    ]
    result = deduplicate_line_runs(documents(spark, enumerate(map("\n".join, texts))))
    assert collect_sorted(result) == [
        (0, "\n".join(texts[0]), 0),
        (1, "three\n\n\nfour", 36),
        (2, "\n".join(texts[2]), 0),
    ]


def test_deduplicates_single_lines_of_at_least_200_characters(spark):
    result = deduplicate_line_runs(
        documents(spark, enumerate(["a" * 199, "b" * 200] * 2))
    )
    assert collect_sorted(result, "doc_id", "n_deleted_lines") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_handles_edge_case_rows(spark):
    passage = generate_sentence(1, 60)
    other_passage = generate_sentence(2, 60)
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (None, passage),
        (7, passage),
        (7, passage),
        (1, None),
        (2, ""),
        (3, f"{long_text}\n{long_text}"),
    ]
    rows += [(5, f"{other_passage}\nx"), (5, f"{other_passage}\ny")]
    result = deduplicate_line_runs(add_conflicting_columns(documents(spark, rows)))
    actual = collect_sorted(result, "doc_id", "text", "n_deleted_lines")
    assert [row for row in actual if row[0] != 5] == [
        (1, None, 0),
        (2, "", 0),
        (3, long_text, 30_000),
        (7, passage, 0),
        (7, passage, 0),
        (None, "", 1),
    ]
    assert sorted(row[2] for row in actual if row[0] == 5) == [0, 1]
    assert_conflicting_columns_unchanged(result)


def test_handles_empty_table(spark):
    assert deduplicate_line_runs(documents(spark, [])).isEmpty()
