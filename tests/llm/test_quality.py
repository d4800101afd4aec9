import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from skyledger.llm.quality import (
    RULES,
    Cascade,
    RuleProfile,
    drop_rejected,
    apply_quality_rules,
    measure,
)
from skyledger.llm.queries import REPORTED_MEASURES
from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    add_conflicting_columns,
)

# Maps each rule to a text that fails only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_sentence(1, 49),
    "repeated_phrases": f"{generate_sentence(2, 13)} a {generate_sentence(2, 13)} {generate_sentence(3, 23)}",
    "repeated_lines": generate_sentence(4, 60)
    + "".join(f"\n{word}" for word in "xa xb xa xa xc xb xb xc xc xa".split()),
    "many_symbols": generate_sentence(5, 50) + "#" * 6,
    "few_letters": f"{generate_sentence(6, 39)} {' '.join(map(str, range(1000, 1011)))}",
    "shouting": generate_sentence(7, 50).upper(),
    "odd_word_length": " ".join(word * 4 for word in generate_sentence(8, 50).split()),
}
BORDERLINE_VALID_TEXTS = [
    generate_sentence(1, 50),
    f"{generate_sentence(2, 13)} a {generate_sentence(2, 13)} {generate_sentence(3, 25)}",
    generate_sentence(5, 50) + "#" * 5,
    f"{generate_sentence(6, 40)} {' '.join(map(str, range(1000, 1010)))}",
]


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é😀", "<#>", " ", " ", " ", " ", "\n", "\n", "\r", "\t", "\x0b"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(300)] + [
        None,
        "a a a a",
        generate_sentence(1, 100_000),
    ]
    metrics_df = measure(documents(spark, enumerate(texts)), REPORTED_MEASURES)
    expected = [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(metrics_df, "doc_id", *REPORTED_MEASURES) == expected


def test_each_rule_enforces_its_threshold(spark):
    result = apply_quality_rules(
        documents(
            spark, enumerate([*LOW_QUALITY_TEXTS.values(), *BORDERLINE_VALID_TEXTS])
        )
    )
    expected = [(name, False) for name in LOW_QUALITY_TEXTS] + [(None, True)] * len(
        BORDERLINE_VALID_TEXTS
    )
    assert [
        row[1:] for row in collect_sorted(result, "doc_id", "rejected_by", "kept")
    ] == expected


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100, "twin": 11, "cheap": 10, "idle": 5, "rare": 2}
    rejections = {
        frozenset(["cheap", "twin", "dear"]): 30,
        frozenset(["dear"]): 20,
        frozenset(["rare"]): 1,
    }
    assert RuleProfile(costs, rejections).best_order() == [
        "cheap",
        "rare",
        "dear",
        "idle",
        "twin",
    ]


def test_profile_reports_rule_costs_and_rejections(spark):
    docs_df = documents(
        spark,
        enumerate(
            generate_sentence(seed, 3000) + "#" * 400 * (seed < 30)
            for seed in range(40)
        ),
    )
    profile = Cascade(RULES).profile(docs_df)
    assert profile.rejections == {frozenset(["many_symbols"]): 30, frozenset(): 10}
    assert profile.costs["repeated_phrases"] > profile.costs["too_short"] > 0
    assert profile.best_order()[0] == "many_symbols"


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "too_short": RULES["too_short"],
        "divides": lambda metrics: metrics["n_symbols"] / metrics["n_words"] > 1,
    }
    assert collect_sorted(
        documents(spark, [(1, "")]), Cascade(rules).rejected_by()
    ) == [("too_short",)]


def test_handles_edge_case_rows(spark):
    valid_text = generate_sentence(1, 60)
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (3, valid_text), (3, valid_text), (None, valid_text)],
        )
    )
    result = apply_quality_rules(docs_df.withColumn("kept", lit("stale")))
    assert collect_sorted(result, "doc_id", "kept") == [
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (None, True),
    ]
    assert_conflicting_columns_unchanged(result)
    valid_df = drop_rejected(docs_df)
    assert valid_df.columns == docs_df.columns and collect_sorted(
        valid_df, "doc_id"
    ) == [(3,), (3,), (None,)]
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_filter_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        drop_rejected(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
