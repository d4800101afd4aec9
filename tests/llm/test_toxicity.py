"""The insults and group names in this module are fictional test data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.factorization import FactorizationMachine, sigmoid
from skyledger.llm.toxicity import TrainingConfig, fit_toxicity
from tests.compare import collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    table,
    add_conflicting_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(max_terms=256, steps=600)


def labels(spark, rows):
    return table(spark, "doc_id long, toxic long", rows)


def score_texts(model, spark, texts):
    return np.array(
        [
            score
            for _, score in collect_sorted(
                model.score(documents(spark, enumerate(texts))), "doc_id", "score"
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_sentence(seed, 40) + " snargle" * (seed % 5 == 0)
        for seed in range(400)
    ]
    docs_df = documents(
        spark,
        [*enumerate(texts), (0, texts[0]), (400, None), (401, ""), (None, "snargle")],
    )
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    label_rows += [(0, 0), (1, None), (None, 1), (400, 0), (401, 0), (999, 1)]
    return fit_toxicity(
        add_conflicting_columns(docs_df),
        labels(spark, label_rows).withColumn("text", lit("clash")),
        FAST_TRAINING_CONFIG,
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(-0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    active_features = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5]]
    interactions = fm.factors @ fm.factors.T
    expected = [
        -0.5 + fm.weights[row].sum() + sum(map(interactions.item, combinations(row, 2)))
        for row in active_features
    ]
    row_indices, feature_indices = np.array(
        [(i, feature) for i, row in enumerate(active_features) for feature in row]
    ).T
    assert fm.probabilities(row_indices, feature_indices, 4) == pytest.approx(
        sigmoid(np.array(expected))
    )


def test_learns_feature_interactions_that_linear_model_cannot(spark):
    # Each adjective is toxic with one group and non-toxic with the other.
    rng = random.Random(2)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        f"{generate_sentence(n, 8)} {['grubby', 'sly'][w]} {['quorls', 'yerks'][g]}"
        for n, (w, g) in enumerate(pairs)
    ]
    is_toxic = np.array([word == group for word, group in pairs])
    training_data = documents(spark, enumerate(texts[:900])), labels(
        spark, enumerate(map(int, is_toxic[:900]))
    )

    def compute_holdout_accuracy(rank):
        fitted_model = fit_toxicity(
            *training_data, TrainingConfig(max_terms=256, rank=rank)
        )
        return np.mean(
            (score_texts(fitted_model, spark, texts[900:]) >= 0.7) == is_toxic[900:]
        )

    assert compute_holdout_accuracy(rank=8) > 0.97
    assert compute_holdout_accuracy(rank=0) < 0.8


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_text = generate_sentence("unseen", 50_000)
    clean_score, toxic_score = score_texts(
        model, spark, [clean_text, f"{clean_text} SNARGLE!"]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_handles_edge_case_rows(spark, model):
    scored_df = model.score(
        add_conflicting_columns(
            documents(spark, [(1, None), (2, ""), (None, "snargle"), (None, "snargle")])
        )
    )
    null_score, empty_score, toxic_score, duplicate_score = (
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    )
    assert (
        0 <= null_score == empty_score < 0.3
        and 0.7 < toxic_score == duplicate_score <= 1
    )
    assert_conflicting_columns_unchanged(scored_df)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.3)]
)
def test_fits_with_empty_or_all_negative_labels(spark, marks, low, high):
    fitted_model = fit_toxicity(
        documents(spark, [(1, "one two"), (2, "two three")]),
        labels(spark, marks),
        FAST_TRAINING_CONFIG,
    )
    assert all(
        low <= score <= high
        for score in score_texts(fitted_model, spark, ["two", "else"])
    )
