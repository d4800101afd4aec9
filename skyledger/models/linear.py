"""Least-squares regression in a single aggregation. Only the small Gram matrix is collected to the driver."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_RIDGE_PENALTY = 1.0


def compute_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of the SQL expressions in ``terms`` by summing their pairwise products over ``df``."""
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.selectExpr(*(f"sum({terms[i]} * {terms[j]})" for i, j in pairs)).first()
    matrix = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        matrix[i, j] = matrix[j, i] = value or 0.0
    return matrix


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Regress ``target`` on non-null ``features`` with an intercept and return the prediction as a column.

    A small ridge penalty keeps the system solvable when there are few rows or a feature is constant.
    """
    terms = ["1d", *features]
    gram = compute_gram_matrix(df, [*terms, target])
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), gram[:-1, -1]
    )
    return weighted_sum(terms, weights)


def weighted_sum(terms: Sequence[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the SQL expressions in ``terms``.

    Weights are rounded to six decimals for reproducibility, since floating-point sums vary slightly between runs.
    """
    return expr(
        " + ".join(f"{term} * {weight:.6f}d" for term, weight in zip(terms, weights))
        or "0d"
    )
