"""Quadratic risk w'Mw of share vectors, as plain column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_position

# The fixed symmetric risk matrix, rows and columns in the order of the
# assets priced 27, 64, 41 and 52. It has no unit diagonal and is not
# positive semi-definite, so a risk can be negative.
RISK_MATRIX = (
    (0.448, 0.177, 0.0, 0.017),
    (0.177, 0.393, 0.177, 0.237),
    (0.0, 0.177, 0.237, 0.06),
    (0.017, 0.237, 0.06, 0.19),
)


def quadratic_risk(weights: list[Column], matrix=RISK_MATRIX) -> Column:
    """sum_i sum_j M[i][j] * w_i * w_j, unrolled into one expression.

    Only the shape of the matrix is checked; it is neither normalised nor
    factorised."""
    n = len(weights)
    if len(matrix) != n or any(len(row) != n for row in matrix):
        raise ValueError("the matrix must be square with one row per weight")
    terms = []
    for i in range(n):
        inner = None
        for j in range(n):
            term = F.lit(float(matrix[i][j])) * weights[j]
            inner = term if inner is None else inner + term
        terms.append(inner * weights[i])
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def rank_by_risk(df: DataFrame, cols: list[str], risk: str = "risk", name: str = "rank") -> DataFrame:
    """Rows ordered by ascending risk, ties by the vector, numbered 1..n."""
    return global_position(df, [F.col(risk), *[F.col(c) for c in cols]], name)
