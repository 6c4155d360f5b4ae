"""Fixed-effects least squares (one intercept per group), computed from a single aggregation.

Demeaning within each group eliminates the intercepts, so the fit depends on the data only through sums of
cross-products. Spark aggregates these, leaving a linear system with one equation per term.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

# Terms are considered collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_LIMIT = 1e-10
# Below this, confidence intervals based on the normal approximation would be too narrow.
MIN_DEGREES_OF_FREEDOM = 30


@dataclass(frozen=True, eq=False)
class ScatterMatrix:
    """Within-group sums of squares and cross-products, over ``rows`` rows in ``groups`` groups."""

    names: tuple[str, ...]
    matrix: np.ndarray
    rows: int
    groups: int

    def determines(self, terms: Sequence[str]) -> bool:
        """Return whether the least-squares solution for ``terms`` is unique."""
        correlations, _ = self._correlations(terms)
        return bool(np.linalg.eigvalsh(correlations)[0] > COLLINEARITY_LIMIT)

    def coefficients(self, terms: Sequence[str], outcome: str) -> dict[str, float]:
        """Return the least-squares coefficients, using the minimum-norm solution if they are not unique."""
        correlations, scales = self._correlations(terms)
        outcome_products = (
            self.matrix[self._places(terms), self.names.index(outcome)] / scales
        )
        scaled_coefficients = (
            np.linalg.pinv(
                correlations, COLLINEARITY_LIMIT / len(terms), hermitian=True
            )
            @ outcome_products
        )
        return dict(zip(terms, (scaled_coefficients / scales).tolist()))

    def covariance(
        self, terms: Sequence[str], outcome: str
    ) -> dict[tuple[str, str], float] | None:
        """Return pairwise covariances of the :meth:`coefficients`, or None if there are too few degrees of freedom."""
        degrees_of_freedom = self.rows - self.groups - len(terms)
        if degrees_of_freedom < MIN_DEGREES_OF_FREEDOM:
            return None
        outcome_products = self.matrix[self.names.index(outcome)]
        explained_ss = outcome_products[self._places(terms)] @ list(
            self.coefficients(terms, outcome).values()
        )
        residual_variance = max(
            (outcome_products[self.names.index(outcome)] - explained_ss)
            / degrees_of_freedom,
            COLLINEARITY_LIMIT,
        )
        # Regularize so that unidentified coefficients get a very large variance; a pseudo-inverse would give them zero.
        correlations, scales = self._correlations(terms)
        inverse = np.linalg.inv(
            correlations + COLLINEARITY_LIMIT * np.identity(len(terms))
        ) / np.outer(scales, scales)
        return dict(
            zip(product(terms, terms), (residual_variance * inverse).ravel().tolist())
        )

    def _correlations(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        cross_products = self.matrix[np.ix_(self._places(terms), self._places(terms))]
        scales = np.sqrt(
            np.where(cross_products.diagonal() > 0, cross_products.diagonal(), np.inf)
        )
        return cross_products / np.outer(scales, scales), scales

    def _places(self, terms: Sequence[str]) -> list[int]:
        return [self.names.index(term) for term in terms]


def compute_within_group_scatter(
    df: DataFrame, group_column: str, variables: Mapping[str, str]
) -> ScatterMatrix:
    """Compute the scatter matrix of ``variables`` (name to SQL expression), demeaned by ``group_column``."""
    indices = range(len(variables))
    index_pairs = list(combinations_with_replacement(indices, 2))
    values = df.selectExpr(
        group_column,
        *(f"double({sql}) AS v{i}" for i, sql in enumerate(variables.values())),
    )
    group_sums = values.groupBy(group_column).agg(
        count("*").alias("n"),
        *(expr(f"sum(v{i}) AS s{i}") for i in indices),
        *(expr(f"sum(v{i} * v{j}) AS p{i}_{j}") for i, j in index_pairs),
    )
    centered_exprs = (f"sum(p{i}_{j} - s{i} * (s{j} / n))" for i, j in index_pairs)
    row_count, group_count, *totals = group_sums.selectExpr(
        "sum(n)", "count(*)", *centered_exprs
    ).first()
    matrix = np.zeros((len(variables), len(variables)))
    for (i, j), total in zip(index_pairs, totals):
        matrix[i, j] = matrix[j, i] = total or 0
    return ScatterMatrix(tuple(variables), matrix, row_count or 0, group_count)
