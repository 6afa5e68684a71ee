"""Multivariate normal estimation from incomplete data, and Little's missing completely at random (MCAR) test.

Rows with the same missingness pattern are summarized by their count, mean and covariance. These are
sufficient statistics, so the data is read once regardless of the number of EM iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    quote_identifier,
)
from stratafill.functions.statistics import chi_square_p_value
from stratafill.models.design import (
    collect_summary,
    missing_mask,
    unpack_symmetric,
    with_terms,
)
from stratafill.operators.missing import missing_to_null
from stratafill.operators.reshape import literal_rows

_TOLERANCE = 1e-13
_MAX_ITERATIONS = 50_000
_SINGULARITY_THRESHOLD = 1e-11


class _MissingnessPattern(NamedTuple):
    """Statistics of the rows with exactly the ``observed`` variables. Moments of missing variables are 0."""

    observed: np.ndarray
    n: int
    mean: np.ndarray
    covariance: np.ndarray


class IncompleteNormal:
    """Maximum-likelihood normal fit to the rows with any of ``cols`` observed. NULL and NaN count as missing.

    ``mean`` and ``covariance`` are None when the likelihood has no unique maximum.
    """

    def __init__(self, df: DataFrame, cols: Sequence[str]) -> None:
        self._spark = df.sparkSession
        self.cols = list(cols)
        self._patterns = _summarize_patterns(missing_to_null(df, cols), cols)
        self.n = sum(pattern.n for pattern in self._patterns)
        self.mean = self.covariance = None
        if _has_unique_maximum(self._patterns, len(cols)):
            self.mean, self.covariance = _expectation_maximization(self._patterns)

    def moments(self) -> DataFrame:
        """Return ``n``, ``mean_a`` and ``covariance`` for each ordered pair of ``variable_a`` and ``variable_b``."""
        rows = [
            (
                a,
                b,
                self.n,
                *(
                    (None, None)
                    if self.mean is None
                    else (self.mean[i], self.covariance[i, j])
                ),
            )
            for (i, a), (j, b) in product(enumerate(self.cols), repeat=2)
        ]
        return literal_rows(
            self._spark,
            rows,
            "variable_a string, variable_b string, n bigint, mean_a double, covariance double",
        )

    def little_test(self) -> DataFrame:
        """Run Little's (1988) MCAR test of whether the means differ significantly between missingness patterns."""
        statistic = None
        if self.mean is not None:
            statistic = 0.0
            for observed, n, mean, _ in self._patterns:
                difference = (mean - self.mean)[observed]
                statistic += (
                    n
                    * difference
                    @ np.linalg.solve(
                        self.covariance[np.ix_(observed, observed)], difference
                    )
                )
        dof = sum(int(pattern.observed.sum()) for pattern in self._patterns) - len(
            self.cols
        )
        result = literal_rows(
            self._spark,
            [(self.n, len(self._patterns), statistic, dof)],
            "n bigint, n_patterns int, statistic double, dof int",
        )
        return with_sql_columns(result, p_value=chi_square_p_value("statistic", "dof"))


def _summarize_patterns(
    df: DataFrame, cols: Sequence[str]
) -> list[_MissingnessPattern]:
    design, term_cols = with_terms(df, [quote_identifier(name) for name in cols])
    summaries = aggregate(
        with_sql_columns(
            design.filter(f"coalesce({', '.join(term_cols)}) IS NOT NULL"),
            _mask=missing_mask(term_cols),
        ),
        "_mask",
        n="count(*)",
        means=f"array({', '.join(f'avg({name})' for name in term_cols)})",
        covariances=f"array({', '.join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(term_cols, 2))})",
    )
    return [
        _MissingnessPattern(
            np.array([mean is not None for mean in means]),
            n,
            np.array([mean or 0.0 for mean in means]),
            unpack_symmetric(covariances, len(cols)),
        )
        for _, n, means, covariances in sorted(
            collect_summary(summaries, "patterns of missing values")
        )
    ]


def _pool_moments(
    patterns: Sequence[_MissingnessPattern],
) -> tuple[np.ndarray, np.ndarray]:
    counts = [pattern.n for pattern in patterns]
    mean = np.average([pattern.mean for pattern in patterns], axis=0, weights=counts)
    second_moments = [
        pattern.covariance + np.outer(pattern.mean - mean, pattern.mean - mean)
        for pattern in patterns
    ]
    return mean, np.average(second_moments, axis=0, weights=counts)


def _has_unique_maximum(patterns: Sequence[_MissingnessPattern], n_vars: int) -> bool:
    """Check whether the likelihood has a unique maximum.

    A covariance is unidentifiable if its two variables are never observed together, and an exact linear
    dependence makes the likelihood unbounded.
    """
    co_observed = sum(
        (np.outer(pattern.observed, pattern.observed) for pattern in patterns),
        np.zeros((n_vars, n_vars)),
    )
    return bool(co_observed.all()) and not any(
        _has_linear_dependence(patterns, pattern.observed) for pattern in patterns
    )


def _has_linear_dependence(
    patterns: Sequence[_MissingnessPattern], variable_mask: np.ndarray
) -> bool:
    """Check whether a subset of the selected variables is linearly dependent over that subset's complete cases."""
    mean, covariance = _pool_moments(
        [pattern for pattern in patterns if pattern.observed[variable_mask].all()]
    )
    mean = mean[variable_mask]
    covariance = covariance[np.ix_(variable_mask, variable_mask)]
    stddev = np.sqrt(np.diag(covariance))
    scale = np.where(stddev > _SINGULARITY_THRESHOLD * np.abs(mean), stddev, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    dependent_mask = variable_mask.copy()
    dependent_mask[variable_mask] = (
        eigenvectors[:, eigenvalues < _SINGULARITY_THRESHOLD] ** 2
    ).sum(axis=1) > _SINGULARITY_THRESHOLD
    if not dependent_mask.any():
        return False
    # A dependence among fewer variables must also hold in the additional rows where that subset is observed.
    return bool((dependent_mask == variable_mask).all()) or _has_linear_dependence(
        patterns, dependent_mask
    )


def _expected_moments(
    pattern: _MissingnessPattern, mean: np.ndarray, covariance: np.ndarray
) -> _MissingnessPattern:
    """Return the pattern's expected moments for all variables, given the observed ones (the E-step)."""
    observed = pattern.observed
    block = np.ix_(observed, observed)
    slopes = np.linalg.solve(covariance[block], covariance[observed]).T
    return pattern._replace(
        mean=mean + slopes @ (pattern.mean - mean)[observed],
        covariance=covariance
        + slopes @ (pattern.covariance[block] - covariance[block]) @ slopes.T,
    )


def _expectation_maximization(
    patterns: Sequence[_MissingnessPattern],
) -> tuple[np.ndarray, np.ndarray]:
    n_vars = len(patterns[0].observed)
    observed_moments = [
        _pool_moments([pattern for pattern in patterns if pattern.observed[index]])
        for index in range(n_vars)
    ]
    mean = np.array(
        [moments[0][index] for index, moments in enumerate(observed_moments)]
    )
    scale = np.sqrt(
        [moments[1][index, index] for index, moments in enumerate(observed_moments)]
    )
    # Standardize so that a single tolerance applies to all variables.
    cov_scale = np.outer(scale, scale)
    standardized = [
        p._replace(mean=(p.mean - mean) / scale, covariance=p.covariance / cov_scale)
        for p in patterns
    ]
    mu, sigma = np.zeros(n_vars), np.eye(n_vars)
    for _ in range(_MAX_ITERATIONS):
        new_mu, new_sigma = _pool_moments(
            [_expected_moments(pattern, mu, sigma) for pattern in standardized]
        )
        max_change = max(np.abs(new_mu - mu).max(), np.abs(new_sigma - sigma).max())
        mu, sigma = new_mu, (new_sigma + new_sigma.T) / 2
        if max_change < _TOLERANCE * sigma.max():
            return mean + mu * scale, sigma * cov_scale
    raise ArithmeticError(
        f"The estimates did not settle in {_MAX_ITERATIONS} iterations."
    )
