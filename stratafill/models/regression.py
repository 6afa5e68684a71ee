"""Imputation by linear regression on incomplete predictors, with out-of-fold predictions for every row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from stratafill.functions.draws import random_bits
from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.models.design import (
    DEFAULT_LEVEL_TERMS,
    cross_products,
    describe_variables,
    linear,
    missing_mask,
)

# Keeps the normal equations solvable when a predictor is constant in the training rows.
_MIN_RIDGE = 1e-12


def impute_by_regression(
    df: DataFrame,
    col: str,
    row_id: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    folds: int = 10,
    seed: int = 42,
    level_terms: int = DEFAULT_LEVEL_TERMS,
    max_patterns: int = 256,
) -> DataFrame:
    """Impute ``col`` by regression, adding ``predicted`` and ``filled``. Missing values must already be NULL.

    Rows are split into folds, and each fold is predicted from the others only, so comparing ``predicted``
    with the observed values estimates the imputation error. A row is predicted from its non-null numeric
    columns, by a model fitted to all training rows where at least those are observed. All models are derived
    from the cross-products per fold and missingness pattern, computed in one pass. Every possible pattern needs
    a model, so more than ``max_patterns`` of them raises ``ValueError``. Predictions are clipped to the
    target's range in the training folds. See ``describe_variables`` for ``level_terms``.
    """
    if 2 ** len(numeric) > max_patterns:
        raise ValueError(
            f"{len(numeric)} numeric predictors need max_patterns of {2 ** len(numeric)}."
        )
    target = quote_identifier(col)
    with_folds = with_sql_columns(
        df,
        _fold=f"int(pmod({random_bits(seed, quote_identifier(row_id))}, {folds}))",
        _mask=missing_mask(quote_identifiers(numeric)),
    )
    labelled = with_folds.filter(f"{target} IS NOT NULL")
    variables = describe_variables(labelled, numeric, categorical, level_terms)
    terms = [
        "1D",
        *(term for variable in variables for term in variable.terms(variable.encoded)),
    ]
    gram_matrices = cross_products(labelled, [*terms, target], ["_fold", "_mask"])
    fold_ranges = aggregate(
        labelled, "_fold", low=f"double(min({target}))", high=f"double(max({target}))"
    ).collect()

    def get_training_range(fold: int) -> list[float | None]:
        training_bounds = [
            value
            for other_fold, *bounds in fold_ranges
            if other_fold != fold
            for value in bounds
        ]
        return [min(training_bounds, default=None), max(training_bounds, default=None)]

    def fit(fold: int, mask: int) -> list[float | None]:
        training = {
            key: matrix
            for key, matrix in sorted(gram_matrices.items())
            if key[0] != fold
        }
        if not training:
            return [None] * len(terms)
        usable = [
            matrix
            for (_, training_mask), matrix in training.items()
            if training_mask & ~mask == 0
        ]
        if not usable:
            return fit(fold, 2 ** len(numeric) - 1)
        # The numeric terms follow the intercept, in the order of the mask's bits.
        missing_terms = {1 + bit for bit in range(len(numeric)) if mask & (1 << bit)}
        return _fit_least_squares(
            sum(usable),
            [term for term in range(len(terms)) if term not in missing_terms],
            len(numeric),
        )

    models = literal(
        [
            [fit(fold, mask) for mask in range(2 ** len(numeric))]
            for fold in range(folds)
        ]
    )
    prediction = linear(terms, [f"_model[{index}]" for index in range(len(terms))])
    with_model = with_sql_columns(
        with_folds,
        _model=f"{models}[_fold][_mask]",
        _range=f"{literal(map(get_training_range, range(folds)))}[_fold]",
    )
    predicted = with_sql_columns(
        with_model, predicted=f"least(greatest({prediction}, _range[0]), _range[1])"
    )
    return predicted.selectExpr(
        *quote_identifiers(df.columns),
        "predicted",
        f"coalesce({quote_identifier(col)}, predicted) AS filled",
    )


def _fit_least_squares(
    gram_matrix: np.ndarray, active_terms: list[int], n_numeric: int
) -> list[float]:
    """Regress the last term on ``active_terms``. All other terms get a coefficient of 0.

    A numeric term's ridge penalty is its training variance, so it has the weight of one row regardless of scale.
    """
    variances = (
        np.diag(gram_matrix) / gram_matrix[0, 0]
        - (gram_matrix[0] / gram_matrix[0, 0]) ** 2
    )
    ridge = np.diag(
        [
            0.0,
            *(
                max(variances[term], _MIN_RIDGE) if term <= n_numeric else 1.0
                for term in active_terms[1:]
            ),
        ]
    )
    coefficients = np.zeros(len(gram_matrix) - 1)
    coefficients[active_terms] = np.linalg.lstsq(
        gram_matrix[np.ix_(active_terms, active_terms)] + ridge,
        gram_matrix[active_terms, -1],
    )[0]
    return coefficients.tolist()
