"""Inverse propensity weighting to adjust for nonresponse."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.models.design import (
    DEFAULT_LEVEL_TERMS,
    describe_variables,
    linear,
    product_sums,
    unpack_symmetric,
    with_terms,
)
from stratafill.models.logistic import MAX_LOG_ODDS, minimize, probability

_RIDGE = 1.0
# Newton's method converges quadratically, so the error after the last step is far below this tolerance.
_TOLERANCE = 1e-2


def response_weights(
    df: DataFrame,
    col: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    level_terms: int = DEFAULT_LEVEL_TERMS,
) -> DataFrame:
    """Add ``responded`` (``col`` is not NULL), its ``propensity`` and each respondent's inverse propensity ``weight``.

    The propensity is a logistic model of the predictors and their missingness indicators. Missing values must
    be NULL. The model is fitted by calibration (Tan, 2020) instead of maximum likelihood, so the weighted
    respondents reproduce the row count and every predictor's total even if the model is misspecified. Each Newton
    step runs one aggregation, and about four are needed. See ``describe_variables`` for ``level_terms``.
    """
    target, *predictors = describe_variables(
        df, [col, *numeric], categorical, level_terms
    )
    terms = [
        "1",
        *(term for variable in predictors for term in variable.terms(variable.encoded)),
        *(
            f"{quote_identifier(variable.name)} IS NULL"
            for variable in predictors
            if variable.n_missing
        ),
    ]
    design, term_cols = with_terms(
        with_sql_columns(df, responded=f"{quote_identifier(col)} IS NOT NULL"), terms
    )

    def build_log_odds_expr(beta: np.ndarray) -> str:
        return linear(term_cols, [literal(coefficient) for coefficient in beta])

    def compute_loss_and_derivatives(
        beta: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        # Each respondent represents itself plus exp(-log odds) nonrespondents.
        scored = with_sql_columns(design, _score=build_log_odds_expr(beta))
        loss, gradient, hessian = (
            with_sql_columns(
                scored,
                _others=f"if(responded, exp(least(-_score, {MAX_LOG_ODDS})), 0D)",
            )
            .selectExpr(
                "sum(if(responded, _others, _score))",
                f"array({', '.join(f'sum(if(responded, -_others, 1) * {column})' for column in term_cols)})",
                product_sums(term_cols, "_others"),
            )
            .first()
        )
        return loss, np.array(gradient), unpack_symmetric(hessian, len(term_cols))

    n_respondents = target.n_observed
    n_nonrespondents = target.n_missing
    beta = np.zeros(len(terms))
    beta[0] = np.log((n_respondents + 0.5) / (n_nonrespondents + 0.5))
    if n_respondents and n_nonrespondents:
        beta = minimize(
            compute_loss_and_derivatives,
            beta,
            np.array([0.0] + [_RIDGE] * (len(terms) - 1)),
            _TOLERANCE,
        )
    propensity = probability(build_log_odds_expr(beta)) if n_nonrespondents else "1D"
    scored = design.selectExpr(
        *quote_identifiers(df.columns), "responded", f"{propensity} AS propensity"
    )
    return with_sql_columns(scored, weight="if(responded, 1 / propensity, 0D)")
