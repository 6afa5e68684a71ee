"""Logistic regression of diabetes on sex, age band and race. Interviews are aggregated into at most 156 strata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    sql_literals,
)
from stratafill.functions.recodes import LAST_AGE_BAND
from stratafill.models.design import collect_summary
from stratafill.models.logistic import fit_grouped_logistic, probability
from stratafill.operators.linkage import STRATUM, harmonize_survey
from stratafill.operators.prevalence import DIMENSIONS
from stratafill.operators.reshape import literal_rows

CODES = {
    "sex": range(1, 3),
    "ageg5yr": range(1, LAST_AGE_BAND + 1),
    "imprace": range(1, 7),
}
BASE_LEVELS = {"sex": 1, "ageg5yr": 7, "imprace": 1}

_HAS_VALID_CODES = " AND ".join(
    f"{column} IN ({sql_literals(codes)})" for column, codes in CODES.items()
)
_RISK_RIDGE = 0.1


def odds_ratios(
    interview_df: DataFrame, compat: bool = True, ridge: float = 1.0
) -> DataFrame:
    """Return ``n``, ``cases`` and the adjusted ``odds_ratio`` for each ``dimension`` and non-reference ``level``.

    ``ridge`` penalizes every coefficient except the intercept, which keeps coefficients finite for levels with
    no cases. The ratios are NULL if all interviews have the same outcome.
    """
    cells, n, cases = _count_cells(interview_df, compat)
    terms = [
        (column, level)
        for column in DIMENSIONS.values()
        for level in sorted({cell[column] for cell in cells} - {BASE_LEVELS[column]})
    ]
    design = _design_matrix(cells, terms)
    ratios = [None] * len(terms)
    if 0 < cases.sum() < n.sum():
        ratios = np.exp(
            fit_grouped_logistic(
                design, n, cases, np.array([0.0] + [ridge] * len(terms))
            )
        )[1:]
    dimension_by_column = {column: name for name, column in DIMENSIONS.items()}
    rows = [
        (dimension_by_column[column], level, n @ has_level, cases @ has_level, ratio)
        for (column, level), has_level, ratio in zip(terms, design.T[1:], ratios)
    ]
    return literal_rows(
        interview_df.sparkSession,
        rows,
        "dimension string, level int, n bigint, cases bigint, odds_ratio double",
    )


def score_risk(
    phone_df: DataFrame, interview_df: DataFrame, compat: bool = True
) -> DataFrame:
    """Fit a diabetes model on the interviews and add ``scorable`` and the predicted ``risk`` to every phone row.

    Effects are additive on the log-odds scale, so strata with no interviews can still be scored. Rows with
    invalid codes are not scorable.
    """
    cells, n, cases = _count_cells(interview_df, compat)
    terms = [
        term
        for column, codes in CODES.items()
        for term in product([column], codes)
        if term not in BASE_LEVELS.items()
    ]
    intercept, *effects = fit_grouped_logistic(
        _design_matrix(cells, terms), n, cases, np.full(len(terms) + 1, _RISK_RIDGE)
    )
    effect_by_term = dict(zip(terms, effects))
    effect_exprs = [
        f"element_at({literal([effect_by_term.get((column, code), 0.0) for code in codes])}, int({column}))"
        for column, codes in CODES.items()
    ]
    flagged_df = with_sql_columns(
        phone_df, scorable=f"coalesce({_HAS_VALID_CODES}, false)"
    )
    return with_sql_columns(
        flagged_df,
        risk=f"if(scorable, {probability(' + '.join([literal(intercept), *effect_exprs]))}, NULL)",
    )


def _count_cells(
    interview_df: DataFrame, compat: bool
) -> tuple[list[Row], np.ndarray, np.ndarray]:
    valid_df = harmonize_survey(interview_df, compat).filter(_HAS_VALID_CODES)
    cells = sorted(
        collect_summary(
            aggregate(valid_df, STRATUM, n="count(*)", cases="sum(is_diabetic)"),
            "strata",
        )
    )
    return (
        cells,
        np.array([cell.n for cell in cells]),
        np.array([cell.cases for cell in cells]),
    )


def _design_matrix(
    cells: Sequence[Mapping[str, int]], terms: Sequence[tuple[str, int]]
) -> np.ndarray:
    rows = [[1, *(cell[column] == level for column, level in terms)] for cell in cells]
    return np.array(rows, dtype=np.int64).reshape(len(cells), len(terms) + 1)
