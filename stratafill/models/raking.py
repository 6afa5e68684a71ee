"""Raking: scaling survey weights until their margins match another survey's."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from stratafill.functions.expressions import with_sql_columns, literal
from stratafill.models.design import collect_summary
from stratafill.operators.joins import lookup_join
from stratafill.operators.linkage import (
    IS_LINKED,
    STRATUM,
    USABLE_WEIGHT,
    stratum_counts,
)
from stratafill.session import materialize

_SHARE_TOLERANCE = 1e-13
_MAX_SWEEPS = 100_000


def rake_weights(
    phone: DataFrame, interview: DataFrame, compat: bool = True
) -> DataFrame:
    """Return the phone rows that have a positive weight and a linked stratum, with their ``raked_weight``.

    Each weight is multiplied by one factor for its sex, one for its age band and one for its race, so that
    every level's share matches its share among the linked interviews. The total weight is unchanged.
    All rows in a stratum get the same factors, so the fit runs on stratum totals.
    """
    strata = materialize(
        stratum_counts(phone, interview, compat).filter(
            f"{IS_LINKED} AND n_weighted > 0"
        )
    )
    factors = _fit_factors(sorted(collect_summary(strata, "linked strata")))
    factor_exprs = [
        f"map_from_arrays({literal(level_factors.keys())}, {literal(level_factors.values())})[{key}]"
        for key, level_factors in factors.items()
        if level_factors
    ]
    stratum_factors = strata.selectExpr(
        *STRATUM, f"{' * '.join(factor_exprs) or '1D'} AS _factor"
    )
    linked = lookup_join(
        phone.filter(f"{USABLE_WEIGHT} IS NOT NULL"), stratum_factors, STRATUM, "inner"
    )
    return with_sql_columns(linked, raked_weight="llcpwt * _factor").drop("_factor")


def _fit_factors(strata: Sequence[Row]) -> dict[str, dict[float, float]]:
    """Compute the raking factors by iterative proportional fitting (Deming and Stephan, 1940)."""
    weights = np.array([stratum.weight for stratum in strata])
    interview_counts = np.array([stratum.n_interview for stratum in strata])
    shares = weights / weights.sum()
    target_shares = interview_counts / interview_counts.sum()
    margins = {
        key: np.unique([stratum[key] for stratum in strata], return_inverse=True)
        for key in STRATUM
    }
    factors = {key: np.ones(len(levels)) for key, (levels, _) in margins.items()}
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for key, (_, level_indices) in margins.items():
            adjustment = np.bincount(level_indices, target_shares) / np.bincount(
                level_indices, shares
            )
            factors[key] *= adjustment
            shares *= adjustment[level_indices]
            max_change = np.abs(adjustment - 1).max(initial=max_change)
        if max_change < _SHARE_TOLERANCE:
            return {
                key: dict(zip(levels, factors[key]))
                for key, (levels, _) in margins.items()
            }
    raise ArithmeticError(f"Raking did not settle in {_MAX_SWEEPS} sweeps.")
