"""SQL expression builders for test statistics and tail probabilities.

Spark SQL has no t or chi-square distribution. The incomplete beta and gamma functions come from Apache
Commons Math, which ships with Spark, so p-values are computed in the JVM like everything else.
"""

from __future__ import annotations

from typing import NamedTuple

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Doubles start to underflow not far below this, so smaller probabilities are reported as 0.
MIN_P_VALUE = 1e-300
# Above this threshold the incomplete beta function is less accurate than Hill's (1970) normalizing transform of t.
_LARGE_DOF = 1_000_000


class SampleStats(NamedTuple):
    """SQL expressions for a sample's size, mean and sum of squared deviations from the mean."""

    n: str
    mean: str
    squares: str


def _jvm_probability(java_class: str, method: str, *arguments: str) -> str:
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    call = f"double(reflect('{_SPECIAL_FUNCTIONS_PACKAGE}.{java_class}', '{method}', {double_args}))"
    return f"coalesce(nullif(greatest({call}, {MIN_P_VALUE}), {MIN_P_VALUE}), 0D)"


def t_p_value(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of Student's t."""
    p_value = _jvm_probability(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t} * {t})", f"{dof} / 2", "0.5"
    )
    normal_approx = chi_square_p_value(
        f"(({dof} - 0.5D) * log1p({t} * {t} / {dof}))", "1"
    )
    return f"CASE WHEN {dof} > {_LARGE_DOF} THEN {normal_approx} WHEN {t} IS NOT NULL AND {dof} > 0 THEN {p_value} END"


def chi_square_p_value(chi2: str, dof: str) -> str:
    """Return SQL for the upper-tail chi-square p-value; 1 for zero degrees of freedom."""
    p_value = _jvm_probability(
        "Gamma", "regularizedGammaQ", f"{dof} / 2", f"{chi2} / 2"
    )
    return f"CASE WHEN {chi2} IS NULL THEN NULL WHEN {dof} = 0 THEN 1D WHEN {dof} > 0 THEN {p_value} END"


def pooled_t(a: SampleStats, b: SampleStats) -> str:
    """Return SQL for the pooled two-sample t statistic; NULL if either sample is empty or both have zero variance."""
    variance = f"try_divide({a.squares} + {b.squares}, {a.n} + {b.n} - 2)"
    standard_error = f"sqrt({variance} * (try_divide(1, {a.n}) + try_divide(1, {b.n})))"
    return f"try_divide({a.mean} - {b.mean}, {standard_error})"


def yates_chi_square(n: str, n_a: str, n_b: str, n_both: str) -> str:
    """Return SQL for the Yates-corrected chi-square of a 2x2 contingency table; NULL if either variable is constant."""
    corrected_deviation = (
        f"greatest(abs({n_both} - try_divide(double({n_a}) * {n_b}, {n})) - 0.5D, 0D)"
    )
    marginal_product = f"double({n_a}) * ({n} - {n_a}) * {n_b} * ({n} - {n_b})"
    return (
        f"try_divide(pow({corrected_deviation}, 2) * pow({n}, 3), {marginal_product})"
    )


def clamped_mean(value: str) -> str:
    """Return a SQL aggregate for the mean, clamped to the value range so that it is exact for constant input."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def sum_of_squares(value: str) -> str:
    """Return a SQL aggregate for the sum of squared deviations from the mean; exactly 0 for constant input."""
    return f"if(min({value}) = max({value}), 0D, var_pop({value}) * count({value}))"


def wilson_interval(proportion: str, trials: str, z: float) -> tuple[str, str]:
    """Return SQL for the lower and upper bounds of the Wilson score interval, without continuity correction."""
    z2 = f"{z * z!r}D"
    centre = f"{proportion} + {z2} / (2 * {trials})"
    margin = f"sqrt({z2} * ({proportion} * (1 - {proportion}) + {z2} / (4 * {trials})) / {trials})"
    scale = f"(1 + {z2} / {trials})"
    return (
        f"if({proportion} = 0, 0D, ({centre} - {margin}) / {scale})",
        f"if({proportion} = 1, 1D, ({centre} + {margin}) / {scale})",
    )
