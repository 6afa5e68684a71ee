"""Student's t-test, grouped 2x2 chi-square tests, and false discovery rate control."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import observed
from stratafill.functions.statistics import (
    SampleStats,
    chi_square_p_value,
    pooled_t,
    clamped_mean,
    sum_of_squares,
    t_p_value,
    yates_chi_square,
)
from stratafill.operators.joins import with_scalars
from stratafill.operators.series import POSITION, min_before, scan_series
from stratafill.session import materialize

# A t-statistic below this magnitude is floating-point noise between equal means.
_NEGLIGIBLE_T = 1e-9


def t_test(
    a_df: DataFrame, a_col: str, b_df: DataFrame, b_col: str, by: ColumnNames = ()
) -> DataFrame:
    """Run a two-sided, pooled-variance t-test on two independent samples; see ``t_test_columns``."""
    group_cols = quote_identifiers(as_list(by))
    a_values_df = a_df.selectExpr(*group_cols, f"{quote_identifier(a_col)} AS _a")
    b_values_df = b_df.selectExpr(*group_cols, f"{quote_identifier(b_col)} AS _b")
    return t_test_columns(
        a_values_df.unionByName(b_values_df, allowMissingColumns=True), "_a", "_b", by
    )


def t_test_columns(
    df: DataFrame, a_col: str, b_col: str, by: ColumnNames = ()
) -> DataFrame:
    """Run a t-test on two columns in a single pass, treating them as independent samples.

    Returns ``by``, ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``t``, ``dof`` and ``p_value``. ``t`` is positive
    when the first mean is greater. The last three are NULL if either sample is empty or both have zero variance.
    """
    a_expr = observed(df, a_col)
    b_expr = observed(df, b_col)
    moments_df = aggregate(
        df,
        by,
        n_a=f"count({a_expr})",
        n_b=f"count({b_expr})",
        mean_a=clamped_mean(a_expr),
        mean_b=clamped_mean(b_expr),
        _squares_a=sum_of_squares(a_expr),
        _squares_b=sum_of_squares(b_expr),
    )
    t_stat = pooled_t(
        SampleStats("n_a", "mean_a", "_squares_a"),
        SampleStats("n_b", "mean_b", "_squares_b"),
    )
    stats_df = with_sql_columns(
        moments_df,
        t=f"if(abs({t_stat}) < {_NEGLIGIBLE_T}, 0D, {t_stat})",
        dof=f"nvl2({t_stat}, n_a + n_b - 2, NULL)",
    )
    return with_sql_columns(stats_df, p_value=t_p_value("t", "dof")).drop(
        "_squares_a", "_squares_b"
    )


def two_by_two_tests(
    df: DataFrame, a_col: str, b_col: str, by: ColumnNames, weight: str | None = None
) -> DataFrame:
    """Test two boolean columns for independence per group, with a single shuffle for any number of groups.

    Returns ``by``, ``n``, ``n_a``, ``n_b``, ``n_both``, and Yates' ``chi2`` with its ``p_value``, which are
    NULL where either column is constant. ``weight`` names the count column for pre-aggregated input.
    """
    conditions = {
        "n": "true",
        "n_a": quote_identifier(a_col),
        "n_b": quote_identifier(b_col),
        "n_both": f"{quote_identifier(a_col)} AND {quote_identifier(b_col)}",
    }
    weight_expr = quote_identifier(weight) if weight else "1"
    counts_df = aggregate(
        df,
        by,
        **{
            name: f"sum(if({condition}, {weight_expr}, 0))"
            for name, condition in conditions.items()
        },
    )
    stats_df = with_sql_columns(
        counts_df, chi2=yates_chi_square("n", "n_a", "n_b", "n_both")
    )
    return with_sql_columns(stats_df, p_value=chi_square_p_value("chi2", "1"))


def adjust_p_values(
    tests_df: DataFrame, key: ColumnNames, p_col: str = "p_value"
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``, computed over all tests with a p-value. ``key`` identifies a test.

    The tests form one series sorted by descending p-value, so ranking is distributed across tasks as for any
    long series. Among tied p-values, the first gets the highest rank and the others inherit its q-value.
    """
    tests_df = materialize(tests_df)
    p_col = quote_identifier(p_col)
    with_count_df = with_scalars(
        tests_df, tests_df.selectExpr(f"count({p_col}) AS _tests")
    )
    keyed_df = with_sql_columns(
        with_count_df, _untested=f"{p_col} IS NULL", _descending=f"-{p_col}"
    )
    scaled_p = f"{p_col} * _tests / nullif(_tests - {POSITION}, 0)"
    ranked_df = scan_series(
        keyed_df,
        "_untested",
        ["_descending", *as_list(key)],
        {},
        {"_least": min_before(scaled_p)},
    )
    return ranked_df.selectExpr(
        *quote_identifiers(tests_df.columns), f"least({scaled_p}, _least) AS q_value"
    )
