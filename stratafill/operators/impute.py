"""Impute missing values with a global or per-group statistic.

Each operator replaces the missing values in ``col`` (one or more columns) and leaves other columns unchanged.
Values stay NULL in groups with no valid value. NULL in a ``by`` column is treated as a separate group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.draws import uniform
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels, observed
from stratafill.operators.joins import lookup_join
from stratafill.operators.quantiles import exact_median, sketch_accuracy
from stratafill.operators.skew import limit_sketch_partitions
from stratafill.operators.summary import mean_expr


def impute_mean(
    df: DataFrame,
    col: ColumnNames,
    sentinels: Sentinels = (),
    compat: bool = False,
    by: ColumnNames = (),
) -> DataFrame:
    """Impute with the mean. ``compat`` reproduces the original mean, whose sum includes the sentinels."""
    fill_exprs = {
        _fill_name(name): mean_expr(df, name, sentinels, compat)
        for name in as_list(col)
    }
    return _apply_fills(df, col, sentinels, by, aggregate(df, by, **fill_exprs))


def impute_median(
    df: DataFrame, col: ColumnNames, sentinels: Sentinels = (), by: ColumnNames = ()
) -> DataFrame:
    """Impute with the exact median. ``df`` is scanned several times, so materialize it if it is expensive to compute."""
    cols, by = as_list(col), as_list(by)
    medians = exact_median(df, cols, sentinels, by)
    fill_exprs = {
        _fill_name(name): f"max(median) FILTER (WHERE column_name = {literal(name)})"
        for name in cols
    }
    return _apply_fills(df, cols, sentinels, by, aggregate(medians, by, **fill_exprs))


def impute_approx_median(
    df: DataFrame,
    col: str,
    sentinels: Sentinels = (),
    by: ColumnNames = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Impute with a single-pass approximate median, accurate to within ``rank_error``, and add ``n_valid``."""
    value_expr = observed(df, col, sentinels)
    fill_exprs = {
        _fill_name(
            col
        ): f"percentile_approx({value_expr}, 0.5, {sketch_accuracy(rank_error)})"
    }
    return _apply_fills(
        df,
        col,
        sentinels,
        by,
        aggregate(
            limit_sketch_partitions(df),
            by,
            n_valid=f"count({value_expr})",
            **fill_exprs,
        ),
    )


def impute_random(
    df: DataFrame,
    col: str,
    sentinels: Sentinels,
    seed: int,
    compat: bool = False,
    by: ColumnNames = (),
) -> DataFrame:
    """Impute each group with one seeded uniform draw from its range, and add ``range_lo`` and ``range_hi``.

    With ``compat`` the range includes the sentinels, as in the original implementation, so imputed values can be negative.
    """
    value_expr = observed(df, col, () if compat else sentinels)
    fill_exprs = {
        _fill_name(col): point_in_range_expr(
            value_expr, uniform(seed, literal(col), *quote_identifiers(as_list(by)))
        )
    }
    ranges = aggregate(
        df,
        by,
        range_lo=f"min({value_expr})",
        range_hi=f"max({value_expr})",
        **fill_exprs,
    )
    return _apply_fills(df, col, sentinels, by, ranges)


def point_in_range_expr(value: str, fraction: str) -> str:
    """Build a SQL aggregate that linearly interpolates between the min and max of ``value`` at ``fraction``."""
    return f"(min({value}) + (max({value}) - min({value})) * {fraction})"


def _fill_name(col: str) -> str:
    return f"_fill_{col}"


def _apply_fills(
    df: DataFrame,
    col: ColumnNames,
    sentinels: Sentinels,
    by: ColumnNames,
    fill_values: DataFrame,
) -> DataFrame:
    cols = as_list(col)
    fill_cols = [_fill_name(name) for name in cols]
    imputed_exprs = {
        name: f"coalesce({observed(df, name, sentinels)}, {fill_col})"
        for name, fill_col in zip(cols, quote_identifiers(fill_cols))
    }
    return with_sql_columns(lookup_join(df, fill_values, by), **imputed_exprs).drop(
        *fill_cols
    )
