"""Global or grouped summary statistics for a column that may contain sentinel values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.functions.missing import Sentinels, is_sentinel, observed
from stratafill.functions.statistics import clamped_mean, sum_of_squares
from stratafill.operators.joins import lookup_join


def mean_expr(
    df: DataFrame, col: str, sentinels: Sentinels, compat: bool = False
) -> str:
    """Return a SQL aggregate for the mean of the valid values.

    ``compat`` selects the original, biased mean, which includes sentinels in the numerator but not the denominator.
    """
    valid_expr = observed(df, col, sentinels)
    if not compat:
        return clamped_mean(valid_expr)
    biased_mean = f"try_divide(sum({observed(df, col)}), count({valid_expr}))"
    return f"if(any({is_sentinel(col, sentinels)}), {biased_mean}, {clamped_mean(valid_expr)})"


def stddev_expr(df: DataFrame, col: str, sentinels: Sentinels) -> str:
    """Return a SQL aggregate for the sample standard deviation (divisor n - 1) of the valid values."""
    valid_expr = observed(df, col, sentinels)
    return f"sqrt(try_divide({sum_of_squares(valid_expr)}, count({valid_expr}) - 1))"


def column_summary(
    df: DataFrame, col: str, sentinels: Sentinels = (), by: ColumnNames = ()
) -> DataFrame:
    """Compute counts and moments in one pass. ``raw_`` statistics include sentinels; ``mean`` and ``stddev`` do not."""
    raw_expr = observed(df, col)
    return aggregate(
        df,
        by,
        n_rows="count(*)",
        n_sentinel=f"count_if({is_sentinel(col, sentinels)})",
        raw_sum=f"sum({raw_expr})",
        raw_min=f"min({raw_expr})",
        raw_max=f"max({raw_expr})",
        n_valid=f"count({observed(df, col, sentinels)})",
        mean=mean_expr(df, col, sentinels),
        stddev=stddev_expr(df, col, sentinels),
        biased_mean=mean_expr(df, col, sentinels, compat=True),
    )


def sentinel_mean(
    df: DataFrame,
    col: str,
    sentinels: Sentinels,
    compat: bool = False,
    by: ColumnNames = (),
) -> DataFrame:
    """Compute the ``mean`` excluding sentinels or, with ``compat``, the original mean that includes them in the sum."""
    return aggregate(df, by, mean=mean_expr(df, col, sentinels, compat))


def sample_stddev(
    df: DataFrame, col: str, sentinels: Sentinels = (), by: ColumnNames = ()
) -> DataFrame:
    """Compute the sample ``stddev`` (divisor n - 1), which is NULL for fewer than two values."""
    return aggregate(df, by, stddev=stddev_expr(df, col, sentinels))


def count_flagged(df: DataFrame, flag_col: str, by: ColumnNames = ()) -> DataFrame:
    """Count the rows whose boolean or 0/1 flag is set, as ``n_flagged``."""
    return aggregate(
        df, by, n_flagged=f"count_if(boolean({quote_identifier(flag_col)}))"
    )


def flag_high(
    df: DataFrame,
    col: str,
    k: float = 1,
    center: float | None = None,
    sentinels: Sentinels = (),
    by: ColumnNames = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``threshold`` (``center`` plus ``k`` standard deviations) and an ``is_high`` flag for values above it.

    ``center`` defaults to the mean. A value must exceed the threshold by more than ``tolerance``.
    ``is_high`` is false, never NULL, for a missing value or an undefined threshold.
    """
    center_expr = mean_expr(df, col, sentinels) if center is None else literal(center)
    thresholds_df = aggregate(
        df,
        by,
        threshold=f"{center_expr} + {literal(k)} * {stddev_expr(df, col, sentinels)}",
    )
    excess = f"{observed(df, col, sentinels)} - threshold"
    return with_sql_columns(
        lookup_join(df, thresholds_df, by),
        is_high=f"coalesce({excess} > {literal(tolerance)}, false)",
    )
