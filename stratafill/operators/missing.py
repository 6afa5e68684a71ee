"""Detect, flag, filter and count missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import (
    Sentinels,
    is_floating,
    is_missing,
    is_sentinel,
    observed,
)


def missing_to_null(
    df: DataFrame, cols: ColumnNames | None = None, sentinels: Sentinels = ()
) -> DataFrame:
    """Replace NaN and sentinel values with NULL in ``cols`` (default: all floating-point columns)."""
    col_names = (
        [name for name in df.columns if is_floating(df, name)]
        if cols is None
        else as_list(cols)
    )
    return with_sql_columns(
        df, **{name: observed(df, name, sentinels) for name in col_names}
    )


def flag_missing(
    df: DataFrame, col: str, sentinels: Sentinels = (), name: str = "is_missing"
) -> DataFrame:
    """Add a flag that is true where ``col`` is missing."""
    return with_sql_columns(df, **{name: is_missing(df, col, sentinels)})


def classify_missing(df: DataFrame, col: str, sentinels: Sentinels) -> DataFrame:
    """Add ``value_kind`` ('null', 'nan', 'sentinel' or 'observed'), ``is_missing`` and ``clean_value``."""
    return with_sql_columns(
        df,
        value_kind=f"""CASE WHEN {quote_identifier(col)} IS NULL THEN 'null' WHEN {is_missing(df, col)} THEN 'nan'
                            WHEN {is_sentinel(col, sentinels)} THEN 'sentinel' ELSE 'observed' END""",
        is_missing=is_missing(df, col, sentinels),
        clean_value=observed(df, col, sentinels),
    )


def drop_incomplete(df: DataFrame, subset: ColumnNames | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (default: all columns). Sentinel values are kept."""
    col_names = df.columns if subset is None else as_list(subset)
    return df.filter(
        " AND ".join(["true", *(f"NOT {is_missing(df, name)}" for name in col_names)])
    )


def filter_sentinel(
    df: DataFrame, col: str, sentinels: Sentinels, keep: bool
) -> DataFrame:
    """Return rows where ``col`` is a sentinel if ``keep`` is true, otherwise all other rows, including NULL and NaN."""
    return df.filter(f"{'' if keep else 'NOT '}{is_sentinel(col, sentinels)}")


def split_sentinel(
    df: DataFrame, col: str, sentinels: Sentinels
) -> dict[str, DataFrame]:
    """Split ``df`` into 'sentinel' and 'other' DataFrames using ``filter_sentinel``. Every row is in exactly one."""
    return {
        "sentinel": filter_sentinel(df, col, sentinels, keep=True),
        "other": filter_sentinel(df, col, sentinels, keep=False),
    }


def filter_missing_below(
    df: DataFrame, col: str, other_col: str, threshold: float = 0.20
) -> DataFrame:
    """Return rows where ``col`` is missing and ``other_col`` is not NaN and is strictly below ``threshold``."""
    return df.filter(
        f"{is_missing(df, col)} AND {quote_identifier(other_col)} < {literal(threshold)}"
    )


def null_profile(
    df: DataFrame, cols: ColumnNames | None = None, by: ColumnNames = ()
) -> DataFrame:
    """Count NULL and NaN in every column in one pass.

    Returns ``by``, ``column_name``, ``n_rows``, ``n_missing``, ``n_present`` and ``has_missing``.
    """
    by = as_list(by)
    col_names = (
        [name for name in df.columns if name not in by]
        if cols is None
        else as_list(cols)
    )
    count_entries = ", ".join(
        f"{literal(name)}, count_if({is_missing(df, name)})" for name in col_names
    )
    wide_df = aggregate(df, by, n_rows="count(*)", _missing=f"map({count_entries})")
    long_df = wide_df.selectExpr("*", "explode(_missing) AS (column_name, n_missing)")
    return long_df.selectExpr(
        *quote_identifiers(by),
        "column_name",
        "n_rows",
        "n_missing",
        "n_rows - n_missing AS n_present",
        "n_missing > 0 AS has_missing",
    )


def with_missing_pattern(
    df: DataFrame, cols: Sequence[str], sentinels: Sentinels = ()
) -> DataFrame:
    """Add ``pattern``, with one character per column: '1' where it is missing and '0' where it is not."""
    flag_exprs = [f"if({is_missing(df, name, sentinels)}, '1', '0')" for name in cols]
    return with_sql_columns(df, pattern=f"concat({', '.join(flag_exprs)})")
