"""Shared definition of a missing value: NULL, NaN or a caller-specified sentinel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from stratafill.functions.expressions import sql_literals, quote_identifier

Sentinels = Sequence[float | str]

# The study's tables use this value to encode "unknown".
DEFAULT_SENTINELS = (-1.0,)


def require_columns(
    df: DataFrame, required: Sequence[str], source: str = "The table"
) -> DataFrame:
    """Return ``df``, or raise ValueError listing all missing required columns."""
    missing_columns = [name for name in required if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{source} lacks the required columns {missing_columns}; it has {df.columns}."
        )
    return df


def is_floating(df: DataFrame, col: str) -> bool:
    """Return whether the column has a floating-point type and can therefore hold NaN."""
    return isinstance(
        require_columns(df, [col]).schema[col].dataType, (DoubleType, FloatType)
    )


def is_sentinel(col: str, sentinels: Sentinels) -> str:
    """Return a SQL predicate that is true for sentinels and false for anything else, including NULL."""
    return (
        f"({quote_identifier(col)} IS NOT NULL AND {quote_identifier(col)} IN ({sql_literals(sentinels)}))"
        if sentinels
        else "false"
    )


def is_missing(df: DataFrame, col: str, sentinels: Sentinels = ()) -> str:
    """Return a SQL predicate that is true for missing values and never evaluates to NULL."""
    is_nan = f"isnan({quote_identifier(col)})" if is_floating(df, col) else "false"
    return f"({quote_identifier(col)} IS NULL OR {is_nan} OR {is_sentinel(col, sentinels)})"


def observed(df: DataFrame, col: str, sentinels: Sentinels = ()) -> str:
    """Return SQL that normalizes all missing values in the column to NULL.

    Spark orders NaN above all numbers and propagates it through sums, so apply this before any
    comparison or aggregation.
    """
    if not sentinels and not is_floating(df, col):
        return quote_identifier(col)
    return f"if({is_missing(df, col, sentinels)}, NULL, {quote_identifier(col)})"
