"""Helpers for building Spark SQL expression strings.

A SQL string reaches the JVM in one call, whereas the same expression built from Column objects takes several
calls per operator. Escape caller-supplied names with ``quote_identifier`` and values with ``literal``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from numbers import Integral, Real

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, colons and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def literal(value: object) -> str:
    """Format None, a boolean, a number, a string or a nested sequence of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"({int(value)})"
    if isinstance(value, Real):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        # The parser would expand ${name} as a variable, even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, Iterable):
        return f"array({sql_literals(value)})"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}.")


def sql_literals(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals, e.g. for an ``IN`` list."""
    return ", ".join(literal(value) for value in values)


def with_sql_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
        if exprs
        else df
    )


def aggregate(df: DataFrame, by: ColumnNames, /, **exprs: str) -> DataFrame:
    """Compute the named SQL aggregates for each ``by`` group, or globally if ``by`` is empty."""
    columns = [
        F.expr(f"{expr} AS {quote_identifier(name)}") for name, expr in exprs.items()
    ]
    return df.groupBy(*quote_identifiers(as_list(by))).agg(*columns)
