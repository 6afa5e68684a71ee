"""Encode columns as design matrix terms and aggregate their cross-products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.operators.joins import collect_if_small
from stratafill.operators.reshape import to_long
from stratafill.session import SUMMARY_ROWS, limit

DEFAULT_LEVEL_TERMS = 24
_MASK_BITS = 63


def collect_summary(summary_df: DataFrame, row_description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising ValueError if it exceeds the configured row limit."""
    max_rows = limit(summary_df, SUMMARY_ROWS)
    rows = collect_if_small(summary_df, max_rows)
    if rows is None:
        raise ValueError(
            f"There are more than {max_rows} {row_description}. If that is meant, raise {SUMMARY_ROWS}."
        )
    return rows


@dataclass(frozen=True)
class Numeric:
    """A numeric column, encoded as a z-score."""

    name: str
    n_observed: int
    n_missing: int
    mean: float
    scale: float
    least: float
    greatest: float

    @property
    def encoded(self) -> str:
        return self.standardize(quote_identifier(self.name))

    def standardize(self, value: str) -> str:
        return f"(({value} - {literal(self.mean)}) / {literal(self.scale)})"

    def decode(self, code: str) -> str:
        return f"({code} * {literal(self.scale)} + {literal(self.mean)})"

    def terms(self, code: str) -> list[str]:
        return [f"coalesce({code}, 0D)"]


@dataclass(frozen=True)
class Categorical:
    """A categorical column, encoded as a class index. Class 0, the most frequent level, is the reference.

    Each entry in ``levels`` has its own class. If ``has_rare`` is set, all remaining levels share one final class.
    """

    name: str
    n_observed: int
    n_missing: int
    levels: tuple[str, ...]
    has_rare: bool

    @property
    def encoded(self) -> str:
        position = f"nullif(array_position({self._listed}, string({quote_identifier(self.name)})), 0)"
        return f"nvl2({quote_identifier(self.name)}, int(coalesce({position} - 1, {len(self.levels)})), NULL)"

    def decode(self, code: str) -> str:
        """Build SQL that maps a class index to its level, or to NULL for the rare class."""
        return f"get({self._listed}, {code})"

    def terms(self, code: str) -> list[str]:
        return [
            f"double({code} <=> {level})"
            for level in range(1, len(self.levels) + self.has_rare)
        ]

    @property
    def _listed(self) -> str:
        return f"CAST({literal(self.levels)} AS array<string>)"


Variable = Numeric | Categorical


def describe_variables(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], level_terms: int
) -> list[Variable]:
    """Compute the statistics needed to encode each column. Missing values must already be NULL.

    The ``level_terms`` most frequent levels of a categorical column each get a class; any others share one.
    """
    count_exprs = [
        f"array(count({name}), count_if({name} IS NULL))"
        for name in quote_identifiers([*numeric, *categorical])
    ]
    stat_exprs = [
        f"""array(coalesce(avg({name}), 0D), if(min({name}) < max({name}), stddev_pop({name}), 1D),
                  coalesce(min({name}), 0D), coalesce(max({name}), 0D))"""
        for name in quote_identifiers(numeric)
    ]
    col_counts, col_stats = df.selectExpr(
        f"array({', '.join(count_exprs)})", f"array({', '.join(stat_exprs)})"
    ).first()
    variables = [
        Numeric(name, *counts, *stats)
        for name, counts, stats in zip(numeric, col_counts, col_stats)
    ]

    top_levels = (
        _most_frequent_levels(df, categorical, level_terms) if categorical else []
    )
    for name, (n_observed, n_missing) in zip(categorical, col_counts[len(numeric) :]):
        level_counts = {row.level: row.n for row in top_levels if row.name == name}
        variables.append(
            Categorical(
                name,
                n_observed,
                n_missing,
                tuple(level_counts),
                sum(level_counts.values()) < n_observed,
            )
        )
    return variables


def _most_frequent_levels(
    df: DataFrame, cols: Sequence[str], max_levels: int
) -> list[Row]:
    long_df = to_long(
        df,
        {name: f"string({quote_identifier(name)})" for name in cols},
        label="name",
        value="level",
    )
    counts_df = aggregate(
        long_df.filter("level IS NOT NULL"), ["name", "level"], n="count(*)"
    )
    ranked_df = with_sql_columns(
        counts_df, rank="row_number() OVER (PARTITION BY name ORDER BY n DESC, level)"
    )
    return sorted(
        collect_summary(ranked_df.filter(f"rank <= {max_levels}"), "levels"),
        key=lambda row: row.rank,
    )


def missing_mask(exprs: Sequence[str]) -> str:
    """Build SQL for a bitmask whose bit i is set when the i-th expression is NULL."""
    if len(exprs) > _MASK_BITS:
        raise ValueError(f"This model takes at most {_MASK_BITS} columns.")
    return " | ".join(
        ["0", *(f"if({expr} IS NULL, {1 << bit}, 0)" for bit, expr in enumerate(exprs))]
    )


def with_terms(df: DataFrame, terms: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a column for each term and return the DataFrame with the new column names."""
    names = [f"_term_{index}" for index in range(len(terms))]
    return (
        with_sql_columns(
            df, **{name: f"double({term})" for name, term in zip(names, terms)}
        ),
        names,
    )


def product_sums(columns: Sequence[str], weight: str | None = None) -> str:
    """Build SQL that aggregates the upper triangle of X'WX, in the order ``unpack_symmetric`` expects."""
    factor = f"{weight} * " if weight else ""
    pairs = zip(*np.triu_indices(len(columns)))
    return f"array({', '.join(f'sum({factor}{columns[i]} * {columns[j]})' for i, j in pairs)})"


def unpack_symmetric(upper_triangle: Sequence[float | None], size: int) -> np.ndarray:
    """Build a symmetric matrix from its flattened upper triangle, treating NULL as 0."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = [value or 0.0 for value in upper_triangle]
    return matrix + np.triu(matrix, 1).T


def cross_products(
    df: DataFrame, terms: Sequence[str], group_cols: ColumnNames
) -> dict[tuple, np.ndarray]:
    """Compute the Gram matrix X'X of the terms for each group in one pass. The number of groups must be small."""
    terms_df, term_cols = with_terms(df, terms)
    sums_df = aggregate(terms_df, group_cols, _sums=product_sums(term_cols)).select(
        *quote_identifiers(as_list(group_cols)), "_sums"
    )
    return {
        tuple(row[:-1]): unpack_symmetric(row[-1], len(terms))
        for row in collect_summary(sums_df, "groups")
    }


def linear(terms: Sequence[str], coefficients: Sequence[str]) -> str:
    """Build SQL for the dot product of terms and coefficients, both given as SQL expressions."""
    return (
        "("
        + " + ".join(
            f"{term} * {coefficient}" for term, coefficient in zip(terms, coefficients)
        )
        + ")"
    )
