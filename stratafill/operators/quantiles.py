"""Exact medians with bounded memory per group, and approximate quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels, observed
from stratafill.operators.columnwise import ColumnValues
from stratafill.operators.skew import limit_sketch_partitions
from stratafill.session import HOT_GROUP_ROWS, limit, materialize

_BINS_PER_BRACKET = 4096


def exact_median(
    df: DataFrame,
    col: ColumnNames,
    sentinels: Sentinels = (),
    by: ColumnNames = (),
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Compute the count ``n`` and exact ``median`` of the valid values, averaging the middle two for an even count.

    For a list of columns, the result has one row per column, identified by ``column_name``.

    At most ``spark.stratafill.hotGroupRows`` values are collected per group. For larger groups, histograms
    first narrow a bracket around the median, by a factor of about 4,096 per pass and without shuffling the
    rows; values outside the bracket are only counted. Passing a known ``max_group_rows`` within that limit
    skips the scan for large groups.
    """
    values = ColumnValues(df, col, sentinels, by)
    max_rows = limit(df, HOT_GROUP_ROWS)
    brackets = (
        _find_median_brackets(values, max_rows) if max_group_rows > max_rows else None
    )
    if brackets is None:
        rows = with_sql_columns(
            values.rows(), _lo="NULL", _hi="NULL", _below="0L", _above="0L"
        )
    else:
        candidates = values.rows(brackets).filter(
            "_lo IS NULL OR (_inside > 0 AND _value BETWEEN _lo AND _hi)"
        )
        rows = candidates.unionByName(brackets, allowMissingColumns=True)
    groups = aggregate(
        rows,
        values.keys,
        _sorted="sort_array(collect_list(_value))",
        _settled="max(if(_lo = _hi, _lo, _lo / 2 + _hi / 2))",
        _skipped="coalesce(max(_below), 0)",
        n="count(_value) + coalesce(max(_below + _above), 0)",
    )
    lower, upper = (
        f"get(_sorted, int({rank} - _skipped))" for rank in ("(n - 1) DIV 2", "n DIV 2")
    )
    return groups.selectExpr(
        *values.labels(),
        "n",
        f"coalesce({lower} / 2 + {upper} / 2, _settled) AS median",
    )


def _find_median_brackets(values: ColumnValues, max_rows: int) -> DataFrame | None:
    """Return each large group's median bounds and the counts below, inside and above them, or None if no group is large."""
    exceeds_limit = f"_inside > {max_rows}"
    initial_exprs = {
        "_lo": "min(_value)",
        "_hi": "max(_value)",
        "_below": "0L",
        "_inside": "count(_value)",
        "_above": "0L",
    }
    brackets = materialize(
        aggregate(values.rows(), values.keys, **initial_exprs).filter(exceeds_limit)
    )
    if brackets.isEmpty():
        return None
    while True:
        candidates = values.rows(brackets.filter(exceeds_limit), "inner").filter(
            "_value BETWEEN _lo AND _hi"
        )
        brackets = materialize(
            _narrow_brackets(candidates, values.keys).unionByName(
                brackets.filter(f"NOT {exceeds_limit}")
            )
        )
        if brackets.filter(exceeds_limit).isEmpty():
            return brackets


def _narrow_brackets(candidates: DataFrame, by: list[str]) -> DataFrame:
    """Split each bracket into equal-width bins and keep the bin that contains the median."""
    # Each endpoint gets its own bin, so every pass makes progress regardless of the distribution.
    binned = with_sql_columns(
        candidates,
        _slice=f"""CASE WHEN _value = _lo THEN -1 WHEN _value = _hi THEN {_BINS_PER_BRACKET + 1}
                        ELSE floor(nanvl((_value - _lo) / (_hi - _lo), 0D) * {_BINS_PER_BRACKET}) END""",
    )
    histogram = aggregate(
        binned,
        [*by, "_slice"],
        _n="count(*)",
        _least="min(_value)",
        _greatest="max(_value)",
        _skipped="first(_below)",
        _all="first(_below) + first(_inside) + first(_above)",
    )
    partition_clause = f"PARTITION BY {', '.join(quote_identifiers(by))}"
    cumulative = with_sql_columns(
        histogram,
        _through=f"_skipped + sum(_n) OVER ({partition_clause} ORDER BY _slice)",
    )
    median_bins = cumulative.filter(
        "_through >= (_all + 1) DIV 2 AND _through - _n <= _all DIV 2"
    )
    # The median is resolved if its bin has one distinct value, or the middle two values are one bin's max and the next's min.
    is_unresolved = "count(*) = 1 AND min(_least) < max(_greatest)"
    return aggregate(
        median_bins,
        by,
        _lo=f"if({is_unresolved}, min(_least), min(_greatest))",
        _hi=f"if({is_unresolved}, max(_greatest), max(_least))",
        _below=f"if({is_unresolved}, min(_through - _n), min(_through))",
        _inside=f"if({is_unresolved}, sum(_n), 0)",
        _above="max(_all) - min(_through)",
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy that keeps the relative rank error within half of ``rank_error``."""
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1.")
    return math.ceil(2 / rank_error)


def approx_quantiles(
    df: DataFrame,
    cols: ColumnNames,
    percents: Sequence[float],
    rank_error: float = 0.001,
    sentinels: Sentinels = (),
) -> DataFrame:
    """Return the exact count ``n`` and an ``estimate`` within ``rank_error`` * n ranks per ``column_name`` and ``percent``.

    All columns are sketched in one pass, and every estimate is an actual value from its column.
    """
    fractions = literal([percent / 100 for percent in percents])

    def sketch_expr(name: str) -> str:
        value_expr = f"double({observed(df, name, sentinels)})"
        estimates_expr = f"percentile_approx({value_expr}, {fractions}, {sketch_accuracy(rank_error)})"
        return f"named_struct('column_name', {literal(name)}, 'n', count({value_expr}), 'estimates', {estimates_expr})"

    sketches = aggregate(
        limit_sketch_partitions(df),
        (),
        sketches=f"array({', '.join(sketch_expr(name) for name in as_list(cols))})",
    )
    return (
        sketches.selectExpr("inline(sketches)")
        .selectExpr("*", f"posexplode({literal(percents)}) AS (place, percent)")
        .selectExpr("column_name", "percent", "n", "estimates[place] AS estimate")
    )
