"""Equal-width histograms as tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    with_sql_columns,
    literal,
    sql_literals,
    quote_identifier,
)
from stratafill.functions.missing import observed
from stratafill.functions.search import bucket_index
from stratafill.operators.columnwise import ColumnValues
from stratafill.session import materialize

_BISECT_ABOVE_BINS = 32


def panel_histograms(
    df: DataFrame, col: str, panel: str, bins: Mapping[str, int]
) -> DataFrame:
    """Compute a ``histogram`` per ``panel`` in two scans, for a few known panels with their own numbers of bins."""
    values = df.selectExpr(
        quote_identifier(panel), f"double({observed(df, col)}) AS _value"
    ).filter("_value IS NOT NULL")
    ranges = aggregate(
        values.filter(f"{quote_identifier(panel)} IN ({sql_literals(bins)})"),
        panel,
        lo="min(_value)",
        hi="max(_value)",
    )
    bin_structs = []
    for name, low, high in sorted(ranges.collect()):
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        edges = [
            *(low + index * ((high - low) / bins[name]) for index in range(bins[name])),
            high,
        ]
        for index, (lo, hi) in enumerate(pairwise(map(literal, edges))):
            upper_op = "<=" if index == bins[name] - 1 else "<"
            count_expr = f"count_if({quote_identifier(panel)} = {literal(name)} AND _value >= {lo} AND _value {upper_op} {hi})"
            bin_structs.append(
                f"struct({literal(name)}, {index}, {lo}, {hi}, {count_expr})"
            )
    bin_schema = f"struct<{quote_identifier(panel)}: string, bin: int, lo: double, hi: double, n: bigint>"
    counts = aggregate(
        values,
        (),
        cells=f"CAST(array({', '.join(bin_structs)}) AS array<{bin_schema}>)",
    )
    return counts.selectExpr("inline(cells)")


def histogram(
    df: DataFrame, col: ColumnNames, bins: int = 10, by: ColumnNames = ()
) -> DataFrame:
    """Count a column's values in equal-width bins from its minimum to its maximum, ignoring NULL and NaN.

    Returns ``by``, ``bin`` (zero-based), its edges ``lo`` and ``hi``, and ``n``, including empty bins. Bins are
    half-open, ``[lo, hi)``, except the last, which includes ``hi``. A constant column's range is padded by 0.5 on
    each side, and a group without values has no rows. A list of columns gives one histogram per ``column_name``.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    values = ColumnValues(df, col, (), by)
    padding = "if(min(_value) = max(_value), 0.5D, 0D)"
    ranges = aggregate(
        values.rows(),
        values.keys,
        _from=f"min(_value) - {padding}",
        _to=f"max(_value) + {padding}",
    )
    ranges = materialize(
        with_sql_columns(
            ranges.filter("_from IS NOT NULL"), _width=f"(_to - _from) / {bins}"
        )
    )

    def build_edge_expr(index: str) -> str:
        return f"(_from + {index} * _width)"

    # Compare against the edges: dividing by the width would round some values on an edge into the bin below.
    if bins > _BISECT_ABOVE_BINS:
        bin_expr = bucket_index("_value", bins - 1, build_edge_expr)
    else:
        branches = [
            f"WHEN _value < {build_edge_expr(str(index + 1))} THEN {index}"
            for index in range(bins)
        ]
        bin_expr = f"CASE {' '.join(branches)} ELSE {bins - 1} END"
    binned = with_sql_columns(
        values.rows(ranges).filter("_value IS NOT NULL"), bin=bin_expr
    ).drop("_from", "_to", "_width")
    all_bins = with_sql_columns(ranges, bin=f"explode(sequence(0, {bins - 1}))")
    edges = with_sql_columns(
        all_bins,
        lo=build_edge_expr("bin"),
        hi=f"if(bin = {bins - 1}, _to, {build_edge_expr('(bin + 1)')})",
    )
    combined = binned.unionByName(edges, allowMissingColumns=True)
    totals = aggregate(
        combined, [*values.keys, "bin"], lo="max(lo)", hi="max(hi)", n="count(_value)"
    )
    return totals.selectExpr(*values.labels(), "bin", "lo", "hi", "n")
