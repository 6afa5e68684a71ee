"""Filling and describing the gaps in ordered series.

Series are partitioned by ``keys`` and sorted by ``order``. Fills never cross series boundaries. ``drop_copies``
deduplicates rows on ``keys`` and ``order``. Every operator here runs on ``scan_series``, so a single
series may be as large as the cluster can hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels
from stratafill.operators.missing import missing_to_null
from stratafill.operators.reshape import to_long
from stratafill.operators.series import (
    POSITION,
    WindowFunction,
    next_value,
    next_position,
    previous_value,
    previous_position,
    scan_series,
)


class _NeighbourColumns(NamedTuple):
    """SQL for a column, and the names of the helper columns that describe its previous and next observations."""

    value: str
    before: str
    before_position: str
    before_order: str
    after: str
    after_position: str
    after_order: str

    def looks(self, order: str) -> dict[str, WindowFunction]:
        is_observed = f"{self.value} IS NOT NULL"
        observed_order = f"if({is_observed}, {quote_identifier(order)}, NULL)"
        return {
            self.before: previous_value(self.value),
            self.before_position: previous_position(is_observed),
            self.before_order: previous_value(observed_order),
            self.after: next_value(self.value),
            self.after_position: next_position(is_observed),
            self.after_order: next_value(observed_order),
        }

    @property
    def span(self) -> str:
        return f"({self.after_position} - {self.before_position})"

    @property
    def on_line(self) -> str:
        slope = f"({self.after} - {self.before}) / {self.span}"
        return f"({self.before} + {slope} * ({POSITION} - {self.before_position}))"


def _with_neighbours(
    df: DataFrame,
    col: ColumnNames,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels,
    drop_copies: bool,
    store_blocks: bool = False,
) -> tuple[DataFrame, dict[str, _NeighbourColumns]]:
    """Add each row's previous and next observations. The optimizer prunes window columns that are not selected."""
    neighbours = {
        name: _NeighbourColumns(
            quote_identifier(name),
            *(f"_{field}_{index}" for field in _NeighbourColumns._fields[1:]),
        )
        for index, name in enumerate(as_list(col))
    }
    window_functions = {
        name: func
        for cols in neighbours.values()
        for name, func in cols.looks(as_list(order)[0]).items()
    }
    cleaned = missing_to_null(df, col, sentinels)
    return (
        scan_series(
            cleaned,
            keys,
            order,
            window_functions,
            drop_copies=drop_copies,
            store_blocks=store_blocks,
        ),
        neighbours,
    )


def _select_output(
    scanned: DataFrame, df: DataFrame, exprs: Mapping[str, str]
) -> DataFrame:
    """Apply ``exprs`` and select the columns of ``df`` followed by the new ones, dropping the helper columns."""
    return with_sql_columns(scanned, **exprs).select(
        *quote_identifiers(dict.fromkeys([*df.columns, *exprs]))
    )


def _carried_fill_exprs(
    col: str, order: ColumnNames, value: str, position: str, source: str, trace: bool
) -> dict[str, str]:
    quoted_col = quote_identifier(col)
    exprs = {col: f"coalesce({quoted_col}, {value})"}
    if trace:
        exprs[f"{col}_source"] = (
            f"nvl2({quoted_col}, {quote_identifier(as_list(order)[0])}, {source})"
        )
        exprs[f"{col}_distance"] = (
            f"nvl2({quoted_col}, 0L, abs({POSITION} - {position}))"
        )
    return exprs


def fill_forward(
    df: DataFrame,
    col: ColumnNames,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
    trace: bool = False,
) -> DataFrame:
    """Carry each column's last observation forward; a leading gap stays NULL.

    ``trace`` adds ``<col>_source``, the source row's value in the first ``order`` column, and
    ``<col>_distance``, the distance in rows from the source row.
    """
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    exprs = {}
    for name, cols in neighbours.items():
        exprs |= _carried_fill_exprs(
            name, order, cols.before, cols.before_position, cols.before_order, trace
        )
    return _select_output(scanned, df, exprs)


def fill_backward(
    df: DataFrame,
    col: ColumnNames,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
    trace: bool = False,
) -> DataFrame:
    """Carry each column's next observation backward; a trailing gap stays NULL. See ``fill_forward``."""
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    exprs = {}
    for name, cols in neighbours.items():
        exprs |= _carried_fill_exprs(
            name, order, cols.after, cols.after_position, cols.after_order, trace
        )
    return _select_output(scanned, df, exprs)


def fill_forward_backward(
    df: DataFrame,
    col: ColumnNames,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Fill forward, then fill a leading gap backward. Only a series without any observation stays NULL."""
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    exprs = {
        name: f"coalesce({cols.value}, {cols.before}, {cols.after})"
        for name, cols in neighbours.items()
    }
    return _select_output(scanned, df, exprs)


def interpolate_linear(
    df: DataFrame,
    col: ColumnNames,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
    store_blocks: bool = False,
) -> DataFrame:
    """Interpolate linearly by row position. A leading gap stays NULL and a trailing gap repeats the last value.

    ``store_blocks`` saves a pass over a table with long series whose other columns are kept; see ``scan_series``.
    """
    scanned, neighbours = _with_neighbours(
        df, col, keys, order, sentinels, drop_copies, store_blocks
    )
    exprs = {
        name: f"coalesce({cols.value}, {cols.on_line}, {cols.before})"
        for name, cols in neighbours.items()
    }
    return _select_output(scanned, df, exprs)


def bridge_short_gaps(
    df: DataFrame,
    col: str,
    keys: ColumnNames,
    order: ColumnNames,
    max_gap: int,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Interpolate only inner gaps of at most ``max_gap`` rows.

    Adds ``status``: 'observed', 'filled' or 'unfilled'.
    """
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    cols = neighbours[col]
    is_short = f"{cols.span} <= {max_gap + 1}"
    status = f"CASE WHEN {cols.value} IS NOT NULL THEN 'observed' WHEN {is_short} THEN 'filled' ELSE 'unfilled' END"
    return _select_output(
        scanned,
        df,
        {
            col: f"coalesce({cols.value}, if({is_short}, {cols.on_line}, NULL))",
            "status": status,
        },
    )


def compare_gap_fills(
    df: DataFrame,
    col: str,
    keys: ColumnNames,
    order: ColumnNames,
    compat: bool = True,
    drop_copies: bool = False,
) -> DataFrame:
    """Return each row's ``position`` and ``raw`` value with its ``forward``, ``backward`` and ``linear`` fills.

    With ``compat``, as in the original analysis, the backward fill runs on the forward fill's result and
    so differs from it only in a leading gap.
    """
    scanned, neighbours = _with_neighbours(df, col, keys, order, (), drop_copies)
    cols = neighbours[col]
    forward_expr = f"coalesce({cols.value}, {cols.before})"
    return scanned.selectExpr(
        *quote_identifiers([*as_list(keys), *as_list(order)]),
        f"{POSITION} AS position",
        f"{cols.value} AS raw",
        f"{forward_expr} AS forward",
        f"coalesce({forward_expr if compat else cols.value}, {cols.after}) AS backward",
        f"coalesce({cols.value}, {cols.on_line}, {cols.before}) AS linear",
    )


def find_gap_runs(
    df: DataFrame,
    col: str,
    keys: ColumnNames,
    order: str,
    measures: Mapping[str, str] | None = None,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows where ``col`` is missing.

    The columns are ``keys``, ``first_<order>``, ``last_<order>``, ``n_readings``, ``gap_kind`` ('leading', 'inner',
    'trailing' or 'whole') and those in ``measures``, which maps names to SQL aggregates over a run's rows.
    """
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    cols = neighbours[col]
    bounds = {
        f"first_{order}": f"min({quote_identifier(order)})",
        f"last_{order}": f"max({quote_identifier(order)})",
    }
    runs = aggregate(
        scanned.filter(f"{cols.value} IS NULL"),
        [*as_list(keys), cols.before_order, cols.after_order],
        **bounds,
        n_readings="count(*)",
        gap_kind=f"""CASE WHEN {cols.before_order} IS NULL THEN nvl2({cols.after_order}, 'leading', 'whole')
                          ELSE nvl2({cols.after_order}, 'inner', 'trailing') END""",
        **(measures or {}),
    )
    return runs.drop(cols.before_order, cols.after_order)


def evaluate_gap_fills(
    df: DataFrame,
    col: str,
    keys: ColumnNames,
    order: ColumnNames,
    sentinels: Sentinels = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Compute the leave-one-out errors of the forward, backward and linear fills on interior observations.

    Returns one row per ``method`` and ``setting``. The setting is 'adjacent' if both immediate neighbours are
    observed, otherwise 'beside_gap'.
    """
    scanned, neighbours = _with_neighbours(df, col, keys, order, sentinels, drop_copies)
    cols = neighbours[col]
    trials = with_sql_columns(
        scanned.filter(f"{cols.value} IS NOT NULL AND {cols.span} IS NOT NULL"),
        setting=f"if({cols.span} = 2, 'adjacent', 'beside_gap')",
    )
    predictions = {
        "forward": cols.before,
        "backward": cols.after,
        "linear": cols.on_line,
    }
    errors = {
        method: f"abs(double({prediction}) - {cols.value})"
        for method, prediction in predictions.items()
    }
    return aggregate(
        to_long(trials, errors, keep=["setting"], label="method", value="error"),
        ["method", "setting"],
        n_trials="count(*)",
        mean_abs_error="avg(error)",
        root_mean_square_error="sqrt(avg(error * error))",
        max_abs_error="max(error)",
    )
