"""Time series operators based on timestamps instead of row order. Timestamps have no time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafill.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute,
    minute_start,
    seconds_between,
)
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import observed
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import missing_to_null
from stratafill.operators.series import (
    TIED_ROWS,
    next_value,
    max_before,
    previous_value,
    scan_series,
)
from stratafill.operators.skew import find_split
from stratafill.session import materialize

_GRID_BLOCK_MINUTES = 7 * MINUTES_PER_DAY


def interpolate_in_time(
    df: DataFrame, col: str, keys: ColumnNames, time_col: str, row_id_col: str
) -> DataFrame:
    """Linearly interpolate missing values between the nearest observations in time, and add ``status``.

    Values with the same timestamp are averaged. Missing values before the first observation, after the last or
    without a timestamp stay 'unfilled'. Rows are deduplicated on ``keys`` and ``row_id_col``.
    """
    keys = as_list(keys)
    value = quote_identifier(col)
    timestamp = quote_identifier(time_col)
    prepared_df, mean_expr = missing_to_null(df, col), f"avg({value}) OVER {TIED_ROWS}"
    split = find_split(prepared_df, keys, time_col)
    if split.is_crowded:
        # A skewed timestamp has more rows than fit in one block. Pre-aggregate its mean, then split by row ID.
        skewed_df = prepared_df.filter(split.is_crowded).dropDuplicates(
            [*keys, row_id_col]
        )
        prepared_df = with_sql_columns(
            prepared_df,
            _part=f"if({split.is_crowded}, {quote_identifier(row_id_col)}, NULL)",
        )
        split = find_split(prepared_df, keys, [time_col, "_part"])
        prepared_df = lookup_join(
            prepared_df,
            aggregate(skewed_df, [*keys, time_col], _mean=f"avg({value})"),
            [*keys, time_col],
        )
        mean_expr = f"coalesce(_mean, {mean_expr})"

    observed_value, observed_time = (
        f"if({value} IS NULL OR {timestamp} IS NULL, NULL, {expr})"
        for expr in (mean_expr, timestamp)
    )
    window_exprs = {
        "_y0": previous_value(observed_value),
        "_t0": previous_value(observed_time),
        "_y1": next_value(observed_value),
        "_t1": next_value(observed_time),
    }
    windowed_df = scan_series(
        prepared_df,
        keys,
        [time_col, row_id_col],
        window_exprs,
        drop_copies=True,
        split=split,
    )
    fraction_expr = (
        f"{seconds_between('_t0', timestamp)} / {seconds_between('_t0', '_t1')}"
    )
    fill_expr = f"CASE {timestamp} WHEN _t0 THEN _y0 WHEN _t1 THEN _y1 ELSE _y0 + (_y1 - _y0) * ({fraction_expr}) END"
    status_expr = f"nvl2({value}, 'observed', nvl2({fill_expr}, 'filled', 'unfilled'))"
    return with_sql_columns(
        windowed_df, status=status_expr, **{col: f"coalesce({value}, {fill_expr})"}
    ).select(*quote_identifiers(df.columns), "status")


def resample_minutes(
    df: DataFrame, col: str, keys: ColumnNames, time_col: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Resample each series to one-minute intervals, skipping gaps longer than ``max_gap_minutes``.

    Returns ``keys``, ``minute_start``, ``n_readings``, the minute's ``mean``, and ``filled``: the latest mean,
    forward-filled for at most ``max_gap_minutes``.

    Lookback and lookahead are bounded by ``max_gap_minutes``, so series are partitioned into weekly blocks,
    each padded with that much overlap on both sides.
    """
    keys = as_list(keys)
    block_minutes = max(_GRID_BLOCK_MINUTES, 2 * max_gap_minutes)
    timestamped_df = with_sql_columns(
        df.filter(f"{quote_identifier(time_col)} IS NOT NULL"),
        _minute=epoch_minute(quote_identifier(time_col)),
    )
    per_minute_df = aggregate(
        timestamped_df,
        [*keys, "_minute"],
        n_readings="count(*)",
        mean=f"avg({observed(df, col)})",
    )
    block_ids_expr = f"sequence(floor((_minute - {max_gap_minutes}) / {block_minutes}), floor((_minute + {max_gap_minutes}) / {block_minutes}))"
    window = f"OVER (PARTITION BY {', '.join([*quote_identifiers(keys), '_block'])} ORDER BY _minute)"
    windowed_df = with_sql_columns(
        with_sql_columns(per_minute_df, _block=f"explode({block_ids_expr})"),
        _next=f"lead(_minute) {window}",
        _latest=f"last(mean) IGNORE NULLS {window}",
        _latest_at=f"last(nvl2(mean, _minute, NULL)) IGNORE NULLS {window}",
    ).filter(f"_block = floor(_minute / {block_minutes})")
    grid_df = with_sql_columns(
        windowed_df,
        _slot=f"explode(sequence(_minute, if(_next - _minute <= {max_gap_minutes}, _next - 1, _minute)))",
    )
    return grid_df.selectExpr(
        *quote_identifiers(keys),
        f"{minute_start('_slot')} AS minute_start",
        "if(_slot = _minute, n_readings, 0) AS n_readings",
        "if(_slot = _minute, mean, NULL) AS mean",
        f"if(_slot - _latest_at <= {max_gap_minutes}, _latest, NULL) AS filled",
    )


def merge_spans(
    spans_df: DataFrame,
    keys: ColumnNames,
    max_gap_minutes: int,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge spans (``started_at`` to ``ended_at``) at most ``max_gap_minutes`` apart, summing ``count_cols``.

    A single reading is a zero-length span, so the result can be merged incrementally with later readings.
    """
    keys = as_list(keys)
    sum_exprs = {name: f"sum({quote_identifier(name)})" for name in count_cols}

    def merge_by_group(df: DataFrame, group_expr: str) -> DataFrame:
        labelled_df = with_sql_columns(df, _label=group_expr)
        merged_df = aggregate(
            labelled_df,
            [*keys, "_label"],
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            **sum_exprs,
        )
        return merged_df.drop("_label")

    # Spans that start in the same max_gap_minutes bucket always merge, so combine them before the shuffle.
    preaggregated_df = materialize(
        merge_by_group(
            spans_df, f"floor({epoch_minute('started_at')} / {max_gap_minutes})"
        )
    )
    session_start_expr = f"if(started_at <= _reached + INTERVAL {max_gap_minutes} MINUTE, NULL, started_at)"
    windowed_df = scan_series(
        preaggregated_df,
        keys,
        "started_at",
        {"_reached": max_before("ended_at")},
        {"_opened": previous_value(session_start_expr)},
    )
    return merge_by_group(windowed_df, f"coalesce({session_start_expr}, _opened)")
