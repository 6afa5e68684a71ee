"""Skew-tolerant window functions over ordered series.

A standard window processes a whole series in one task, so it is only used for short series. Long series are split
into blocks of consecutive rows. Each block is windowed independently and aggregated to one summary row. A window
over the summaries computes the contribution of preceding and following blocks, and the two results are merged.

Long series and their block boundaries are found by sampling. If the table is too large for the sample, rows are
counted per series instead and long series are range partitioned, so block size does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.operators.joins import null_safe_join, lookup_join
from stratafill.operators.skew import Split, find_split
from stratafill.session import HOT_GROUP_ROWS, TASK_ROWS, limit, materialize

POSITION = "row_position"

# In ``WindowFunction.value``, ``OVER {TIED_ROWS}`` spans the rows of a block that tie on the first order column.
TIED_ROWS = "<tied rows>"

_HOT_GROUPS_PER_RANGE = 16
_EARLIER_ROWS = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated block by block. Create one with the factory functions below.

    Attributes:
        value: SQL expression for the function's input.
        over_window: Template for the window expression, applied to either rows or block summaries.
        over_block: Template for the aggregate that summarizes a block.
        merge: Template that combines the within-block and cross-block results.
        is_position: Whether the result is the position of a row where ``value`` is true.
    """

    value: str
    over_window: str
    over_block: str
    merge: str
    is_position: bool = False


_Steps = Sequence[Mapping[str, WindowFunction]]


def previous_value(value: str) -> WindowFunction:
    """Build a window function for the nearest preceding non-NULL value of a SQL expression."""
    last_non_null = "max_by({value}, if({value} IS NULL, NULL, _place))"
    return WindowFunction(
        value,
        f"last({{value}}) IGNORE NULLS {_EARLIER_ROWS}",
        last_non_null,
        "coalesce({inside}, {outside})",
    )


def next_value(value: str) -> WindowFunction:
    """Build a window function for the nearest following non-NULL value of a SQL expression."""
    # Spark re-evaluates a frame ending at UNBOUNDED FOLLOWING for every row; lead runs in linear time.
    first_non_null = "min_by({value}, if({value} IS NULL, NULL, _place))"
    return WindowFunction(
        value,
        "lead({value}) IGNORE NULLS OVER ({window})",
        first_non_null,
        "coalesce({inside}, {outside})",
    )


def previous_position(condition: str) -> WindowFunction:
    """Build a window function for the position of the nearest preceding row that matches a condition."""
    return replace(previous_value(condition), is_position=True)


def next_position(condition: str) -> WindowFunction:
    """Build a window function for the position of the nearest following row that matches a condition."""
    return replace(next_value(condition), is_position=True)


def sum_before(value: str) -> WindowFunction:
    """Build a running sum over all preceding rows, which is 0 for the first row."""
    return WindowFunction(
        value,
        f"coalesce(sum({{value}}) {_EARLIER_ROWS}, 0)",
        "sum({value})",
        "{inside} + {outside}",
    )


def max_before(value: str) -> WindowFunction:
    """Build a running maximum over all preceding rows."""
    return WindowFunction(
        value,
        f"max({{value}}) {_EARLIER_ROWS}",
        "max({value})",
        "greatest({inside}, {outside})",
    )


def min_before(value: str) -> WindowFunction:
    """Build a running minimum over all preceding rows."""
    return WindowFunction(
        value,
        f"min({{value}}) {_EARLIER_ROWS}",
        "min({value})",
        "least({inside}, {outside})",
    )


def scan_series(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    *steps: Mapping[str, WindowFunction],
    drop_copies: bool = False,
    split: Split | None = None,
    store_blocks: bool = False,
) -> DataFrame:
    """Add the zero-based ``row_position`` within each series, and one column per window function.

    Args:
        keys: Columns that identify a series. NULL is treated as a regular key value.
        order: Columns that sort a series, ascending. Their combination should be unique within a series.
        steps: Window functions keyed by output column name. A step may reference columns from earlier steps.
        drop_copies: Deduplicate rows on ``keys`` and ``order``.
        split: Precomputed block boundaries. They may come from a cheaper table with roughly the same rows,
            and may use only a prefix of ``order``, in which case rows that tie on it stay in one block.
        store_blocks: Materialize long series after splitting. Useful if the result keeps columns that no window
            function reads: blocks and summaries then cannot share a shuffle, and each would rescan and split ``df``.
    """
    keys = as_list(keys)
    order = as_list(order)
    steps = steps or ({},)
    split = split or find_split(df, keys, order)
    if split.is_coarse:
        return _scan_by_series_size(df, keys, order, steps, drop_copies, split)
    if split.is_long is None:
        return _scan_short_series(df, keys, order, steps, drop_copies, split)
    short_df = _scan_short_series(
        df.filter(f"NOT {split.is_long}"), keys, order, steps, drop_copies, split
    )
    long_df = _scan_long_series(
        df.filter(split.is_long),
        keys,
        order,
        steps,
        drop_copies,
        split,
        store_blocks=store_blocks,
    )
    return short_df.unionByName(long_df)


def row_position(
    df: DataFrame, keys: ColumnNames, order: ColumnNames, drop_copies: bool = False
) -> DataFrame:
    """Add ``row_position``, a consecutive zero-based index within each series."""
    return scan_series(df, keys, order, drop_copies=drop_copies)


def _window_spec(keys: Sequence[str], order: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": keys, "ORDER BY": order}
    return " ".join(
        f"{clause} {', '.join(quote_identifiers(cols))}"
        for clause, cols in clauses.items()
        if cols
    )


def _with_row_number(rows: DataFrame, window: str, drop_copies: bool) -> DataFrame:
    """Add the zero-based row number ``_place``. Duplicates tie in the sort order, so the same pass can drop them."""
    if not drop_copies:
        return with_sql_columns(rows, _place=f"row_number() OVER ({window}) - 1L")
    is_first = f"rank() OVER ({window}) = row_number() OVER ({window})"
    return (
        with_sql_columns(
            rows, _place=f"dense_rank() OVER ({window}) - 1L", _is_first=is_first
        )
        .filter("_is_first")
        .drop("_is_first")
    )


def _assign_slots(looks: Mapping[str, WindowFunction]) -> dict[str, WindowFunction]:
    return {f"_look_{index}": func for index, func in enumerate(looks.values())}


def _with_inputs(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    slots: Mapping[str, WindowFunction],
) -> DataFrame:
    """Evaluate each window function's input into its temporary column (slot)."""
    ties_window = f"({_window_spec([*keys, order[0]])})"
    input_exprs = {
        slot: f"if({func.value}, _place, NULL)" if func.is_position else func.value
        for slot, func in slots.items()
    }
    return with_sql_columns(
        rows,
        **{
            slot: expr.replace(TIED_ROWS, ties_window)
            for slot, expr in input_exprs.items()
        },
    )


def _window_exprs(window: str, looks: Mapping[str, WindowFunction]) -> dict[str, str]:
    return {
        name: func.over_window.format(value=slot, window=window)
        for name, (slot, func) in zip(looks, _assign_slots(looks).items())
    }


def _repartition_by_row_count(
    rows: DataFrame, keys: list[str], n_rows: int
) -> DataFrame:
    """Repartition a large DataFrame before windowing, deriving the partition count from its row count.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size, which is a poor estimate
    of the memory needed to sort a regular series.
    """
    n_tasks = n_rows // limit(rows, TASK_ROWS) + 1
    if not keys or n_tasks == 1:
        return rows
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism),
        *quote_identifiers(keys),
    )


def _scan_short_series(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    steps: _Steps,
    drop_copies: bool,
    split: Split,
) -> DataFrame:
    window = _window_spec(keys, order)
    rows = _repartition_by_row_count(rows, keys, split.n_short)
    rows = with_sql_columns(
        _with_row_number(rows, window, drop_copies), **{POSITION: "_place"}
    )
    for step in steps:
        slots = _assign_slots(step)
        rows = with_sql_columns(
            _with_inputs(rows, keys, order, slots), **_window_exprs(window, step)
        ).drop(*slots)
    return rows.drop("_place")


def _scan_by_series_size(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    steps: _Steps,
    drop_copies: bool,
    split: Split,
) -> DataFrame:
    rows_per_range = _HOT_GROUPS_PER_RANGE * limit(df, HOT_GROUP_ROWS)
    lengths_df = materialize(
        aggregate(df, keys, _length="count(*)").filter(f"_length > {rows_per_range}")
    )
    (n_long,) = lengths_df.selectExpr("sum(_length)").first()
    if not n_long:
        return _scan_short_series(df, keys, order, steps, drop_copies, split)
    with_lengths_df = lookup_join(df, lengths_df, keys)
    short_df, long_df = (
        with_lengths_df.filter(f"_length IS {null_check}").drop("_length")
        for null_check in ("NULL", "NOT NULL")
    )
    long_result_df = _scan_long_series(
        long_df,
        keys,
        order,
        steps,
        drop_copies,
        split,
        n_ranges=n_long // rows_per_range + 1,
    )
    return _scan_short_series(
        short_df, keys, order, steps, drop_copies, split
    ).unionByName(long_result_df)


def _scan_long_series(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    steps: _Steps,
    drop_copies: bool,
    split: Split,
    n_ranges: int = 0,
    store_blocks: bool = False,
) -> DataFrame:
    if drop_copies and split.is_crowded:
        # Duplicates of a row cannot be split across blocks, so deduplicate them map-side first.
        rows = rows.dropDuplicates([*keys, *order])
        drop_copies = False
    if n_ranges:
        # Spark resamples range boundaries in every job, so materialize to keep block assignments stable.
        partitioned_df = rows.repartitionByRange(
            n_ranges, *quote_identifiers([*keys, *split.order])
        )
        rows = materialize(
            with_sql_columns(partitioned_df, _block="spark_partition_id()")
        )
    else:
        rows = with_sql_columns(rows, _block=split.block)
        if store_blocks:
            rows = materialize(rows)
    rows = _repartition_by_row_count(rows, ["_block", *keys], split.n_long)
    rows = _with_row_number(rows, _window_spec(["_block", *keys], order), drop_copies)
    for step in steps:
        rows = _scan_blocks(rows, keys, order, step, has_few_blocks=not n_ranges)
    return rows.drop("_block", "_place")


def _scan_blocks(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    looks: Mapping[str, WindowFunction],
    has_few_blocks: bool,
) -> DataFrame:
    slots = _assign_slots(looks)
    block_keys = ["_block", *keys]
    block_window = _window_spec(block_keys, order)
    cross_block_window = _window_spec(keys, ["_block"])
    rows = _with_inputs(rows, block_keys, order, slots)

    def apply_block_offset(column: str, func: WindowFunction) -> str:
        return f"({column} + _start)" if func.is_position else column

    summary_exprs = {
        slot: func.over_block.format(value=slot) for slot, func in slots.items()
    }
    summaries_df = aggregate(rows, block_keys, _rows="count(*)", **summary_exprs)
    summaries_df = with_sql_columns(
        summaries_df, _start=f"sum(_rows) OVER ({cross_block_window}) - _rows"
    )
    cross_block_exprs = [
        f"{func.over_window.format(value=apply_block_offset(slot, func), window=cross_block_window)} AS {slot}"
        for slot, func in slots.items()
    ]
    within_block_df = with_sql_columns(rows, **_window_exprs(block_window, looks)).drop(
        *slots
    )
    cross_block_df = summaries_df.selectExpr(
        *quote_identifiers(block_keys), "_start", *cross_block_exprs
    )
    # With sampled boundaries, the block count is bounded by the sample size, so broadcasting is safe.
    joined_df = (
        null_safe_join(within_block_df, F.broadcast(cross_block_df), block_keys)
        if has_few_blocks
        else lookup_join(within_block_df, cross_block_df, block_keys)
    )
    merge_exprs = {
        name: func.merge.format(
            inside=apply_block_offset(quote_identifier(name), func), outside=slot
        )
        for name, (slot, func) in zip(looks, slots.items())
    }
    return with_sql_columns(
        joined_df, **{POSITION: "_place + _start"}, **merge_exprs
    ).drop("_start", *slots)
