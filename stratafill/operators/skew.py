"""Skew detection: find groups that are too large for one task and compute their split points.

Sampling only affects how rows are distributed across tasks. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    sql_literals,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.search import bucket_index
from stratafill.session import HOT_GROUP_ROWS, SAMPLE_ROWS, limit

_SAMPLES_PER_HOT_GROUP = 64
_SAMPLES_PER_BLOCK = 16
_MAX_PARTIAL_SKETCHES = 16_384

_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT_OPTIONS = f"map('timestampFormat', '{_MICROSECONDS}XXX', 'timestampNTZFormat', '{_MICROSECONDS}')"


class Split(NamedTuple):
    """A plan for splitting a table's long series into blocks, expressed as row-level SQL.

    Attributes:
        is_long: Predicate matching the rows of long series; None if there are none.
        block: Block index of a row in a long series. It is non-decreasing within a series.
        is_crowded: Predicate matching rows with enough ties to overflow a block; None if there are none.
        is_coarse: Whether the table is too large for the sample. If so, ``is_long`` may miss series and block size
            is unbounded, so long series must be found by counting rows.
        order: Columns that define the block boundaries. Rows that tie on them stay in the same block.
        n_short: Estimated total row count of the short series.
        n_long: Estimated total row count of the long series.
    """

    is_long: str | None = None
    block: str = "0"
    is_crowded: str | None = None
    is_coarse: bool = False
    order: Sequence[str] = ()
    n_short: int = 0
    n_long: int = 0


def group_hash(keys: Sequence[str]) -> str:
    """Return SQL for a fixed-width hash of the group key."""
    return f"xxhash64({', '.join(['0', *quote_identifiers(keys)])})"


def find_hot_group_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the boundaries (``cut``, with the group's ``key``) that split hot groups into similarly sized blocks.

    A group is hot once it has about ``spark.stratafill.hotGroupRows`` rows or 64 sampled rows, whichever is more.
    Regardless of table size, the sample has ``spark.stratafill.sampleRows`` slots, with one boundary per 16.
    """
    return _ranked_sample(df, keys, order).filter("is_cut").select("cut", "key")


def _sample_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_HOT_GROUP / limit(df, HOT_GROUP_ROWS))


def _ranked_sample(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    rate = _sample_rate(df)
    sampled_df = df.selectExpr(
        *quote_identifiers([*keys, *order]), "rand(0) AS _draw"
    ).filter(f"_draw < {rate}D")
    with_slots_df = with_sql_columns(
        sampled_df, _slot=f"floor(_draw / {rate}D * {limit(df, SAMPLE_ROWS)})"
    )
    sample_exprs = {
        "cut": _sort_key(keys, order),
        "key": f"struct({', '.join(quote_identifiers(keys)) or 0})",
    }
    agg_exprs = {name: f"min_by({expr}, _draw)" for name, expr in sample_exprs.items()}
    ranked_df = with_sql_columns(
        aggregate(with_slots_df, "_slot", n_drawn="count(*)", **agg_exprs).coalesce(1),
        rank="row_number() OVER (PARTITION BY cut.group_hash ORDER BY cut)",
        size="count(*) OVER (PARTITION BY cut.group_hash)",
    )
    return with_sql_columns(
        ranked_df,
        is_cut=f"size >= {_SAMPLES_PER_HOT_GROUP} AND rank % {_SAMPLES_PER_BLOCK} = 0",
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation, since one task merges a group's partial sketches."""
    return df.coalesce(_MAX_PARTIAL_SKETCHES)


def find_split(df: DataFrame, keys: ColumnNames, order: ColumnNames) -> Split:
    """Detect long series in a single pass over the ``keys`` and ``order`` columns, without shuffling them."""
    keys, order = as_list(keys), as_list(order)
    sample_df = with_sql_columns(
        _ranked_sample(df, keys, order), cut="if(is_cut, cut, NULL)"
    )
    # A predicate on the raw key can be pushed down to prune partitions and row groups; one on a hash cannot.
    can_push_down = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, (StringType, IntegralType)
    )
    (
        hot_keys,
        repeated_boundary_hashes,
        n_boundaries,
        boundaries_json,
        n_sampled,
        long_fraction,
    ) = (
        aggregate(
            sample_df,
            "cut",
            repeats="count(cut)",
            key="first(key)",
            n_drawn="sum(n_drawn)",
            n_slots="count(*)",
        )
        .selectExpr(
            f"collect_set({'key' if can_push_down else 'struct(cut.group_hash)'}) FILTER (WHERE cut IS NOT NULL)",
            "collect_list(if(repeats > 1, xxhash64(cut), NULL))",
            "count(cut)",
            f"to_json(collect_list(cut), {_TIMESTAMP_FORMAT_OPTIONS})",
            "coalesce(sum(n_drawn), 0)",
            f"coalesce({_SAMPLES_PER_BLOCK} * sum(repeats) / sum(n_slots), 0)",
        )
        .first()
    )
    is_coarse = n_sampled > limit(df, SAMPLE_ROWS)
    n_rows = n_sampled / _sample_rate(df)
    if not hot_keys:
        return Split(is_coarse=is_coarse, order=order, n_short=round(n_rows))
    sort_key_type = sample_df.schema["cut"].dataType.simpleString()
    sort_key = f"CAST({_sort_key(keys, order)} AS {sort_key_type})"
    # Spark constant-folds this; individual literals would produce a huge expression tree.
    boundaries = f"sort_array(from_json({literal(boundaries_json)}, 'array<{sort_key_type}>', {_TIMESTAMP_FORMAT_OPTIONS}))"
    return Split(
        is_long=_null_safe_in(
            quote_identifier(keys[0]) if can_push_down else group_hash(keys),
            [value for (value,) in hot_keys],
        ),
        block=bucket_index(
            sort_key, n_boundaries, lambda index: f"element_at({boundaries}, {index})"
        ),
        is_crowded=(
            f"xxhash64({sort_key}) IN ({sql_literals(repeated_boundary_hashes)})"
            if repeated_boundary_hashes
            else None
        ),
        is_coarse=is_coarse,
        order=order,
        n_short=round(n_rows * (1 - long_fraction)),
        n_long=round(n_rows * long_fraction),
    )


def _null_safe_in(expr: str, values: Sequence[object]) -> str:
    """Return a null-safe SQL IN predicate that treats NULL as a value and never evaluates to NULL."""
    non_null_values = [value for value in values if value is not None]
    in_predicate = (
        f"{expr} IN ({sql_literals(non_null_values)})" if non_null_values else "false"
    )
    return (
        f"({expr} IS NULL OR {in_predicate})"
        if None in values
        else f"({expr} IS NOT NULL AND {in_predicate})"
    )


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> str:
    """Return SQL for a struct that sorts rows by group hash, then by ``order``."""
    fields = [
        f"'group_hash', {group_hash(keys)}",
        *(f"'o{index}', {name}" for index, name in enumerate(quote_identifiers(order))),
    ]
    return f"named_struct({', '.join(fields)})"
