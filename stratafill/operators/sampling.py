"""Seeded stratified sampling. Results depend on row IDs, never on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.draws import random_bits
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import drop_incomplete
from stratafill.operators.series import POSITION, row_position
from stratafill.session import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: ColumnNames, row_id: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, uniformly at random.

    Adds ``stratum_rows``, an ``expansion`` weight that scales the sample back to that count, and ``slot``, which
    numbers each stratum's sampled rows from 1 in ascending ``row_id`` order.

    The rows with the smallest random keys are selected. Rows are bucketed and counted by the leading bits of the
    key, so unneeded buckets are filtered out before any shuffle and ranking runs per bucket.
    """
    strata = as_list(strata)
    strata_sql = ", ".join(quote_identifiers(strata))
    random_key = random_bits(seed, quote_identifier(row_id))
    keyed_df = with_sql_columns(
        df, _key=random_key, _bucket=f"shiftright({random_key}, {64 - _BUCKET_BITS})"
    )
    bucket_counts_df = with_sql_columns(
        aggregate(keyed_df, [*strata, "_bucket"], _n="count(*)"),
        _before=f"sum(_n) OVER (PARTITION BY {strata_sql} ORDER BY _bucket) - _n",
        stratum_rows=f"sum(_n) OVER (PARTITION BY {strata_sql})",
    )
    selected_buckets_df = with_sql_columns(
        bucket_counts_df, _wanted=f"(stratum_rows + {one_in - 1}) DIV {one_in}"
    ).filter("_before < _wanted")
    ranked_df = with_sql_columns(
        lookup_join(keyed_df, selected_buckets_df, [*strata, "_bucket"], "inner"),
        _rank=f"_before + row_number() OVER (PARTITION BY _bucket, {strata_sql} ORDER BY _key, {quote_identifier(row_id)})",
    )
    sampled_df = ranked_df.filter("_rank <= _wanted").selectExpr(
        *quote_identifiers(df.columns),
        "stratum_rows",
        "stratum_rows / _wanted AS expansion",
    )
    return with_sql_columns(
        row_position(materialize(sampled_df), strata, row_id), slot=f"{POSITION} + 1"
    ).drop(POSITION)


def hot_deck(
    recipients_df: DataFrame,
    donors_df: DataFrame,
    keys: ColumnNames,
    recipient_id: str,
    donor_id: str,
    seed: int,
) -> DataFrame:
    """Join each recipient to one uniformly sampled donor with matching keys, and add ``n_donors``.

    Donors are indexed within their stratum and each recipient draws an index, which avoids a many-to-many join.
    NULL and NaN keys never match. Apart from the join keys, the two DataFrames must not share a column name.
    """
    keys = as_list(keys)
    donors_df = drop_incomplete(donors_df, keys)
    with_counts_df = lookup_join(
        recipients_df, aggregate(donors_df, keys, n_donors="count(*)"), keys
    )
    donor_index = {
        POSITION: f"pmod({random_bits(seed, quote_identifier(recipient_id))}, n_donors)"
    }
    assigned_df = with_sql_columns(
        with_counts_df, n_donors="coalesce(n_donors, 0)", **donor_index
    )
    return lookup_join(
        assigned_df, row_position(donors_df, keys, donor_id), [*keys, POSITION]
    ).drop(POSITION)
