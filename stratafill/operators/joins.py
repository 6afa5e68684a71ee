"""Skew-aware joins with size-checked broadcasts, for joining statistics back to rows."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.operators.skew import group_hash, find_hot_group_boundaries
from stratafill.session import BROADCAST_BYTES, limit, materialize

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
# The Bloom filter is stored in pages of 64-bit words, and each key sets three bits of one word. The false positive
# rate is about 1% at 4 keys per word and about 50% at 32.
_PAGE_WORDS = 64
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def with_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``scalars`` to every row using a scalar subquery."""
    subquery = scalars.selectExpr("struct(*)").scalar()
    return (
        rows.withColumn("_scalars", subquery)
        .selectExpr("*", "_scalars.*")
        .drop("_scalars")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in ``groupBy``. Without keys, ``right`` must be a single row."""
    key_aliases = {
        key: f"_right_key_{index}" for index, key in enumerate(as_list(keys))
    }
    if not key_aliases:
        return with_scalars(left, right)
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: ColumnNames, how: str = "left"
) -> DataFrame:
    """Run ``null_safe_join`` (inner or any left join) on a large input whose join keys may be heavily skewed.

    ``table`` is materialized and its size estimated. If it fits ``spark.stratafill.broadcastBytes``, it is broadcast
    and ``rows`` is not shuffled. Otherwise both sides are shuffled, with the hot keys salted.
    """
    keys = as_list(keys)
    if not keys:
        return with_scalars(rows, table)
    table = materialize(table)
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, how)
    return _salted_join(rows, table, keys, how)


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: ColumnNames,
    how: str = "left",
    hot_keys: bool = True,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for wide, mostly unmatched rows, such as whole documents.

    If ``table`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, within the same limit.
    Only rows that pass the filter are shuffled; a left or anti join scans ``rows`` again for the rest. By default this
    supports up to 250 million keys, beyond which all rows are shuffled. Every strategy returns the same result.

    Before any shuffle, ``rows`` is also scanned for hot keys. Set ``hot_keys=False`` to skip that pass when skew is
    impossible, for example when the keys are unique.
    """
    keys, table = as_list(keys), materialize(table)
    if not keys or fits_broadcast(table):
        return lookup_join(rows, table, keys, how)
    n_keys = table.count()
    max_pages = max(
        1,
        limit(table, BROADCAST_BYTES)
        // (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * _PAGE_WORDS),
    )
    n_words = _PAGE_WORDS * min(max_pages, 1 + n_keys // (_KEYS_PER_WORD * _PAGE_WORDS))
    if n_keys > _MOST_KEYS_PER_WORD * n_words:
        return _salted_join(rows, table, keys, how, hot_keys)
    candidates, unmatched = _sift(rows, table, keys, n_words)
    joined = _salted_join(candidates, table, keys, how, hot_keys)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def prefilter(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``filter_keys`` if they can be broadcast; otherwise return ``rows`` unchanged."""
    keys = materialize(filter_keys.distinct())
    return (
        null_safe_join(rows, F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` fits the broadcast limit. The size estimate is cached and includes strings and nested values."""
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if table not in _size_cache:
        _size_cache[table] = _measure(table)
    return _size_cache[table] <= limit(table, BROADCAST_BYTES)


def _measure(table: DataFrame) -> int:
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)}L"] + [
        f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def collect_if_small(df: DataFrame, most: int) -> list[Row] | None:
    """Collect ``df`` to the driver, or return None if it has more than ``most`` rows."""
    rows = df.take(most + 1)
    return rows if len(rows) <= most else None


def _row_hash(rows: DataFrame) -> str:
    """Build a SQL hash expression that distributes rows, including duplicates, across tasks.

    The hash is stable across task retries because a retried task reads the same partition.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *quote_identifiers(hashable_cols)])})"


def _unused_prefix(rows: DataFrame, table: DataFrame) -> str:
    """Return a prefix that no column name on either side starts with."""
    return "_" * (
        1
        + max(
            len(name) - len(name.lstrip("_")) for name in rows.columns + table.columns
        )
    )


def _coerce_join_keys(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> list[Column]:
    """Cast the join keys to their common types, since equal numbers of different types hash differently."""
    common_schema = (
        rows.select(*quote_identifiers(keys))
        .union(table.select(*quote_identifiers(keys)))
        .schema
    )
    return [
        F.col(quote_identifier(field.name)).cast(field.dataType)
        for field in common_schema
    ]


def _sift(
    rows: DataFrame, table: DataFrame, keys: list[str], n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches, using a Bloom filter of ``n_words`` words."""
    hash_col, page_col, words_col = (
        _unused_prefix(rows, table) + name for name in ("hash", "page", "words")
    )
    key_hash = F.xxhash64(*_coerce_join_keys(rows, table, keys))
    word_index = f"pmod({hash_col} >> 18, {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))" for shift in (0, 6, 12)
    )

    nonzero_words = aggregate(
        with_sql_columns(table.select(key_hash.alias(hash_col)), word=word_index),
        "word",
        bits=f"bit_or({mask})",
    )
    slot_map_expr = (
        f"map_from_entries(collect_list(struct(int(word % {_PAGE_WORDS}), bits)))"
    )
    dense_page_expr = f"transform(sequence(0, {_PAGE_WORDS - 1}), slot -> coalesce(try_element_at(by_slot, slot), 0))"
    pages = aggregate(
        with_sql_columns(nonzero_words, **{page_col: f"word DIV {_PAGE_WORDS}"}),
        page_col,
        by_slot=slot_map_expr,
    )
    bloom_filter = F.broadcast(
        materialize(pages.selectExpr(page_col, f"{dense_page_expr} AS {words_col}"))
    )

    probed = with_sql_columns(
        rows.withColumn(hash_col, key_hash),
        **{page_col: f"{word_index} DIV {_PAGE_WORDS}"},
    ).join(bloom_filter, page_col, "left")
    might_match = F.expr(
        f"(get({words_col}, int({word_index} % {_PAGE_WORDS})) & ({mask})) <=> ({mask})"
    )
    return probed.filter(might_match).drop(
        hash_col, page_col, words_col
    ), probed.filter(~might_match).drop(hash_col, page_col, words_col)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: bool = True
) -> DataFrame:
    """Join with one salt per block of each hot key in ``rows``, replicating the matching ``table`` rows for every salt."""
    if not hot_keys:
        return null_safe_join(rows, table.hint("merge"), keys, how)
    prefix = _unused_prefix(rows, table)
    group_col = f"{prefix}group"
    n_salts_col = f"{prefix}n_salts"
    salt_col = f"{prefix}salt"
    coerced_keys = {
        f"{prefix}key_{index}": key
        for index, key in enumerate(_coerce_join_keys(rows, table, keys))
    }
    boundaries = find_hot_group_boundaries(
        rows.withColumns(coerced_keys), list(coerced_keys)
    ).selectExpr(f"cut.group_hash AS {group_col}")
    # Safe to broadcast: at most one row of two integers per 64 sampled rows. Materialized so both sides see the same counts.
    salt_counts = F.broadcast(
        materialize(aggregate(boundaries, group_col, **{n_salts_col: "int(count(*))"}))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = with_sql_columns(
            df.withColumns(coerced_keys), **{group_col: group_hash(list(coerced_keys))}
        ).join(salt_counts, group_col, "left")
        return with_sql_columns(with_counts, **{salt_col: salt_expr}).drop(
            group_col, n_salts_col, *coerced_keys
        )

    salted_rows = add_salt(
        rows, f"nvl2({n_salts_col}, int(pmod({_row_hash(rows)}, {n_salts_col})), 0)"
    )
    replicated_table = add_salt(
        table, f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))"
    )
    return null_safe_join(
        salted_rows, replicated_table.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)
