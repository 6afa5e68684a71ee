"""Binary search as a single SQL expression."""

from __future__ import annotations

from collections.abc import Callable

from stratafill.functions.expressions import sql_literals


def bucket_index(value: str, n_bounds: int, get_bound: Callable[[str], str]) -> str:
    """Return SQL that counts how many of ``n_bounds`` ascending bounds are less than or equal to ``value``.

    ``get_bound`` takes a SQL expression for a 1-based index and returns SQL for the bound at that index.
    """
    strides = sql_literals(
        1 << bit for bit in reversed(range(max(n_bounds, 1).bit_length()))
    )
    probe_index = "(_reached + _stride)"
    next_index = f"if({probe_index} <= {n_bounds} AND _sought >= {get_bound(probe_index)}, {probe_index}, _reached)"
    search = f"aggregate(array({strides}), 0, (_reached, _stride) -> {next_index})"
    # The outer lambda evaluates the value once. The coalesce marks the result as non-nullable,
    # which prevents the optimizer from repeating the search in a filter.
    return f"coalesce(transform(array({value}), _sought -> {search})[0], 0)"
