"""Last-write-wins deduplication of readings that were sent more than once.

The entire row with the latest ``uploaded_at`` is kept. Ties go to the highest ``revision_id``; the original
reading has a NULL ``revision_id`` and ranks lowest. This is a total order, so applying versions is
idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafill.functions.expressions import aggregate, quote_identifiers

_VERSION_ORDER = "struct(uploaded_at, revision_id)"


def get_latest_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each key. Map-side aggregation drops older versions and duplicates."""
    value_cols_sql = ", ".join(
        quote_identifiers(name for name in versions_df.columns if name not in keys)
    )
    latest_df = aggregate(
        versions_df, keys, _newest=f"max_by(struct({value_cols_sql}), {_VERSION_ORDER})"
    )
    return latest_df.select(*quote_identifiers(keys), "_newest.*")


def get_superseding_versions(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest incoming version of each key if it is newer than the stored row or the key is new.

    The ``replaced`` struct holds the superseded row, and is NULL for a new key.
    """
    current_df = stored_df.selectExpr(
        *quote_identifiers(keys),
        f"{_VERSION_ORDER} AS _recency",
        "struct(*) AS replaced",
    )
    joined_df = get_latest_versions(incoming_df, keys).join(
        current_df, list(keys), "left"
    )
    return joined_df.filter(f"_recency IS NULL OR {_VERSION_ORDER} > _recency").drop(
        "_recency"
    )
