"""Key-based partitioning of large datasets, so that reads can prune partitions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifiers,
)
from stratafill.session import TASK_ROWS, limit
from stratafill.sources import folders

PARTITION_COLUMNS = ["_bucket", "_stretch"]
# Chosen for its many divisors: per-slot statistics can be rolled up to any bucket count that divides it.
_NUM_HASH_SLOTS = 5040


class KeyLayout(NamedTuple):
    """A layout that hash-buckets rows by subject and range-partitions skewed buckets by an order key.

    ``subject_expr`` and ``order_expr`` are SQL expressions; ``order_expr`` must evaluate to an integer.

    Attributes:
        n_buckets: The number of hash buckets.
        stretch_bits: Per skewed bucket, the right shift that maps an order key to its range partition (``_stretch``).
        n_rows: The row count the layout was planned for.
    """

    n_buckets: int
    stretch_bits: dict[str, int]
    n_rows: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        subject_expr: str,
        order_expr: str,
        row_bytes_expr: str = "0",
        n_slots: int = _NUM_HASH_SLOTS,
    ) -> list[Row]:
        """Assign subjects to slots with the bucket hash and collect each slot's row count, bytes and order key range."""
        slotted_df = with_sql_columns(df, _slot=cls(n_slots, {})._bucket(subject_expr))
        bound_exprs = {"first": f"min({order_expr})", "last": f"max({order_expr})"}
        return aggregate(
            slotted_df,
            "_slot",
            n="count(*)",
            size=f"sum({row_bytes_expr})",
            **bound_exprs,
        ).collect()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        subject_expr: str,
        order_expr: str,
        n_buckets: int,
        slot_stats: Sequence[Row] = (),
    ) -> KeyLayout:
        """Plan a layout that range-partitions any bucket with more than twice the mean row count.

        Given ``slot_stats`` from ``measure``, ``n_buckets`` is rounded up to a divisor of the slot count.
        ``df`` is then rescanned only if there are more buckets than slots.
        """
        if slot_stats and n_buckets <= _NUM_HASH_SLOTS:
            n_buckets = next(
                n
                for n in range(n_buckets, _NUM_HASH_SLOTS + 1)
                if _NUM_HASH_SLOTS % n == 0
            )
        else:
            slot_stats = cls.measure(df, subject_expr, order_expr, n_slots=n_buckets)
        row_counts = Counter()
        bucket_bounds = defaultdict(list)
        for slot, n, _, min_order, max_order in slot_stats:
            row_counts[slot % n_buckets] += n
            if min_order is not None:
                bucket_bounds[slot % n_buckets] += [min_order, max_order]
        mean_rows = row_counts.total() / n_buckets
        stretch_bits = {}
        for bucket, bounds in bucket_bounds.items():
            if row_counts[bucket] > 2 * mean_rows:
                range_width = (
                    (max(bounds) - min(bounds) + 1) * mean_rows / row_counts[bucket]
                )
                stretch_bits[str(bucket)] = max(0, math.ceil(math.log2(range_width)))
        return cls(n_buckets, stretch_bits, row_counts.total())

    def arrange(self, df: DataFrame, subject_expr: str, order_expr: str) -> DataFrame:
        """Add the partition columns and rebalance by them."""
        return self._placed(df, subject_expr, order_expr).hint(
            "rebalance", *map(F.col, PARTITION_COLUMNS)
        )

    def arrange_once(
        self, df: DataFrame, subject_expr: str, order_expr: str, keys: Sequence[str]
    ) -> DataFrame:
        """Like ``arrange``, but deduplicate by key in the same shuffle. Range sampling adds a scan of ``df``."""
        shuffle_keys = [*PARTITION_COLUMNS, *quote_identifiers(keys)]
        n_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism,
            self.n_rows // limit(df, TASK_ROWS),
        )
        repartitioned_df = self._placed(
            df, subject_expr, order_expr
        ).repartitionByRange(n_tasks, *shuffle_keys)
        numbered_df = with_sql_columns(
            repartitioned_df,
            _copy=f"row_number() OVER (PARTITION BY {', '.join(shuffle_keys)} ORDER BY NULL)",
        )
        return numbered_df.filter("_copy = 1").drop("_copy")

    def scan(
        self,
        reader: DataFrameReader,
        path: str,
        ranges_df: DataFrame,
        subject_expr: str,
    ) -> DataFrame | None:
        """Read the partitions overlapping each subject's ``_from`` to ``_to`` range; return None if no bucket matches."""
        bounds_expr = f"array({self._stretch('_from')}, {self._stretch('_to')})"
        bucket_ranges_df = aggregate(
            with_sql_columns(ranges_df, _bucket=self._bucket(subject_expr)),
            "_bucket",
            ranges=f"collect_set({bounds_expr})",
        )
        ranges_by_bucket = dict(bucket_ranges_df.collect())
        bucket_glob = f"_bucket={{{','.join(map(str, ranges_by_bucket))}}}"
        if not folders.holds(ranges_df.sparkSession, path, bucket_glob):
            return None
        df = reader.option("basePath", path).parquet(
            f"{folders.escape_glob(path)}/{bucket_glob}"
        )
        ranges_expr = _bucket_lookup_sql(ranges_by_bucket, "array<array<bigint>>")
        return df.filter(
            f"exists({ranges_expr}, ends -> _stretch >= ends[0] AND _stretch <= ends[1])"
        )

    def _placed(self, df: DataFrame, subject_expr: str, order_expr: str) -> DataFrame:
        return with_sql_columns(
            with_sql_columns(df, _bucket=self._bucket(subject_expr)),
            _stretch=self._stretch(order_expr),
        )

    def _bucket(self, subject_expr: str) -> str:
        return f"pmod(xxhash64({subject_expr}), {self.n_buckets})"

    def _stretch(self, order_expr: str) -> str:
        return f"coalesce(shiftright(bigint({order_expr}), {_bucket_lookup_sql(self.stretch_bits, 'int')}), 0)"


def _bucket_lookup_sql(values_by_bucket: dict, value_type: str) -> str:
    """Build a SQL expression that looks up a row's bucket in a map that Spark constant-folds."""
    return f"try_element_at(from_json({literal(json.dumps(values_by_bucket))}, 'map<string, {value_type}>'), string(_bucket))"
