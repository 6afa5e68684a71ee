"""A table that supports upserts by key, backed by plain Parquet directories."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.operators.joins import lookup_join, sparse_lookup_join
from stratafill.operators.reshape import empty_table
from stratafill.session import PARTITION_BYTES, TASK_ROWS, limit, materialize, settings
from stratafill.sources import files, folders
from stratafill.sources.key_layout import PARTITION_COLUMNS, KeyLayout

_METADATA_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
]
_FIELD_BYTES = 8
_SHUFFLED_ROW_BYTES = 24
_UNBOUNDED_RANGE = {"_from": f"{-(2**63)}L", "_to": f"{2**63 - 1}L"}


class _Commit(NamedTuple):
    """A manifest entry for a directory holding the net changes of versions ``since`` through ``version``."""

    name: str
    since: int
    version: int
    size: int
    layout: Sequence | None


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot followed by deltas.

    Each commit writes a new directory and becomes visible once a new manifest lists it with the other live ones.
    An interrupted write therefore leaves the table unchanged, an update writes only its delta, and readers never scan
    superseded commits. A directory of at least twice ``spark.stratafill.partitionBytes`` is partitioned by the first
    key (the *subject*) and, if the second (the *order key*) is an integer, by ranges of that key. A commit whose size
    can be estimated is partitioned on write, based on its uncompressed size; any other large commit is rewritten.

    Keys must not be NULL, and concurrent writers are not supported. Files are never deleted; see ``obsolete``.

    Args:
        max_folders: The number of live directories at which the next commit also compacts the recent, small ones.
        append_only: Assume no key is written twice, so reads can skip version resolution.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        max_folders: int = 24,
        append_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_folders = max_folders
        self.schema = StructType.fromDDL(schema)
        self._append_only = append_only
        self._n_manifests = 0
        self._stored_schema = StructType([*self.schema, *_METADATA_FIELDS])
        has_order_key = len(self.keys) > 1 and isinstance(
            self.schema[self.keys[1]].dataType, IntegralType
        )
        self._subject, self._order = quote_identifier(self.keys[0]), (
            quote_identifier(self.keys[1]) if has_order_key else "0"
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._live_commits()), default=-1)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows whose leading key columns appear in ``matching``.

        With ``matching``, irrelevant partitions are pruned and only the requested rows are shuffled.
        """
        commits = self._live_commits()
        if matching is None or not commits:
            return self._resolve(
                commits, self._scan(commits[:1]), self._scan(commits[1:])
            )
        join_keys = [key for key in self.keys if key in matching.columns]
        keys_df = materialize(
            matching.selectExpr(*map(self._typed, join_keys)).distinct()
        )
        ranges_df = with_sql_columns(
            keys_df,
            **(
                _UNBOUNDED_RANGE
                if len(join_keys) == 1
                else dict.fromkeys(_UNBOUNDED_RANGE, self._order)
            ),
        )

        def scan_matching(selected_commits: Sequence[_Commit]) -> DataFrame:
            df = self._scan(selected_commits, ranges_df)
            # The lookup may build a Bloom filter eagerly, so skip it when there are no commits to scan.
            return (
                sparse_lookup_join(
                    df, keys_df, join_keys, "left_semi", hot_keys=join_keys != self.keys
                )
                if selected_commits
                else df
            )

        return self._resolve(
            commits, scan_matching(commits[:1]), scan_matching(commits[1:])
        )

    def read_between(self, ranges_df: DataFrame) -> DataFrame:
        """Read each subject's rows with an order key between ``_from`` and ``_to``, inclusive.

        ``ranges_df`` must have one range per subject. A NULL bound leaves that side unbounded.
        """
        bound_exprs = [
            f"coalesce({bound}, {default}) AS {bound}"
            for bound, default in _UNBOUNDED_RANGE.items()
        ]
        ranges_df, commits = (
            materialize(ranges_df.selectExpr(self._typed(self.keys[0]), *bound_exprs)),
            self._live_commits(),
        )
        joined_dfs = (
            lookup_join(self._scan(subset, ranges_df), ranges_df, self.keys[0], "inner")
            for subset in (commits[:1], commits[1:])
        )
        filtered_dfs = (
            df.filter(f"{self._order} BETWEEN _from AND _to").drop(*_UNBOUNDED_RANGE)
            for df in joined_dfs
        )
        return self._resolve(commits, *filtered_dfs)

    def read_around(
        self, ranges_df: DataFrame, is_anchor: str, margin: int = 1024
    ) -> DataFrame:
        """Like ``read_between``, but extend each bound to the nearest row beyond it that satisfies ``is_anchor``.

        The search covers order keys within ``margin`` of each bound. If no anchor is found, that side is unbounded.
        """
        ranges_df = materialize(ranges_df)
        subject_col = self.keys[0]
        order_expr = self._order
        candidates_df = self.read_between(
            with_sql_columns(
                ranges_df,
                _from=f"try_add(_from, -{margin})",
                _to=f"try_add(_to, {margin})",
            )
        )
        anchors_df = aggregate(
            lookup_join(
                candidates_df.filter(is_anchor), ranges_df, subject_col, "inner"
            ),
            subject_col,
            _from=f"max({order_expr}) FILTER (WHERE {order_expr} < _from)",
            _to=f"min({order_expr}) FILTER (WHERE {order_expr} > _to)",
        )
        return self.read_between(
            ranges_df.select(self._subject).join(anchors_df, subject_col, "left")
        )

    def read_written(self, version: int) -> DataFrame:
        """Read the rows upserted by one commit, scanning only its directory. Later commits may supersede them."""
        matching_commits = [
            commit
            for commit in self._live_commits()
            if commit.since <= version <= commit.version
        ]
        return (
            self._scan(matching_commits)
            .filter(f"_version = {version} AND NOT _removed")
            .select(*quote_identifiers(self.schema.names))
        )

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        like: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> None:
        """Overwrite the table with ``df``. See ``upsert`` for the other arguments."""
        if (version := self._unused(self._live_commits(), version)) is not None:
            self._commit(
                [],
                self._stamped(df, version),
                version,
                self._foresee(like),
                drop_copies,
            )

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
        like: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed`` that are not also in ``df``.

        A ``version`` that the table has already reached is ignored, which makes batch replays idempotent. ``like`` is
        used to plan the partitions; it should be cheap to scan and have roughly the same keys as ``df``.
        With ``drop_copies``, ``df`` may contain duplicate keys and is deduplicated in the partitioning shuffle.
        """
        commits = self._live_commits()
        if (version := self._unused(commits, version)) is None:
            return
        changes_df = self._stamped(df, version)
        if commits and removed is not None:
            tombstones_df = removed.selectExpr(
                *map(self._typed, self.keys),
                "true AS _removed",
                f"{version}L AS _version",
            )
            if drop_copies:
                tombstones_df = tombstones_df.join(changes_df, self.keys, "left_anti")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(commits) >= self.max_folders:
            # To limit write amplification, compaction skips old commits that are larger than all later ones combined.
            sizes = [commit.size for commit in commits]
            compact_from = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            commits, changes_df = commits[:compact_from], self._latest(
                changes_df.unionByName(self._scan(commits[compact_from:]))
            )
            like = None
            drop_copies = drop_copies and self._append_only
        self._commit(commits, changes_df, version, self._foresee(like), drop_copies)

    def obsolete(self) -> list[str]:
        """List superseded and uncommitted directories, which are safe to delete while no job is running."""
        live_names = {commit.name for commit in self._live_commits()}
        return [
            path
            for path in folders.glob_paths(self.spark, self.path, "versions-*")
            if path.split("/")[-1] not in live_names
        ]

    @staticmethod
    def _unused(commits: Sequence[_Commit], version: int | None) -> int | None:
        """Return the version for a new commit, or None if the table has already reached the requested version."""
        next_version = commits[-1].version + 1 if commits else 0
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _manifest(self, manifest_id: int) -> str:
        return f"{self.path}/manifests/{manifest_id:010d}.json"

    def _live_commits(self) -> list[_Commit]:
        """Return the commits in the latest manifest, oldest first.

        The manifest is located by exponential search from the last one seen.
        """
        step = 1
        while step:
            if folders.is_file(self.spark, self._manifest(self._n_manifests + step)):
                self._n_manifests, step = self._n_manifests + step, 2 * step
            else:
                step //= 2
        if not self._n_manifests:
            return []
        manifest = json.loads(
            folders.read_text_file(self.spark, self._manifest(self._n_manifests))
        )
        return [_Commit(**entry) for entry in manifest]

    def _scan(
        self, commits: Sequence[_Commit], ranges_df: DataFrame | None = None
    ) -> DataFrame:
        """Read and union the given commits, pruning partitions by ``ranges_df`` if provided."""
        unpartitioned_paths = [
            f"{self.path}/{commit.name}" for commit in commits if not commit.layout
        ]
        dfs = (
            [self.spark.read.schema(self._stored_schema).parquet(*unpartitioned_paths)]
            if unpartitioned_paths
            else []
        )
        partitioned_schema = StructType(
            [
                *self._stored_schema,
                *(StructField(name, LongType()) for name in PARTITION_COLUMNS),
            ]
        )
        for commit in (commit for commit in commits if commit.layout):
            reader = self.spark.read.schema(partitioned_schema)
            commit_path = f"{self.path}/{commit.name}"
            layout = KeyLayout(*commit.layout)
            commit_df = (
                reader.parquet(commit_path)
                if ranges_df is None
                else layout.scan(reader, commit_path, ranges_df, self._subject)
            )
            dfs += [] if commit_df is None else [commit_df.drop(*PARTITION_COLUMNS)]
        return reduce(
            lambda acc, df: acc.union(df),
            dfs or [empty_table(self.spark, self._stored_schema)],
        )

    def _resolve(
        self, commits: Sequence[_Commit], base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Merge the deltas into the base snapshot. For a large base, only the changed rows are shuffled."""
        if self._append_only or len(commits) < 2:
            unchanged_df = base_df
        elif commits[0].layout:
            unchanged_df = sparse_lookup_join(
                base_df,
                changes_df.select(*quote_identifiers(self.keys)),
                self.keys,
                "left_anti",
                hot_keys=False,
            )
        else:
            unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return (
            unchanged_df.unionByName(self._latest(changes_df))
            .filter("NOT _removed")
            .select(*quote_identifiers(self.schema.names))
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        if self._append_only:
            return changes_df
        return aggregate(
            changes_df,
            self.keys,
            _row="max_by(struct(*), struct(_version, NOT _removed))",
        ).select("_row.*")

    def _typed(self, column: str) -> str:
        return f"CAST({quote_identifier(column)} AS {self.schema[column].dataType.simpleString()}) AS {quote_identifier(column)}"

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            *map(self._typed, self.schema.names),
            "false AS _removed",
            f"{version}L AS _version",
        )

    def _foresee(self, like: DataFrame | None) -> KeyLayout | None:
        """Plan a commit's partition layout from the keys of ``like``; return None if it is small or not provided."""
        if like is None:
            return None
        keys_df = like.selectExpr(*map(self._typed, self.keys))
        string_size_exprs = [
            f"coalesce(octet_length({quote_identifier(name)}), 0)"
            for name, dtype in keys_df.dtypes
            if dtype == "string"
        ]
        row_bytes_expr = " + ".join(
            [f"{_FIELD_BYTES * len(self._stored_schema)}L", *string_size_exprs]
        )
        slot_stats = KeyLayout.measure(
            keys_df, self._subject, self._order, row_bytes_expr
        )
        n_buckets = sum(slot.size for slot in slot_stats) // limit(
            like, PARTITION_BYTES
        )
        return (
            KeyLayout.plan(keys_df, self._subject, self._order, n_buckets, slot_stats)
            if n_buckets > 1
            else None
        )

    def _commit(
        self,
        retained_commits: list[_Commit],
        df: DataFrame,
        version: int,
        layout: KeyLayout | None,
        drop_copies: bool,
    ) -> None:
        """Write a commit directory and publish a manifest that lists it after ``retained_commits``.

        Without a ``layout``, the data is written unpartitioned, then rewritten with partitions if it is large.
        """
        start_version = retained_commits[-1].version + 1 if retained_commits else 0
        dir_name = f"versions-{start_version:08d}-{version:08d}-{uuid.uuid4().hex}"
        if layout is None:
            if drop_copies:
                df = df.dropDuplicates(self.keys)
                drop_copies = False
            size_bytes = self._write(df, dir_name)
            if (n_buckets := size_bytes // limit(df, PARTITION_BYTES)) > 1:
                df = self.spark.read.parquet(f"{self.path}/{dir_name}")
                layout = KeyLayout.plan(df, self._subject, self._order, n_buckets)
        if layout is not None:
            dir_name = f"{dir_name}-partitioned"
            if drop_copies:
                partitioned_df = layout.arrange_once(
                    df, self._subject, self._order, self.keys
                )
            else:
                partitioned_df = layout.arrange(df, self._subject, self._order)
            # AQE sizes partitions by compressed bytes, so the default would leave each task millions of rows to sort.
            task_bytes = _SHUFFLED_ROW_BYTES * limit(df, TASK_ROWS)
            with settings(
                df.sparkSession,
                {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes},
            ):
                size_bytes = self._write(partitioned_df, dir_name, PARTITION_COLUMNS)
        manifest = [
            commit._asdict()
            for commit in (
                *retained_commits,
                _Commit(dir_name, start_version, version, size_bytes, layout),
            )
        ]
        folders.write_text_atomic(
            self.spark, self._manifest(self._n_manifests + 1), json.dumps(manifest)
        )
        self._n_manifests += 1

    def _write(
        self, df: DataFrame, dir_name: str, partition_by: Sequence[str] = ()
    ) -> int:
        """Write a Parquet directory sorted by key within partitions, and return its size in bytes."""
        sorted_df = df.sortWithinPartitions(
            *partition_by, *quote_identifiers(self.keys)
        )
        files.write(sorted_df, f"{self.path}/{dir_name}", "parquet", partition_by)
        return folders.size(self.spark, folders.escape_glob(f"{self.path}/{dir_name}"))
