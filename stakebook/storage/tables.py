"""Parquet tables with atomic replace, append and upsert operations.

Each commit is a regular Spark write to a new subdirectory and becomes visible once Spark adds the `_SUCCESS` marker.
Files are never overwritten or deleted, so failed writes are ignored and concurrent readers are unaffected.
A commit may have a label, such as a batch ID, which makes retries idempotent.

Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakebook.operators.joins import lookup_join_by_date, null_safe_join_condition_sql
from stakebook.storage.files import (
    qualify_path,
    is_finished,
    list_dir,
    shuffle_cleanup_enabled,
)

# Tiered compaction threshold: merge this many consecutive commits when each covers a similar number of writes. This
# keeps the number of directories to read low, and rewrites a row only when the history has grown by this factor.
FOLD_AT = 8

# This codec compresses names and hexadecimal keys much better than Spark's default.
COMPRESSION = "zstd"

# Optional column in upserts: the number of identical rows that each row represents.
COPIES_COLUMN = "_copies"

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_COUNTED = "counted"
_UPSERT_KINDS = (_UPSERT, _COUNTED)
_LABEL_PATTERN = re.compile(r"[\w-]*", re.ASCII)
_TOMBSTONE_COLUMN = "_removed"


class Commit(NamedTuple):
    """A single write to a table. It supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int
    kind: str
    label: str
    path: str


class Partitioning(NamedTuple):
    """The partition column for each commit: a `name` starting with '_' and an integer expression `value`."""

    name: str
    value: Column


class StoredTable:
    """A table stored under `path`. It supports upserts if `keys` are given, and appends otherwise.

    For a keyed table, `partitioning` must be derived from the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partitioning = partitioning
        self._schema: StructType | None = None

    def changes(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first. Superseded directories are not accessed."""
        active_commits = []
        for commit in self._listed():
            if (
                not active_commits or commit.number < active_commits[0].since
            ) and is_finished(self.spark, commit.path):
                active_commits.insert(0, commit)
        return active_commits

    def history(self, predicate: Callable[[Commit], bool]) -> Iterator[Commit]:
        """Iterate over the completed commits matching `predicate`, newest first, including superseded ones."""
        return (
            commit
            for commit in self._listed()
            if predicate(commit) and is_finished(self.spark, commit.path)
        )

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(self.history(bool))

    def schema(self) -> StructType:
        """Return the table schema, excluding internal storage columns."""
        if self._schema is None:
            if not (latest := next(self.history(bool), None)):
                raise FileNotFoundError(f"no finished table in {self.path}")
            self._schema = _get_data_schema(self.spark.read.parquet(latest.path))
        return self._schema

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        """Replace the table's contents with `rows`."""
        return self._write(rows, _FULL, label, 0)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` and return them as stored. If `label` is already committed, return that commit's rows instead."""
        if self.keys:
            raise ValueError(
                f"{self.path} has keys: upsert into it instead of appending"
            )
        commit = self._write(rows, _APPEND, label)
        self._fold_recent()
        return self._merged([commit])

    def upsert(
        self, rows: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for the keys in `rows`, using null-safe key matching.

        Keys in `replacing` but not in `rows` are deleted. Only the delta is written.
        Rows with a count in `COPIES_COLUMN` are stored once and expanded on read.
        """
        rows = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if replacing is not None:
            rows = rows.unionByName(
                replacing.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        self._write(rows, _COUNTED if COPIES_COLUMN in rows.columns else _UPSERT, label)
        self._fold_recent()

    def compact(self) -> None:
        """Compact all active commits into a single commit."""
        self._write(self.read(), _APPEND, "", 0)

    def read(
        self, only: DataFrame | None = None, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result.

        If `only` is given, prune the scan to the partitions its rows belong to, then semi-join with it on the `by`
        columns, which default to the table's keys.
        """
        return self._merged(self.changes(), only, self.keys if by is None else by).drop(
            _TOMBSTONE_COLUMN
        )

    def original(self) -> DataFrame:
        """Read the snapshot written by the most recent `replace`."""
        return self._merged([next(self.history(lambda commit: commit.kind == _FULL))])

    def sql(self, columns: Sequence[str]) -> str:
        """Build a SQL query that selects `columns` from the current snapshot."""
        columns_sql = ", ".join(f"`{column}`" for column in columns)
        active_commits = self.changes()

        def build_relation(commit: Commit) -> str:
            return (
                f"parquet.`{qualify_path(self.spark, commit.path).replace('`', '``')}`"
            )

        def build_projection(commit: Commit) -> str:
            return ", ".join([columns_sql, *_copies_column_sql(commit, active_commits)])

        base_queries = [
            f"SELECT {build_projection(commit)} FROM {build_relation(commit)}"
            for commit in active_commits
            if commit.kind not in _UPSERT_KINDS
        ]
        upsert_queries = [
            f"SELECT {build_projection(commit)}, {_TOMBSTONE_COLUMN}, {commit.number} AS _number FROM {build_relation(commit)}"
            for commit in active_commits
            if commit.kind in _UPSERT_KINDS
        ]
        if not upsert_queries:
            return " UNION ALL ".join(base_queries)
        base = f"({' UNION ALL '.join(base_queries)})" if base_queries else None
        merged_sql = self._overlay_sql(base, f"({' UNION ALL '.join(upsert_queries)})")
        return self._present_sql(columns_sql, merged_sql, active_commits)

    def _present_sql(
        self, columns: str, merged_sql: str, commits: Sequence[Commit]
    ) -> str:
        """Build SQL that drops tombstones from `merged_sql` and expands each row by its copy count."""
        live_rows_sql = f"FROM ({merged_sql}) WHERE NOT {_TOMBSTONE_COLUMN}"
        if not _has_copy_counts(commits):
            return f"SELECT {columns} {live_rows_sql}"
        # Repartition before exploding to avoid skew, since one key may account for most of the copies.
        repartitioned_sql = f"SELECT /*+ REPARTITION({self.spark.conf.get('spark.sql.shuffle.partitions')}) */ * {live_rows_sql}"
        return f"SELECT {columns} FROM ({repartitioned_sql}) LATERAL VIEW explode(array_repeat(true, {COPIES_COLUMN})) copies AS _copy"

    def _overlay_sql(self, base: str | None, upserts: str) -> str:
        """Build merge-on-read SQL: each key's latest upsert, including tombstones, plus the unmatched `base` rows."""
        keys = ", ".join(self.keys)
        join_condition = null_safe_join_condition_sql(
            self.schema(), self.keys, "old.{}", "newest.{}"
        )
        latest_join_sql = f"(SELECT {keys}, max(_number) AS _number FROM {upserts} GROUP BY {keys}) newest ON {join_condition}"
        latest_rows_sql = f"SELECT * EXCEPT (_number) FROM {upserts} old SEMI JOIN {latest_join_sql} AND old._number = newest._number"
        return (
            f"{latest_rows_sql} UNION ALL SELECT *, false FROM {base} old ANTI JOIN {latest_join_sql}"
            if base
            else latest_rows_sql
        )

    def _merged(
        self,
        commits: Sequence[Commit],
        only: DataFrame | None = None,
        by: Sequence[str] = (),
        removals: bool = False,
    ) -> DataFrame:
        schema, partitions = self.schema(), None
        if only is not None and self._partitioning:
            partitions = [
                value
                for (value,) in only.select(self._partitioning.value)
                .distinct()
                .collect()
            ]

        def scan_commit(commit: Commit) -> DataFrame:
            storage_schema = (
                StructType(list(schema))
                .add(COPIES_COLUMN, "integer")
                .add(_TOMBSTONE_COLUMN, "boolean")
            )
            rows = self.spark.read.schema(storage_schema).parquet(commit.path)
            if partitions is not None and self._partitioning.name in rows.columns:
                rows = rows.filter(F.col(self._partitioning.name).isin(partitions))
            metadata_cols = (
                [_TOMBSTONE_COLUMN, F.lit(commit.number).alias("_number")]
                if commit.kind in _UPSERT_KINDS
                else []
            )
            return rows.select(
                *schema.names,
                *map(F.expr, _copies_column_sql(commit, commits)),
                *metadata_cols,
            )

        def read_commits(is_upsert: bool) -> DataFrame | None:
            scans = [
                scan_commit(commit)
                for commit in commits
                if (commit.kind in _UPSERT_KINDS) == is_upsert
            ]
            rows = reduce(DataFrame.union, scans) if scans else None
            if scans and only is not None and by:
                return lookup_join_by_date(
                    rows, only.select(*by).distinct(), by, "semi"
                )
            return rows

        base = read_commits(is_upsert=False)
        upserts = read_commits(is_upsert=True)
        if upserts is None:
            return base
        query = self._overlay_sql(base and "{base}", "{upserts}")
        if not removals:
            query = self._present_sql(
                ", ".join(f"`{name}`" for name in schema.names), query, commits
            )
        return self.spark.sql(query, base=base, upserts=upserts)

    def _fold_recent(self) -> None:
        recent_commits = [commit for commit in self.changes() if commit.since][
            -FOLD_AT:
        ]
        write_counts = [commit.number - commit.since + 1 for commit in recent_commits]
        if len(recent_commits) == FOLD_AT and max(write_counts) < FOLD_AT * min(
            write_counts
        ):
            kind = (
                _COUNTED if _has_copy_counts(recent_commits) else recent_commits[0].kind
            )
            self._write(
                self._merged(recent_commits, removals=True),
                kind,
                "",
                recent_commits[0].since,
            )
            self._fold_recent()

    def _listed(self) -> list[Commit]:
        commits = []
        for name in list_dir(self.spark, self.path):
            commit_range, kind, label, _ = name.split(".")
            number, _, since = commit_range.partition("-")
            since = 0 if kind == _FULL else int(since or number)
            commits.append(
                Commit(int(number), since, kind, label, f"{self.path}/{name}")
            )
        return sorted(commits, reverse=True)

    def _write(
        self, rows: DataFrame, kind: str, label: str, since: int | None = None
    ) -> Commit:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        if label and (
            existing_commit := next(
                self.history(lambda commit: commit.label == label), None
            )
        ):
            return existing_commit
        number = next((commit.number + 1 for commit in self.history(bool)), 1)
        since = number if since is None else since
        path = f"{self.path}/{number:08d}-{since}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        writer = rows.write
        if self._partitioning:
            name, value = self._partitioning
            # A partitioned write with no rows produces no files, so write an empty file to preserve the schema.
            rows.limit(0).write.parquet(f"{path}/{name}=-1")
            writer = (
                rows.withColumn(name, value)
                .hint("rebalance", F.col(name))
                .write.mode("append")
                .partitionBy(name)
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with shuffle_cleanup_enabled(rows.sparkSession):
            writer.parquet(path, compression=COMPRESSION)
        self._schema = _get_data_schema(rows)
        return Commit(number, since, kind, label, path)


def _has_copy_counts(commits: Sequence[Commit]) -> bool:
    return any(commit.kind == _COUNTED for commit in commits)


def _copies_column_sql(commit: Commit, scanned_commits: Sequence[Commit]) -> list[str]:
    """Return the SQL projection of `COPIES_COLUMN` for `commit`, or an empty list if no scanned commit has copy counts."""
    return (
        [COPIES_COLUMN if commit.kind == _COUNTED else f"1 AS {COPIES_COLUMN}"]
        if _has_copy_counts(scanned_commits)
        else []
    )


def _get_data_schema(rows: DataFrame) -> StructType:
    """Return the schema without internal storage columns, whose names start with '_'."""
    return StructType(
        [field for field in rows.schema if not field.name.startswith("_")]
    )
