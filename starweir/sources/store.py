"""Parquet tables with atomic multi-table commits.

A run writes its rows to a new folder, then adds a small commit file that lists the folders of every
table. Readers use the latest commit file, so they never see data from an in-progress or failed run::

    <root>/v0000000001-3fa85f64/posts/part-*.parquet
    <root>/v0000000002-9c1d22e0/posts/part-*.parquet            only the rows that changed
    <root>/v0000000002-9c1d22e0/ingestion_logs/part-*.parquet
    <root>/_commits/0000000002.json

Files are never overwritten or deleted, so later commits do not affect long-running queries. The store
expects a single writer; a run that detects a concurrent commit fails instead of overwriting it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from starweir.operators.constraints import enforce_constraints, reject_existing_keys
from starweir.operators.layout import union_all
from starweir.operators.merge import narrow_to_batch, upsert_overwrite
from starweir.parallel import map_concurrently
from starweir.sources.files import Folder
from starweir.sources.tables import Table

MAX_FOLDERS_PER_TABLE = 16
_COMMITS = "_commits"
_COMMIT_NAME = "{:010d}.json"

RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class ConcurrentCommit(RuntimeError):
    """Another run committed first. None of this run's writes are visible, so it is safe to retry."""


class MissingTable(LookupError):
    """The table does not exist in this store."""


class TableStore:
    """A folder of Parquet tables with atomic transactions."""

    def __init__(
        self, spark: SparkSession, root: str, max_folders: int = MAX_FOLDERS_PER_TABLE
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.max_folders = max_folders
        self._commits = Folder(spark, self.root / _COMMITS)

    @staticmethod
    def is_at(folder: Folder) -> bool:
        return folder.contains(_COMMITS)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use one snapshot for consistent reads across tables."""
        version = self._newest_version()
        folders = (
            json.loads(self._commits.read_text(_COMMIT_NAME.format(version)))
            if version
            else {}
        )
        return Snapshot(self, version, folders)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically, unless it raises or changes nothing."""
        base_snapshot = self.snapshot()
        transaction = Transaction(
            self, base_snapshot.version + 1, base_snapshot.folders
        )
        yield transaction
        if transaction.folders != base_snapshot.folders:
            self._commit(transaction)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return its new contents."""
        with self.transaction() as transaction:
            transaction.replace(table, rows)
        return transaction.read(table)

    def append(self, table: Table, rows: DataFrame) -> int:
        """Run `Transaction.append` in its own transaction."""
        with self.transaction() as transaction:
            return transaction.append(table, rows)

    def compact(self, table: Table) -> None:
        """Compact a table into one folder, which any Parquet reader can then use without this library."""
        with self.transaction() as transaction:
            if len(transaction.paths(table.name)) > 1:
                transaction.merge_folders(table)

    def superseded_folders(self) -> list[str]:
        """List run folders not referenced by the latest commit. These are safe to expire once older queries end."""
        snapshot = self.snapshot()
        referenced_folders = {
            folder for folders in snapshot.folders.values() for folder in folders
        }
        candidates = [
            name
            for name in self.root.names("v*-*")
            if name < _run_prefix(snapshot.version + 1)
        ]
        return [
            self.root / name for name in candidates if name not in referenced_folders
        ]

    def write_files(self, table: Table, rows: DataFrame, run_folder: str) -> int:
        """Stage rows in an uncommitted run folder and return the row count."""
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            self.root / f"{run_folder}/{table.name}"
        )
        return observation.get["rows"]

    def _newest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so a listing is only needed if the first is missing."""
        if version := self._commits.first_free_number(_COMMIT_NAME, 1) - 1:
            return version
        return max(
            (int(name.removesuffix(".json")) for name in self._commits.names("*.json")),
            default=0,
        )

    def _commit(self, transaction: Transaction) -> None:
        conflict_error = ConcurrentCommit(f"{self.root.path} changed during this run")
        if self._newest_version() >= transaction.version:
            raise conflict_error
        try:
            self._commits.create_text(
                _COMMIT_NAME.format(transaction.version),
                json.dumps(transaction.folders),
            )
        except FileExistsError as error:
            raise conflict_error from error


class Snapshot:
    """The tables of a store at one version. `folders` lists each table's run folders, oldest first."""

    def __init__(
        self, store: TableStore, version: int, folders: Mapping[str, list[str]]
    ):
        self.store = store
        self.version = version
        self.folders = dict(folders)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.folders

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and has at least one data folder."""
        return bool(self.folders.get(table.name))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders."""
        if name not in self.folders:
            raise MissingTable(f"{self.store.root.path} has no table {name}")
        return [self.store.root / f"{folder}/{name}" for folder in self.folders[name]]

    def read(self, table: Table, key_filter: RowFilter = _no_filter) -> DataFrame:
        """Read a table. For an updatable table, return only the latest row for each key.

        `key_filter` selects rows by key. It is applied before updates are merged with the base rows, so
        looking up a few keys never shuffles the whole table.
        """
        return self._read_paths(table, self.paths(table.name), key_filter)

    def _read_paths(
        self, table: Table, paths: Sequence[str], key_filter: RowFilter = _no_filter
    ) -> DataFrame:
        if not paths:
            return table.empty(self.store.spark)
        reader = self.store.spark.read.schema(table.schema)
        if len(paths) == 1 or not table.updatable:
            return key_filter(reader.parquet(*paths))
        base_df, *change_dfs = (reader.parquet(path) for path in paths)
        if len(change_dfs) == 1:
            return upsert_overwrite(
                key_filter(base_df), key_filter(change_dfs[0]), table.key
            )
        sequenced_df = union_all(
            df.withColumn("_change", lit(i)) for i, df in enumerate(change_dfs)
        )
        return upsert_overwrite(
            key_filter(base_df),
            key_filter(sequenced_df),
            table.key,
            order_by=["_change"],
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads include the transaction's own writes."""

    def __init__(
        self, store: TableStore, version: int, folders: Mapping[str, list[str]]
    ):
        super().__init__(store, version, folders)
        self._run_folder = self._new_run_folder()
        self._written: set[str] = set()

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_new = table not in self
        self.folders.setdefault(table.name, [])
        return is_new

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with `rows`. A file with the schema is written even if `rows` is empty."""
        folder, row_count = self._write(table, rows)
        self.folders[table.name] = [folder]
        return row_count

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows without rewriting the whole table.

        For an updatable table, this is an upsert by key. The caller must ensure that the table's
        constraints hold; use `insert` to validate them. When the table exceeds `max_folders`, all folders
        except the first are compacted.
        """
        self.create(table)
        folder, row_count = self._write(table, rows)
        if row_count:
            self.folders[table.name] = [*self.folders[table.name], folder]
            if len(self.folders[table.name]) > self.store.max_folders:
                self.merge_folders(table, kept=1)
        return row_count

    def append_all(self, *batches: tuple[Table, DataFrame]) -> list[int]:
        """Append to several tables concurrently."""
        return map_concurrently(
            self.store.spark, lambda batch: self.append(*batch), batches
        )

    def insert(
        self, table: Table, rows: DataFrame, load_time: datetime | None = None
    ) -> int:
        """Insert new rows, with defaults for omitted columns.

        Raises `ConstraintViolation` on a null in a required column, or on a key that is duplicated in
        `rows` or already exists. Validation runs on the written files, so `rows` is computed once.
        Only the key columns of the existing table are read.
        """
        self.create(table)
        folder, row_count = self._write(table, table.conform(rows, load_time))
        if row_count:
            staged_df = self._read_paths(
                table, [self.store.root / f"{folder}/{table.name}"]
            )
            enforce_constraints(staged_df, table.key, table.required, table.name)
            if table.key and self.has_rows(table):
                conflicts_df = self.read(
                    table,
                    lambda df: narrow_to_batch(df, staged_df, table.key, row_count),
                )
                reject_existing_keys(conflicts_df, table.key, table.name)
            self.folders[table.name] = [*self.folders[table.name], folder]
        return row_count

    def merge_folders(self, table: Table, kept: int = 0) -> None:
        """Compact all but the `kept` oldest folders of a table into one.

        The output files are range-partitioned by key, so a scan for a few keys can skip most of them.
        """
        rows = self._read_paths(table, self.paths(table.name)[kept:])
        compacted_folder, _ = self._write(
            table, rows.orderBy(*table.key) if table.key else rows
        )
        self.folders[table.name] = [*self.folders[table.name][:kept], compacted_folder]

    def _write(self, table: Table, rows: DataFrame) -> tuple[str, int]:
        folder = (
            self._new_run_folder() if table.name in self._written else self._run_folder
        )
        self._written.add(table.name)
        return folder, self.store.write_files(table, table.conform(rows), folder)

    def _new_run_folder(self) -> str:
        return f"{_run_prefix(self.version)}-{uuid.uuid4().hex[:8]}"


def _run_prefix(version: int) -> str:
    return f"v{version:010d}"
