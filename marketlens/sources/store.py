"""Parquet tables with atomic, idempotent writes.

A plain Parquet append exposes partial writes to readers and duplicates rows on retry. Here each
write goes to its own folder and becomes visible only once a numbered commit marker references it:

    <root>/<table>/_table.json               schema, key and sort column
    <root>/<table>/_commits/<number>         one marker per committed write
    <root>/<table>/<folder>/part-*.parquet   data files of one write

The commit log also tracks progress: a batch that is already committed is skipped. Concurrency is
optimistic: only one writer can create a given marker, so the slower of two concurrent writers
raises `WriteConflictError`. Nothing is overwritten or deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from marketlens.sources.files import HadoopFileSystem
from marketlens.workspace import scratch_folder

logger = logging.getLogger(__name__)

# Write-audit-publish hook: validates the staged rows and raises to prevent the commit.
Audit = Callable[[DataFrame], None]

RowFilter = Callable[[DataFrame], DataFrame]

_APPEND = "append"
_UPSERT = "upsert"
_REPLACE = "replace"
_COMPACT = "compact"

# Each marker includes the earlier commits in its page, so opening a table reads one per page.
_COMMITS_PER_PAGE = 100

# Parquet skips data at page granularity, so sorted tables use small pages.
_ORDERED_PAGE_ROWS = 500


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. This write was not committed and can be retried."""


class _Commit(NamedTuple):
    mode: str
    folder: str
    batch: str


class _TableDefinition(NamedTuple):
    schema: StructType
    key: str | None
    order_by: str | None


class TableStore:
    """Named tables under a root folder, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 50):
        """Open a store that compacts a table once it has `compact_after` upserts to merge."""
        self.spark = spark
        self.root = root
        self._compact_after = compact_after
        self._files = HadoopFileSystem(spark, root)
        self._known_commits: dict[str, list[_Commit]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(f"{name}/_table.json")

    def names(self) -> list[str]:
        """Return the names of all tables in the store."""
        return [name for name in self._files.list_names("") if name in self]

    def create(
        self,
        name: str,
        schema: StructType,
        key: str | None = None,
        order_by: str | None = None,
    ) -> None:
        """Create a table if it does not exist. Upserts require a non-null `key` column.

        Each file is sorted by `order_by`, so filters on that column can skip most other data.
        """
        if name not in self:
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "key": key,
                "order": order_by,
            }
            with suppress(FileExistsError):
                self._files.write_text(f"{name}/_table.json", json.dumps(definition))
        if self._definition(name).schema.simpleString() != schema.simpleString():
            raise ValueError(f"table {name} already exists with other columns")

    def seed(self, name: str, df: DataFrame, key: str | None = None) -> None:
        """Create a table with `df` as its initial data, unless it already has commits."""
        self.create(name, df.schema, key)
        if not self.version(name):
            self._write(name, df, _REPLACE, "seed", 0)

    def version(self, name: str) -> int:
        """Return the table version, which is its number of commits."""
        return len(self._commits(name))

    def has_batch(self, name: str, batch: str) -> bool:
        """Return whether `batch` has been committed to the table."""
        return any(commit.batch == batch for commit in self._commits(name))

    def append(
        self,
        name: str,
        df: DataFrame,
        batch: str,
        audit: Audit | None = None,
        since: int | None = None,
    ) -> None:
        """Append rows. In a keyed table, their keys must not already exist.

        If the rows were validated against the table, pass the `version` that was read as `since`.
        """
        self._write(name, df, _APPEND, batch, since, audit)
        if self._definition(name).order_by:
            self._compact_if_due(name, _APPEND)

    def append_checked(self, name: str, df: DataFrame, batch: str, since: int) -> None:
        """Append rows with a null `reject_reason` and quarantine the rest, in a single pass."""
        quarantine_table = quarantine_table_name(name)
        folder = uuid.uuid4().hex
        self.create(quarantine_table, df.schema)
        if self._is_finished(name, batch):
            return
        targets = {
            quarantine_table: ("true", self.version(quarantine_table)),
            name: ("false", since),
        }
        flagged_df = df.withColumn("rejected", col("reject_reason").isNotNull())
        flagged_df.write.partitionBy("rejected").parquet(f"{self.root}/{name}/{folder}")
        for table, (rejected, version) in targets.items():
            if self.has_batch(table, batch):
                continue
            partition_path = f"{folder}/rejected={rejected}"
            self._files.make_folder(f"{name}/{partition_path}")
            if table != name:
                self._files.move(
                    f"{name}/{partition_path}", f"{table}/{partition_path}"
                )
            self._commit(table, _Commit(_APPEND, partition_path, batch), version)

    def upsert(
        self, name: str, df: DataFrame, batch: str, since: int | None = None
    ) -> None:
        """Insert or replace rows by key. Only these rows are written; they are merged on read."""
        if self._definition(name).key is None:
            raise ValueError(f"table {name} has no key")
        self._write(name, df, _UPSERT, batch, since)
        self._compact_if_due(name, _UPSERT)

    def compact(self, name: str) -> None:
        """Rewrite the table as a single commit, so readers have nothing to merge."""
        since = self.version(name)
        order_by = self._definition(name).order_by
        df = (
            self.read(name).repartitionByRange(order_by)
            if order_by
            else self.read(name)
        )
        self._write(name, df, _COMPACT, new_batch_id(), since)

    def replace(
        self,
        name: str,
        df: DataFrame,
        batch: str | None = None,
        audit: Audit | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with `df`, creating the table if needed.

        A table written with `partition_by` can only be replaced, not appended or upserted to.
        """
        self.create(name, df.schema)
        self._write(
            name, df, _REPLACE, batch or new_batch_id(), None, audit, partition_by
        )

    def read(
        self, name: str, before: str | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, isolated from later writes.

        `before` reads the table as of just before that batch, so a retry sees the same data as
        the first attempt. `narrow` filters rows before upserts are merged, so it must only
        reference columns that upserts never change.
        """
        schema, key, _ = self._definition(name)
        live_commits = self._live(name, before)

        def scan_commits(commits: list[_Commit], read_schema: StructType) -> DataFrame:
            df = self._scan(name, commits, read_schema)
            return narrow(df).select(df.columns) if narrow else df

        base_df = scan_commits(
            [commit for commit in live_commits if commit.mode != _UPSERT], schema
        )
        upsert_commits = [commit for commit in live_commits if commit.mode == _UPSERT]
        if not upsert_commits:
            return base_df
        changes_df = scan_commits(
            upsert_commits, StructType(schema.fields.copy()).add("_commit", "integer")
        )
        # Each key has at most one row per upsert, so the window partitions are small.
        row_num = row_number().over(Window.partitionBy(key).orderBy(desc("_commit")))
        latest_df = (
            changes_df.withColumn("_age", row_num)
            .filter("_age = 1")
            .select(schema.names)
        )
        return (
            base_df.join(changes_df, key, "left_anti")
            .select(schema.names)
            .unionByName(latest_df)
        )

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """Return the rows written by `batch`."""
        commits = [commit for commit in self._commits(name) if commit.batch == batch]
        return self._scan(name, commits, self._definition(name).schema)

    def register_views(self) -> None:
        """Register a snapshot of each table as a temporary view with the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def unused_folders(self, name: str) -> list[str]:
        """List the folders of superseded or uncommitted writes for a retention policy to expire."""
        live_folders = {commit.folder.partition("/")[0] for commit in self._live(name)}
        return [
            f"{self.root}/{name}/{folder}"
            for folder in self._files.list_names(name)
            if not folder.startswith("_") and folder not in live_folders
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        batch: str,
        since: int | None,
        audit: Audit | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        since = self.version(name) if since is None else since
        if self._is_finished(name, batch):
            return
        schema, _, order_by = self._definition(name)
        commit = _Commit(mode, uuid.uuid4().hex, batch)
        df = df.select(schema.names).to(schema)
        if mode == _UPSERT:
            df = df.withColumn("_commit", lit(since))
        writer = df.write.partitionBy(*partition_by)
        if order_by:
            writer = df.sortWithinPartitions(order_by).write
            writer = writer.option("parquet.page.row.count.limit", _ORDERED_PAGE_ROWS)
        writer.parquet(f"{self.root}/{name}/{commit.folder}")
        if audit:
            audit(self._scan(name, [commit], schema))
        self._commit(name, commit, since)

    def _commit(self, name: str, commit: _Commit, since: int) -> None:
        """Commit at the next version. Only compactions may intervene, as they change no rows."""
        for version in count(since):
            commits = self._commits(name)
            if version == len(commits):
                page = [*commits[version - version % _COMMITS_PER_PAGE :], commit]
                with suppress(FileExistsError):
                    self._files.write_text(
                        _commit_marker_path(name, version), json.dumps(page)
                    )
            winning_commit = self._commits(name)[version]
            if winning_commit.batch == commit.batch:
                return
            if winning_commit.mode != _COMPACT:
                raise WriteConflictError(
                    f"batch {winning_commit.batch} changed {name} during {commit.batch}"
                )

    def _compact_if_due(self, name: str, mode: str) -> None:
        if (
            sum(commit.mode == mode for commit in self._live(name))
            >= self._compact_after
        ):
            with suppress(WriteConflictError):
                self.compact(name)

    def _is_finished(self, name: str, batch: str) -> bool:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"a batch name holds only letters, digits, _ and -, not {batch!r}"
            )
        return self.has_batch(name, batch)

    def _scan(self, name: str, commits: list[_Commit], schema: StructType) -> DataFrame:
        folders = [f"{self.root}/{name}/{commit.folder}" for commit in commits]
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*folders).select(schema.names)

    def _definition(self, name: str) -> _TableDefinition:
        if name not in self:
            raise KeyError(f"no table {name} in {self.root}")
        metadata = json.loads(self._files.read_text(f"{name}/_table.json"))
        if "order" not in metadata:
            raise ValueError(
                f"{self.root} has the layout of an older version; load it anew"
            )
        return _TableDefinition(
            StructType.fromJson(metadata["schema"]), metadata["key"], metadata["order"]
        )

    def _commits(self, name: str) -> list[_Commit]:
        """Return all commits in order. Markers are immutable, so only new ones are read."""
        commits = self._known_commits.get(name, [])
        while self._files.exists(
            marker_path := _commit_marker_path(name, len(commits))
        ):
            page_start = len(commits) - len(commits) % _COMMITS_PER_PAGE
            if self._files.exists(
                full_page_path := _commit_marker_path(
                    name, page_start + _COMMITS_PER_PAGE - 1
                )
            ):
                marker_path = full_page_path
            page = json.loads(self._files.read_text(marker_path))
            commits = commits[:page_start] + [_Commit(*commit) for commit in page]
        self._known_commits[name] = commits
        return commits

    def _live(self, name: str, before: str | None = None) -> list[_Commit]:
        live_commits = []
        for commit in self._commits(name):
            if commit.batch == before:
                break
            if commit.mode in (_REPLACE, _COMPACT):
                live_commits.clear()
            live_commits.append(commit)
        return live_commits


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at `root`, defaulting to a new, empty one in the cluster's shared folder."""
    if root is None:
        root = scratch_folder(spark, "store")
        logger.info("no store was named, so this is a dry run into %s", root)
    return TableStore(spark, root)


def new_batch_id() -> str:
    """Generate a unique batch ID."""
    return uuid.uuid4().hex


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{name}_rejects"


def _commit_marker_path(name: str, version: int) -> str:
    return f"{name}/_commits/{version:09d}"
