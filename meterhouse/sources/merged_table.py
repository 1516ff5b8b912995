"""A merge-on-read Parquet table with atomic commits.

Overwriting files in place loses the table if a job crashes or its output fails validation. Changes instead
follow write-audit-publish: data is written to a new folder and validated, then a small commit file lists the
active folders. Until that file exists, readers and restarted jobs see the previous snapshot. Only one writer
at a time is supported.

A batch writes only its new rows and tombstones for the rows it deletes or replaces, and readers apply the
tombstones. Write cost therefore scales with the size of the batch rather than the size of the table.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterhouse.operators.joins import broadcast_if_small, is_broadcastable
from meterhouse.sources.files import Files
from meterhouse.sources.inline import create_inline_table
from meterhouse.sources.parquet import write_parquet
from meterhouse.sources.scratch import materialize

# A partition that spans more folders than this is compacted into a single folder.
MAX_FOLDERS_PER_PART = 64

_PART = "part"
_RETIRED = "retired"
_COMMIT = "_commit"

# Validates the staged table. An exception aborts the commit; the return value is stored as the table's ``note``.
Audit = Callable[["MergedTable"], dict | None]


def get_partition_values(rows: DataFrame, partition_col: Column) -> list[str]:
    """Collect the sorted, distinct partition values. Partitions are time periods, so the result is small."""
    return sorted(
        row[0] for row in rows.select(partition_col.cast("string")).distinct().collect()
    )


def keys_of(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the distinct keys, broadcasting them if small so that lookups avoid shuffling the table."""
    return broadcast_if_small(materialize(rows.select(*columns).distinct(), "keys"))


class MergedTable:
    """The table at ``path``, as of its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = Files(spark)
        self._commit = {
            "number": 0,
            "batch": None,
            "note": None,
            "created": "",
            "version": "",
            "folders": [],
        }
        self._all_rows: DataFrame | None = None
        if number := self._count_commits():
            self._commit = json.loads(self._files.read_text(self._commit_file(number)))

    @property
    def commits(self) -> int:
        """The number of commits so far."""
        return self._commit["number"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.commits > 0

    @property
    def parts(self) -> list[str]:
        """The sorted values of the partitions that contain data."""
        return sorted(set(map(_parse_partition_value, self._commit["folders"])))

    @property
    def version(self) -> str:
        """The ID of the current data version, which sorts after all earlier version IDs."""
        return self._commit["version"]

    @property
    def note(self) -> dict | None:
        """The audit result stored with the latest commit."""
        return self._commit["note"]

    @property
    def last_batch(self) -> int | None:
        """The batch ID stored with the latest commit."""
        return self._commit["batch"]

    def holds(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed and is being replayed after a restart."""
        if self.last_batch is not None and batch < self.last_batch:
            raise RuntimeError(
                f"{self.path} is ahead of the stream's checkpoint, which must have been replaced"
            )
        return batch == self.last_batch

    def read(
        self, partitions: Collection[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given ``partitions`` and to rows matching ``keys``."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        folders = [
            folder
            for folder in self._commit["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if partitions is not None or keys is not None:
            return self._standing_rows(folders, keys)
        if self._all_rows is None:
            self._all_rows = self._standing_rows(folders)
        return self._all_rows

    def written_since(self, version: str) -> DataFrame | None:
        """Return the rows written after ``version``, or None if the whole table has been overwritten since."""
        if self._commit["created"] > version:
            return None
        return self._standing_rows(
            [
                name
                for name in self._commit["folders"]
                if name.partition("/")[0] > version
            ]
        )

    def excerpt(
        self, keys: Callable[[], DataFrame], partitions: Collection[str] | None = None
    ) -> MergeTarget:
        """Return the rows in ``partitions`` matching ``keys`` as a merge target. A new table never calls ``keys``."""
        if not self.exists:
            return MergeTarget(self, None)
        keys_df = keys()
        rows = (
            self.read(partitions, keys_df)
            if is_broadcastable(keys_df)
            else _filter_by_keys(self.read(partitions), keys_df)
        )
        return MergeTarget(self, materialize(rows, "excerpt"))

    def replace(
        self,
        rows: DataFrame,
        partition_col: Column | None = None,
        batch: int | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        version = self._new_version()
        folders = self._write(version, rows, partition_col)
        self._publish(
            rows, batch, audit, folders=folders, created=version, version=version
        )

    def replace_parts(
        self,
        rows: DataFrame,
        partition_col: Column | None,
        partitions: Collection[str],
        batch: int | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the given ``partitions`` with ``rows``, leaving other partitions unchanged."""
        version = self._new_version()
        new_folders = self._write(version, rows, partition_col)
        retained_folders = [
            folder
            for folder in self._commit["folders"]
            if _parse_partition_value(folder) not in partitions
        ]
        if conflicts := set(map(_parse_partition_value, retained_folders)) & set(
            map(_parse_partition_value, new_folders)
        ):
            raise ValueError(
                f"rows fall in partitions that aren't being replaced: {sorted(conflicts)}"
            )
        self._publish(
            rows, batch, audit, folders=retained_folders + new_folders, version=version
        )

    def amend(
        self,
        changes: DataFrame,
        key: Sequence[str],
        partition_col: Column | None,
        batch: int | None,
        audit: Audit | None,
    ) -> None:
        """Apply a change set: rows with ``retired`` = 0 are inserts, and rows with 1 delete stored rows by ``key``."""
        version = self._new_version()
        new_folders = self._write(
            version,
            changes.withColumn(_COMMIT, lit(self.commits + 1)),
            partition_col,
            _RETIRED,
        )
        folders = self._commit["folders"] + new_folders
        version = version if new_folders else self.version
        self._publish(
            changes.drop(_RETIRED),
            batch,
            audit,
            folders=folders,
            version=version,
            key=list(key),
        )
        folder_counts = Counter(map(_parse_partition_value, folders))
        if partitions_to_compact := [
            name
            for name, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_PART
        ]:
            self.replace_parts(
                self.read(partitions_to_compact),
                partition_col,
                partitions_to_compact,
                batch,
                lambda _: self.note,
            )

    def append(
        self,
        rows: DataFrame,
        partition_col: Column | None = None,
        batch: int | None = None,
    ) -> None:
        """Add rows to an append-only table."""
        MergeTarget(self, None).replace(rows, [], partition_col, batch)

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the latest commit. A retention job may delete them between runs."""
        active = {"/".join(folder.split("/")[:2]) for folder in self._commit["folders"]}
        return [
            f"{self.path}/{name}"
            for name in self._files.names(self.path, f"[0-9]*/{_PART}=*")
            if name not in active
        ]

    def _new_version(self) -> str:
        return f"{self.commits + 1:012d}-{uuid4().hex[:12]}"

    def _write(
        self,
        version: str,
        rows: DataFrame,
        partition_col: Column | None,
        *subpartition_by: str,
    ) -> list[str]:
        """Write the rows to a new version folder and return its leaf partition folders."""
        folder, partition_by = f"{version}/{_PART}=all", list(subpartition_by)
        if partition_col is not None:
            folder, partition_by, rows = (
                version,
                [_PART, *partition_by],
                rows.withColumn(_PART, partition_col),
            )
        write_parquet(rows, f"{self.path}/{folder}", partition_by)
        return self._files.names(
            self.path, "/".join([folder, *(f"{column}=*" for column in partition_by)])
        )

    def _publish(
        self,
        rows: DataFrame,
        batch: int | None,
        audit: Audit | None,
        **commit_updates: object,
    ) -> None:
        staged = copy(self)
        staged._commit = (
            self._commit | commit_updates | {"number": self.commits + 1, "batch": batch}
        )
        staged._commit["schema"], staged._all_rows = rows.schema.jsonValue(), None
        staged._commit["note"] = audit(staged) if audit else None
        self._files.create_text(
            self._commit_file(staged.commits), json.dumps(staged._commit)
        )
        self._commit, self._all_rows = staged._commit, staged._all_rows

    def _standing_rows(
        self, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._commit["schema"])
        columns = [f"`{name}`" for name in schema.names]
        schema.add(_COMMIT, "integer")

        def read_folders(selected_folders: Collection[str]) -> DataFrame:
            if not selected_folders:
                return create_inline_table(self.spark, [], schema)
            paths = [f"{self.path}/{folder}" for folder in sorted(selected_folders)]
            rows = self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
            return rows if keys is None else rows.join(keys, keys.columns, "semi")

        tombstone_folders = {
            folder for folder in folders if folder.endswith(f"/{_RETIRED}=1")
        }
        rows = read_folders(set(folders) - tombstone_folders)
        if tombstone_folders:
            key = struct(*self._commit["key"])
            tombstones = read_folders(tombstone_folders).select(
                key.alias("_retired_key"), col(_COMMIT).alias("_retired_by")
            )
            is_deleted = (key == col("_retired_key")) & (
                coalesce(_COMMIT, lit(0)) < col("_retired_by")
            )
            rows = rows.join(broadcast_if_small(tombstones), is_deleted, "anti")
        return rows.selectExpr(*columns)

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:012d}.json"

    def _count_commits(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        count, step = 0, 1
        while step:
            found = self._files.exists(self._commit_file(count + step))
            count, step = (count + step, step * 2) if found else (count, step // 2)
        return count


@dataclass(frozen=True)
class MergeTarget:
    """The existing rows that a batch will be merged into. ``stored`` is None for a new table."""

    table: MergedTable
    stored: DataFrame | None

    def plus(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows, projected to the same columns."""
        return (
            rows
            if self.stored is None
            else self.stored.select(*rows.columns).union(rows)
        )

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partition_col: Column | None = None,
        batch: int | None = None,
        audit: Audit | None = None,
        keep_unmatched: bool = False,
    ) -> None:
        """Replace the stored rows with ``rows``, writing only the changes. ``key`` must be unique on both sides.

        With ``keep_unmatched``, this is an upsert: stored rows with no match in ``rows`` are retained. In that
        mode, the stored rows are broadcast if small enough, which avoids shuffling ``rows``.
        """
        changes = rows.withColumn(_RETIRED, lit(0))
        if self.stored is not None:
            old, new = col("_old"), col("_new")
            stored = self.stored.unionByName(rows.limit(0), allowMissingColumns=True)
            rows = rows.unionByName(stored.limit(0), allowMissingColumns=True)
            row_struct = struct(*stored.columns)
            target_df = stored.select(*key, row_struct.alias("_old"))
            if keep_unmatched and is_broadcastable(self.stored):
                target_df = broadcast(target_df)
            changes = (
                rows.select(*key, row_struct.alias("_new"))
                .join(target_df, list(key), "left" if keep_unmatched else "full")
                .where(~new.eqNullSafe(old))
                .select(posexplode(array(new, old)).alias(_RETIRED, "_row"))
                .where(col("_row").isNotNull())
                .select("_row.*", _RETIRED)
            )
        self.table.amend(changes, key, partition_col, batch, audit)


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` against a large set of keys.

    Most keys in a large batch are new, so prefilter them by shuffling only the table's key hashes,
    then join on the exact values of the remaining keys.
    """
    key_hash = xxhash64(*keys.columns).alias("_fingerprint")
    existing_hashes = rows.select(
        *(col(field.name).cast(field.dataType) for field in keys.schema)
    ).select(key_hash)
    candidate_keys = (
        keys.select("*", key_hash)
        .join(existing_hashes.distinct(), "_fingerprint", "semi")
        .select(*keys.columns)
    )
    return rows.join(
        broadcast_if_small(materialize(candidate_keys, "keys")), keys.columns, "semi"
    ).select(*rows.columns)


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[1].partition("=")[2]
