"""A file-based table store with atomic multi-table commits.

Spark writes every table to a new directory. A commit then adds a small JSON manifest under ``_commits`` that lists the
active directories. Readers use the latest commit, so they never see partial output, and a failed run leaves the
previous tables intact. Nothing is overwritten or deleted. Only one writer may use a store at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelstar.concurrency import map_concurrently
from parcelstar.filesystem import FileSystem
from parcelstar.scratch import new_scratch_path
from parcelstar.sources.formats import PARQUET, READ_OPTIONS, WRITE_OPTIONS

# Name of the single partition of an unpartitioned table.
WHOLE = "all"

_APPLIED_BATCHES_KEY = "applied_batch_ranges"

# Number of same-level partitions compacted into one, and the suffix added to its name for each compaction level.
_PARTS_PER_MERGE, _MERGED = 8, "+"


def batch_part(batch_id: int) -> str:
    """Return the partition name for the rows appended by a batch."""
    return f"batch-{batch_id}"


def _add_to_ranges(ranges: list[list[int]], value: int) -> list[list[int]]:
    """Add a value to a sorted list of inclusive ranges, merging adjacent and overlapping ranges."""
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [value, value]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, file format and store-relative directory for each partition, such as a day or a batch."""

    schema: dict[str, Any]
    file_format: str
    parts: dict[str, str]

    def with_parts(self, parts: dict[str, str]) -> TableFiles:
        return TableFiles(self.schema, self.file_format, parts)


class TableStore:
    """A snapshot of the tables under ``root``: the latest commit when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.version = 0
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        commit_files = [
            name
            for name in self._files.names(f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        if commit_files:
            manifest = json.loads(
                self._files.read_text(f"{self.root}/_commits/{commit_files[-1]}")
            )
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a committed table, optionally restricted to the partitions in ``parts``."""
        files = self.tables[name]
        if parts is not None:
            files = files.with_parts(
                {part: path for part, path in files.parts.items() if part in parts}
            )
        return self.open(files)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all committed tables, keyed by name."""
        return {name: self.read(name) for name in self.tables}

    def with_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the named table, or return it unchanged if the table does not exist yet."""
        return df.unionByName(self.read(name)) if name in self else df

    def open(self, files: TableFiles) -> DataFrame:
        """Read a table's files, whether or not they are committed."""
        reader = self.spark.read.format(files.file_format).options(
            **READ_OPTIONS[files.file_format]
        )
        return reader.schema(StructType.fromJson(files.schema)).load(
            self.folders(files)
        )

    def folders(self, files: TableFiles) -> list[str]:
        """Return the absolute paths of a table's directories, for tools that read the files directly."""
        return [f"{self.root}/{path}" for path in files.parts.values()]

    def empty_folder(self) -> str:
        """Create an empty directory and return its path, for tools that require a location even for an empty table."""
        path = f"{self.root}/empty"
        self._files.make_folder(path)
        return path

    def write(
        self, name: str, df: DataFrame, part: str = WHOLE, file_format: str = PARQUET
    ) -> TableFiles:
        """Write a table or a single partition. The data is not visible to readers until it is committed."""
        path = self._save(name, df, file_format)
        return TableFiles(df.schema.jsonValue(), file_format, {part: path})

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = PARQUET
    ) -> dict[str, TableFiles]:
        """Write multiple tables concurrently."""
        pending_files = map_concurrently(
            self.spark,
            lambda name: self.write(name, tables[name], WHOLE, file_format),
            tables,
        )
        return dict(zip(tables, pending_files))

    def write_parts(
        self, name: str, df: DataFrame, partition_column: str
    ) -> TableFiles:
        """Write a table partitioned by ``partition_column``."""
        return self.write_routed(
            df, F.lit(name), {name: df.columns}, F.col(partition_column)
        )[name]

    def write_routed(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_column: Column | None = None,
        file_format: str = PARQUET,
    ) -> dict[str, TableFiles]:
        """Write multiple tables in a single pass.

        ``target_table`` gives each row's destination table, and ``columns_by_table`` lists each table's columns.
        """
        routed = df.withColumns(
            {
                "table": target_table,
                "part": F.lit(WHOLE) if partition_column is None else partition_column,
            }
        )
        path = self._save(
            next(iter(columns_by_table)),
            routed,
            file_format,
            partition_by=("table", "part"),
        )
        pending_files = {}
        for name, columns in columns_by_table.items():
            partition_dirs = self._files.names(f"{self.root}/{path}/table={name}")
            parts = {
                subdir.removeprefix("part="): f"{path}/table={name}/{subdir}"
                for subdir in partition_dirs
            }
            schema = StructType([df.schema[column] for column in columns])
            pending_files[name] = TableFiles(schema.jsonValue(), file_format, parts)
        return pending_files

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        path = f"data/{name}-{self.version + 1}-{uuid.uuid4().hex[:12]}"
        writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(f"{self.root}/{path}")
        return path

    def commit(
        self,
        pending_files: Mapping[str, TableFiles],
        parts: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically commit ``pending_files``, along with the job progress metadata in ``notes``.

        Existing tables with the same names are replaced. If ``parts`` is given, only those partitions are replaced.
        ``batch_id`` is recorded as applied.
        """
        tables = dict(self.tables)
        for name, files in pending_files.items():
            retained_parts = {}
            if parts is not None and name in tables:
                retained_parts = {
                    part: path
                    for part, path in tables[name].parts.items()
                    if part not in parts
                }
            tables[name] = files.with_parts({**retained_parts, **files.parts})
        version = self.version + 1
        notes = {**self.notes, **(notes or {})}
        if batch_id is not None:
            notes[_APPLIED_BATCHES_KEY] = _add_to_ranges(
                notes.get(_APPLIED_BATCHES_KEY, []), batch_id
            )
        manifest = {
            "version": version,
            "notes": notes,
            "tables": {name: asdict(files) for name, files in tables.items()},
        }
        self._files.create_text(
            f"{self.root}/_commits/{version:010d}.json", json.dumps(manifest)
        )
        self.version, self.tables, self.notes = version, tables, notes

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df``, commit it and read it back."""
        self.commit({name: self.write(name, df)})
        return self.read(name)

    def write_batch(
        self, batch_id: int, rows_by_table: Mapping[str, DataFrame]
    ) -> dict[str, TableFiles]:
        """Append a batch to multiple tables without committing, and return each table's existing and new files."""

        def append_to_table(name: str) -> TableFiles:
            return self.extended(
                name, self.write(name, rows_by_table[name], batch_part(batch_id))
            )

        return dict(
            zip(
                rows_by_table,
                map_concurrently(self.spark, append_to_table, rows_by_table),
            )
        )

    def extended(self, name: str, new_files: TableFiles) -> TableFiles:
        """Return a table's committed partitions followed by those in ``new_files``, compacting them as needed.

        Tiered compaction merges the most recent partitions of the same level, so both the partition count and the
        number of times a row is rewritten grow logarithmically with the number of batches.
        """
        parts = {**(self.tables[name].parts if name in self else {}), **new_files.parts}
        while len(recent_parts := list(parts)[-_PARTS_PER_MERGE:]) == _PARTS_PER_MERGE:
            if (
                WHOLE in recent_parts
                or len({part.count(_MERGED) for part in recent_parts}) > 1
            ):
                break
            df = self.open(
                new_files.with_parts({part: parts.pop(part) for part in recent_parts})
            )
            parts.update(
                self.write(
                    name, df, recent_parts[-1] + _MERGED, new_files.file_format
                ).parts
            )
        return new_files.with_parts(parts)

    def commit_batch(
        self, batch_id: int, rows_by_table: Mapping[str, DataFrame]
    ) -> None:
        """Append to multiple tables and record the batch as applied in a single commit."""
        self.commit(self.write_batch(batch_id, rows_by_table), batch_id=batch_id)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(
            start <= batch_id <= end
            for start, end in self.notes.get(_APPLIED_BATCHES_KEY, [])
        )

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the latest commit. They can be deleted when no job is using the store."""
        active_dirs = {
            path.split("/")[1]
            for files in self.tables.values()
            for path in files.parts.values()
        }
        return [
            f"{self.root}/data/{name}"
            for name in self._files.names(f"{self.root}/data")
            if name not in active_dirs
        ]
