"""A stored table with one row per key, supporting upserts that write only the affected keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import broadcast_if_small, prefilter_by_keys
from parcelstar.scratch import checkpointed
from parcelstar.sources.store import TableFiles, TableStore

# Compact the table once more than this fraction of its stored rows has been superseded.
_MAX_REPLACED_SHARE = 0.3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that appends new row versions and tracks superseded versions in a second table."""

    store: TableStore
    name: str
    key: str

    def read(self, pending_files: Mapping[str, TableFiles] | None = None) -> DataFrame:
        """Return the current row for each key, from ``pending_files`` if given or else from the committed table."""
        return self._current(pending_files or self.store.tables).drop("_batch")

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> dict[str, TableFiles]:
        """Upsert ``updates`` and return the written files without committing them.

        ``merge_fn`` receives the updates and the existing rows for their keys, and must return one row per key. Other
        existing rows are scanned but not shuffled or rewritten, unless the table needs compaction.
        """
        if self.name in self.store:
            updates = checkpointed(updates)
            existing = checkpointed(
                prefilter_by_keys(self._current(self.store.tables), updates, [self.key])
            )
        else:
            existing = updates.limit(0).withColumn("_batch", F.lit(None).cast("bigint"))
        merged = merge_fn(updates.unionByName(existing.drop("_batch"))).withColumn(
            "_batch", F.lit(batch_id).cast("bigint")
        )
        pending_files = self.store.write_batch(
            batch_id,
            {self.name: merged, self._replaced: existing.select(self.key, "_batch")},
        )
        stored_count, replaced_count = (
            self.store.open(files).count() for files in pending_files.values()
        )
        if replaced_count <= _MAX_REPLACED_SHARE * stored_count:
            return pending_files
        compacted_files = self.store.write(self.name, self._current(pending_files))
        return {
            self.name: compacted_files,
            self._replaced: pending_files[self._replaced].with_parts({}),
        }

    @property
    def _replaced(self) -> str:
        return f"{self.name}_replaced"

    def _current(self, tables: Mapping[str, TableFiles]) -> DataFrame:
        versions = self.store.open(tables[self.name])
        replaced = self.store.open(tables[self._replaced])
        return versions.join(
            broadcast_if_small(replaced), replaced.columns, "anti"
        ).select(*versions.columns)
