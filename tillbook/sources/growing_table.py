"""An append-only table in a versioned folder, compacted so it stays fast to open as versions accumulate."""

from dataclasses import KW_ONLY, dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillbook.operators.sizing import MIB, estimated_bytes
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import ROWS, Version, VersionedFolder

# Metadata for one table of a version: ``version``, ``table`` and ``merges`` (compaction level, or None if exempt).
Part = dict[str, Any]

_LARGE_PART_BYTES = 4096 * MIB


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table whose parts are listed in the latest manifest, so appends commit atomically with their version.

    Every ``parts_per_merge`` small parts at the same compaction level are merged into one. The part count therefore
    grows linearly with table size and logarithmically with the number of appends.
    """

    folder: VersionedFolder
    name: str = ROWS
    _: KW_ONLY
    parts_per_merge: int = 32

    def read(self) -> DataFrame | None:
        """Return all rows, or None before the first append."""
        return self._read(self.parts(self.folder.latest()))

    def add(self, draft: Version, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part in ``draft`` and return the materialized rows."""
        parts = self._merge_small_parts(draft)
        stored_df = materialize(
            self._arrange(df, is_merge=False), draft.path(self.name)
        )
        draft.note[self.name] = [
            *parts,
            self._describe(stored_df, draft, self.name, merges=0),
        ]
        return stored_df

    def clear(self, draft: Version) -> None:
        """Truncate the table as part of the uncommitted version ``draft``."""
        draft.note.pop(self.name, None)

    def parts(self, version: Version | None) -> list[Part]:
        return version.note.get(self.name, []) if version else []

    def _arrange(self, df: DataFrame, is_merge: bool) -> DataFrame:
        return df.hint("rebalance") if is_merge else df

    def _describe(
        self, stored_df: DataFrame, draft: Version, table: str, merges: int
    ) -> Part:
        size_bytes = estimated_bytes(stored_df)
        merges = merges if size_bytes < _LARGE_PART_BYTES else None
        return {
            "version": draft.number,
            "table": table,
            "bytes": size_bytes,
            "merges": merges,
        }

    def _read(self, parts: list[Part]) -> DataFrame | None:
        return self.folder.read_parts(parts) if parts else None

    def _merge_small_parts(self, draft: Version) -> list[Part]:
        parts, merges, replaced = self.parts(draft), 0, []
        while (
            len(candidates := [part for part in parts if part["merges"] == merges])
            >= self.parts_per_merge
        ):
            merges, table = merges + 1, f"{self.name}_merge_{merges + 1}"
            merged_df = materialize(
                self._arrange(self._read(candidates), is_merge=True), draft.path(table)
            )
            parts = [
                *(part for part in parts if part not in candidates),
                self._describe(merged_df, draft, table, merges),
            ]
            replaced += [(part["version"], part["table"]) for part in candidates]
        if replaced:
            # Delete the parts replaced by the previous compaction, whose readers have had time to finish.
            for version, table in draft.note.get(f"{self.name}_replaced", []):
                self.folder.discard_own(version, table)
            draft.note[f"{self.name}_replaced"] = replaced
        return parts
