"""A permanent log of keyed messages, used to deduplicate redeliveries and find messages awaiting a join match."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tillbook.sources.growing_table import AppendOnlyTable, Part
from tillbook.sources.versions import Version

_GRID_CELLS = 8192
_RANGES_PER_PART = 16
_RANGES_PER_LOOKUP = 128
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class MessageLog(AppendOnlyTable):
    """An append-only table of the messages processed by a folder's versions, indexed by an integer ``key``.

    Each part is sorted by key and records a few key ranges for data skipping. A batch's keys are also summarised as
    ranges, so a late message adds one narrow range instead of widening the lookup to the entire history.
    """

    key: str = "id"

    def near(self, messages: DataFrame) -> DataFrame | None:
        """Return a superset of the logged rows matching the keys in ``messages``, or None if no part can match."""
        parts = self.parts(self.folder.latest())
        lookup_ranges, count = (
            self._key_ranges(messages, _RANGES_PER_LOOKUP) if parts else ([], 0)
        )

        def find_overlaps(part: Part) -> set[tuple[int, int]]:
            return {
                (low, high)
                for low, high in lookup_ranges
                if any(start <= high and end >= low for start, end in part["ranges"])
            }

        log_df = self._read([part for part in parts if find_overlaps(part)])
        if log_df is None:
            return None
        # Within a part, predicate pushdown uses Parquet statistics to skip files, row groups and pages between ranges.
        ranges = sorted(set().union(*map(find_overlaps, parts)))
        log_df = log_df.filter(
            " OR ".join(
                f"{self.key} >= {low}L AND {self.key} <= {high}L"
                for low, high in ranges
            )
        )
        keys = broadcast(messages.select(self.key).distinct())
        return (
            log_df.join(keys, self.key, "left_semi").select(log_df.columns)
            if count <= _MAX_BROADCAST_KEYS
            else log_df
        )

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the distinct messages whose key is not in the log."""
        log_df = self.near(messages)
        deduplicated = messages.distinct()
        return (
            deduplicated
            if log_df is None
            else deduplicated.join(log_df, self.key, "left_anti")
        )

    def _arrange(self, df: DataFrame, is_merge: bool) -> DataFrame:
        return df.orderBy(self.key) if is_merge else df.sortWithinPartitions(self.key)

    def _describe(
        self, stored_df: DataFrame, draft: Version, table: str, merges: int
    ) -> Part:
        ranges, _ = self._key_ranges(stored_df, _RANGES_PER_PART)
        return {**super()._describe(stored_df, draft, table, merges), "ranges": ranges}

    def _key_ranges(
        self, df: DataFrame, max_ranges: int
    ) -> tuple[list[tuple[int, int]], int]:
        """Return up to ``max_ranges`` ranges covering the keys, split at the widest gaps, and the row count."""
        min_max_aggs = F.min(self.key), F.max(self.key)
        low, high, count = df.agg(*min_max_aggs, F.count(self.key)).first()
        if not count:
            return [], 0
        bucket = expr(f"{self.key} DIV {(high - low) // _GRID_CELLS + 1}")
        _, lows, highs = zip(*sorted(df.groupBy(bucket).agg(*min_max_aggs).collect()))
        gaps = sorted(
            (lows[index] - highs[index - 1], index) for index in range(1, len(lows))
        )
        split_points = sorted(
            index for width, index in gaps[1 - max_ranges :] if width > 1
        )
        return [
            (lows[start], highs[end - 1])
            for start, end in zip([0, *split_points], [*split_points, len(lows)])
        ], count
