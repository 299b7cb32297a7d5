"""Feature store for each application's latest features and dated snapshots of the recent-claim count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.credit.features import (
    FEATURES,
    RECENT_CLAIMS,
    recent_claim_snapshots,
    with_current_features,
)
from tillbook.operators.latest import latest_per_key, merge_latest
from tillbook.operators.reshape import union_all
from tillbook.operators.sizing import estimated_bytes
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import Version, VersionedFolder

_RECENCY_COLUMNS = ["application_date", "line_no"]
_BASE, _RECENT = "base", "recent"


class FeatureTable:
    """Current features for the latest record of each application id, by timestamp and then line number.

    The table is merge-on-read: :meth:`read` combines a base with a delta of rows ingested since it was written. The
    delta is compacted into the base only when it reaches ``compaction_ratio`` of the base size, so small batches
    avoid a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        as_of: date,
        compaction_ratio: float = 0.05,
    ):
        self._folder = VersionedFolder(spark, location)
        self._as_of = as_of
        self._rewrite_at = compaction_ratio

    def read(self) -> DataFrame:
        base_df, delta_df = self._parts(self._folder.current())
        return (
            base_df
            if delta_df is None
            else merge_latest(base_df, delta_df, "id", _RECENCY_COLUMNS)
        )

    def merge(self, applications: DataFrame) -> None:
        """Upsert a batch of parsed applications. The merge is idempotent, and batches may arrive out of order."""
        batch_df = with_current_features(applications, self._as_of).select(
            "id", "line_no", "application_date", *FEATURES
        )
        with self._folder.publish() as draft:
            latest_version = self._folder.latest()
            if (
                latest_version
                and latest_version.note["as_of"] != self._as_of.isoformat()
            ):
                raise ValueError(
                    f"the stored features are as of {latest_version.note['as_of']}, not {self._as_of}"
                )
            base_df, delta_df = (
                self._parts(latest_version) if latest_version else (None, None)
            )
            merged_df = latest_per_key(
                batch_df if delta_df is None else batch_df.union(delta_df),
                ["id"],
                _RECENCY_COLUMNS,
            )
            if base_df is not None:
                delta_df = materialize(merged_df, draft.path(_RECENT))
                merged_df = merge_latest(base_df, delta_df, "id", _RECENCY_COLUMNS)
            if base_df is None or estimated_bytes(
                delta_df
            ) >= self._rewrite_at * estimated_bytes(base_df):
                merged_df.write.parquet(draft.path(_BASE))
                draft.note.update(
                    as_of=self._as_of.isoformat(), base_version=draft.number
                )

    def _parts(self, version: Version) -> tuple[DataFrame, DataFrame | None]:
        reader = self._folder.spark.read
        base_version = version.note["base_version"]
        delta_df = (
            None
            if base_version == version.number
            else reader.parquet(version.path(_RECENT))
        )
        return reader.parquet(self._folder.path(base_version, _BASE)), delta_df


class RecentClaimSnapshots:
    """Snapshots of each application's recent-claim count, partitioned by as-of date."""

    _SCHEMA = f"line_no bigint, id bigint, {RECENT_CLAIMS} int, as_of date"

    def __init__(self, spark: SparkSession, location: str):
        self._folder = VersionedFolder(spark, location)

    def backfill(self, applications: DataFrame, dates: Sequence[date]) -> None:
        """Compute snapshots for ``dates`` in one pass, replacing existing snapshots for those dates only."""
        with self._folder.publish() as draft:
            recent_claim_snapshots(applications, dates).write.partitionBy(
                "as_of"
            ).parquet(draft.path())
            draft.note.update({day.isoformat(): draft.number for day in dates})

    def read(self) -> DataFrame:
        """Read the latest snapshot for each date."""
        version_by_date = self._folder.current().note

        def read_active_partitions(version_number: int) -> DataFrame:
            dates = [
                date.fromisoformat(day)
                for day, version in version_by_date.items()
                if version == version_number
            ]
            version_df = self._folder.spark.read.schema(self._SCHEMA).parquet(
                self._folder.path(version_number)
            )
            return version_df.filter(col("as_of").isin(dates))

        snapshots = union_all(
            read_active_partitions(version)
            for version in sorted(set(version_by_date.values()))
        )
        return snapshots.select("line_no", "as_of", "id", RECENT_CLAIMS)
