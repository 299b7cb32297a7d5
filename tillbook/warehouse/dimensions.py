"""Apply change logs to dimension tables.

Each update is a full row image for its key, including nulls. The latest ``changed_at`` takes precedence, with ties
broken by the highest ``update_id``. Updates that fail validation are not applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillbook.operators.latest import latest_per_key
from tillbook.operators.ordering import (
    range_partition,
    with_next,
    with_previous,
    with_running_total,
)
from tillbook.session import run_concurrently
from tillbook.sources.message_log import MessageLog
from tillbook.sources.scratch import checkpoint
from tillbook.warehouse.constraints import validate
from tillbook.warehouse.schema import TableSpec
from tillbook.warehouse.tables import Dimension

RECENCY_COLUMNS = ["changed_at", "last_update_id"]


class DimensionUpdater:
    """Upserts change logs into a dimension table. Merges are idempotent and order-independent.

    The data files store the id and timestamp of each row's last update, so that a late update cannot overwrite a
    newer one. The table's view exposes only the declared columns.
    """

    def __init__(self, dimension: Dimension):
        self.dimension = dimension
        self.quarantine = MessageLog(dimension.folder, "rejected_updates", "update_id")

    def read(self) -> DataFrame:
        """Return the dimension with each row's ``last_update_id`` and its ``merge_action`` since the initial load."""
        action = (
            when(isnull("last_update_id"), "kept")
            .when(col("is_new"), "inserted")
            .otherwise("updated")
        )
        return (
            self.dimension.read_tracked()
            .withColumn("merge_action", action)
            .drop("changed_at", "is_new")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest valid update for each key and quarantine invalid updates."""
        spec = self.dimension.spec
        valid_df, rejected_df = validate(updates, spec)
        latest_df = latest_per_key(
            valid_df.withColumnRenamed("update_id", "last_update_id"),
            [spec.key],
            RECENCY_COLUMNS,
        )
        with self.dimension.change() as draft:
            run_concurrently(
                self.dimension.spark,
                lambda: self.dimension.add_rows(
                    draft, latest_df.withColumn("is_new", lit(True))
                ),
                lambda: self.quarantine.add(draft, self.quarantine.unseen(rejected_df)),
            )


def version_history(
    initial_df: DataFrame, updates: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build the SCD Type 2 history: numbered versions of each key, valid during ``[valid_from, valid_to)``.

    The row from ``initial_df`` comes first and has a null ``valid_from``. No-op updates do not create a version.
    A hot key may account for most of the log, so its timeline is range-partitioned across tasks.
    """
    keys, order_by = [spec.key], ["valid_from"]
    attributes = struct(*(name for name in spec.columns if name != spec.key))
    valid_df, _ = validate(updates, spec)
    changes = latest_per_key(
        valid_df.withColumnRenamed("changed_at", "valid_from"),
        keys + order_by,
        ["update_id"],
    )
    timeline = initial_df.select(*spec.columns).unionByName(
        changes.drop("update_id"), allowMissingColumns=True
    )

    lagged_df = with_previous(
        range_partition(timeline, keys + order_by),
        "before",
        attributes,
        order_by,
        within=keys,
    )
    versions = checkpoint(
        lagged_df.filter(~attributes.eqNullSafe(col("before"))).drop("before")
    )
    versions = with_next(versions, "valid_to", col("valid_from"), order_by, within=keys)
    versions = with_running_total(versions, "version_no", lit(1), order_by, within=keys)
    return versions.select(
        *spec.columns, col("version_no").cast("int"), "valid_from", "valid_to"
    )
