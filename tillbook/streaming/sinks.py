"""Streaming sinks that commit each micro-batch to a versioned folder exactly once.

Every function in this package starts a query and returns it. Given a trigger interval such as ``"1 minute"``, the
query keeps running. Otherwise it processes the data that has arrived since its last run and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.versions import Version, VersionedFolder


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def publish_aggregate(
    aggregate_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish the complete streaming aggregate after each batch. The number of groups must be bounded."""
    folder = VersionedFolder(aggregate_df.sparkSession, output_dir)

    def replace_report(report: DataFrame, _batch_id: int) -> None:
        folder.replace(report.repartition(1))
        folder.discard_own_outdated_rows()

    return for_each_batch(
        aggregate_df,
        f"{folder.location}/checkpoint",
        replace_report,
        trigger_interval,
        "complete",
    )


def publish_batches(
    stream: DataFrame,
    folder: VersionedFolder,
    write_batch: Callable[[DataFrame, Version], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish the output of ``write_batch`` as one version per batch, skipping a batch that is already published."""

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        latest = folder.latest()
        if latest and latest.note["batch_id"] > batch_id:
            raise RuntimeError(
                f"the checkpoint in {folder.location} is older than the output that lies there"
            )
        if latest and latest.note["batch_id"] == batch_id:
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with folder.publish() as draft:
            write_batch(batch_df, draft)
            draft.note["batch_id"] = batch_id

    return for_each_batch(
        stream,
        f"{folder.location}/checkpoint",
        publish_once,
        trigger_interval,
        output_mode,
    )
