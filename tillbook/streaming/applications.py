"""Streaming jobs for loan applications."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.credit.features import FEATURES, with_current_features
from tillbook.credit.parsing import parse_applications, parse_with_status
from tillbook.credit.quality import hourly_quality
from tillbook.operators.sizing import spread
from tillbook.session import run_concurrently
from tillbook.sources.application_csv import (
    LOADED,
    REJECTED,
    attach_batch_headers,
    parse_lines,
)
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.versions import Version, VersionedFolder
from tillbook.streaming.sinks import publish_aggregate, publish_batches


def append_features(
    lines: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the current features of each record in a stream of CSV lines, and quarantine the ``rejected_lines``.

    The first run pins ``as_of``, defaulting to the current date. Later runs reuse it and reject a different date.
    """
    spark = lines.sparkSession
    folder = VersionedFolder(spark, output_dir)
    latest_version = folder.latest()
    pinned_as_of = (
        date.fromisoformat(latest_version.note["as_of"])
        if latest_version
        else as_of or date.today()
    )
    if as_of not in (None, pinned_as_of):
        raise ValueError(f"the stored features are as of {pinned_as_of}, not {as_of}")

    def write_features(batch: DataFrame, draft: Version) -> None:
        draft.note["as_of"] = pinned_as_of.isoformat()
        parsed = parse_lines(spread(attach_batch_headers(batch), key=None))
        applications = parse_applications(parsed.filter(col("outcome") == LOADED))
        features = with_current_features(applications, pinned_as_of).select(
            "file_name", "id", "application_date", *FEATURES
        )
        rejected = parsed.filter(col("outcome") == REJECTED).select(
            "file_name", "line_text", "reason"
        )
        run_concurrently(
            spark,
            lambda: AppendOnlyTable(folder).add(draft, features),
            lambda: AppendOnlyTable(folder, "rejected_lines").add(
                draft, rejected.hint("rebalance")
            ),
        )

    return publish_batches(lines, folder, write_features, trigger_interval)


def report_quality(
    raw_df: DataFrame, report_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Continuously publish the hourly data quality report. State is one row per hour, so no watermark is needed."""
    return publish_aggregate(
        hourly_quality(parse_with_status(raw_df, fields={})),
        report_dir,
        trigger_interval,
    )
