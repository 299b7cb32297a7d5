"""Load a batch of application CSV files, preserving file order and tracking the outcome of every line."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    exists,
    expr,
    get,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tillbook.credit.parsing import BAD, bad_cells, parse_with_status
from tillbook.functions.claims import CLAIM_FIELDS, ClaimFields
from tillbook.functions.strict_json import to_single_line_array
from tillbook.functions.text import make_unique_names
from tillbook.operators.joins import is_broadcastable
from tillbook.operators.reshape import aggregate_to_rows
from tillbook.session import run_concurrently
from tillbook.sources.application_csv import (
    HEADER,
    LOADED,
    REJECTED,
    SKIPPED,
    column_names,
    parse_lines,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParsedBatch:
    """The ``parsed`` lines of an input batch and the ``columns`` found in its files."""

    parsed: DataFrame
    columns: Sequence[str]

    @property
    def records(self) -> DataFrame:
        """The typed records with their ``file_name``. ``contracts_json`` is the claim list with all its keys.

        Extra columns pass through as strings and are null for files that lack them.
        """
        return self._loaded.select("file_name", *self._own_columns(), "contracts_json")

    @property
    def applications(self) -> DataFrame:
        """The :attr:`records` with a zero-based ``row_idx`` in file order."""
        return self._numbered.select(
            "row_idx", "file_name", *self._own_columns(), "contracts_json"
        )

    def first_time(self) -> Column:
        """Return the timestamp of the first record in file order as a scalar subquery."""
        return self._loaded.agg(
            min_by("application_date", struct("block", "_position"))
        ).scalar()

    def has_line_breaks(self) -> bool:
        """Return whether any extra column contains a line break. The standard columns never do."""
        return (
            len(self.columns) > len(HEADER)
            and not self._blocks.filter("_line_break").isEmpty()
        )

    def write_problems(self, draft: Version) -> None:
        """Write quarantined lines and invalid cells alongside a job's main output."""
        rejected_df = self.parsed.filter(col("outcome") == REJECTED).select(
            "file_name", "line_text", "reason"
        )
        run_concurrently(
            self.parsed.sparkSession,
            lambda: rejected_df.hint("rebalance").write.parquet(
                draft.path("rejected_lines")
            ),
            lambda: bad_cells(self._numbered, "row_idx")
            .hint("rebalance")
            .write.parquet(draft.path("bad_cells")),
        )

    @property
    def _loaded(self) -> DataFrame:
        return self.parsed.filter(col("outcome") == LOADED)

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per-block metadata: the row index offset (``_shift``) and whether any record has a ``_line_break``.

        A block is a file split or a shuffle partition, so this table has one row per task.
        """
        cumulative_count = F.sum(count("*")).over(Window.orderBy("block"))
        offset = (cumulative_count - 1 - F.max("_position")).alias("_shift")
        return materialize(
            self._loaded.groupBy("block").agg(
                offset, bool_or("_line_break").alias("_line_break")
            )
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        """Loaded records with a global ``row_idx`` in file order: the task-assigned position plus the block offset."""
        offsets = self._blocks.select("block", "_shift")
        joined_df = self._loaded.join(
            broadcast(offsets) if is_broadcastable(offsets) else offsets, "block"
        )
        return joined_df.withColumn("row_idx", expr("_position + _shift"))

    def _own_columns(self) -> list[Column | str]:
        extra_names = [name for name in self.columns if name not in HEADER]
        aliases = make_unique_names(
            extra_names, taken=["row_idx", "file_name", "contracts_json", *HEADER]
        )
        extra_cols = {
            name: get("further", i).alias(alias)
            for i, (name, alias) in enumerate(zip(extra_names, aliases))
        }
        return [extra_cols.get(name, name) for name in self.columns]


def load_batch(lines: DataFrame, fields: ClaimFields = CLAIM_FIELDS) -> ParsedBatch:
    """Parse lines already partitioned into blocks, in one pass and without a shuffle."""
    records = (
        parse_lines(lines)
        .filter(col("outcome") != SKIPPED)
        .withColumn("line_text", when(col("outcome") == REJECTED, col("line_text")))
        .sortWithinPartitions("outcome", "block", "file_name", "line_no")
        .withColumns(
            {
                "_position": monotonically_increasing_id(),
                "contracts_json": col("contracts"),
            }
        )
        .withColumn(
            "_line_break", exists("further", lambda value: value.rlike(r"[\r\n]"))
        )
    )
    valid_json = when(
        isnotnull("contracts"), to_single_line_array(col("contracts_json"))
    )
    parsed_df = parse_with_status(records, fields).withColumn(
        "contracts_json", valid_json
    )
    return ParsedBatch(materialize(parsed_df), column_names(lines))


def publish_batch(
    lines: DataFrame, output_dir: str, fields: ClaimFields = CLAIM_FIELDS
) -> DataFrame:
    """Publish the loaded table with its ``column_types``, ``rejected_lines`` and ``bad_cells``, and return it."""
    spark = lines.sparkSession
    batch = load_batch(lines, fields)
    applications = batch.applications
    with VersionedFolder(spark, output_dir).publish() as draft:
        output_df, _ = run_concurrently(
            spark,
            lambda: materialize(applications, draft.path()),
            lambda: batch.write_problems(draft),
        )
        column_types(output_df).write.parquet(draft.path("column_types"))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Loaded %d rows into %s with columns %s",
            output_df.count(),
            draft.path(),
            output_df.dtypes,
        )
    return output_df


def column_types(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and the total row count."""
    return aggregate_to_rows(
        df,
        (
            {
                "ordinal": ordinal,
                "column_name": name,
                "data_type": data_type,
                "row_count": count("*"),
            }
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ),
    )


def file_load_statistics(lines: DataFrame) -> DataFrame:
    """Return per-file line counts by outcome, plus counts of invalid cells and claims in the loaded rows."""
    outcome = col("outcome")
    return (
        parse_with_status(parse_lines(lines), fields={})
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(outcome == SKIPPED).alias("skipped_lines"),
            count_if(outcome == REJECTED).alias("rejected_lines"),
            count_if(outcome == LOADED).alias("loaded_rows"),
            count_if(col("time_status") == BAD).alias("bad_times"),
            count_if(col("contracts_status") == BAD).alias("bad_histories"),
            zeroifnull(F.sum(array_size("contracts"))).alias("total_claims"),
        )
    )
