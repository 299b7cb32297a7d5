"""CLI commands for loan applications."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cli.commands import (
    EVERY_ARG,
    OUTPUT_ARG,
    SOURCE_ARG,
    CommandGroup,
    argument,
    show,
)
from tillbook.credit.consolidation import run_consolidation_job
from tillbook.credit.feature_job import run_feature_job
from tillbook.credit.feature_store import FeatureTable, RecentClaimSnapshots
from tillbook.credit.features import build_scoring_rows
from tillbook.credit.loading import publish_batch
from tillbook.credit.profile_job import run_profile_job
from tillbook.credit.risk import run_risk_job
from tillbook.credit.segments import run_segment_job
from tillbook.operators.sizing import spread
from tillbook.plans.inputs import read_parsed_applications
from tillbook.sources import application_csv
from tillbook.sources.application_csv import HEADER, LOADED
from tillbook.sources.tables import SCHEMAS, read_table, stream_table
from tillbook.sources.versions import VersionedFolder
from tillbook.streaming import applications as streams

INPUT_ARG = argument("input", help="CSV file or folder of CSV files")
MULTILINE_ARG = argument(
    "--multiline",
    action="store_true",
    help="allow line breaks in fields, at one task per file",
)
AS_OF_ARG = argument(
    "--as-of",
    type=date.fromisoformat,
    help="yyyy-mm-dd (default: today, or a stream's first day)",
)

commands = CommandGroup()


@commands.add(INPUT_ARG, OUTPUT_ARG, MULTILINE_ARG)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load application CSV files into a typed table."""
    publish_batch(_read_input_lines(spark, args), args.output)


@commands.add(
    INPUT_ARG,
    OUTPUT_ARG,
    argument(
        "--one-line-records", action="store_true", help="let tasks share large files"
    ),
)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files with varying schemas into one cleaned dataset with all their columns and claim keys."""
    print(
        run_consolidation_job(
            spark, args.input, args.output, multiline=not args.one_line_records
        )
    )


@commands.add(
    argument(
        "input", help="CSV file, folder of them, or an applications.parquet table"
    ),
    OUTPUT_ARG,
    MULTILINE_ARG,
)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the applications and publish all profile tables."""
    if args.input.rstrip("/").endswith(".parquet"):
        raw_df = spread(
            spark.read.schema(SCHEMAS["applications"]).parquet(args.input), "line_no"
        )
    else:
        parsed_df = application_csv.parse_lines(_read_input_lines(spark, args))
        raw_df = parsed_df.filter(col("outcome") == LOADED).select("line_no", *HEADER)
    run_profile_job(raw_df, args.output).show(vertical=True, truncate=False)


@commands.add(INPUT_ARG, OUTPUT_ARG, AS_OF_ARG, MULTILINE_ARG)
def features(spark: SparkSession, args: Namespace) -> None:
    """Enrich application CSV data with the three credit features and export the result."""
    print(
        run_feature_job(
            _read_input_lines(spark, args), args.output, args.as_of or date.today()
        )
    )


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument(
        "as_of", type=date.fromisoformat, help="yyyy-mm-dd, the same in every run"
    ),
)
def feature_table(spark: SparkSession, args: Namespace) -> None:
    """Upsert applications into a table holding the latest features for each id."""
    FeatureTable(spark, args.output, args.as_of).merge(
        read_parsed_applications(spark, args.source)
    )


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument("dates", type=date.fromisoformat, nargs="+", help="yyyy-mm-dd"),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill each application's recent-claim count as of the given dates."""
    RecentClaimSnapshots(spark, args.output).backfill(
        read_parsed_applications(spark, args.source), args.dates
    )


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument(
        "test_from", type=date.fromisoformat, help="first day held out, yyyy-mm-dd"
    ),
)
def train_risk(spark: SparkSession, args: Namespace) -> None:
    """Train the default-risk model and publish it with its test metrics and each application's risk score."""
    features_df = _load_scoring_rows(spark, args)
    outcomes_df = read_table(spark, args.source, "loan_outcomes")
    scored_df = run_risk_job(
        features_df, outcomes_df, f"{args.output}/model", args.test_from
    )
    VersionedFolder(spark, f"{args.output}/scores").replace(scored_df)
    show(VersionedFolder(spark, f"{args.output}/model").read("quality"))


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument("--count", type=int, default=5, help="default: %(default)s"),
)
def segments(spark: SparkSession, args: Namespace) -> None:
    """Cluster applications into segments and publish the model and the segment assignments."""
    segmented_df = run_segment_job(
        _load_scoring_rows(spark, args), f"{args.output}/model", args.count
    )
    VersionedFolder(spark, f"{args.output}/members").replace(segmented_df)


@commands.add(
    argument("input", help="folder in which CSV files land"),
    OUTPUT_ARG,
    AS_OF_ARG,
    EVERY_ARG,
)
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Add the credit features to applications as their CSV files arrive."""
    lines_df = application_csv.stream_lines(spark, args.input)
    streams.append_features(
        lines_df, args.output, args.as_of, args.every
    ).awaitTermination()


@commands.add(SOURCE_ARG, OUTPUT_ARG, EVERY_ARG)
def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Update an hourly data quality report as applications arrive."""
    streams.report_quality(
        stream_table(spark, args.source, "applications"), args.output, args.every
    ).awaitTermination()


def _read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.multiline:
        return application_csv.read_multiline_records(spark, args.input)
    return application_csv.read_lines(spark, args.input)


def _load_scoring_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_scoring_rows(read_parsed_applications(spark, args.source))
