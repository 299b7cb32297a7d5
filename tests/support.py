"""Shared test helpers for building input data and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import changed_settings
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.tables import SCHEMAS


def arrow_table(rows, schema):
    """Create an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def add_parquet_file(data_dir, table_name, rows):
    """Add one Parquet file to an input table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(rows, table_name),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, rows_by_table, num_files=3):
    """Write all input tables and return the data directory. Tables missing from ``rows_by_table`` are empty."""
    for table_name in SCHEMAS:
        for file_index in range(num_files):
            add_parquet_file(
                data_dir,
                table_name,
                rows_by_table.get(table_name, [])[file_index::num_files],
            )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a SQL statement against the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return pa.table(connection.sql(statement))


def collect_tuples(table):
    """Collect the rows of an Arrow table or DataFrame as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(table):
    """Count each distinct row of an Arrow table or DataFrame, for order-insensitive comparison."""
    return Counter(collect_tuples(table))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns, types and rows, ignoring row order and floating-point error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    def sort_key(row):
        non_float_values = [
            repr(value)
            for value, field in zip(row, actual.schema)
            if field.type != pa.float64()
        ]
        return non_float_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        return a == b or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-12)
        )

    for actual_row, expected_row in zip(
        sorted(collect_tuples(actual), key=sort_key),
        sorted(collect_tuples(expected), key=sort_key),
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def physical_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metrics(df, metric_name):
    """Execute a DataFrame and return a metric's value from each physical plan node that reports it."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            values += (
                [node.metrics().apply(metric_name).value()]
                if node.metrics().contains(metric_name)
                else []
            )
    return values


def sum_stage_metric(spark, action, metric_name):
    """Run ``action`` and sum a metric, such as ``inputRecords``, across all of its stages."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        getattr(sc.statusStore().lastStageAttempt(stage_id), metric_name)()
        for stage_id in stage_ids
    )


def override_spark_conf(spark, overrides):
    """Return a context manager that temporarily overrides the Spark session configuration."""
    return changed_settings(spark, overrides)


@contextmanager
def stopped(when, path_substring=""):
    """Inject a failure and assert that the block raises it.

    The block fails just ``"before"`` or ``"after"`` publishing a version whose path contains ``path_substring``.
    """
    original_create_text = HadoopFileSystem.create_text

    def create_text_with_failure(fs, path, text):
        if when == "after" or path_substring not in path:
            original_create_text(fs, path, text)
        if path_substring in path:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(
        HadoopFileSystem, "create_text", create_text_with_failure
    ), pytest.raises(Exception, match="stopped by the test"):
        yield
