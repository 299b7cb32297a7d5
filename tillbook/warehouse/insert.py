"""SQL access to the warehouse: read-only queries and ``INSERT ... SELECT`` with constraint enforcement."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, rint

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize, short_lived_folder
from tillbook.warehouse.constraints import Rule, build_row_rules
from tillbook.warehouse.schema import TableSpec
from tillbook.warehouse.serial import with_next_ids
from tillbook.warehouse.tables import Dimension, Fact, Warehouse


class InsertResult(NamedTuple):
    """The result of an insert. ``violations`` maps each violated ``"column: rule"`` to its row count."""

    selected_rows: int
    bad_rows: int
    violations: dict[str, int]

    @property
    def inserted_rows(self) -> int:
        return 0 if self.bad_rows else self.selected_rows


def run_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a read-only Spark SQL query against the warehouse tables.

    Other statements are rejected: a direct write would bypass the constraints and be lost at the table's next commit.
    """
    spark = warehouse.spark
    previous_database = warehouse.spark.catalog.currentDatabase()
    warehouse.use()
    try:
        # DESCRIBE QUERY accepts only queries, so it validates the statement without executing it.
        spark.sql(f"DESCRIBE QUERY {statement}")
        return spark.sql(statement)
    except ParseException as error:
        raise ValueError(
            f"only a well-formed query is allowed; rows are added with insert: {statement}"
        ) from error
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def insert_select(
    warehouse: Warehouse, table_name: str, columns: Sequence[str], query: str
) -> InsertResult:
    """Atomically insert a query's result into the given columns. Nothing is inserted if any row violates a constraint.

    Values are cast to the column types, and fractions are rounded. Omitted columns are null, except that sales
    without ``transaction_id`` get the next serial ids. Foreign keys are not checked.
    """
    table = warehouse.table(table_name)
    spec = table.spec
    query_df = run_query(warehouse, query)
    if len(set(columns) & set(spec.columns)) != len(columns) or len(columns) != len(
        query_df.columns
    ):
        raise ValueError(
            f"name {len(query_df.columns)} different columns out of {list(spec.columns)}"
        )
    generate_ids = table is warehouse.sales and spec.key not in columns

    with short_lived_folder(warehouse.spark, "insert") as temp_dir:
        # Materialize the result so that validation and the write see the same rows.
        df = materialize(
            _with_all_columns(query_df.toDF(*columns), spec), f"{temp_dir}/rows"
        )
        rules = [
            rule
            for rule in build_row_rules(df, spec)
            if not (generate_ids and rule.column == spec.key)
        ]
        validation_df = df
        if isinstance(table, Dimension):
            validation_df = _with_duplicate_key_counts(df, table, f"{temp_dir}/holders")
            rules.append(Rule(spec.key, "primary_key", isnotnull("_holders")))
        result = _count_invalid_rows(validation_df, rules)
        if result.inserted_rows:
            _write_rows(table, df.select(*spec.converted_columns()), generate_ids)
    return result


def _with_all_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    dtypes = dict(df.dtypes)

    def align_column(name: str) -> Column:
        if dtypes.get(name, "void") == "void":
            return lit(None).cast(spec.stored_type(name))
        if spec.columns[name] in ("int", "bigint") and dtypes[name].startswith(
            ("double", "float", "decimal")
        ):
            return F.round(name) if dtypes[name].startswith("decimal") else rint(name)
        return col(name)

    return df.select(*(align_column(name).alias(name) for name in spec.columns))


def _with_duplicate_key_counts(df: DataFrame, table: Dimension, path: str) -> DataFrame:
    """Add ``_holders``, the number of new and existing rows that share a row's key, or null if it is not duplicated."""
    df = df.withColumn("_key", table.spec.converted(table.spec.key))
    keys = df.select("_key").union(table.read().select(table.spec.key)).dropna()
    duplicate_keys = (
        keys.groupBy("_key").agg(count("*").alias("_holders")).filter("_holders > 1")
    )
    return lookup_join(df, materialize(duplicate_keys, path), "_key")


def _count_invalid_rows(df: DataFrame, rules: list[Rule]) -> InsertResult:
    predicates = [rule.broken for rule in rules]
    total, invalid, *counts = df.agg(
        count("*"), *map(count_if, [reduce(or_, predicates), *predicates])
    ).first()
    return InsertResult(
        total,
        invalid,
        {f"{rule.column}: {rule.name}": n for rule, n in zip(rules, counts) if n},
    )


def _write_rows(table: Dimension | Fact, df: DataFrame, generate_ids: bool) -> None:
    with table.change() as draft:
        table.add_rows(
            draft,
            (
                with_next_ids(table, draft, df.drop(table.spec.key))
                if generate_ids
                else df
            ),
        )
