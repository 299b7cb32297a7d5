"""The four warehouse tables, as external Parquet tables and views in Spark's catalog.

Every change is written to a new version folder, committed, and then synced to the catalog with ``ALTER TABLE``. An
interrupted job therefore leaves either the old version or the new one. If the warehouse is missing from a session's
catalog, it is registered on first use. The tables are external, so dropping a table or partition deletes no files.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.operators.reshape import aggregate_to_rows, union_all
from tillbook.operators.sizing import estimated_bytes
from tillbook.session import run_concurrently
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.versions import ROWS, Version, VersionedFolder
from tillbook.warehouse import schema
from tillbook.warehouse.catalog import ensure_database, quote_identifier, quote_literal
from tillbook.warehouse.constraints import REASON_COLUMN, validate
from tillbook.warehouse.partitions import (
    DEFAULT_PARTITION,
    PARTITION_COLUMN,
    BucketSpec,
    MonthRange,
    write_by_month,
)

# A fact table's second partition column: the number of the version that wrote the rows.
LOAD_NUMBER_COLUMN = "load_no"

# Predicate that selects fact table folders by partition name and load number.
FolderFilter = Callable[[str, int], bool]

# Metadata columns in dimension files: which update produced the row, and whether an update inserted its key.
CHANGE_TRACKING_COLUMNS = {
    "changed_at": "timestamp_ntz",
    "last_update_id": "bigint",
    "is_new": "boolean",
}

# Spark reads a varchar column as a string, and keeps its declared type under this key of the field's metadata.
_DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


class Table(ABC):
    """Base class for versioned dimension and fact tables."""

    def __init__(
        self, spark: SparkSession, spec: schema.TableSpec, location: str, database: str
    ):
        self.spark = spark
        self.spec = spec
        self.database = database
        self.sql_name = self._files_name = quote_identifier(database, spec.name)
        self.folder = VersionedFolder(spark, f"{location}/{spec.name}")
        self._rejected = AppendOnlyTable(self.folder, "rejected")

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._files_name}")

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        self._register(self.folder.current())
        return self.spark.table(self.sql_name)

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def rejected(self) -> DataFrame:
        """Return the rows quarantined by the table's current loads, as strings with their rejection reasons."""
        rejected_df = self._rejected.read()
        schema_ddl = ", ".join(
            f"{name} string" for name in [*self.spec.columns, REASON_COLUMN]
        )
        return (
            self.spark.read.schema(schema_ddl).parquet()
            if rejected_df is None
            else rejected_df
        )

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per column, with the table's row count."""
        df = self.read()
        catalog_schema = self.spark.table(self._files_name).schema
        column_types = {
            field.name: field.metadata.get(
                _DECLARED_TYPE_METADATA_KEY, field.dataType.simpleString()
            )
            for field in catalog_schema
        }
        properties = self._properties()
        return aggregate_to_rows(
            df,
            (
                {
                    "table_name": self.spec.name,
                    "column_name": name,
                    "ordinal": ordinal,
                    "data_type": column_types[name],
                    "is_required": name == properties.get("required"),
                    "is_primary_key": name == properties.get("primary_key"),
                    "row_count": count("*"),
                }
                for ordinal, name in enumerate(
                    df.drop(PARTITION_COLUMN, LOAD_NUMBER_COLUMN).columns, start=1
                )
            ),
        )

    @contextmanager
    def change(self) -> Iterator[Version]:
        """Yield a draft of the next version, and commit its data and metadata atomically when the block completes."""
        with self.folder.publish() as draft:
            yield draft
        self._register(draft)

    def _quarantine(self, draft: Version, rejected_df: DataFrame) -> None:
        quarantine_df = rejected_df.select(
            *(col(name).cast("string") for name in self.spec.columns), REASON_COLUMN
        )
        self._rejected.add(draft, quarantine_df.hint("rebalance"))

    def _register(self, version: Version) -> None:
        """Sync the catalog to ``version`` if it is behind. Idempotent and safe to retry after an interruption."""
        current_properties = (
            self._properties()
            if self.spark.catalog.tableExists(self._files_name)
            else {}
        )
        if int(current_properties.get("shown_version", 0)) >= version.number:
            return
        buckets = str(version.note.get("buckets"))
        if current_properties.get("buckets") != buckets:
            if current_properties:
                self.drop()
            self._declare(version, {"required": self.spec.key, "buckets": buckets})
        new_properties = {
            **self._point_at(version, current_properties),
            "shown_version": str(version.number),
        }
        self._alter(f"SET TBLPROPERTIES ({_format_properties(new_properties)})")
        self.spark.catalog.refreshTable(self._files_name)

    def _create_table(
        self,
        extra_columns: Mapping[str, str],
        layout_clause: str,
        properties: Mapping[str, str],
    ) -> None:
        schema_ddl = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**self.spec.columns, **extra_columns}.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self._files_name} ({schema_ddl}) USING parquet {layout_clause}"
            f" LOCATION {quote_literal(self.folder.location)} TBLPROPERTIES ({_format_properties(properties)})"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._files_name} {clause}")

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._files_name}").collect())

    @abstractmethod
    def _declare(self, version: Version, properties: Mapping[str, str]) -> None:
        """Create the catalog entry."""

    @abstractmethod
    def _point_at(
        self, version: Version, current_properties: Mapping[str, str]
    ) -> Mapping[str, str]:
        """Point the catalog entry at the files of ``version`` and return the table properties to set."""


class Dimension(Table):
    """A merge-on-read table with a primary key, stored as a base snapshot plus a change log.

    SQL queries use a view that merges the two. The base is compacted only when the changes reach the ``rewrite_at``
    fraction of its size, so a small upsert neither reads nor rewrites the rest of the table.
    """

    rewrite_at = 0.1

    def __init__(
        self, spark: SparkSession, spec: schema.TableSpec, location: str, database: str
    ):
        super().__init__(spark, spec, location, database)
        self._files_name = quote_identifier(database, f"{spec.name}_base")
        self._changes = AppendOnlyTable(self.folder, "changes")

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")
        super().drop()

    def read_tracked(self) -> DataFrame:
        """Read the current version of the table, including ``CHANGE_TRACKING_COLUMNS``."""
        return self._merged(self.folder.current())

    def create(self) -> None:
        """Create an empty table, replacing any existing contents."""
        with self.change() as draft:
            self._start_afresh(draft)
            self.folder.files.make_folder(draft.path())

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with the rows of ``df`` that pass schema validation, and quarantine the rest."""
        valid_df, rejected_df = validate(df.select(*self.spec.columns), self.spec)
        with self.change() as draft:
            self._start_afresh(draft)
            run_concurrently(
                self.spark,
                lambda: valid_df.write.parquet(draft.path()),
                lambda: self._quarantine(draft, rejected_df),
                lambda: self._require_unique_keys(valid_df),
            )

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` without validation."""
        with self.change() as draft:
            self._start_afresh(draft)
            df.select(*self.spec.converted_columns()).write.parquet(draft.path())

    def add_rows(self, draft: Version, df: DataFrame) -> None:
        """Upsert ``df`` into ``draft``. Any ``CHANGE_TRACKING_COLUMNS`` present determine the latest row per key."""
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in CHANGE_TRACKING_COLUMNS.items()
            if name not in df.columns
        }
        self._changes.add(
            draft,
            df.withColumns(missing_columns).select(
                *self.spec.columns, *CHANGE_TRACKING_COLUMNS
            ),
        )
        pending_bytes = sum(part["bytes"] for part in self._changes.parts(draft))
        if pending_bytes >= self.rewrite_at * estimated_bytes(self._base(draft)):
            self._merged(draft).write.parquet(draft.path())
            # Clean up files replaced by the previous compaction; their readers have had time to finish.
            for version, table in draft.note.get("replaced", []):
                self.folder.discard_own(version, table)
            compacted_parts = [
                (part["version"], part["table"]) for part in self._changes.parts(draft)
            ]
            draft.note.update(
                base=draft.number,
                replaced=[(draft.note["base"], ROWS), *compacted_parts],
            )
            self._changes.clear(draft)

    def _start_afresh(self, draft: Version) -> None:
        draft.note.clear()
        draft.note["base"] = draft.number

    def _base(self, version: Version) -> DataFrame:
        column_types = {
            name: self.spec.stored_type(name) for name in self.spec.columns
        } | CHANGE_TRACKING_COLUMNS
        reader = self.spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        )
        return reader.parquet(self.folder.path(version.note["base"]))

    def _merged(self, version: Version) -> DataFrame:
        base_df = self._base(version)
        parts = self._changes.parts(version)
        if not parts:
            return base_df
        return self.spark.sql(
            self._overlay("{base}", "{changes}"),
            base=base_df,
            changes=self.folder.read_parts(parts),
        )

    def _overlay(self, base: str, changes: str) -> str:
        """Build SQL that selects the latest row per key. Base rows with unchanged keys bypass the aggregation."""
        key, *value_columns = self.spec.columns
        return f"""
            SELECT * FROM {base} ANTI JOIN {changes} USING ({key})
            UNION ALL
            SELECT {key}, latest.*, is_new FROM (
                SELECT {key}, every(is_new IS TRUE) AS is_new, max_by(
                    struct({", ".join(value_columns)}, changed_at, last_update_id), struct(changed_at, last_update_id)
                ) AS latest
                FROM (SELECT * FROM {base} SEMI JOIN {changes} USING ({key}) UNION ALL SELECT * FROM {changes})
                GROUP BY {key}
            )"""

    def _require_unique_keys(self, df: DataFrame) -> None:
        key = self.spec.key
        duplicate_count, sample_key = (
            df.groupBy(key)
            .count()
            .filter("count > 1")
            .agg(count("*"), F.min(key))
            .first()
        )
        if duplicate_count:
            raise ValueError(
                f"{self.spec.name}: {duplicate_count} values of {key} repeat, such as {sample_key}"
            )

    def _declare(self, version: Version, properties: Mapping[str, str]) -> None:
        self._create_table(
            CHANGE_TRACKING_COLUMNS, "", {**properties, "primary_key": self.spec.key}
        )

    def _point_at(
        self, version: Version, current_properties: Mapping[str, str]
    ) -> Mapping[str, str]:
        self._alter(
            f"SET LOCATION {quote_literal(self.folder.path(version.note['base']))}"
        )
        self.spark.catalog.refreshTable(self._files_name)
        location = self.folder.location
        parts = self._changes.parts(version)
        if parts or current_properties.get("pending_parts") != "0":
            folders = ",".join(
                self.folder.path(p["version"], p["table"]).removeprefix(f"{location}/")
                for p in parts
            )
            changes = quote_identifier("parquet", f"{location}/{{{folders}}}")
            source = (
                f"({self._overlay(self._files_name, changes)})"
                if parts
                else self._files_name
            )
            columns = ", ".join(self.spec.columns)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name} AS SELECT {columns} FROM {source}"
            )
        return {"pending_parts": str(len(parts))}


class Fact(Table):
    """An append-only table, partitioned by month and optionally bucketed by its key.

    Each version's metadata (``note``) records this layout and the table's ``[partition_name, load_no]`` pairs.
    """

    def __init__(
        self, spark: SparkSession, spec: schema.TableSpec, location: str, database: str
    ):
        super().__init__(spark, spec, location, database)
        self._retired: list[list] = []

    @property
    def months(self) -> MonthRange:
        return MonthRange(*self.folder.current().note["months"])

    def buckets(self, version: Version) -> BucketSpec | None:
        return version.note.get("buckets") and BucketSpec(
            self.spec.key, version.note["buckets"], self.database
        )

    def create(
        self, months: MonthRange = MonthRange(), buckets: int | None = None
    ) -> None:
        """Create an empty table, replacing any contents. Fact tables with equal ``buckets`` join without a shuffle."""
        with self.change() as draft:
            draft.note.clear()
            draft.note.update(
                months=[months.first, months.last],
                buckets=buckets or None,
                partitions=[],
            )

    def read(self) -> DataFrame:
        """Read the current version of the table, including ``partition_name``."""
        return super().read().drop(LOAD_NUMBER_COLUMN)

    def read_folders(self, folder_filter: FolderFilter) -> DataFrame:
        """Read the partition folders that match ``folder_filter`` directly from storage.

        Writers read their input this way to avoid depending on a catalog that other sessions also update.
        """
        schema_ddl = ", ".join(
            f"{name} {self.spec.stored_type(name)}" for name in self.spec.columns
        )
        # These options enable partition discovery across folders with different parents.
        reader = self.spark.read.options(
            basePath=self.folder.location, ignoreInvalidPartitionPaths=True
        )
        return reader.schema(f"{schema_ddl}, {PARTITION_COLUMN} string").parquet(
            *self.partition_folders(folder_filter)
        )

    def read_period(self, start: date, end: date) -> DataFrame:
        """Read rows dated from ``start`` to ``end`` inclusive, using partition pruning."""
        return self.read().filter(
            self.months.may_hold(start, end)
            & col(self.spec.date_column).between(start, end)
        )

    def load(self, df: DataFrame) -> None:
        """Append the rows of ``df`` that pass schema validation, and quarantine the rest."""
        with self.change() as draft:
            self.add_checked_rows(draft, df)

    def store(self, df: DataFrame) -> None:
        """Append ``df`` without validation."""
        with self.change() as draft:
            self.add_rows(draft, df)

    def add_checked_rows(self, draft: Version, df: DataFrame) -> None:
        """Append valid rows and quarantine the rest, like :meth:`load`, within an existing ``draft``."""
        valid_df, rejected_df = validate(df, self.spec)
        run_concurrently(
            self.spark,
            lambda: self.add_rows(draft, valid_df),
            lambda: self._quarantine(draft, rejected_df),
        )

    def add_rows(self, draft: Version, df: DataFrame) -> None:
        """Append ``df`` without validation, like :meth:`store`, within an existing ``draft``."""
        df = df.select(*self.spec.converted_columns())
        partition_expr = MonthRange(*draft.note["months"]).partition_of(
            self.spec.date_column
        )
        write_by_month(
            df, draft.path(), partition_expr, self.spec.key, self.buckets(draft)
        )
        self.add_written_partitions(draft)

    def add_written_partitions(self, draft: Version) -> None:
        """Add the partition folders written to ``draft`` to the table's partition list."""
        prefix = f"{PARTITION_COLUMN}="
        folder_names = [
            name
            for name in self.folder.files.names_in(draft.path())
            if name.startswith(prefix)
        ]
        draft.note["partitions"] += [
            [name.removeprefix(prefix), draft.number] for name in folder_names
        ]

    def retire(self, draft: Version, folder_filter: FolderFilter) -> None:
        """Remove matching folders from the partition list of ``draft`` without deleting their files."""
        self._retired += [
            folder for folder in draft.note["partitions"] if folder_filter(*folder)
        ]
        draft.note["partitions"] = [
            folder for folder in draft.note["partitions"] if not folder_filter(*folder)
        ]

    def discard_own_retired_folders(self) -> None:
        """Delete unreferenced folders that this instance both wrote and removed with :meth:`retire`."""
        active_folders, retired_folders, self._retired = (
            self.folder.current().note["partitions"],
            self._retired,
            [],
        )
        for name, load_no in (
            folder for folder in retired_folders if folder not in active_folders
        ):
            self.folder.discard_own(load_no, f"{ROWS}/{PARTITION_COLUMN}={name}")

    def partition_names(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted({name for name, _ in self.folder.current().note["partitions"]})

    def partition_folders(
        self, folder_filter: FolderFilter = lambda name, load_no: True
    ) -> list[str]:
        """Return the data folder paths that match ``folder_filter``, one per partition and load."""
        folders = self.folder.current().note["partitions"]
        return [
            self._partition_folder(name, load_no)
            for name, load_no in folders
            if folder_filter(name, load_no)
        ]

    def _partition_folder(self, name: str, load_no: int) -> str:
        return f"{self.folder.path(load_no)}/{PARTITION_COLUMN}={name}"

    def _declare(self, version: Version, properties: Mapping[str, str]) -> None:
        bucket_spec = self.buckets(version)
        self._create_table(
            {PARTITION_COLUMN: "string", LOAD_NUMBER_COLUMN: "int"},
            f"PARTITIONED BY ({PARTITION_COLUMN}, {LOAD_NUMBER_COLUMN}) {bucket_spec.clause() if bucket_spec else ''}",
            {
                **properties,
                "partitioned_by_month_of": self.spec.date_column,
                "default_partition": DEFAULT_PARTITION,
            },
        )

    def _point_at(
        self, version: Version, _current_properties: Mapping[str, str]
    ) -> Mapping[str, str]:
        partition_specs = (
            row.partition.split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        )
        registered = {
            (name.partition("=")[2], int(load_spec.partition("=")[2]))
            for name, load_spec in partition_specs
        }
        expected = {(name, load_no) for name, load_no in version.note["partitions"]}

        def format_spec(name: str, load_no: int) -> str:
            return f"PARTITION ({PARTITION_COLUMN} = {quote_literal(name)}, {LOAD_NUMBER_COLUMN} = {load_no})"

        def format_spec_with_location(name: str, load_no: int) -> str:
            return f"{format_spec(name, load_no)} LOCATION {quote_literal(self._partition_folder(name, load_no))}"

        if registered - expected:
            self._alter(
                "DROP IF EXISTS "
                + ", ".join(
                    format_spec(*partition)
                    for partition in sorted(registered - expected)
                )
            )
        if expected - registered:
            self._alter(
                "ADD IF NOT EXISTS "
                + " ".join(
                    format_spec_with_location(*partition)
                    for partition in sorted(expected - registered)
                )
            )
        return dict(zip(("first_month", "last_month"), version.note["months"]))


class Warehouse:
    """The star schema stored at ``location``, with its tables registered in the catalog under ``database``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = HadoopFileSystem(spark, location).absolute(location)
        self.database = ensure_database(spark, self.location, database)
        self.customers = Dimension(
            spark, schema.CUSTOMERS, self.location, self.database
        )
        self.products = Dimension(spark, schema.PRODUCTS, self.location, self.database)
        self.sales = Fact(spark, schema.SALES, self.location, self.database)
        self.shipping = Fact(spark, schema.SHIPPING, self.location, self.database)

    @property
    def facts(self) -> list[Fact]:
        return [self.sales, self.shipping]

    @property
    def tables(self) -> list[Dimension | Fact]:
        """All four tables in foreign key dependency order, referenced tables first."""
        return [self.customers, self.products, *self.facts]

    def table(self, name: str) -> Dimension | Fact:
        """Look up a table by its unqualified SQL name."""
        return {table.spec.name: table for table in self.tables}[name]

    def reset(self, buckets: int | None = None) -> None:
        """Drop the tables, facts first, and recreate them empty. See :meth:`Fact.create` for ``buckets``."""
        for table in reversed(self.tables):
            table.drop()
        create_fact_tasks = (
            partial(fact.create, buckets=buckets) for fact in self.facts
        )
        run_concurrently(
            self.spark, self.customers.create, self.products.create, *create_fact_tasks
        )

    def use(self) -> None:
        """Sync the catalog and make this the session's current database for SQL queries."""
        for table in self.tables:
            table.read()
        self.spark.catalog.setCurrentDatabase(self.database)

    def describe(self) -> DataFrame:
        """Return column metadata and row counts for all four tables."""
        return union_all(table.describe() for table in self.tables)


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(name)} = {quote_literal(value)}"
        for name, value in properties.items()
    )
