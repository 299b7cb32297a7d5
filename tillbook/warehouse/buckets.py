"""Fact tables bucketed by key, so that joins and aggregations on that key avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from tillbook.operators.reshape import union_all
from tillbook.operators.sizing import key_range_filters
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.catalog import quote_identifier, quote_literal
from tillbook.warehouse.partitions import (
    PARTITION_COLUMN,
    BucketSpec,
    rebalance,
    write_files,
)
from tillbook.warehouse.tables import Fact, Warehouse

NUM_BUCKETS = 16
BUCKET_KEY = "transaction_id"


class BucketedCopy:
    """The unpartitioned catalog table ``<name>_bucketed``, bucketed by ``transaction_id``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._database = warehouse.database
        self._sql_name = quote_identifier(warehouse.database, f"{name}_bucketed")
        self._folder = VersionedFolder(
            warehouse.spark, f"{warehouse.location}/{name}_bucketed"
        )

    def write(self, df: DataFrame, buckets: int = NUM_BUCKETS) -> None:
        """Overwrite the table with ``df``. Small buckets get one file; large or skewed ones are split across tasks."""
        bucket_spec = BucketSpec(BUCKET_KEY, buckets, self._database)
        with self._folder.publish() as draft:
            draft.note.update(columns=df.schema.toDDL(), buckets=buckets)
            write_files(rebalance(df, [], bucket_spec), draft.path(), [], bucket_spec)
        self.read()

    def read(self) -> DataFrame:
        """Read the published version as a bucketed catalog table, which Spark scans with one task per bucket."""
        version = self._folder.current()
        sql = self._spark.sql
        if self._spark.catalog.tableExists(self._sql_name):
            registered_version = (
                sql(f"SHOW TBLPROPERTIES {self._sql_name} ('shown_version')")
                .first()
                .value
            )
            if registered_version != str(version.number):
                sql(f"DROP TABLE {self._sql_name}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({version.note['columns']}) USING parquet"
            f" {BucketSpec(BUCKET_KEY, version.note['buckets'], self._database).clause()} LOCATION {quote_literal(version.path())}"
            f" TBLPROPERTIES ('shown_version' = '{version.number}')"
        )
        return self._spark.table(self._sql_name)

    def keys_and_buckets(self) -> DataFrame:
        """Return each row's key and ``bucket``, using regular file splits regardless of bucket size."""
        df = self._spark.read.schema(f"{BUCKET_KEY} bigint").parquet(
            self._folder.current().path()
        )
        return df.select(BUCKET_KEY, bucket_id_from_file_name().alias("bucket"))


def bucket_id_from_file_name() -> Column:
    """Extract the bucket id from the name of a row's source file."""
    return regexp_extract("_metadata.file_name", r"_([0-9]+)\.c[0-9]+\.", 1).cast("int")


def bucket_assignments(**tables: BucketedCopy) -> DataFrame:
    """Return ``<name>_rows`` and ``<name>_bucket`` per key for each table; 0 and null where a table lacks the key."""
    keys = union_all(
        table.keys_and_buckets().withColumn("side", lit(name))
        for name, table in tables.items()
    )
    buckets = {name: when(col("side") == name, col("bucket")) for name in tables}
    return keys.groupBy(BUCKET_KEY).agg(
        *(count(bucket).alias(f"{name}_rows") for name, bucket in buckets.items()),
        *(F.max(bucket).alias(f"{name}_bucket") for name, bucket in buckets.items()),
    )


def colocated_matches(warehouse: Warehouse) -> DataFrame:
    """Full outer join the bucketed facts, returning one row per id, sale partition and shipment partition.

    Both facts are aggregated by id and partition and then joined, all within their buckets. Spark assigns each
    bucket to a single task, so large buckets are joined one id range at a time. Their files are sorted by id, which
    lets Parquet skip the other ranges.
    """
    sales, shipping = warehouse.facts
    fact_dfs = {fact: fact.read() for fact in warehouse.facts}
    bucket_spec = sales.buckets(sales.folder.current())

    def aggregate_fact(fact: Fact, side: str, id_filter: Column) -> DataFrame:
        return (
            fact_dfs[fact]
            .filter(id_filter)
            .groupBy(BUCKET_KEY, col(PARTITION_COLUMN).alias(f"{side}_partition"))
            .agg(
                count("*").alias(f"{side}_rows"),
                F.min(fact.spec.date_column).alias(f"{side}_date"),
                F.max(bucket_id_from_file_name()).alias(f"{side}_bucket"),
            )
        )

    joined_df = union_all(
        aggregate_fact(sales, "sale", id_filter).join(
            aggregate_fact(shipping, "shipment", id_filter), BUCKET_KEY, "full"
        )
        for id_filter in key_range_filters(
            BUCKET_KEY,
            bucket_spec.count if bucket_spec else NUM_BUCKETS,
            *fact_dfs.values(),
        )
    )
    return joined_df.select(
        BUCKET_KEY,
        "sale_partition",
        "shipment_partition",
        *(zeroifnull(name).alias(name) for name in ("sale_rows", "shipment_rows")),
        datediff("shipment_date", "sale_date").alias("delay_days"),
        coalesce("sale_bucket", "shipment_bucket").alias("bucket_no"),
    )
