"""Table definitions for the star schema."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and their SQL types. The first column is the non-nullable key.

    A table with a ``date_column`` is an append-only fact table, partitioned by that date's month. Otherwise it is a
    dimension table, and its key is a primary key.
    """

    name: str
    columns: Mapping[str, str]
    date_column: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def is_dimension(self) -> bool:
        return self.date_column is None

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", sql_type)
            for name, sql_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def stored_type(self, name: str) -> str:
        """Return a column's storage type. Parquet has no length limits, so varchar is stored as string."""
        return "string" if name in self.max_lengths else self.columns[name]

    def converted(self, name: str) -> Column:
        """Cast an input column to its storage type, returning null for values that cannot be cast."""
        return col(name).try_cast(self.stored_type(name)).alias(name)

    def converted_columns(self) -> list[Column]:
        return [self.converted(name) for name in self.columns]


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "bigint",
        "customer_name": "varchar(255)",
        "email_address": "varchar(255)",
        "country": "varchar(100)",
    },
)
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "bigint",
        "product_name": "varchar(255)",
        "price": "decimal(10,2)",
        "category": "varchar(100)",
    },
)
SALES = TableSpec(
    "sales_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "purchase_date": "date",
        "quantity_purchased": "int",
    },
    date_column="purchase_date",
)
SHIPPING = TableSpec(
    "shipping_details",
    {
        "transaction_id": "bigint",
        "shipping_date": "date",
        "shipping_address": "varchar(255)",
        "city": "varchar(100)",
        "country": "varchar(100)",
    },
    date_column="shipping_date",
)
TABLES = (CUSTOMERS, PRODUCTS, SALES, SHIPPING)
