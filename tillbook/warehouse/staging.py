"""Append staged sales to the fact table exactly once per message, assigning sequential transaction IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillbook.functions.money import round_quantity
from tillbook.operators.joins import lookup_join
from tillbook.session import run_concurrently
from tillbook.sources.message_log import MessageLog
from tillbook.warehouse.constraints import Rule
from tillbook.warehouse.serial import with_next_ids
from tillbook.warehouse.tables import LOAD_NUMBER_COLUMN, Fact

APPENDED = "appended"


def has_invalid_quantity() -> Column:
    """Return a condition matching quantities that do not fit the fact table's column type. Nulls are valid."""
    return isnotnull("quantity") & round_quantity(col("quantity")).isNull()


def build_staging_rules() -> list[Rule]:
    """Return the row-level validation rules for staged sales."""
    return [Rule("quantity", "numeric_range", has_invalid_quantity())]


def with_sales_columns(staged_df: DataFrame) -> DataFrame:
    """Add the fact table's ``purchase_date`` and ``quantity_purchased`` to staged rows."""
    return staged_df.withColumns(
        {
            "purchase_date": col("purchased_at").cast("date"),
            "quantity_purchased": round_quantity(col("quantity")),
        }
    )


def with_outcome(
    staged_df: DataFrame,
    customers_df: DataFrame | None = None,
    products_df: DataFrame | None = None,
) -> DataFrame:
    """Add an ``outcome`` column with the first rejection reason, or ``appended`` if the row is valid.

    A foreign key is checked only if its dimension is given, and a null key always passes.
    """
    outcome = when(has_invalid_quantity(), "bad_quantity")
    joined_df = staged_df
    for entity, dim_df in (("customer", customers_df), ("product", products_df)):
        if dim_df is not None:
            join_key = f"{entity}_id"
            match_col = f"known_{entity}"
            joined_df = lookup_join(
                joined_df,
                dim_df.select(join_key, lit(True).alias(match_col)),
                join_key,
                keys_from=staged_df,
            )
            outcome = outcome.when(
                isnotnull(join_key) & isnull(match_col), f"unknown_{entity}"
            )
    return joined_df.select(
        *staged_df.columns, outcome.otherwise(APPENDED).alias("outcome")
    )


class StagedSalesLoader:
    """Load staged sales into the sales fact table.

    A batch's sales, receipts and quarantined rows are committed atomically. Appends are idempotent: replaying rows
    after a failure or message redelivery adds only those that are still missing.
    """

    def __init__(self, sales: Fact):
        self.sales = sales
        self.receipts = MessageLog(sales.folder, "receipts", "staging_id")
        self.held_back = MessageLog(sales.folder, "held_back", "staging_id")

    def append(
        self,
        staged_df: DataFrame,
        customers_df: DataFrame | None = None,
        products_df: DataFrame | None = None,
        retry_held: bool = False,
        cycle_no: int | None = None,
    ) -> DataFrame:
        """Append messages that are not yet loaded, and return each with its ``outcome`` and ``transaction_id``.

        IDs continue from the table's maximum, without gaps and in ``staging_id`` order. Pass dimensions to enforce
        the foreign keys. A quarantined message is revalidated on redelivery; set ``retry_held`` to revalidate all
        quarantined messages. ``cycle_no`` is recorded on the receipts.
        """
        sales = self.sales
        is_valid = col("outcome") == APPENDED
        with sales.change() as draft:
            retry_df = self.held_back.read() if retry_held else None
            if retry_df is not None:
                staged_df = staged_df.unionByName(retry_df.drop("outcome"))
                self.held_back.clear(draft)
            validated_df = with_outcome(
                self.receipts.unseen(staged_df), customers_df, products_df
            )
            result_df = with_next_ids(
                sales, draft, validated_df, order=["staging_id"], where=is_valid
            )
            valid_df = result_df.filter(is_valid)
            rejected_df = result_df.filter(~is_valid).drop("transaction_id")
            audit_columns = {
                LOAD_NUMBER_COLUMN: lit(draft.number),
                "cycle_no": lit(cycle_no).cast("int"),
            }
            run_concurrently(
                sales.spark,
                lambda: sales.add_rows(draft, with_sales_columns(valid_df)),
                lambda: self.receipts.add(
                    draft,
                    valid_df.select("staging_id", "transaction_id").withColumns(
                        audit_columns
                    ),
                ),
                lambda: self.held_back.add(
                    draft,
                    (
                        self.held_back.unseen(rejected_df)
                        if retry_df is None
                        else rejected_df
                    ),
                ),
            )
        return result_df

    def appended(self, cycle_no: int | None = None) -> DataFrame:
        """Return the sales loaded from staging with their ``staging_id``, optionally filtered to one cycle.

        Loads before the first matching receipt are pruned, and older sales in later loads are filtered in the scan.
        """
        receipts_df = self.receipts.read()
        if receipts_df is None:
            return (
                self.sales.read()
                .limit(0)
                .withColumn("staging_id", col("transaction_id"))
            )
        if cycle_no is not None:
            receipts_df = receipts_df.filter(col("cycle_no") == cycle_no)
        min_load_no, min_id = receipts_df.agg(
            F.min(LOAD_NUMBER_COLUMN), F.min("transaction_id")
        ).first()
        sales_df = self.sales.read_folders(
            lambda _, load_no: min_load_no is not None and load_no >= min_load_no
        )
        sales_df = sales_df.filter(col("transaction_id") >= min_id)
        return receipts_df.select("staging_id", "transaction_id").join(
            sales_df, "transaction_id"
        )
