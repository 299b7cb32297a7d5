"""Test that sample data follows the specified distributions and is deterministic for a given seed."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from tests.support import row_multiset, override_spark_conf
from tillbook.plans import warehouse as queries
from tillbook.sources.tables import read_table
from tillbook.warehouse import sample_data
from tillbook.warehouse.tables import Warehouse


def rounded_uniform_distribution(low, high):
    return {
        value: (0.5 if value in (low, high) else 1) / (high - low)
        for value in range(low, high + 1)
    }


def assert_matches_distribution(values, probabilities):
    counts = Counter(values)
    assert set(counts) == set(probabilities)
    for value, p in probabilities.items():
        assert abs(counts[value] / counts.total() - p) < 5 * math.sqrt(
            p * (1 - p) / counts.total()
        ), value


def joint_distribution(*distributions):
    return {
        values: math.prod(
            distribution[value] for distribution, value in zip(distributions, values)
        )
        for values in product(*distributions)
    }


def test_sampled_columns_are_independent_and_match_expected_distributions(spark):
    sales_df = sample_data.sample_sales(spark, 100_000, customers=4, products=3)
    sales_pdf = sales_df.toPandas()
    shipments_pdf = sample_data.sample_shipments(sales_df).toPandas()
    delays = [
        delta.days
        for delta in shipments_pdf.shipping_date - shipments_pdf.purchase_date
    ]

    assert_matches_distribution(
        zip(sales_pdf.customer_id, sales_pdf.product_id, sales_pdf.quantity_purchased),
        joint_distribution(
            rounded_uniform_distribution(1, 4),
            rounded_uniform_distribution(1, 3),
            rounded_uniform_distribution(1, 11),
        ),
    )
    assert_matches_distribution(
        zip(delays, shipments_pdf.city, shipments_pdf.country),
        joint_distribution(
            rounded_uniform_distribution(0, 10),
            {"CityA": 1 / 6, "CityB": 5 / 18, "CityC": 5 / 9},
            {"CountryA": 1 / 6, "CountryB": 5 / 18, "CountryC": 5 / 9},
        ),
    )
    assert_matches_distribution(
        sales_pdf.purchase_date,
        {date(2020, 1, 1) + timedelta(n): 1 / 1460 for n in range(1460)},
    )
    assert (
        shipments_pdf.shipping_address.str.fullmatch("Address [0-9a-f]{32}").all()
        and shipments_pdf.shipping_address.is_unique
    )


def test_rows_depend_on_seed_not_partitioning(spark):
    def generate_rows(seed, parallelism):
        with override_spark_conf(
            spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}
        ):
            return row_multiset(
                sample_data.sample_shipments(
                    sample_data.sample_sales(spark, 200, 9, 9, seed), seed
                )
            )

    assert (
        generate_rows(seed=1, parallelism=1)
        == generate_rows(seed=1, parallelism=7)
        != generate_rows(seed=2, parallelism=7)
    )


def test_populated_warehouse_matches_input_row_counts(spark, awkward_dir):
    result_pdf = queries.star_schema_populate(spark, awkward_dir).toPandas()

    def get_expected_ids(table):
        return list(range(1, read_table(spark, awkward_dir, table).count() + 1))

    assert sorted(result_pdf.transaction_id) == get_expected_ids("sales_transactions")
    assert sorted(set(result_pdf.customer_id)) == get_expected_ids("customers")
    assert sorted(set(result_pdf.product_id)) == get_expected_ids("products")
    assert result_pdf.email_address.str.fullmatch(r"[0-9a-f]{32}@example\.com").all()
    for row in result_pdf.itertuples():
        assert (row.customer_name, row.product_name) == (
            f"Customer {row.customer_id}",
            f"Product {row.product_id}",
        )
        assert row.country == ["USA", "Canada", "Mexico"][row.customer_id % 3]
        assert (
            row.category
            == ["Electronics", "Books", "Clothing", "Household"][row.product_id % 4]
        )
        assert (
            0 <= row.price <= 100
            and 0 <= (row.shipping_date - row.purchase_date).days <= 10
        )


def test_generates_one_shipment_per_sale(spark, awkward_dir):
    shipments_df = queries.generate_shipping(spark, awkward_dir)
    sales_df = read_table(spark, awkward_dir, "sales_transactions")
    valid_delay_filter = "datediff(shipping_date, purchase_date) BETWEEN 0 AND 10 OR coalesce(purchase_date, shipping_date) IS NULL"
    sale_columns = ["transaction_id", "purchase_date"]
    assert row_multiset(
        shipments_df.where(valid_delay_filter)[sale_columns]
    ) == row_multiset(sales_df[sale_columns])


def test_populate_rejects_non_empty_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.reset()
    sample_data.populate(warehouse, customers=2, products=2, sales=3)
    with pytest.raises(ValueError, match="not empty"):
        sample_data.populate(warehouse)
    assert [table.read().count() for table in warehouse.tables] == [2, 2, 3, 3]
