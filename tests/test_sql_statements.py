"""Test that every named query with a reference SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

from tests.support import assert_same_table, run_sql
from tillbook.plans import sql
from tillbook.plans.registry import named_queries


def check_queries(spark, data_dir, subtests):
    """Compare query results with DuckDB. Queries run concurrently because planning time dominates on small inputs."""
    queries = named_queries()

    def check_query(name):
        assert_same_table(
            queries[name](spark, data_dir).toArrow(),
            run_sql(data_dir, sql.statement(name)),
        )

    with ThreadPoolExecutor(8) as pool:
        for name, future in [
            (name, pool.submit(check_query, name)) for name in sql.names()
        ]:
            with subtests.test(name):
                future.result()


def test_queries_match_sql_on_sample_tables(spark, sample_dir, subtests):
    check_queries(spark, sample_dir, subtests)


def test_queries_match_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, as_if_large, subtests
):
    check_queries(spark, awkward_dir, subtests)


def test_queries_match_sql_on_empty_tables(spark, empty_dir, subtests):
    check_queries(spark, empty_dir, subtests)
