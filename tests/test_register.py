"""Test the results and shuffle behavior of the claim register and monthly claims report."""

import json
import re
from datetime import date

import pytest

from tests.support import row_multiset, physical_plan, collect_tuples, write_tables
from tillbook.plans.applications import claim_register, monthly_claims_moving_avg


def make_claims_json(*claims):
    return json.dumps(
        [
            dict(zip(("claim_id", "claim_date", "contract_date"), claim))
            for claim in claims
        ]
    )


def test_monthly_claims_shuffle_only_ordering_and_date_columns(spark, awkward_dir):
    plan = physical_plan(monthly_claims_moving_avg(spark, awkward_dir))
    latest_report_struct = re.search(r"partial_max\(struct\((.*?)\)\)", plan)[1]
    shuffled_columns = re.findall(r"(\w+)#", latest_report_struct)
    assert (
        shuffled_columns[:3] == ["application_date", "line_no", "claim_pos"]
        and len(shuffled_columns) == 5
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_uses_latest_claim_report_regardless_of_application_id(spark, tmp_path, copies):
    # The malformed cells are synthetic test data.
    applications = [
        (
            1,
            9,
            "2024-01-02",
            make_claims_json(
                (1, "05.01.2023", "06.01.2023"),
                (2, "05.01.2023", ""),
                (None, "05.01.2023", ""),
            ),
        ),
        (
            2,
            9,
            None,
            make_claims_json(
                (1, "05.02.2023", ""), (3, "05.04.2023", ""), (3, "05.03.2023", None)
            ),
        ),
        (3, 1, "2024-01-02", make_claims_json((2, "05.06.2023", ""))),
        (4, None, "2024-01-02", make_claims_json((2, None, ""))),
        (5, 2, "never", "[{"),
        (6, 2, "", None),
        (7, 2, "", "[]"),
    ]
    data_dir = write_tables(tmp_path, {"applications": applications * copies})

    register_df = claim_register(spark, data_dir).select(
        "claim_id", "line_no", "report_count", "application_count"
    )
    assert sorted(collect_tuples(register_df)) == [
        ("1", 1, 2 * copies, 1),
        ("2", 4, 3 * copies, 2),
        ("3", 2, 2 * copies, 1),
    ]
    assert row_multiset(monthly_claims_moving_avg(spark, data_dir)) == {
        (date(2023, 1, 1), 1, 1, 1.0, 1 / 3): 1,
        (date(2023, 3, 1), 1, 0, 0.0, 2 / 3): 1,
    }
