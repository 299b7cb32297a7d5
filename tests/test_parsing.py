"""Test timestamp and claim history parsing against Python reference parsers. Malformed inputs are synthetic."""

import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_size, col

from tests import awkward_tables
from tests.support import add_parquet_file, create_df, physical_plan, collect_tuples
from tillbook.credit import census, parsing
from tillbook.functions.claims import (
    CLAIM_FIELDS,
    as_date,
    parse_claim_entries,
    to_cleaned_json,
    entries_to_typed_claims,
)
from tillbook.functions.timestamps import from_micros, hour_start, to_micros
from tillbook.plans import applications


def create_raw_applications(spark, cells, time=None):
    return create_df(
        spark, [(n, n, time, cell) for n, cell in enumerate(cells)], "applications"
    )


def parse_day_first_date(value):
    """Parse a DD.MM.YYYY date. Return None on a format mismatch; raise ValueError for an invalid calendar date."""
    if not (
        isinstance(value, str) and re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", value)
    ):
        return None
    day, month, year = map(int, value.split("."))
    return date(year, month, day) if day <= 31 and 1 <= month <= 12 else None


def expected_claims(cell):
    def parse_text(value):
        return str(value) if type(value) in (str, int) and str(value).strip() else None

    def parse_amount(value):
        is_decimal_text = isinstance(value, str) and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", value
        )
        return float(value) if is_decimal_text or type(value) in (int, float) else None

    try:
        document = json.loads(cell or "", parse_constant=int)
        claims = document if isinstance(document, list) else [document]
        dates = [
            {key: parse_day_first_date(value) for key, value in claim.items()}
            for claim in claims
        ]
    except (ValueError, AttributeError):
        return None
    return [
        {key: parse_text(claim.get(key)) for key in ("claim_id", "bank")}
        | {key: claim_dates.get(key) for key in ("claim_date", "contract_date")}
        | {key: parse_amount(claim.get(key)) for key in ("summa", "loan_summa")}
        for claim, claim_dates in zip(claims, dates)
    ]


def corrupt_cell(rng, cell):
    pos = rng.randrange(len(cell) + 1)
    inserted = rng.choice(
        [
            '"',
            "\\",
            '\\"',
            "]",
            "[",
            "}",
            "{",
            ",",
            ":",
            " ",
            "0",
            "3",
            "\n",
            "null",
            "",
        ]
    )
    return rng.choice(
        [cell[:pos] + inserted + cell[pos + rng.choice([0, 1]) :]] * 9 + [cell[:pos]]
    )


def test_parsed_claims_match_strict_json_parser(spark):
    rng = random.Random(5)
    generated_cells = [
        cell
        for cell in (awkward_tables.random_claims_json(rng) for _ in range(3000))
        if len(cell) < 500
    ]
    cells = [*awkward_tables.EDGE_CASE_CELLS, *generated_cells]
    cells += [corrupt_cell(rng, cell) for cell in cells if cell for _ in range(8)]

    parsed = dict(
        collect_tuples(
            parsing.parse_applications(create_raw_applications(spark, cells)).select(
                "line_no", "contracts"
            )
        )
    )

    for line_no, cell in enumerate(cells):
        assert parsed[line_no] == expected_claims(cell), cell
    assert 0.2 < sum(claims is None for claims in parsed.values()) / len(cells) < 0.8


def test_parse_statuses_and_error_reasons(spark):
    cells = [None, " ", "[]", "{}", "[{", '{"any": "31.02.2024"}']
    parsed_df = parsing.parse_with_status(
        create_raw_applications(spark, cells, time="2024-01-01")
    ).orderBy("line_no")

    assert collect_tuples(
        parsed_df.select("contracts_status", array_size("contracts"))
    ) == [
        *[("blank", None)] * 2,
        ("array", 0),
        ("object", 1),
        *[("bad", None)] * 2,
    ]
    (truncated_json, json_reason), (invalid_date, date_reason) = collect_tuples(
        parsing.bad_cells(parsed_df, "line_no")["raw_value", "reason"]
    )
    assert (truncated_json, invalid_date) == tuple(cells[-2:])
    assert "JSON" in json_reason and "calendar" in date_reason


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    expected = {
        "2024-02-12 19:22:46.652000+04:00": datetime(2024, 2, 12, 19, 22, 46, 652000),
        "2024-02-12T19:22:46Z": datetime(2024, 2, 12, 19, 22, 46),
        "2024-02-12": datetime(2024, 2, 12),
        "2024-03-10 02:30-23:59": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime.min,
        "9999-12-31 23:59:59.99999999999": datetime.max,
        **dict.fromkeys(awkward_tables.INVALID_TIMES),
    }
    df = create_df(spark, [(0, 0, text, None) for text in expected], "applications")
    assert (
        dict(
            collect_tuples(
                parsing.parse_times_with_status(df)["_raw_time", "application_date"]
            )
        )
        == expected
    )


def test_wall_clock_arithmetic_ignores_daylight_saving_time(spark):
    times = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ]
    time = col("time")
    df = create_df(spark, zip(times), "time timestamp_ntz").select(
        from_micros(to_micros(time)), hour_start(time)
    )
    assert collect_tuples(df) == [
        (time, time.replace(minute=0, second=0, microsecond=0)) for time in times
    ]


def test_typed_claims_round_trip_through_json(spark):
    rng = random.Random(6)
    cells = [awkward_tables.random_claims_json(rng) for _ in range(300)] + [
        None,
        "[]",
        "{}",
        r'{"bank": "a\"\\\n,"}',
    ]
    parsed_df = parsing.parse_applications(create_raw_applications(spark, cells))
    entries = parse_claim_entries(col("contracts"))
    reparsed_df = parsing.parse_applications(
        create_raw_applications(spark, cells).withColumn(
            "contracts", to_cleaned_json(entries)
        )
    )
    assert collect_tuples(reparsed_df) == collect_tuples(parsed_df)
    assert collect_tuples(
        create_raw_applications(spark, cells).select(entries_to_typed_claims(entries))
    ) == collect_tuples(parsed_df.select("contracts"))


def test_parses_custom_claim_fields(spark):
    raw_df = create_raw_applications(
        spark, ['{"claim_id": 1, "closed_date": "02.01.2024"}']
    )
    claims_df = parsing.flatten(
        parsing.parse_applications(raw_df, {**CLAIM_FIELDS, "closed_date": as_date})
    )
    assert collect_tuples(claims_df["claim_id", "closed_date"]) == [
        ("1", date(2024, 1, 2))
    ]


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    parsed_df = parsing.parse_applications(
        spark.read.parquet(f"{awkward_dir}/applications.parquet")
    )
    filtered_df = parsing.flatten(parsed_df.filter("size(contracts) > 1")).filter(
        "summa > 0"
    )
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        parsed_df
    ).count("from_json")


@pytest.mark.parametrize("empty_cells", [0, 50])
def test_first_claims_skips_leading_empty_cells(spark, empty_cells):
    raw_df = create_raw_applications(spark, ["[]"] * empty_cells + ["[{}, {}]"] * 5)
    actual = collect_tuples(
        parsing.first_claims(raw_df, count=3)["line_no", "claim_pos"]
    )
    assert actual == [(empty_cells, 0), (empty_cells, 1), (empty_cells + 1, 0)]


def test_flatten_infers_schema_without_data_loss(spark):
    typical_claim = {
        "n": 1,
        "code": 7,
        "owed": 1.5,
        "day": "01.02.2024",
        "flag": True,
        "N": "x",
        "id": " ",
        "a.b": [" c", 1],
    }
    mismatched_claim = {
        "code": "R-1",
        "owed": "n/a",
        "day": "2024-02-01",
        "rare": {"k": 'say "hi" '},
    }
    raw_df = create_raw_applications(
        spark,
        [json.dumps([typical_claim] * 30 + [{"owed": "-2.50"}, mismatched_claim, {}])],
    )

    flat_df = census.flatten_all_keys(raw_df)

    assert dict(flat_df.dtypes) == {
        **{
            "line_no": "bigint",
            "claim_pos": "int",
            "id": "bigint",
            "other_values": "string",
        },
        **{"n_": "bigint", "owed": "double", "day": "date", "flag": "boolean"},
        **dict.fromkeys(["code", "N", "id_", "a.b", "rare"], "string"),
    }
    first_row, *_, numeric_text_row, mismatched_row, empty_row = flat_df.orderBy(
        "claim_pos"
    ).collect()
    assert (
        first_row.n_,
        first_row.code,
        first_row.day,
        first_row.flag,
        first_row.id_,
    ) == (1, "7", date(2024, 2, 1), True, None)
    assert json.loads(first_row["a.b"]) == typical_claim["a.b"]
    assert numeric_text_row.owed == -2.5
    assert (mismatched_row.code, mismatched_row.owed, mismatched_row.day) == (
        "R-1",
        None,
        None,
    )
    assert json.loads(mismatched_row.rare) == mismatched_claim["rare"]
    assert json.loads(mismatched_row.other_values) == {
        "owed": "n/a",
        "day": "2024-02-01",
    }
    assert first_row.other_values is None and empty_row.other_values is None


def test_flatten_handles_claims_without_keys(spark):
    assert collect_tuples(
        census.flatten_all_keys(create_raw_applications(spark, ["{}", None]))
    ) == [(0, 0, 0, None)]


def test_flatten_creates_typed_column_per_key_for_wide_schemas(spark, tmp_path):
    claims = [{f"key_{i}": i} for i in range(250)]
    add_parquet_file(tmp_path, "applications", [(1, 1, None, json.dumps(claims))])
    flat_df = applications.flatten_claims_all_keys(spark, str(tmp_path))
    assert {name for name, dtype in flat_df.dtypes[3:] if dtype == "bigint"} == {
        key for claim in claims for key in claim
    }
    assert all(
        row[f"key_{row.claim_pos}"] == row.claim_pos and not row.other_values
        for row in flat_df.collect()
    )


def test_key_statistics_cover_only_observed_value_types(spark):
    cell = '[{"a:b": 1, "code": "7", "far": 1e400}, {"a:b": "003", "far": "2"}, {"a:b": "02.01.1970"}, {"a:b": "1e3"}]'
    stats_df = census.key_statistics(
        census.count_tokens(
            census.explode_raw_claims(create_raw_applications(spark, [cell]))
        )
    )
    assert sorted(
        collect_tuples(stats_df["claim_key", "value_kind", "value_count", "q50"])
    ) == [
        ("a:b", "date", 1, 1.0),
        ("a:b", "number", 2, 2.0),
    ]
