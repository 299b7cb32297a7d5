"""Tests for replacing PII with surrogate values. All names, addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import row_multiset, create_df, collect_tuples
from tillbook.llm import queries
from tillbook.llm.names import FEMALE, GIVEN_NAMES, MALE
from tillbook.llm.personal_data import find_mentions, iban_remainder, luhn_remainder
from tillbook.llm.pseudonymize import pseudonymize
from tillbook.llm.surrogates import SurrogateGenerator, format_surrogate

KEY = b"made up for the tests"


def pseudonymize_mentions(text, key=KEY):
    generator = SurrogateGenerator(key)
    return [
        format_surrogate(text[start:end], generator.propose(entity))
        for start, end, entity in find_mentions(text)
    ]


def shape(text):
    return re.sub(
        "[A-Z]",
        "A",
        re.sub("[a-zé]", "a", re.sub("[0-9]", "9", re.sub("[٠-٩]", "٩", text))),
    )


@pytest.mark.parametrize(
    ("before", "value", "kind"),
    [
        ("", "Renée.Roe7@mail.example.com", "email"),
        ("+1 ", "(202) 555-0143", "phone"),
        ("+44 ", "20 7946 0958", "phone"),
        ("", "٢٠٢-٥٥٥-٠١٤٣", "phone"),
        ("", "203.0.113.77", "ip"),
        ("", "4111 1111 1111 1111", "card"),
        ("", "378282246310005", "card"),
        ("", "000-12-3456", "ssn"),
        ("", "GB82 WEST 1234 5698 7654 32", "iban"),
    ],
)
def test_surrogate_preserves_entity_type_and_format(before, value, kind):
    text = f"see {before}{value}."
    (mention,), (surrogate,) = find_mentions(text), pseudonymize_mentions(text)
    assert text[mention.start : mention.end] == value and mention.entity.startswith(
        kind
    )
    assert (
        surrogate != value
        and shape(surrogate) == shape(value)
        and [surrogate] != pseudonymize_mentions(text, b"another key")
    )
    assert find_mentions(f"{before}{surrogate}")[0].entity.startswith(kind)
    assert kind != "card" or luhn_remainder(surrogate.replace(" ", "")) == 0
    assert kind != "iban" or iban_remainder(surrogate.replace(" ", "")) == 1


def test_ignores_non_pii_numbers_and_words():
    assert (
        find_mentions(
            "On 2024-01-15 at 10:30, v1.2.3.4.5 cost 1,299.50 @ 999.1.1.1. Ask Maria. Then stop."
        )
        == []
    )


def test_name_surrogates_preserve_gender_script_case_and_coreference():
    female_name, surname, male_name, upper_surname, titled_surname, standalone_name = (
        pseudonymize_mentions(
            "Maria Quillfeather met JOHN QUILLFEATHER. Mrs. Quillfeather left, said Maria."
        )
    )
    assert (
        female_name == standalone_name != "Maria"
        and female_name in GIVEN_NAMES["LATIN", FEMALE]
    )
    assert male_name.isupper() and male_name.title() in GIVEN_NAMES["LATIN", MALE]
    assert surname == upper_surname.title() == titled_surname != "Quillfeather"
    assert pseudonymize_mentions("Ms. Zyxa Quillfeather")[0].endswith("na")


def test_phone_surrogate_is_consistent_across_formats():
    first, second, third = pseudonymize_mentions(
        "+1 (202) 555-0143 or 202-555-0143 or +12025550143"
    )
    assert re.sub(r"\D", "", first) == second.replace("-", "") == third


def test_pseudonymize_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 300_000)
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (None, "Иван Выдумкин и Анна Выдумкина"),
        *[(2, f"{long_text} a@b.cc")] * 2,
    ]
    extra_columns = {name: lit(0) for name in ("entities", "row", "row_key", "n_chars")}
    result_df = pseudonymize(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns), KEY
    )
    assert result_df.columns == ["doc_id", "text", *extra_columns]
    assert row_multiset(
        result_df.filter("doc_id = 1 AND size(entities) = 0").select("text")
    ) == {(text,): 1 for text in EDGE_CASE_TEXTS}

    first, second = result_df.filter("doc_id = 2").collect()
    assert (
        first == second
        and first.text.startswith(long_text)
        and not first.text.endswith("a@b.cc")
    )
    (cyrillic_row,) = result_df.filter("doc_id IS NULL").collect()
    male_name, male_surname, _, female_name, female_surname = cyrillic_row.text.split()
    assert (
        male_name in GIVEN_NAMES["CYRILLIC", MALE]
        and female_name in GIVEN_NAMES["CYRILLIC", FEMALE]
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ин", male_surname)
        and female_surname == f"{male_surname}а" != "Выдумкина"
    )
    assert [
        cyrillic_row.text[span.start : span.end] for span in cyrillic_row.entities
    ] == [male_name, male_surname[:-2], female_name, male_surname[:-2]]
    assert cyrillic_row.n_chars == len(cyrillic_row.text)
    assert pseudonymize(create_documents_df(spark, []), KEY).count() == 0


def test_surrogates_stay_unique_and_consistent_under_collisions_and_skew(
    spark, as_if_large
):
    rng = random.Random(2)
    addresses = list({".".join(rng.choices("123456789", k=4)) for _ in range(700)})
    originals = addresses * 2 + addresses[:1] * len(addresses)
    surrogates = [
        text
        for _, text, _ in sorted(
            collect_tuples(pseudonymize(create_documents_df(spark, originals), KEY))
        )
    ]
    assert len({pseudonymize_mentions(address)[0] for address in addresses}) < len(
        addresses
    )
    assert (
        len(set(zip(originals, surrogates))) == len(set(surrogates)) == len(addresses)
    )
    assert not set(surrogates) & set(addresses)


def test_pii_surrogates_query_replaces_exactly_the_reference_regex_matches(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@\w[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    texts = dict(
        collect_tuples(
            queries.read(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    rows = queries.pii_surrogates(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_entities for row in rows) > 20
    for row in rows:
        matches = pii_pattern.findall(texts[row.doc_id])
        assert row.n_entities == len(matches) and not any(
            value in row.text for value in matches
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])
