"""Tests for license scanning, against a naive phrase search and on edited notices."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import create_df, physical_plan, collect_tuples
from tillbook.llm import queries
from tillbook.llm.__main__ import main
from tillbook.llm.license_templates import NOTICES, LicenseTemplate
from tillbook.llm.licenses import WORD_PATTERN, find_licenses
from tillbook.sources.versions import VersionedFolder

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_words(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def plain_search(text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_license_scan_query_finds_all_occurrences_of_common_license_names(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    fragments = "cc CC by BY mit MİT apache license License licenseé gnu general public nc".split()
    fragments += ["GNU General", "Public-License"]
    fuzz_texts = [
        "".join(rng.choice(fragments) + rng.choice("  -_\n ") for _ in range(30))
        for _ in range(300)
    ]
    sample_texts = [
        text
        for (text,) in collect_tuples(
            queries.read(spark, sample_dir, "documents").select("text")
        )
    ]
    texts = [
        *sample_texts,
        *fuzz_texts,
        *EDGE_CASE_TEXTS,
        "cc by",
        "cc by " * 20_000,
        f"{generate_text(rng, 200_000)} MIT license",
    ]
    rows = sorted(queries.license_scan(spark, write_corpus(tmp_path, texts)).collect())
    assert [row[1:6] for row in rows] == list(map(plain_search, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)


def test_edited_notices_are_merged_across_diagonals_and_scored_by_edit_count(spark):
    words = tokenize_words(
        next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:40],
        "changed",
        *words[41:],
    ]
    texts = [
        ["intro"] * 7 + edited,
        words + ["between"] + words,
        words[:25],
        words[32:] + words[:32],
    ]
    matches = dict(
        collect_tuples(
            find_licenses(create_documents_df(spark, map(" ".join, texts))).select(
                "doc_id", "matches"
            )
        )
    )
    spans = {
        doc_id: [
            (m["label"], m["first_word"], m["last_word"], m["score"])
            for m in matches[doc_id]
        ]
        for doc_id in matches
    }
    assert spans == {
        0: [("mit", 7, 6 + len(edited), pytest.approx(1 - 4 / len(words)))],
        1: [
            ("mit", 0, len(words) - 1, 1.0),
            ("mit", len(words) + 1, 2 * len(words), 1.0),
        ],
        2: [],
        3: [],
    }


def test_custom_templates_on_edge_case_rows(spark):
    rows = [
        (None, "WTFPL"),
        (1, "a Éire licence"),
        (1, "a Éire licence"),
        (1, "éire licence"),
        (2, None),
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(0) for name in ("words", "template", "matches")}
    )
    result_df = find_licenses(
        docs, [LicenseTemplate("one", "wtfpl"), LicenseTemplate("two", "Éire Licence")]
    )
    actual = collect_tuples(result_df.select("doc_id", "n_words", "matches.label"))
    assert sorted(actual, key=str) == [
        (1, 2, []),
        (1, 3, ["two"]),
        (2, 0, []),
        (None, 1, ["one"]),
    ]
    assert find_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_licenses(docs, [LicenseTemplate("none", "...")])


def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark, tmp_path):
    plan = physical_plan(
        queries.license_scan(
            spark, write_corpus(tmp_path, ["MIT License"] * 64, files=64)
        )
    )
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning")
        == plan.count("regexp_extract_all")
        == 1
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


def test_cli_publishes_license_scan(spark, tmp_path):
    main(
        [
            "license_scan",
            write_corpus(tmp_path, ["under CC BY-SA 4.0"]),
            str(tmp_path / "out"),
        ]
    )
    assert collect_tuples(
        VersionedFolder(spark, str(tmp_path / "out")).read().select("labels")
    ) == [("cc-by,cc-by-sa",)]
