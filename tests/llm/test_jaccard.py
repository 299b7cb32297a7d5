"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.support import create_df, collect_tuples
from tillbook.llm import jaccard, queries
from tillbook.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillbook.llm.overlap import SizeAwareFilter


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def min_component_ids(sets, threshold):
    min_similarity, labels = Fraction(str(threshold)), list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and min(len(sets[a]), len(sets[b])) > len(sets[a]) / 2
        ):
            overlap = len(sets[a] & sets[b])
            if overlap and overlap >= min_similarity * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def brute_force_groups(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    return list(
        zip(range(len(sets)), map(len, sets), min_component_ids(sets, threshold))
    )


def apply_random_edits(rng, words, num_edits, vocabulary):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return words


def generate_near_duplicates(seed):
    """Generate chains and clusters of edited texts, many near the threshold.

    The small vocabulary makes unrelated texts share shingles by chance.
    """
    rng = random.Random(seed)
    vocabulary = generate_words(12)
    texts = []
    for length in (3, 6, 12, 25, 40, 80, 160, 400):
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(60):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 1 + length // 18),
                    vocabulary,
                )
            )
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", [0.55, 0.8, 0.85])
@pytest.mark.parametrize("boundary", [0, 12, 1000])
def test_link_block_matches_brute_force_across_size_boundaries(threshold, boundary):
    rng = random.Random(boundary)
    sets = [set(rng.sample(range(60), rng.randint(2, 30))) for _ in range(40)]
    while len(sets) < 400:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(60), rng.randint(1, 5))) | {58, 59}
        )
    table = pa.table(
        {
            "component": np.arange(400),
            "size": list(map(len, sets)),
            "shared": list(map(sorted, sets)),
        }
    )
    edges = SizeAwareFilter(Fraction(str(threshold)), boundary).link_block(
        table, table.slice(0, 0), True
    )
    assert [
        dict(collect_tuples(edges)).get(set_id, set_id) for set_id in range(400)
    ] == min_component_ids(sets, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(4, 0.85, 38), (3, 0.8, None)]
)
def test_groups_spanning_multiple_blocks_match_brute_force(
    spark, width, threshold, boundary
):
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\x0bWORDS",
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts),
        width,
        threshold,
        boundary,
        block_shingles=700,
    )
    assert sorted(collect_tuples(groups_df)) == brute_force_groups(
        texts, width, threshold
    )


def test_block_visits_for_skewed_groups_are_bounded_by_group_size(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(3)
    vocabulary = generate_words(3000)
    base_words = generate_text(rng, 200).split()
    visit_counts = []
    original_link = jaccard._link

    def link_spy(sets, planned, *args, **kwargs):
        visit_counts.append(planned.count())
        return original_link(sets, planned, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_link", link_spy)
    texts = [
        " ".join(apply_random_edits(rng, base_words, 1, vocabulary))
        for _ in range(3000)
    ]
    texts += ["the same six words every time"] * 3000 + [
        generate_text(rng, 30) for _ in range(3000)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), block_shingles=40_000
    )
    assert [row[2] for row in sorted(collect_tuples(groups_df))] == [0] * 3000 + [
        3000
    ] * 3000 + list(range(6000, 9000))
    assert 0 < sum(visit_counts) < 3000


def test_subset_enumeration_is_used_only_for_small_sets_with_many_false_candidates(
    spark,
):
    def get_boundary(level, family):
        rows = [
            (size, size, [level << 56 | key for key in range(size)], family)
            for size in (20, 60, 5000)
        ]
        sets_df = create_df(
            spark,
            rows,
            "size bigint, n_shared bigint, shared array<bigint>, family bigint",
        )
        return choose_size_boundary(sets_df, Fraction(4, 5))

    assert (
        get_boundary(3, 1),
        get_boundary(18, 1),
        get_boundary(30, 1),
        get_boundary(30, 1024),
    ) == (0, 20, 60, 0)


def test_drop_near_duplicates_handles_edge_case_ids_long_texts_and_column_name_collisions(
    spark,
):
    long_text = generate_text(random.Random(4), 150_000)
    rows = [
        (None, "x"),
        (5, long_text),
        (-7, f"{long_text} end"),
        (1, "x"),
        (1, "x"),
        (2, "a"),
        (2, "x"),
        (3, None),
        (4, None),
    ]
    extra_columns = {name: lit(0) for name in ("size", "block", "component_id")}
    deduped_df = drop_near_duplicates(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *extra_columns]
    assert sorted(collect_tuples(deduped_df.select("doc_id"))) == [
        (-7,),
        (1,),
        (3,),
        (4,),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_groups(create_documents_df(spark, []), threshold=0.5)


def test_jaccard_groups_query_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_tuples(
            queries.read(spark, sample_dir, "documents").sort("doc_id").select("text")
        )
    ]
    assert sorted(
        collect_tuples(queries.jaccard_groups(spark, sample_dir))
    ) == brute_force_groups(texts, 4, 0.85)
