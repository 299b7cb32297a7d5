"""Tests for the toxicity classifier on held-out documents. The toxic phrases are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_tuples
from tillbook.llm import queries
from tillbook.llm.ftrl import Ftrl, sigmoid
from tillbook.llm.toxicity import ToxicityModel, train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_text(rng):
    """Return a random ``(text, label)`` pair.

    Toxic texts contain a toxic unigram, bigram or skip-gram. The words of the last two are non-toxic on their own.
    """
    is_toxic = rng.random() < 0.25
    benign_phrases = ["zilch you", "away go", "go away", "", ""]
    phrases = (
        ["Grobnak", "you zilch", f"go {generate_text(rng, 1)} away"]
        if is_toxic
        else benign_phrases
    )
    return (
        f"{generate_text(rng, rng.randint(0, 60))} {rng.choice(phrases)}! {generate_text(rng, 20)}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts, labels = zip(*(generate_labelled_text(rng) for _ in range(1200)))
    return create_documents_df(spark, texts), create_df(
        spark, [*enumerate(labels), (None, 1), (0, None), (10**9, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_ftrl_approximates_true_weights_and_zeroes_irrelevant_features(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([-1.0, 3.0, -2.0, *[0.0] * 20])
    features = np.column_stack([np.ones(4000, bool), rng.random((4000, 22)) < 0.3])
    labels = rng.random(4000) < sigmoid(features @ true_weights)
    rows = [
        (example_id, int(labels[example_id]), np.flatnonzero(row).tolist())
        for example_id, row in enumerate(features)
    ]
    examples_df = create_df(
        spark, rows, "example_id bigint, label int, coordinates array<bigint>"
    )
    weights = Ftrl(l1=20.0, rounds=2).fit(examples_df, np.ones(23))
    assert (
        weights[:3] == pytest.approx(true_weights[:3], abs=0.5)
        and np.count_nonzero(weights[3:]) <= 5
    )


def test_model_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    rng = random.Random(2)
    texts, labels = zip(*(generate_labelled_text(rng) for _ in range(1000)))
    assert (
        np.mean((model.probabilities(pa.array(texts)).to_numpy() >= 0.5) == labels)
        >= 0.99
    )
    assert len(model.weights) < 100


def test_training_is_independent_of_partitioning(training, model):
    docs_df, labels_df = training
    retrained_model = train_toxicity_model(
        docs_df.repartition(7), labels_df.repartition(2)
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_loaded_model_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (None, "calm"),
        (2, f"{'calm words ' * 300_000}GROBNAK"),
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("score", lit("own"))
    scores = collect_tuples(loaded_model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == len(rows) and all(
        0 < score < 1 and (score >= 0.5) == (doc_id == 2) for doc_id, score in scores
    )
    assert sorted(collect_tuples(loaded_model.drop_toxic(docs_df)), key=str) == sorted(
        ((*row, "own") for row in rows[:-1]), key=str
    )


@pytest.mark.parametrize("labels", [[], [0], [1]])
def test_model_trained_on_fewer_than_two_classes_drops_no_rows(spark, labels):
    model = train_toxicity_model(
        create_documents_df(spark, ["any"] * len(labels)),
        create_df(spark, enumerate(labels), LABELS_SCHEMA),
    )
    assert model.drop_toxic(create_documents_df(spark, ["any text"])).count() == 1
    assert model.score(create_documents_df(spark, [])).count() == 0


def test_toxicity_scores_query_meets_held_out_recall_and_false_positive_thresholds(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    pairs = collect_tuples(
        scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert np.mean([predicted for is_toxic, predicted in pairs if is_toxic]) >= 0.9
    assert np.mean([predicted for is_toxic, predicted in pairs if not is_toxic]) <= 0.01
