"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are counted once per document and are not length-normalized, so a toxic phrase contributes equally in long
and short documents. Training uses a bounded sample of the labelled documents. L1 regularization yields a sparse
model, which is broadcast to the executors to score a corpus of any size without a shuffle.
"""

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    xxhash64,
)

from tillbook.llm.arrays import (
    unique_per_segment,
    find,
    build_list_array,
    splitmix64_mix,
)
from tillbook.llm.corpus import (
    select_id_and_text,
    ensure_min_partitions,
    sanitized_text,
)
from tillbook.llm.ftrl import Ftrl, sigmoid
from tillbook.llm.tasks import map_text_slices, eager_shuffle_cleanup, make_text_udf
from tillbook.llm.words import gram_hashes, split_words
from tillbook.operators.reshape import union_all
from tillbook.sources.scratch import materialize, short_lived_folder
from tillbook.sources.versions import VersionedFolder

# Word offsets relative to a feature's first word: unigrams, bigrams and 1-skip bigrams.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Each word's prefix is also used as a stem feature, so the model generalizes to other forms of the word.
STEM_BYTES = 6
THRESHOLD = 0.5

_SEPARATORS = "".join(
    chr(code)
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.digits
)
_FILTER_SIZE = 2**22
# Pseudo-count added to every feature, split by the class prior, so that rare features do not get extreme values.
_SMOOTHING_DOCUMENTS = 20


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of the lowercased n-grams and stems, including duplicates, and per-text offsets."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    hashes = words.hashes()
    columns = [
        *(
            splitmix64_mix(gram_hashes(hashes, words.offsets, shifts))
            for shifts in GRAM_OFFSETS
        ),
        words.stem_hashes(STEM_BYTES),
    ]
    return np.column_stack(
        [column.astype(np.int32) for column in columns]
    ).ravel(), words.offsets * len(columns)


@dataclass(frozen=True)
class FeatureSet:
    """Sorted feature hashes."""

    hashes: np.ndarray

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``hashes`` of each text's distinct features, and per-text offsets."""
        features, offsets = extract_hashed_features(texts)
        candidates = np.flatnonzero(self._filter[features & (_FILTER_SIZE - 1)])
        indices = find(self.hashes, features[candidates])
        return unique_per_segment(
            indices[indices >= 0], np.searchsorted(candidates[indices >= 0], offsets)
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        is_used = np.zeros(_FILTER_SIZE, bool)
        is_used[self.hashes & (_FILTER_SIZE - 1)] = True
        return is_used


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model. Scoring is row-wise, so null ids, duplicates and other columns pass through."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        indices, offsets = self.features.found_in(texts)
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return pa.array(
            sigmoid(
                self.intercept
                + np.bincount(row_ids, self.weights[indices], minlength=len(texts))
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, ranging from 0 (clean) to 1 (toxic). Null text is treated as empty."""
        return ensure_min_partitions(docs).withColumn(
            "score", self._score(docs.sparkSession)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, leaving their columns unchanged."""
        return ensure_min_partitions(docs).filter(
            self._score(docs.sparkSession) < threshold
        )

    def save(self, spark: SparkSession, location: str) -> None:
        weights_df = spark.createDataFrame(
            pa.table({"feature": self.features.hashes, "weight": self.weights})
        )
        with VersionedFolder(spark, location).publish() as staged:
            weights_df.write.parquet(staged.path())
            staged.note["intercept"] = self.intercept

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        version = VersionedFolder(spark, location).current()
        table = spark.read.parquet(version.path()).toArrow().sort_by("feature")
        return cls(
            FeatureSet(table["feature"].to_numpy()),
            table["weight"].to_numpy(),
            version.note["intercept"],
        )

    def _score(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: model.value.probabilities(texts), "double"
        )(sanitized_text())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 5000,
    max_features: int = 50_000,
    min_doc_freq: int = 2,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``max_per_label`` documents per class are sampled by id hash. Rows are deduplicated by id (keeping the
    maximum text) and then by text, which is labelled toxic if any of its duplicates is. Class weights are balanced.
    Null labels and ids are ignored. If either class is missing, the model gives every text the same score below 0.5
    and rejects nothing.

    Of the features that occur in at least ``min_doc_freq`` documents, the top ``max_features`` by chi-square are
    selected. Each feature's value is its log-count ratio (Wang and Manning, 2012), which lets the model learn rare
    but predictive words from a few examples.
    """
    spark = docs.sparkSession
    with short_lived_folder(spark, "training") as temp_dir, eager_shuffle_cleanup(
        spark
    ):
        sample_df = materialize(
            _sample_labelled_documents(docs, labels, max_per_label),
            f"{temp_dir}/sample",
        )
        num_toxic, num_clean = sample_df.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not num_toxic or not num_clean:
            return ToxicityModel(
                FeatureSet(np.zeros(0, np.int32)), np.zeros(0), -math.log(num_clean + 2)
            )
        prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
        features, values = _select_features(
            sample_df, prior, max_features, min_doc_freq
        )

        def build_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
            indices, offsets = features.found_in(batch["text"])
            coordinates = build_list_array(
                np.insert(indices + 1, offsets[:-1], 0),
                offsets + np.arange(len(offsets)),
            )
            return batch.select(["example_id", "label"]).append_column(
                "coordinates", coordinates
            )

        examples = map_text_slices(
            sample_df,
            build_examples,
            "example_id bigint, label int, coordinates array<bigint>",
        )
        values = np.append(1.0, values)
        weights = values * optimizer.fit(
            materialize(examples, f"{temp_dir}/examples"), values, (1 - prior) / prior
        )
    nonzero = np.flatnonzero(weights[1:])
    return ToxicityModel(
        FeatureSet(features.hashes[nonzero]), weights[1:][nonzero], float(weights[0])
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    class_dfs = (labels.filter(col("label") == label) for label in (0, 1))
    sampled_labels = union_all(
        df.orderBy(xxhash64("doc_id")).limit(max_per_label) for df in class_dfs
    )
    labelled_df = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    labelled_df = labelled_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    texts = (
        labelled_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("example_id", xxhash64("text"))
    )
    return texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "example_id"
    )


def _select_features(
    sample_df: DataFrame, prior: float, max_features: int, min_doc_freq: int
) -> tuple[FeatureSet, np.ndarray]:
    """Return the top features by chi-square and their log-count ratios. ``prior`` is the toxic class prior."""

    def extract_distinct_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = build_list_array(
            *unique_per_segment(*extract_hashed_features(batch["text"]))
        )
        return pa.record_batch({"label": batch["label"], "features": features})

    features_df = map_text_slices(
        sample_df, extract_distinct_features, "label int, features array<int>"
    )
    counts = features_df.select("label", explode("features").alias("feature")).groupBy(
        "feature"
    )
    counts = counts.agg(F.sum("label").alias("toxic"), count("*").alias("documents"))

    toxic_rate = (col("toxic") + _SMOOTHING_DOCUMENTS * prior) / (
        col("documents") + _SMOOTHING_DOCUMENTS
    )
    odds = toxic_rate / (1 - toxic_rate)
    candidates = counts.filter(col("documents") >= min_doc_freq).withColumn(
        "value", log(odds * (1 - prior) / prior)
    )
    chi_square = F.pow(col("toxic") - prior * col("documents"), 2) / col("documents")
    top_features = (
        candidates.orderBy(chi_square.desc(), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return (
        FeatureSet(top_features["feature"].to_numpy()),
        top_features["value"].to_numpy(),
    )
