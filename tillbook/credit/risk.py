"""Default risk scoring: logistic regression on point-in-time features, with out-of-time validation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
)

from tillbook.credit.features import FEATURES, RECENT_CLAIMS, with_labels
from tillbook.functions.credit import NO_CLAIMS, NO_QUALIFYING_CLAIM
from tillbook.operators.distribution import frequency_table
from tillbook.operators.ordering import range_partition, with_running_total
from tillbook.sources.scratch import checkpoint
from tillbook.sources.versions import VersionedFolder

REGULARIZATION = 0.02


def run_risk_job(
    scoring_df: DataFrame, outcomes: DataFrame, model_dir: str, test_start_date: date
) -> DataFrame:
    """Train on labelled rows before ``test_start_date``, publish the ``model`` and its test-set ``quality``, and
    return every row with its ``data_split`` and the ``risk`` predicted by the saved model.
    """
    split_df = checkpoint(with_split(scoring_df, outcomes, test_start_date))
    with VersionedFolder(split_df.sparkSession, model_dir).publish() as staging:
        train(split_df.filter("data_split = 'train'")).save(staging.path("model"))
        scored_df = score(split_df, staging.path("model"))
        evaluate_auc(scored_df.filter("data_split = 'test'")).write.parquet(
            staging.path("quality")
        )
    return scored_df


def with_split(
    scoring_df: DataFrame, outcomes: DataFrame, test_start_date: date
) -> DataFrame:
    """Add the ``defaulted`` label and ``data_split``: train, test, or unlabelled for a loan without an outcome."""
    split = (
        when(isnull("defaulted"), "unlabelled")
        .when(to_date("application_date") < test_start_date, "train")
        .otherwise("test")
    )
    return with_labels(scoring_df, outcomes).withColumn("data_split", split)


def train(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on distinct combinations of features and label, weighted by row count."""
    # A pseudo-count of 0.5 per label, with no claim history, keeps the fit defined when a label is absent.
    prior = labelled_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(NO_CLAIMS).alias(name) for name in FEATURES),
        col("id").alias("defaulted"),
        lit(0.5).alias("rows"),
    )
    examples = (
        labelled_df.select(*FEATURES, "defaulted", lit(1.0).alias("rows"))
        .union(prior)
        .groupBy(*FEATURES, "defaulted")
        .agg(F.sum("rows").alias("rows"))
    )
    estimator = LogisticRegression(
        labelCol="defaulted", weightCol="rows", regParam=REGULARIZATION, tol=1e-4
    )
    return estimator.fit(
        checkpoint(examples).withColumn("features", _encode_features())
    )


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the probability of default predicted by a saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        df.withColumn("features", _encode_features())
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the risk score and, as a baseline, of the recent claim count alone."""
    frequencies = frequency_table(
        scored_df,
        {name: col(name) for name in ("risk", RECENT_CLAIMS)},
        by=["defaulted"],
    )
    counts_by_score = frequencies.groupBy("series", "value").agg(
        expr("sum(weight * (1 - defaulted))").alias("repaid"),
        expr("sum(weight * defaulted)").alias("defaults"),
    )
    partitioned_df = range_partition(counts_by_score, ["series", "value"])
    cumulative_df = with_running_total(
        partitioned_df, "repaid_so_far", "repaid", ["value"], within=["series"]
    )
    concordant_pairs = expr("sum(defaults * (repaid_so_far - repaid / 2))")
    return cumulative_df.groupBy(col("series").alias("score")).agg(
        F.sum("repaid").alias("repaid_rows"),
        F.sum("defaults").alias("defaulted_rows"),
        try_divide(
            try_divide(concordant_pairs, F.sum("repaid")), F.sum("defaults")
        ).alias("auc"),
    )


def _encode_features() -> Column:
    """Encode each feature as sentinel indicators plus its log value, so sentinels are not treated as magnitudes."""
    feature_exprs = []
    for name in FEATURES:
        feature_exprs += [
            f"double({name} = {sentinel})"
            for sentinel in (NO_CLAIMS, NO_QUALIFYING_CLAIM)
        ]
        feature_exprs.append(f"log1p(greatest({name}, 0))")
    return array_to_vector(array(*map(expr, feature_exprs)))
