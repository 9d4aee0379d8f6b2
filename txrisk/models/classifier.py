"""Fraud classifier: logistic regression on hashed features, trained on labelled transactions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
)

from txrisk.functions.clock import timestamp_lit, utc_hour
from txrisk.functions.predicates import all_not_null
from txrisk.models.behaviour import SIGNALS, log_amount, with_signals
from txrisk.models.holdout import latest_days_range
from txrisk.operators.deliveries import (
    CONTENT_COLUMNS,
    get_first_deliveries,
    get_latest_labels,
)
from txrisk.storage import materialize

_HASH_BUCKETS = 4096
_RANKED_DIGITS = 4


def _bucketise(value: Column | str) -> Column:
    return coalesce(floor(value).cast("string"), lit("none"))


def _build_features(signals: Sequence[str]) -> dict[str, Column]:
    log_amount_col = log_amount()
    return {
        "_size": _bucketise(log_amount_col),
        "_category": col("merchant_category"),
        "_size_in_category": concat_ws(
            "/", _bucketise(log_amount_col / 2), "merchant_category"
        ),
        "_country": col("location"),
        "_time_of_day": _bucketise(utc_hour("event_time") / 3),
        **{f"_{name}_band": _bucketise(name) for name in signals},
        **{f"_{name}_strength": least(F.abs(name), lit(5.0)) for name in signals},
    }


class FraudModel:
    """Scores payments by amount, category, country, time of day and any signals it was trained on.

    Feature hashing needs no vocabulary, so null and unseen values are simply features with no learned weight.
    """

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def train(cls, labelled: DataFrame, signals: Sequence[str] = ()) -> "FraudModel":
        """Fit a model on payments with an `is_fraud` label."""
        # Add one all-null example per class as a prior. This keeps the odds finite and allows
        # training before both classes have been observed.
        prior = labelled.sparkSession.range(0, 2, 1, 1).select(
            col("id").cast("boolean").alias("is_fraud")
        )
        examples = materialize(labelled.unionByName(prior, allowMissingColumns=True))
        features = _build_features(signals)
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
        )
        estimator = LogisticRegression(
            regParam=2 / examples.count(), standardization=False, tol=1e-4
        )
        training_data = examples.withColumns(
            {**features, "label": col("is_fraud").cast("double")}
        )
        return cls(Pipeline(stages=[hasher, estimator]).fit(training_data))

    @classmethod
    def load(cls, path: str) -> "FraudModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self._stages.save(path)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add `score`, the probability of fraud. Supports streaming DataFrames."""
        features = _build_features(SIGNALS)
        input_cols = self._stages.stages[0].getInputCols()
        predictions = self._stages.transform(
            payments.withColumns({name: features[name] for name in input_cols})
        )
        return predictions.select(
            *payments.columns,
            F.round(vector_to_array("probability")[1], 6).alias("score"),
        )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled payments: `verdicts` (count), `fraud_share`, `mean_score`, `auc`.

    Scores are rounded to four decimal places for ranking, so the unpartitioned window has at most 10,001 rows.
    """
    score_bins = (
        scored.filter(all_not_null("is_fraud"))
        .groupBy(F.round("score", _RANKED_DIGITS).alias("level"))
        .agg(
            count("*").alias("verdicts"),
            count_if("is_fraud").alias("frauds"),
            F.sum("score").alias("scores"),
        )
        .withColumn("clean", expr("double(verdicts - frauds)"))
    )
    negatives_below = F.sum("clean").over(Window.orderBy("level")) - col("clean") / 2
    return score_bins.withColumn("outranked", negatives_below).selectExpr(
        "zeroifnull(sum(verdicts)) AS verdicts",
        "sum(frauds) / sum(verdicts) AS fraud_share",
        "sum(scores) / sum(verdicts) AS mean_score",
        "try_divide(sum(frauds * outranked), sum(frauds) * sum(clean)) AS auc",
    )


def train_message_model(history: DataFrame, labels: DataFrame) -> FraudModel:
    """Train a model on per-message features only, so that it can score a stream."""
    return FraudModel.train(
        get_first_deliveries(history, *CONTENT_COLUMNS).join(
            get_latest_labels(labels), "transaction_id"
        )
    )


def score_latest_week(
    history: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train on the labelled transactions outside the latest week and score that week's transactions.

    Saves the model to `output_dir/model` and its holdout metrics (`evaluate_scores`) to `output_dir/quality`.
    """
    start, end = latest_days_range(history)
    is_holdout = (col("event_time") >= timestamp_lit(start)) & (
        col("event_time") < timestamp_lit(end)
    )
    enriched = with_signals(
        materialize(get_first_deliveries(history, *CONTENT_COLUMNS))
    )
    latest_labels = materialize(get_latest_labels(labels))

    model = FraudModel.train(
        enriched.filter(~is_holdout).join(latest_labels, "transaction_id"), SIGNALS
    )
    model.save(f"{output_dir}/model")
    scored = model.score(enriched.filter(is_holdout)).join(
        latest_labels, "transaction_id", "left"
    )
    scores = materialize(scored.select("transaction_id", "is_fraud", "score"))
    evaluate_scores(scores).write.parquet(f"{output_dir}/quality")
    return scores
