"""Shared utilities for training, saving, scoring and evaluating models."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, log1p, rint, when

from marketlens.functions.columns import ColumnLike, as_column
from marketlens.functions.numbers import total
from marketlens.functions.times import days
from marketlens.plans.rules import max_timestamp
from marketlens.sources.files import HadoopFileSystem
from marketlens.workspace import checkpoint, scratch_folder

logger = logging.getLogger(__name__)

HOLDOUT_DAYS = 28

_NUM_HASHED_FEATURES = 2**16
_LOG_STEP = 0.25

# L2 regularization, expressed as a coefficient's prior variance. Limits overfitting on rare cities.
_PRIOR_VARIANCE = 0.1


class ModelFolder:
    """Storage for the model and evaluation metrics of a training run."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = path or scratch_folder(spark, "model")
        self._files = HadoopFileSystem(spark, self.path)

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save a model and return the reloaded copy. An existing model is never overwritten."""
        model.save(f"{self.path}/model")
        return self.load()

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(f"{self.path}/model")

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log the holdout metrics and save them alongside the model."""
        logger.info("held-out quality of %s: %s", self.path, metrics)
        self._files.write_text("quality.json", json.dumps(metrics, indent=2))

    def quality(self) -> dict[str, float | None]:
        """Load the saved holdout metrics."""
        return json.loads(self._files.read_text("quality.json"))


def is_held_out(df: DataFrame, time_col: str) -> Column:
    """Flag rows in the latest `HOLDOUT_DAYS` days of `df`, to simulate predicting future data."""
    return coalesce(
        col(time_col) > max_timestamp(df, time_col) - days(HOLDOUT_DAYS), lit(False)
    )


def log_features(name: str, value: ColumnLike) -> dict[str, Column]:
    """Encode a heavy-tailed value as a rounded log1p and a null or non-positive indicator."""
    value = as_column(value).cast("double")
    rounded_log = rint(log1p(value) / _LOG_STEP) * _LOG_STEP
    return {
        f"log_{name}": when(value > 0, rounded_log).otherwise(0.0),
        f"no_{name}": when(value.isNull(), "unknown").when(value <= 0, "zero"),
    }


def fit_classifier(train_df: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a logistic regression on the boolean `label`, for use with `with_probability`.

    Duplicate examples are aggregated into weighted rows, so the data is read once and the solver
    iterates over distinct examples only. String and boolean features are categorical, and nulls
    are skipped. Without both classes, the model predicts 1 if there are positives and 0 otherwise.
    """
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    weighted = (
        train_df.groupBy(*features, "label")
        .count()
        .sortWithinPartitions(*features, "label")
    )
    examples = checkpoint(
        hasher.transform(weighted).select(
            "features", col("label").cast("double"), "count"
        )
    )
    num_rows, num_positives = examples.agg(
        total("count"), total(col("label") * col("count"))
    ).first()
    if num_positives in (0, num_rows):
        statement = (
            f"SELECT *, {1 if num_positives else 0}D AS probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=statement)])
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * num_rows),
        standardization=False,
        tol=1e-5,
        rawPredictionCol="",
        predictionCol="",
    )
    return PipelineModel([hasher, regression.fit(examples)])


def with_probability(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the positive-class probability to a DataFrame containing the model's features."""
    probability = col("probability")
    if isinstance(model.stages[-1], LogisticRegressionModel):
        probability = vector_to_array(probability)[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def evaluate_classifier(scored: DataFrame) -> dict[str, float | None]:
    """Compute the holdout row count, calibration metrics and ROC AUC. AUC requires both classes."""
    holdout_df = scored.filter("held_out").select(
        "probability", col("label").cast("double")
    )
    metrics = holdout_df.agg(
        count("*").alias("held_out_rows"),
        avg("label").alias("true_share"),
        avg("probability").alias("mean_probability"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    ).first()
    auc = None
    if metrics.held_out_rows and 0 < metrics.true_share < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(holdout_df)
    return {**metrics.asDict(), "roc_auc": auc}
