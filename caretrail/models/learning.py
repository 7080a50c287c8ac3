"""Train, save and evaluate regularized linear models.

String features are hashed rather than indexed, so no vocabulary is collected and unseen categories
do not affect predictions. Null features are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from caretrail.functions.rules import DAYS_PER_YEAR

_NUM_HASHED_FEATURES = 2**14
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-5
_EXAMPLES_PER_TASK = 100_000
# L2 regularization strength, in rows. It shrinks coefficients of rare categories and weakens as the dataset grows.
_CLASSIFIER_PRIOR = 8.0
_REGRESSOR_PRIOR = 3.0
_MAX_PLAUSIBLE_AGE = 110


@dataclass(frozen=True)
class Predictor:
    """A fitted model that predicts a probability (classifier) or a numeric value (regressor)."""

    pipeline: PipelineModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return `df` with predictions added as `output_col`."""
        scored = self.pipeline.transform(df)
        prediction = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> Predictor:
        return cls(PipelineModel.load(path))

    @classmethod
    def constant(cls, value: float) -> Predictor:
        statement = f"SELECT *, DOUBLE('{value!r}') AS prediction FROM __THIS__"
        return cls(PipelineModel([SQLTransformer(statement=statement)]))


@dataclass(frozen=True)
class TrainingResult:
    """Out-of-sample predictions, their evaluation function, and the predictor if a single model was trained."""

    scores: DataFrame
    assess: Callable[[DataFrame], DataFrame]
    predictor: Predictor | None = None


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    row_count: int,
    feature_cols: Sequence[str],
) -> Predictor:
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator.setMaxIter(_MAX_ITERATIONS).setTol(_TOLERANCE).setStandardization(False)
    # Each iteration launches one task per partition, so coalesce small partitions first.
    model = Pipeline(stages=[hasher, estimator]).fit(
        examples.coalesce(1 + row_count // _EXAMPLES_PER_TASK)
    )
    # Drop the training summary: it references the SparkSession, which is not serializable once it has observed metrics.
    model.stages[-1]._java_obj.setSummary(
        examples.sparkSession._jvm.scala.Option.empty()
    )
    return Predictor(model)


def fit_classifier(
    examples: DataFrame, label: str, feature_cols: Sequence[str]
) -> Predictor:
    """Fit logistic regression on a 0/1 label. Return a constant predictor if either class is missing."""
    row_count, positive_rate = examples.agg(count("*"), avg(label)).first()
    if not row_count or positive_rate in (0, 1):
        return Predictor.constant(positive_rate or 0.0)
    return _fit(
        LogisticRegression(labelCol=label, regParam=_CLASSIFIER_PRIOR / row_count),
        examples,
        row_count,
        feature_cols,
    )


def fit_regressor(
    examples: DataFrame, label: str, feature_cols: Sequence[str], fallback: float
) -> Predictor:
    """Fit ridge regression. Predict a constant if the label has no variance, or `fallback` if `examples` is empty."""
    row_count, min_label, max_label = examples.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return Predictor.constant(min_label if row_count else fallback)
    estimator = LinearRegression(
        labelCol=label, regParam=_REGRESSOR_PRIOR / row_count, solver="l-bfgs"
    )
    return _fit(estimator, examples, row_count, feature_cols)


def log_scale(column: Column | str) -> Column:
    """Apply log1p to a long-tailed count or amount, treating negative and null values as 0."""
    return log1p(greatest(column, lit(0)))


def log_bucket(column: Column | str) -> Column:
    """Bin a count or amount into categorical log2 buckets to capture non-monotonic effects."""
    return floor(log_scale(column) / log(lit(2))).cast("string")


def build_age_features(as_of_date: Column) -> dict[str, Column]:
    """Return centred age in decades at `as_of_date` and a validity flag. Age is null for placeholder birth dates."""
    age_years = datediff(as_of_date, "birth_date") / DAYS_PER_YEAR
    is_known = age_years.between(0, _MAX_PLAUSIBLE_AGE)
    return {"age": when(is_known, (age_years - 55) / 10), "age_is_known": is_known}


def classifier_quality(scores: DataFrame, label: str) -> DataFrame:
    """Return a single row with the row count, mean label, mean `risk` and ROC AUC.

    Risk scores are binned to four decimal places, so the unpartitioned window sorts at most 10,001 rows.
    """
    positives = col("positives")
    negatives = col("rows") - col("positives")
    risk_bins = scores.groupBy(floor(col("risk") * 10_000).alias("level")).agg(
        count("*").cast("double").alias("rows"),
        F.sum(label).alias("positives"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    return risk_bins.withColumn("outranked", negatives_below).agg(
        zeroifnull(F.sum("rows")).cast("long").alias("scored_rows"),
        (F.sum(positives) / F.sum("rows")).alias("label_mean"),
        (F.sum("risk") / F.sum("rows")).alias("mean_risk"),
        try_divide(
            F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
    )


def error_against_baseline(
    scores: DataFrame, actual: str, predicted: str, baseline: str
) -> DataFrame:
    """Return a single row with the row count, the model and baseline mean absolute errors, and their ratio."""
    model_mae, baseline_mae = (
        avg(F.abs(col(name) - col(actual))) for name in (predicted, baseline)
    )
    return scores.agg(
        count("*").alias("scored_rows"),
        model_mae.alias("mean_absolute_error"),
        baseline_mae.alias("baseline_error"),
        try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )
