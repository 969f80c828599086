"""Predict the probability of a binary outcome with Spark ML logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.usage import total
from beaconframe.sources.folders import working_folder

_CATEGORY_HASH_BUCKETS = 4096
_MIN_PROBABILITY = 1e-6


def with_probability(
    df: DataFrame,
    name: str,
    *,
    training: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Fit a model of the boolean ``outcome`` on ``training`` only, and add the predicted probability to ``df``.

    Numeric features must be non-null and roughly unit scale, because every coefficient has a standard
    normal prior. Categorical features are hashed, so null, unseen and high-cardinality values need no vocabulary.
    The probability is strictly between 0 and 1. If either class has no examples, it falls back to the
    smoothed positive rate. ``training`` is read several times and should be materialized.
    """
    examples = training.withColumns(
        {
            "_label": F.col(outcome).cast("double"),
            "_weight": (F.col(weight) if weight else F.lit(1)).cast("double"),
        }
    )
    positive_weight, total_weight = examples.agg(
        total(F.col("_label") * F.col("_weight")), total("_weight")
    ).collect()[0]
    if positive_weight in (0, total_weight):
        return df.withColumn(name, F.lit((positive_weight + 1) / (total_weight + 2)))

    hasher = FeatureHasher(
        inputCols=list(categorical),
        outputCol="_slots",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    hashers, hashed_cols = ([hasher], ["_slots"]) if categorical else ([], [])
    assembler = VectorAssembler(inputCols=[*numeric, *hashed_cols], outputCol="_inputs")
    regression = LogisticRegression(
        featuresCol="_inputs",
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_chances",
        regParam=1 / total_weight,
        standardization=False,
        tol=1e-4,
    )
    *feature_stages, model = (
        Pipeline(stages=[*hashers, assembler, regression]).fit(examples).stages
    )
    scored = PipelineModel(
        [*feature_stages, _strip_training_summary(df.sparkSession, model)]
    ).transform(df)
    probability = F.greatest(
        F.least(vector_to_array("_chances")[1], F.lit(1 - _MIN_PROBABILITY)),
        F.lit(_MIN_PROBABILITY),
    )
    return scored.select(*df.columns, probability.alias(name))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary would pull the session into every scoring task, and a session can't be
    serialized once any of its jobs has used an ``Observation``.
    """
    with working_folder(spark, "classifier") as folder:
        model.write().session(spark).save(f"{folder}/model")
        return LogisticRegressionModel.read().session(spark).load(f"{folder}/model")
