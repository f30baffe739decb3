"""Logistic regression on named feature columns, shared by the models that score users."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

logger = logging.getLogger(__name__)

DEFAULT_SCORE = 0.5


def fit_scorer(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> PipelineModel | None:
    """Fit a logistic regression on the boolean ``label_col``. Return None for empty input."""
    if train_df.isEmpty():
        logger.warning("no examples of %s to learn from; every score is 0.5", label_col)
        return None
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(labelCol="target", regParam=penalty, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("target", col(label_col).cast("double"))
    )


def with_score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the model's predicted probability as ``score``.

    The coefficients are applied as a column expression. ``model.transform`` would serialize the
    training summary to every task, which fails in Spark 4.1 once a session has observed metrics.
    """
    if model is None:
        return df.withColumn("score", lit(DEFAULT_SCORE))
    assembler, regression = model.stages
    terms = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    margin = sum(
        (col(name) * weight for name, weight in terms), lit(regression.intercept)
    )
    return df.withColumn("score", 1 / (1 + exp(-margin)))
