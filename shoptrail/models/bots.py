"""Bot scoring: a classifier trained on manual reviews, and unsupervised anomaly detection."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from shoptrail.models.habits import BEHAVIOR_FEATURES, build_user_features
from shoptrail.models.scoring import fit_scorer, with_score
from shoptrail.operators.cleaning import clean
from shoptrail.operators.grids import single_row
from shoptrail.operators.ordered import with_global_row_number
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Lower bound on the spread used to scale a feature, since some features are zero for most users.
MIN_SPREAD = 0.02


def latest_verdicts(reviews: DataFrame, holdout_start: int) -> DataFrame:
    """Return each user's latest non-null verdict as ``label``, with its train/test ``split``."""
    latest = F.max(struct("reviewed_ts", "review_id", "is_bot"))
    split = when(latest["reviewed_ts"] < holdout_start, "train").otherwise("test")
    labeled = reviews.dropna(subset=["is_bot"])
    return labeled.groupBy("user_id").agg(
        latest["is_bot"].alias("label"), split.alias("split")
    )


def train_and_score_users(
    log: DataFrame,
    reviews: DataFrame,
    holdout_start: int,
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on the verdicts before ``holdout_start`` and predict each user's bot probability.

    The model is saved to ``path/model`` and can score any later ``build_user_features`` output.
    Evaluation metrics for the holdout set are written to ``path/quality``.
    """
    users = (
        build_user_features(clean(log, rules), rules)
        .join(latest_verdicts(reviews, holdout_start), "user_id", "left")
        .fillna({"split": "unlabeled"})
    )
    users = materialize(users, "habits").frame
    model = fit_scorer(
        users.filter(col("split") == "train"), BEHAVIOR_FEATURES, "label", penalty=0.003
    )
    if model:
        model.write().overwrite().save(f"{path}/model")

    scored = with_score(users, model).select("user_id", "label", "split", "score")
    metrics = _classification_metrics(scored.filter(col("split") == "test"))
    logger.info("bot classifier on held-out verdicts: %s", json.dumps(metrics))
    single_row(log.sparkSession, **metrics).write.mode("overwrite").json(
        f"{path}/quality"
    )
    return scored


def _classification_metrics(scored: DataFrame) -> dict[str, int | float]:
    """Return class counts, true and false positives at 0.5, and the AUC if both classes occur."""
    is_bot = col("label")
    predicted_bot = col("score") > 0.5
    counts = scored.agg(
        count_if(is_bot).alias("bots"),
        count_if(~is_bot).alias("people"),
        count_if(is_bot & predicted_bot).alias("bots_caught"),
        count_if(~is_bot & predicted_bot).alias("people_accused"),
    )
    metrics = counts.first().asDict()
    if metrics["bots"] and metrics["people"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["auc"] = evaluator.evaluate(
            scored.withColumn("label", is_bot.cast("double"))
        )
    return metrics


def anomaly_scores(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank all users by anomaly score and report each user's top contributing feature.

    Each feature's excess over the median is scaled by the distance from the median to the 80th
    percentile, which is robust to a minority of bots. The score sums the log-transformed excesses,
    so several anomalous features outweigh a single extreme one.
    """
    users = materialize(build_user_features(clean(log, rules), rules), "habits").frame
    quantiles = users.approxQuantile(BEHAVIOR_FEATURES, [0.5, 0.8], 0.001)

    feature_scores = {}
    for name, feature_quantiles in zip(BEHAVIOR_FEATURES, quantiles):
        median, p80 = feature_quantiles or (0.0, 0.0)
        excess = greatest(col(name) - median, lit(0.0)) / max(p80 - median, MIN_SPREAD)
        feature_scores[name] = log1p(excess * excess)
    score_structs = (
        struct(col(name).alias("size"), lit(name).alias("name"))
        for name in BEHAVIOR_FEATURES
    )
    top_feature = greatest(*score_structs)
    scored = users.withColumns(feature_scores).select(
        "user_id",
        sum(col(name) for name in BEHAVIOR_FEATURES).alias("anomaly_score"),
        when(top_feature["size"] > 0, top_feature["name"]).alias("main_reason"),
    )
    ranked = with_global_row_number(scored, [desc("anomaly_score"), "user_id"])
    return ranked.select(
        "user_id", col("position").alias("anomaly_rank"), "anomaly_score", "main_reason"
    )
