"""Purchase propensity and user segmentation models."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, floor, get, lit, log1p, when

from shoptrail.functions.clock import DAY
from shoptrail.functions.events import behavior_counts
from shoptrail.models.scoring import fit_scorer, with_score
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.grids import expand_grid
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize

logger = logging.getLogger(__name__)


def purchase_propensity(
    log: DataFrame, cutoff: int, horizon_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each known user's probability of buying within ``horizon_days`` of ``cutoff``.

    The model trains on features as of one horizon before the cutoff, whose labels are already
    known. Events from the cutoff onward are used only for the actual outcome, ``bought``.
    """
    day = floor((col("timestamp") - cutoff) / DAY).alias("day")
    daily_counts = (
        clean(log, rules).groupBy("user_id", day).agg(*behavior_counts(rules, "rows"))
    )

    # Days before the as-of day (viewpoint) have age >= 1; days in the label window have age <= 0.
    age = col("viewpoint") - col("day")
    features = _history_features(age, rules)
    bought = bool_or(age.between(1 - horizon_days, 0) & (col("buy_rows") > 0))
    examples = (
        expand_grid(daily_counts, viewpoint=[-horizon_days, 0])
        .groupBy("user_id", "viewpoint")
        .agg(
            bought.alias("bought"),
            *(value.alias(name) for name, value in features.items()),
        )
        .dropna(subset=["days_away"])
    )
    examples = materialize(examples, "buying-histories").frame

    train_df = examples.filter(col("viewpoint") < 0)
    model = fit_scorer(train_df, list(features), "bought", penalty=0.01)
    scored = with_score(examples.filter(col("viewpoint") == 0), model)
    return scored.select("user_id", "bought", "score")


def _history_features(age: Column, rules: Rules) -> dict[str, Column]:
    """Build log-scaled aggregates of a user's history. ``days_away`` is null if there is none."""

    def log_sum(value: Column, days: int | None = None) -> Column:
        in_window = age.between(1, days) if days else age >= 1
        return log1p(F.sum(when(in_window, value).otherwise(0)))

    return {
        **{f"{name}_total": log_sum(col(f"{name}_rows")) for name in rules.behaviors},
        "active_days": log_sum(lit(1)),
        "active_days_last_week": log_sum(lit(1), days=7),
        "recent_carts": log_sum(col("cart_rows"), days=2),
        "days_away": F.log(F.min(when(age >= 1, age))),
    }


def user_segments(
    log: DataFrame, num_segments: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster users by their log-scaled event counts. Segment 1 is the least active.

    Many users have the same counts, so k-means runs on the distinct points, weighted by user count.
    """
    count_cols = [f"{name}_events" for name in rules.behaviors]
    per_user = distinct_events(clean(log, rules)).groupBy("user_id")
    users = materialize(
        per_user.agg(*behavior_counts(rules, "events")), "event-counts"
    ).frame
    points = materialize(
        users.groupBy(count_cols).count().orderBy(count_cols), "distinct-points"
    )
    if points.rows < 2:
        return users.withColumn("segment", lit(1))

    feature_vector = array_to_vector(array(*(log1p(name) for name in count_cols)))
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=0.005, seed=0)
    model = kmeans.fit(points.frame.withColumn("features", feature_vector))
    if model.summary.numIter == kmeans.getMaxIter():
        logger.warning(
            "the segments were still moving after %d passes", kmeans.getMaxIter()
        )

    activity = [center.sum() for center in model.clusterCenters()]
    segment_ids = (np.argsort(np.argsort(activity)) + 1).tolist()
    return model.transform(users.withColumn("features", feature_vector)).select(
        "user_id",
        *count_cols,
        get(lit(segment_ids), col("prediction")).alias("segment"),
    )
