"""Recommend items that a user has not interacted with yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from shoptrail.functions.clock import local_epoch_day
from shoptrail.operators.cleaning import clean
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import top_per_group, with_global_row_number
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import Stored, materialize

# A heavy user's range of candidate positions is split into chunks of this size to limit skew.
POSITIONS_PER_TASK = 10_000

_USER_ITEM_KEYS = ["user_id", "item_id"]


def recommend_items(
    log: DataFrame, cutoff: int, limit: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend ``limit`` unseen items per user, using only events before ``cutoff``.

    Shoppers return to a few categories and mostly choose the popular items there. Unseen items in
    each of a user's categories are therefore scored as the user's active days in the category times
    the item's share of its interactions. Remaining slots are filled with the most popular unseen
    items overall, so a user gets fewer than ``limit`` only if the catalog is exhausted.
    """
    events = clean(log, rules).filter(
        (col("timestamp") < cutoff) & col("item_id").isNotNull()
    )
    interactions = events.groupBy(_USER_ITEM_KEYS).agg(
        F.min("category_id").alias("category_id")
    )
    interactions = materialize(interactions, "touched").frame
    catalog = materialize(_build_item_catalog(interactions), "catalog")

    def select_top_items(scored: DataFrame) -> DataFrame:
        return top_per_group(
            scored, ["user_id"], [desc("score"), "item_id"], limit, "item_rank"
        )

    candidates = _score_by_category_affinity(
        events, interactions, catalog, limit, rules
    )
    candidates = candidates.join(interactions, _USER_ITEM_KEYS, "left_anti")
    personalized = materialize(
        select_top_items(candidates).drop("item_rank"), "personal-picks"
    ).frame
    excluded = interactions.select(_USER_ITEM_KEYS).union(
        personalized.select(_USER_ITEM_KEYS)
    )
    fallback = _score_by_popularity(interactions, personalized, catalog.frame, limit)
    fallback = fallback.join(excluded, _USER_ITEM_KEYS, "left_anti")
    return select_top_items(personalized.unionByName(fallback)).select(
        "user_id", "item_rank", "item_id"
    )


def _build_item_catalog(interactions: DataFrame) -> DataFrame:
    """Return each item's number of ``users`` and its most frequent non-null category, if any."""
    sort_key = struct(col("category_id").isNotNull(), "count", "category_id")
    return (
        interactions.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("users"),
            F.max(sort_key)["category_id"].alias("category_id"),
        )
    )


def _score_by_category_affinity(
    events: DataFrame,
    interactions: DataFrame,
    catalog: Stored,
    limit: int,
    rules: Rules,
) -> DataFrame:
    """Generate candidates with positive scores from the top items in each of a user's categories.

    If a user has interacted with ``n`` items in a category, its top ``n + limit`` always suffice.
    """
    order = ["category_id", desc("users"), "item_id"]
    ranking = materialize(
        with_global_row_number(catalog.frame.dropna(), order), "category-ranking"
    )
    category_stats = ranking.frame.groupBy("category_id").agg(
        F.sum("users").alias("audience"),
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
    )
    keys = ["user_id", "category_id"]
    item_categories = catalog.select("item_id", "category_id")
    seen_counts = (
        join_lookup(interactions.select(_USER_ITEM_KEYS), item_categories, ["item_id"])
        .groupBy(keys)
        .count()
    )
    affinity = (
        events.dropna(subset=["category_id"])
        .groupBy(keys)
        .agg(count_distinct(local_epoch_day(col("timestamp"), rules)).alias("days"))
        .join(seen_counts, keys, "left")
    )
    affinity = join_lookup(
        affinity, materialize(category_stats, "shelves"), ["category_id"]
    )
    last_position = least(col("top") + zeroifnull("count") + limit - 1, "bottom")
    positions = _explode_positions(
        affinity.drop("category_id"), col("top"), last_position
    )
    score = col("days") * col("users") / col("audience")
    return join_lookup(positions, ranking, ["position"]).select(
        *_USER_ITEM_KEYS, score.alias("score")
    )


def _explode_positions(users: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode rows by ``position`` from ``first`` to ``last``, splitting long ranges over tasks."""
    step = lit(POSITIONS_PER_TASK).cast("bigint")
    chunk_positions = sequence("from", least(col("from") + step - 1, last))
    return (
        users.withColumn("from", explode(sequence(first, last, step)))
        .repartition("user_id", "from")
        .withColumn("position", explode(chunk_positions))
    )


def _score_by_popularity(
    interactions: DataFrame, personalized: DataFrame, catalog: DataFrame, limit: int
) -> DataFrame:
    """Generate fallback candidates with negative scores for users with fewer than ``limit`` items.

    If a user has interacted with ``n`` items, the ``n + limit`` most popular always suffice.
    """
    personalized_counts = personalized.groupBy("user_id").count()
    fallback_users = (
        interactions.groupBy("user_id")
        .agg((count("*") + limit).alias("depth"))
        .join(personalized_counts.filter(col("count") >= limit), "user_id", "left_anti")
    )
    fallback_users = materialize(
        fallback_users, "short-lists", deepest=zeroifnull(F.max("depth"))
    )
    ranking = with_global_row_number(
        catalog.select("item_id", "users"), [desc("users"), "item_id"]
    )
    top_items = ranking.filter(
        col("position") <= fallback_users.measured["deepest"]
    ).drop("users")

    positions = _explode_positions(
        fallback_users.frame, lit(1).cast("bigint"), col("depth")
    )
    return join_lookup(
        positions, materialize(top_items, "popularity"), ["position"]
    ).select(*_USER_ITEM_KEYS, (-col("position")).cast("double").alias("score"))
