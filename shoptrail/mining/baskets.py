"""Market basket analysis of items and categories browsed in the same session, excluding bots."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    size,
    sort_array,
    when,
)

from shoptrail.functions.events import is_behavior
from shoptrail.operators.bots import remove_bots
from shoptrail.operators.cleaning import clean
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import top_per_group
from shoptrail.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    LargeGroupOverlaps,
    top_overlapping_cohorts,
    compute_overlaps,
)
from shoptrail.operators.sessions import distinct_session_values
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize


def co_viewed_items(
    log: DataFrame,
    limit: int = 5,
    rules: Rules = DEFAULT_RULES,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return each item's top ``limit`` co-viewed items by session count, breaking ties by smaller id.

    Counts are exact. ``small_group`` only selects the counting strategy for each session.
    """
    events = remove_bots(clean(log, rules), rules)
    session_items = distinct_session_values(
        events, when(is_behavior("pv"), col("item_id")), "member", rules.gap
    )
    overlaps = compute_overlaps(
        session_items, ["user_id", "session_seq"], small_group, limit
    )

    pairs = overlaps.pairs.drop("shared_crowds")
    if overlaps.crowds:
        # Deduplicate pairs by keeping the maximum count, which already includes the partial counts.
        candidates = pairs.unionByName(
            _large_session_cooccurrences(overlaps.crowds, limit)
        )
        pairs = candidates.groupBy("member", "other").agg(
            F.max("shared").alias("shared")
        )
    return _top_cooccurrences(pairs, "member", limit).select(
        col("member").alias("item_id"),
        col("rank").alias("neighbor_rank"),
        col("other").alias("other_item_id"),
        col("shared").alias("shared_sessions"),
    )


def _top_cooccurrences(pairs: DataFrame, group_col: str, limit: int) -> DataFrame:
    return top_per_group(pairs, [group_col], [desc("shared"), "other"], limit, "rank")


def _large_session_cooccurrences(
    large_groups: LargeGroupOverlaps, limit: int
) -> DataFrame:
    """Return each item's top co-viewed items, counting only very large sessions.

    Items in a cohort have equal counts in those sessions, so only the smallest ids can rank. One
    extra candidate is kept because self-pairs are removed afterwards.
    """
    top_members = top_per_group(
        large_groups.cohorts.frame, ["cohort"], ["member"], limit + 1, "rank"
    )
    member_lookup = materialize(top_members.drop("rank"), "cohort-leaders")
    candidates = join_lookup(
        top_overlapping_cohorts(large_groups, limit + 1),
        member_lookup.renamed(member="other", cohort="other_cohort"),
        ["other_cohort"],
    )
    cohort_neighbors = _top_cooccurrences(candidates, "cohort", limit + 1).select(
        "cohort", "other", "shared"
    )
    pairs = join_lookup(
        large_groups.cohorts.frame,
        materialize(cohort_neighbors, "cohort-partners"),
        ["cohort"],
    )
    return pairs.filter(col("member") != col("other")).drop("cohort", "crowds")


def frequent_category_sets(
    log: DataFrame,
    min_sessions: int = 5,
    support_denominator: int = 500,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find sets of two or more categories that frequently co-occur in a session, using FP-growth.

    A set must occur in at least ``min_sessions`` sessions and in at least ``1 / support_denominator``
    of the sessions that have a category. Infrequent categories are dropped before baskets are built,
    which caps a basket at ``support_denominator`` times the mean basket size for any session size.
    """
    session_keys = ["user_id", "session_seq"]
    events = remove_bots(clean(log, rules), rules)
    session_categories = materialize(
        distinct_session_values(events, col("category_id"), "category", rules.gap),
        "held",
    ).frame
    basket_count = session_categories.select(session_keys).distinct().count()
    min_count = max(min_sessions, math.ceil(basket_count / support_denominator))

    frequent_categories = materialize(
        session_categories.groupBy("category")
        .count()
        .filter(col("count") >= min_count),
        "common",
    )
    baskets = (
        join_lookup(session_categories, frequent_categories, ["category"], "left")
        .groupBy(session_keys)
        .agg(
            collect_list(when(col("count").isNotNull(), col("category"))).alias("items")
        )
    )
    baskets = materialize(baskets, "baskets").frame
    # FP-growth rounds minSupport * basket_count up; subtract 0.5 to absorb floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    num_partitions = get_shuffle_partitions(log.sparkSession)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("sessions"),
    )
