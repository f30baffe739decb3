"""Item reports: traffic, category history, cart conversion and purchase attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    product,
    when,
)

from shoptrail.functions.clock import DAY, floor_to_multiple, local_date
from shoptrail.functions.events import (
    behavior_counts,
    behavior_name,
    behavior_rank,
    is_behavior,
)
from shoptrail.functions.metrics import percentage
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.funnel import count_stage_users
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    top_per_group,
    with_running_aggregates,
)
from shoptrail.operators.sessions import (
    build_activity_spans,
    assign_session_seq,
    slot_start,
)
from shoptrail.reports.coverage import get_covered_period
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]


def _valid_item_rows(log: DataFrame, rules: Rules) -> DataFrame:
    return clean(log, rules).filter(col("item_id").isNotNull())


def _behavior_timestamp(behavior: str) -> Column:
    return when(is_behavior(behavior), col("timestamp"))


def item_conversion(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count events, viewers, buyers, repeat buyers and converted viewers per item."""
    is_converted = F.max(_behavior_timestamp("buy")) >= F.min(_behavior_timestamp("pv"))
    return (
        distinct_events(_valid_item_rows(log, rules))
        .groupBy(_USER_ITEM_KEY)
        .agg(*behavior_counts(rules, "count"), is_converted.alias("converted"))
        .groupBy("item_id")
        .agg(
            *(
                F.sum(f"{name}_count").alias(f"{name}_events")
                for name in rules.behaviors
            ),
            count_if(col("pv_count") > 0).alias("viewers"),
            count_if(col("buy_count") > 0).alias("buyers"),
            count_if(col("buy_count") > 1).alias("repeat_buyers"),
            count_if("converted").alias("converted_viewers"),
        )
        .withColumn(
            "conversion_pct", percentage(col("converted_viewers"), col("viewers"))
        )
    )


def top_items_per_category(
    log: DataFrame, limit: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each category's top items by buyers, breaking ties by most viewers, then lowest ID."""
    events = clean(log, rules).dropna(subset=["item_id", "category_id"])
    user_counts = count_stage_users(
        events, ["category_id", "item_id"]
    ).withColumnsRenamed({"buy_users": "buyers", "pv_users": "viewers"})
    order = [desc("buyers"), desc("viewers"), "item_id"]
    ranked = top_per_group(user_counts, ["category_id"], order, limit, "item_rank")
    return ranked.select("category_id", "item_rank", "item_id", "buyers", "viewers")


def category_history(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build each item's category history (SCD Type 2) from its most frequent category per day.

    ``valid_to`` is the first day of the next period, or null for the current one. The history
    windows process one row per item and day.
    """
    counts = (
        clean(log, rules)
        .dropna(subset=["item_id", "category_id"])
        .groupBy(
            "item_id", local_date(col("timestamp"), rules).alias("day"), "category_id"
        )
        .count()
    )
    daily = top_per_group(
        counts, ["item_id", "day"], [desc("count"), "category_id"], 1, "place"
    )
    by_day = Window.partitionBy("item_id").orderBy("day")
    by_period = Window.partitionBy("item_id").orderBy("period")
    return (
        daily.withColumn("moved", col("category_id") != lag("category_id").over(by_day))
        .withColumn("period", count_if("moved").over(by_day))
        .groupBy("item_id", "period", "category_id")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_to", lead("valid_from").over(by_period))
        .select("item_id", "valid_from", "valid_to", "category_id", "days_seen")
    )


def _partition_by_day(events: DataFrame) -> DataFrame:
    """Add a ``day`` column and repartition by user, item and day for running aggregates."""
    with_day = events.withColumn("day", floor_to_multiple(col("timestamp"), DAY))
    return with_day.repartition(*_USER_ITEM_KEY, "day")


def cart_abandonment(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Match each cart addition to the user's next purchase of that item, if any."""
    events = distinct_events(
        _valid_item_rows(log, rules).filter(is_behavior("cart", "buy"))
    )
    # In descending time order, the running minimum of purchase timestamps is the next purchase.
    with_next_purchase = with_running_aggregates(
        _partition_by_day(events),
        _USER_ITEM_KEY,
        order=["timestamp"],
        block="day",
        descending=True,
        buy_ts=running_min(_behavior_timestamp("buy")),
    )
    return with_next_purchase.filter(is_behavior("cart")).select(
        *_USER_ITEM_KEY,
        col("timestamp").alias("cart_ts"),
        "buy_ts",
        (col("buy_ts") - col("timestamp")).alias("seconds_to_buy"),
        col("buy_ts").isNull().alias("abandoned"),
    )


def cart_conversion_curve(
    log: DataFrame, until: int | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the cumulative cart conversion rate by ``days`` since the cart addition.

    Carts added near the end of the log are right-censored, and treating them as abandoned would
    understate conversion. This Kaplan-Meier estimate counts a cart only for its fully observed
    days. The end of the log is inferred from the data unless ``until`` is given.
    ``unwatched_carts`` counts carts outside the covered period or less than a day old.
    """
    period = get_covered_period(clean(log, rules), rules)
    cart_ts = col("cart_ts")
    end_ts = period.end if until is None else until
    is_in_period = cart_ts.between(period.start, end_ts)
    observed_days = when(is_in_period, floor((end_ts - cart_ts) / DAY)).otherwise(0)
    purchase_day = floor(col("seconds_to_buy") / DAY) + 1
    # Aggregate to one row per duration, in days until purchase or censoring.
    outcomes = (
        cart_abandonment(log, rules)
        .groupBy(least(observed_days, purchase_day).alias("days"))
        .agg(
            count("*").alias("ended"),
            count_if(purchase_day <= observed_days).alias("bought"),
            F.max(observed_days).alias("watched"),
        )
    )
    unobserved = F.sum(when(col("days") == 0, col("ended")))
    outcomes = materialize(
        outcomes, "cart-endings", longest=F.max("watched"), unwatched=unobserved
    )
    max_days, unobserved = (
        outcomes.measured[name] or 0 for name in ("longest", "unwatched")
    )

    hazard = col("bought") / greatest("open_carts", lit(1))
    survival = product(1 - hazard).over(Window.orderBy("days"))
    return (
        log.sparkSession.range(1, max_days + 1, numPartitions=1)
        .select(col("id").cast("int").alias("days"))
        .join(outcomes.frame, "days", "left")
        .fillna(0)
        .withColumn("open_carts", F.sum("ended").over(Window.orderBy(desc("days"))))
        .select(
            "days",
            "open_carts",
            "bought",
            ((1 - survival) * 100).alias("converted_pct"),
        )
        .withColumn("unwatched_carts", lit(unobserved).cast("bigint"))
    )


def purchase_attribution(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute first-touch and last-touch attribution for each purchase.

    Touches are the buyer's views, favorites and cart additions of the item up to the purchase.
    If touches share a timestamp, the highest-ranked behavior is the last touch.
    """
    rows = _valid_item_rows(log, rules)
    bought = materialize(
        rows.filter(is_behavior("buy")).select(_USER_ITEM_KEY).distinct(), "bought"
    )
    events = distinct_events(join_lookup(rows, bought, _USER_ITEM_KEY, "left_semi"))

    is_touch = ~is_behavior("buy")
    radix = len(rules.behaviors)
    purchases = with_running_aggregates(
        _partition_by_day(events),
        _USER_ITEM_KEY,
        order=["timestamp"],
        block="day",
        touches=running_sum(is_touch.cast("bigint")),
        first_touch_ts=running_min(when(is_touch, col("timestamp"))),
        latest=running_max(
            when(is_touch, col("timestamp") * radix + behavior_rank(rules))
        ),
    ).filter(~is_touch)

    last_touch_ts = floor(col("latest") / radix)
    return _with_session_start(purchases, clean(log, rules), rules.gap).select(
        *_USER_ITEM_KEY,
        col("timestamp").alias("buy_ts"),
        "touches",
        "first_touch_ts",
        last_touch_ts.alias("last_touch_ts"),
        behavior_name(pmod("latest", lit(radix)), rules).alias("last_touch"),
        (last_touch_ts >= col("session_start")).alias("same_session"),
    )


def _with_session_start(events: DataFrame, valid_log: DataFrame, gap: int) -> DataFrame:
    """Add ``session_start`` to ``events``, using sessions built from the full ``valid_log``."""
    spans = assign_session_seq(
        build_activity_spans(valid_log, ["user_id"], gap), ["user_id"], gap
    )
    session_start = F.min("session_start").over(
        Window.partitionBy("user_id", "session_seq")
    )
    slots = spans.select("user_id", "slot", session_start.alias("session_start"))
    return events.withColumn("slot", slot_start(col("timestamp"), gap)).join(
        slots, ["user_id", "slot"]
    )
