"""Event validation and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.functions.events import is_valid
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_COLUMNS, EVENT_KEY


def clean(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to rows with a valid user ID, a known behavior type and an in-range timestamp."""
    return log.filter(is_valid(rules))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per event, with its number of occurrences in ``copies``.

    If duplicates disagree on the category, the smallest is kept so task retries are deterministic.
    Partial aggregation before the shuffle keeps a heavily duplicated event from overloading a task.
    """
    return (
        df.groupBy(EVENT_KEY)
        .agg(F.min("category_id").alias("category_id"), count("*").alias("copies"))
        .select(*EVENT_COLUMNS, "copies")
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row per user, item, behavior and timestamp. Null item IDs are treated as equal."""
    return count_duplicates(df).drop("copies")


def distinct_events(df: DataFrame) -> DataFrame:
    """Return the distinct event keys, like ``deduplicate`` but without the category."""
    return df.select(EVENT_KEY).distinct()
