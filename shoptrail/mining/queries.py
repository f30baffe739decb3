"""Entry points that run the mining jobs with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining import baskets, purchase_chance, rings
from shoptrail.sources import tables


def co_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items most often viewed in the same session as each item."""
    return baskets.co_viewed_items(tables.behavior_log(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that are frequently browsed in the same session."""
    return baskets.frequent_category_sets(tables.behavior_log(spark, data_dir))


def lockstep_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts that act on the same items at the same timestamps."""
    return rings.lockstep_rings(tables.behavior_log(spark, data_dir))


def category_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each category ends in a purchase."""
    return purchase_chance.category_purchase_chance(
        tables.behavior_log(spark, data_dir)
    )
