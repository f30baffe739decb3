"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import Stored


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def decodable_text(col_name: str) -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes so Python can decode it."""
    return make_valid_utf8(text_or_empty(col_name))


def fingerprint(value: Column) -> Column:
    """Return a non-null 128-bit hash to shuffle in place of a large value."""
    return struct(
        xxhash64(lit(1), value).alias("high"), xxhash64(lit(2), value).alias("low")
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def add_lookup_column(
    df: DataFrame, key: Column, lookup: Stored, output_col: str, cells_per_row: int
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add its ``value`` as ``output_col``.

    Unmatched rows get null, and an existing column of that name is replaced. ``cells_per_row`` is
    the mean row width of ``lookup`` in 64-bit values, which determines whether it can be broadcast.
    """
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    joined_df = join_lookup(
        keyed_df, lookup.select("key", "value"), ["key"], "left", cells_per_row
    )
    temp_col = unique_column_name(df, f"found_{output_col}")
    flattened_df = joined_df.select("row.*", col("value").alias(temp_col))
    return flattened_df.withColumn(output_col, col(temp_col)).drop(temp_col)
