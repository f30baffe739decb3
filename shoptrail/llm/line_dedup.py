"""Remove boilerplate lines shared by many documents, using only DataFrame operations.

Only line hashes and positions are shuffled. The texts are read twice and reassembled in place.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from shoptrail.llm.columns import (
    add_lookup_column,
    document_key,
    fingerprint,
    text_or_empty,
    unique_column_name,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import Stored, materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate long, common lines, keeping each only in the document with the largest id.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and must then have at least ``min_length`` code points and occur under at least
    ``min_documents`` distinct ids. Duplicate rows therefore count once and are rewritten
    identically. Rows with a null id are not counted and lose all common lines. Null or empty text
    counts as one empty line and is left unchanged. Empty input produces empty output.

    Returns:
        Every row with its remaining text, ``n_lines`` (the original line count) and ``n_dropped``.
        Existing columns with these two names are replaced; other columns pass through.
    """
    drops = _positions_to_drop(docs, min_documents, min_length, id_col, text_col)
    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    cells_per_row = 4 + (drops.measured["positions"] or 0) // (2 * max(drops.rows, 1))
    marked_df = add_lookup_column(
        docs, document_key(id_col, text_col), drops, dropped_col, cells_per_row
    )
    marked_df = marked_df.withColumn(lines_col, split(text_or_empty(text_col), "\n"))

    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), col(dropped_col)
    )
    clean_text = array_join(
        transform(kept_positions, lambda pos: get(lines_col, pos)), "\n"
    )
    output_cols = {
        text_col: when(col(dropped_col).isNull(), col(text_col)).otherwise(clean_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
    }
    return marked_df.withColumns(output_cols).drop(dropped_col, lines_col)


def _positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int, id_col: str, text_col: str
) -> Stored:
    """Build a lookup from each affected document (``key``) to its lines to drop (``value``)."""
    lines = docs.select(
        document_key(id_col, text_col).alias("key"),
        split(text_col, "\n").alias("lines"),
    ).select("key", posexplode("lines").alias("position", "line"))
    trimmed_line = btrim("line", lit(string.whitespace))
    line_hashes = lines.filter(length(trimmed_line) >= min_length).select(
        "key", "position", fingerprint(_ascii_lower(trimmed_line)).alias("line_hash")
    )
    line_hashes = materialize(line_hashes, "line-hashes").frame

    common_lines = (
        line_hashes.select("line_hash", "key.id")
        .distinct()
        .groupBy("line_hash")
        .agg(count("id").alias("documents"), F.max("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    drops = (
        join_lookup(
            line_hashes,
            materialize(common_lines, "common-lines"),
            ["line_hash"],
            cells_per_row=3,
        )
        .filter(~col("key.id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("value"))
    )
    return materialize(drops, "dropped-lines", positions=F.sum(size("value")))


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is equivalent only for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)
