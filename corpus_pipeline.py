"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. All but the
last preserve the input columns, updating ``n_chars`` where the text changed. Every stage accepts
null and empty texts, nulls in other columns, extra columns and empty tables; other edge cases are
documented per stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, when

from shoptrail.llm import queries, tables
from shoptrail.llm.columns import unique_column_name
from shoptrail.llm.line_dedup import drop_common_lines
from shoptrail.llm.minhash_dedup import drop_near_duplicates
from shoptrail.llm.secret_scan import find_secrets, redact_secrets
from shoptrail.llm.toxicity import score_toxicity
from shoptrail.runtime import build_session
from shoptrail.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a neural network trained on the labels in ``data_dir``.

    Duplicate rows are kept or dropped together. If no document is labeled toxic, all are kept.
    """
    score_col = unique_column_name(docs, "score")
    scored = score_toxicity(
        docs, queries.toxicity_model(docs, data_dir), score_col=score_col
    )
    return scored.filter(col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping each in the last document only.

    No rows are dropped, even if their text becomes empty. Duplicate rows count as one document.
    """
    return _apply_text_transform(docs, drop_common_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group sharing 80% of its five-word shingles.

    Duplicate rows are reduced to one. Texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials that appear to be live, ignoring example values found in many sources.

    No rows are dropped. Duplicate rows count once, and documents without a source are treated as
    having the same owner.
    """
    return _apply_text_transform(
        docs, lambda texts: redact_secrets(texts, find_secrets(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk of each input row.

    A null or empty text produces a one-token chunk.
    """
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name).frame
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to the text column, ignoring any other columns it adds or replaces."""
    metadata = struct("*").dropFields("text").alias("row")
    transformed = transform(
        docs.select("doc_id", "text", metadata, octet_length("text").alias("was"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_changed = octet_length("text") != col("was")
        row = row.withField(
            "n_chars", when(has_changed, length).otherwise(col("row.n_chars"))
        )
    return transformed.select(*(row[name].alias(name) for name in docs.columns))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder, which gets a subfolder for each stage's result"
    )
    args = parser.parse_args()
    spark = build_session()
    docs = tables.documents(spark, args.data_dir)
    for name, stage in STAGES:
        stage(spark, docs, args.data_dir).write.parquet(f"{args.output}/{name}")
        docs = spark.read.parquet(f"{args.output}/{name}")


if __name__ == "__main__":
    main()
