"""Small synthetic corpora and brute-force reference helpers for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"

# Names that the operators use for temporary or output columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "key",
        "value",
        "row",
        "node",
        "content",
        "group",
        "count",
        "size",
        "length",
        "rank",
    ),
    *(
        "kept",
        "score",
        "n_lines",
        "spans",
        "hex",
        "_lines",
        "_DROPPED",
        "_score",
        "_pool",
        "a.b",
    ),
]

DEGENERATE_VECTORS = [None, [], [0.0] * 4, [1.0, None, 0.0, 0.0]]
DEGENERATE_VECTORS += [
    [1.0, non_finite, 0.0, 0.0] for non_finite in (float("nan"), float("-inf"))
]


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a two-partition DataFrame, adding columns with conflicting names, each set to 7."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.select(
        "*",
        *(
            lit(7).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from a vocabulary of a few thousand."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo ün".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
