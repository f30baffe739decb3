"""Queries that apply the corpus operators to full tables, each taking ``(spark, data_dir)``.

Results contain checksums instead of texts and tokens, so runs can be compared cheaply.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from shoptrail.llm import (
    packing,
    piece_codec,
    secret_scan,
    tables,
    toxicity,
    web_archives,
)
from shoptrail.llm.columns import text_or_empty
from shoptrail.llm.embedding_dedup import near_duplicate_vectors
from shoptrail.llm.line_dedup import drop_common_lines
from shoptrail.llm.minhash_dedup import near_duplicate_texts
from shoptrail.llm.neighbors import nearest_neighbors
from shoptrail.llm.segments import ID_TYPE
from shoptrail.llm.sharding import assign_shards
from shoptrail.llm.workers import tokenizer_path
from shoptrail.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95 and its cluster representative."""
    return near_duplicate_vectors(tables.embeddings(spark, data_dir), min_cosine=0.95)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty("text")
    doc_stats = tables.documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    content_key = struct("size", "text_crc32", "text_hash")
    return assign_shards(doc_stats, 16, group=content_key, size=col("size")).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity >= 0.85."""
    docs = tables.documents(spark, data_dir)
    return near_duplicate_texts(docs, shingle_words=3, min_similarity=0.85)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbors of each one whose id is divisible by 50."""
    vectors = tables.embeddings(spark, data_dir)
    return nearest_neighbors(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents and report removals per document."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    deduplicated = drop_common_lines(docs, min_documents=5, min_length=40)
    digest = sha2(text_or_empty("text"), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return piece_codec.encode_and_decode(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        (length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 25% of the labels held out."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages with payload deduplication, read them back and return their digests."""
    archive_dir = new_scratch_path(spark, "web-archives")
    web_archives.write_archives(
        tables.pages(spark, data_dir), archive_dir, min_revisit_bytes=100
    )
    ranges = web_archives.read_index(spark, archive_dir)
    return web_archives.page_digests(web_archives.read_records(ranges))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and live or example verdict."""
    docs = tables.documents(spark, data_dir)
    scanned = secret_scan.with_spans(
        docs.select("doc_id", "text"), secret_scan.find_secrets(docs)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(count_spans("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", secret_scan.LIVE),
        count_spans("verdict", secret_scan.EXAMPLE),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in 2,048-token training sequences."""
    return sequence_layout(tables.documents(spark, data_dir))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labeled documents, excluding the holdout set."""
    labels = tables.labels(docs.sparkSession, data_dir)
    return toxicity.train_toxicity(docs, labels.filter(~_is_held_out()))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk with its sequence id, offset and token checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(WORD_TOKENIZER), SEQUENCE_LENGTH, end_id=0
    )
    with_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(with_checksums, SEQUENCE_LENGTH)


def load_reference_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference implementation from the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
