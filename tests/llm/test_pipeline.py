"""Tests for the corpus pipeline. All documents, insults and credentials are synthetic."""

import random

import corpus_pipeline
from tests.llm.support import random_words, table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
FOOTER = "This footer is long enough, and common enough, to be boilerplate."


def write_corpus(spark, data_dir, texts, labels):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    bodies = {doc_id: " ".join(random_words(rng, 120)) for doc_id in range(240)}
    texts = {
        doc_id: f"{body} zorp" if doc_id % 6 == 0 else body
        for doc_id, body in bodies.items()
    }
    # Documents 204 and 216 are filtered out as toxic before deduplication, so 205 (a near-duplicate
    # of 204) is retained and 215 keeps the footer.
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(211, 217)}
    texts |= {205: bodies[204], 221: f"{bodies[220]} more", 223: bodies[211], 226: None}
    texts[227] = "log in with password=s3cr3t-value today"
    rows = [*texts.items(), (229, texts[229]), (None, "no id")]
    write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(200)]
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        actual = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(row.n_chars == (row.text and len(row.text)) for row in actual)
        assert all(row.n_lines == row.score == row.row == 7 for row in actual)
        stage_outputs[name] = sorted((row[:2] for row in actual), key=repr)

    expected = sorted((row for row in rows if row[0] is None or row[0] % 6), key=repr)
    assert stage_outputs["toxicity"] == expected
    expected = [
        (doc_id, bodies[doc_id] if doc_id in range(211, 215) else text)
        for doc_id, text in expected
    ]
    assert stage_outputs["line_dedup"] == expected
    expected = [row for row in dict.fromkeys(expected) if row[0] not in (221, 223)]
    assert stage_outputs["near_dedup"] == expected
    redacted = dict(expected) | {227: "log in with password=[SECRET] today"}
    assert stage_outputs["secret_scan"] == list(redacted.items())
    chunks = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == set(redacted)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
