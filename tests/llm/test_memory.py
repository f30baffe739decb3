"""Tests that working memory is released to the OS. All texts and labels are synthetic."""

import random
import re
from pathlib import Path

import numpy as np

from shoptrail.llm.arrays import release_memory
from shoptrail.llm.toxicity import TrainingConfig, train_toxicity
from tests.llm.support import random_words, table


def resident_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_release_memory_reclaims_fragmented_heap():
    arrays = [np.ones(64 << 10, np.uint8) for _ in range(1600)]
    release_memory()
    rss_before = resident_mb()
    arrays = arrays[::10]
    release_memory()
    assert rss_before - resident_mb() > 70


def test_training_releases_working_memory(spark):
    rng = random.Random(0)
    config = TrainingConfig(steps=2)
    words = random_words(rng, 5000)
    docs = table(
        spark, [(n, " ".join(rng.choices(words, k=2000))) for n in range(1000)]
    )
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    train_toxicity(docs, labels.filter("doc_id < 4"), config)
    release_memory()
    rss_before = resident_mb()
    train_toxicity(docs, labels, config)
    assert resident_mb() - rss_before < 20
