"""Toxicity scoring using a bidirectional GRU with attention over word and character features.

Each text is split into overlapping windows and gets the maximum window score, so toxic content
counts the same wherever it appears. The model is trained in NumPy on a bounded sample of the
labeled texts, and inference then runs over all texts on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, octet_length, xxhash64

from shoptrail.llm import gru
from shoptrail.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    positions_within_segments,
    release_memory,
    slice_by_bytes,
    split_words,
)
from shoptrail.llm.columns import decodable_text
from shoptrail.llm.word_inputs import (
    SEPARATORS,
    WordFeatures,
    scatter_add,
    build_vocabulary,
    lookup_features,
)
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

# Windows per forward pass, sized so that their hidden states stay in the CPU cache.
_WINDOWS_PER_BATCH = 384


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Attributes:
        max_texts: Maximum number of labeled texts sampled per class.
        max_bytes: Maximum bytes sampled per class. Texts are skipped rather than truncated.
        window: Words per window. Consecutive windows share ``overlap`` words.
        vocabulary: Maximum number of words and character n-grams that get an embedding.
        embedding: Dimension of the word embedding, and of the character embedding.
        hidden: Hidden state size in each direction.
        texts_per_step: Texts per class in each training step.
        windows_per_text: Windows sampled per text in each step to find the highest-scoring one.
            Inference uses all windows, so with too few the model underestimates how high a long
            non-toxic text can score.
    """

    max_texts: int = 3000
    max_bytes: int = 8 << 20
    window: int = 48
    overlap: int = 8
    vocabulary: int = 8192
    embedding: int = 6
    hidden: int = 12
    steps: int = 160
    texts_per_step: int = 24
    windows_per_text: int = 12
    learning_rate: float = 0.03
    embedding_rate: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. It is small and picklable."""

    settings: TrainingConfig
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: gru.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows. Nulls are not allowed."""
        max_logits = [np.empty(0)]
        for chunk in slice_by_bytes(texts):
            words = split_words(chunk, SEPARATORS)
            windows, offsets = _build_windows(words, self.settings)
            vectors = self.embed(self.inputs(words.distinct), len(words.distinct))
            logits = [
                gru.forward(self.weights, _embed_windows(vectors, batch))[0]
                for batch in np.split(
                    windows, range(0, len(windows), _WINDOWS_PER_BATCH)[1:]
                )
            ]
            max_logits.append(np.maximum.reduceat(np.concatenate(logits), offsets[:-1]))
        return gru.sigmoid(np.concatenate(max_logits))

    def inputs(self, words: pa.BinaryArray) -> list[WordFeatures]:
        """Look up the embedding indices of each word's word-level and character-level features."""
        return lookup_features(words, self.vocabulary)

    def embed(self, features: list[WordFeatures], num_words: int) -> np.ndarray:
        """Stack word and character embeddings, one column per word plus a final zero for padding."""
        return np.vstack(
            [
                scatter_add(self.embeddings, feature_ids, word_ids, num_words + 1)
                for word_ids, feature_ids in features
            ]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on texts labeled 1 (toxic) or 0, sampled by a hash of the id.

    The text is the only feature. Null labels, null ids and labels without a document are ignored.
    Duplicate ids and texts count once, and are toxic if any of their labels is 1. With no toxic
    examples, the model gives every text a score near 0.
    """
    valid_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .join(docs.select(col(id_col).alias("id")).distinct(), "id")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = materialize(
        valid_labels, "labels", toxic=count_if(col("label") == 1)
    )
    toxic_fraction = valid_labels.measured["toxic"] / max(valid_labels.rows, 1)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    model = fit(
        *_sample_training_data(texts, valid_labels.frame, settings),
        toxic_fraction,
        settings,
    )
    release_memory()
    return model


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the sampled training texts and a boolean mask of the toxic ones."""
    hashed = labels.withColumn("draw", xxhash64(lit(settings.seed), "id"))
    negatives, positives = (
        hashed.filter(col("label") == label).orderBy("draw").limit(settings.max_texts)
        for label in (0, 1)
    )
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = (
        join_lookup(texts, materialize(negatives.union(positives), "sample"), ["id"])
        .withColumn("text", decodable_text("text"))
        .filter(octet_length("text") <= settings.max_bytes)
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
        .withColumn("bytes_so_far", running_bytes)
        .filter(col("bytes_so_far") <= settings.max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each text, without truncating long texts.

    A null or empty text is scored as one empty window. Rows are scored independently, so duplicates
    and empty input need no special handling. An existing ``score_col`` column is replaced.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream use.
    return docs.withColumn(
        score_col, score.asNondeterministic()(decodable_text(text_col))
    )


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_fraction: float,
    settings: TrainingConfig,
) -> ToxicityModel:
    """Train on in-memory texts, weighting the classes to match a prior of ``toxic_fraction``."""
    rng = np.random.default_rng(settings.seed)
    prior = float(np.clip(toxic_fraction, 1e-4, 1 - 1e-4))
    words = split_words(texts, SEPARATORS)
    release_memory()
    negative_weight = (1 - prior) / prior * is_toxic.sum() / max((~is_toxic).sum(), 1)
    vocabulary, num_cues = build_vocabulary(
        words, is_toxic, negative_weight, settings.vocabulary
    )
    release_memory()
    embeddings = rng.normal(0, 0.01, (settings.embedding, len(vocabulary))).astype(
        np.float32
    )
    embeddings[:, :num_cues] += 1
    weights = gru.initial_weights(2 * settings.embedding, settings.hidden, rng)
    weights["bias"] += np.log(prior / (1 - prior))
    model = ToxicityModel(settings, vocabulary, embeddings, weights)
    if is_toxic.all() or not is_toxic.any():
        return model

    labels = np.repeat(np.float32([0, 1]), settings.texts_per_step)
    sample_weights = np.where(labels, prior, 1 - prior) / settings.texts_per_step
    gru_optimizer = gru.Adam(weights)
    embedding_optimizer = gru.Adam({"embeddings": embeddings})
    for step, bags in enumerate(_training_bags(model, words, is_toxic, num_cues, rng)):
        gradients, d_embeddings = _compute_gradients(
            model, words.distinct, bags, labels, sample_weights
        )
        lr_scale = min(1.0, 2 - 2 * step / settings.steps)
        gru_optimizer.step(gradients, settings.learning_rate * lr_scale)
        embedding_optimizer.step(
            {"embeddings": d_embeddings}, settings.embedding_rate * lr_scale
        )
    return model


def _training_bags(
    model: ToxicityModel,
    words: TokenizedTexts,
    is_toxic: np.ndarray,
    num_cues: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield one batch per step, with a bag of windows for each sampled text, non-toxic texts first.

    Each bag holds the text's window with the most toxicity cues, followed by random windows.
    """
    settings = model.settings
    num_words = len(words.distinct)
    windows, offsets = _build_windows(words, settings)
    has_cue = np.zeros(num_words + 1, bool)
    for word_ids, feature_ids in model.inputs(words.distinct):
        has_cue[word_ids[feature_ids < num_cues]] = True
    cue_counts = has_cue[windows].sum(axis=1)
    class_indices = np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)
    for _ in range(settings.steps):
        bags = []
        for text_index in np.ravel(
            [rng.choice(indices, settings.texts_per_step) for indices in class_indices]
        ):
            start, stop = offsets[text_index : text_index + 2]
            top_window = (
                start + (cue_counts[start:stop] + rng.random(stop - start)).argmax()
            )
            random_windows = np.resize(
                rng.permutation(stop - start), settings.windows_per_text - 1
            )
            bags.append([top_window, *(start + random_windows)])
        yield windows[bags]


def _compute_gradients(
    model: ToxicityModel,
    distinct_words: pa.BinaryArray,
    bags: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[gru.Weights, np.ndarray]:
    """Compute the gradients of the weighted log loss on each bag's highest-scoring window."""
    unique_codes, local_codes = np.unique(
        np.append(bags, len(distinct_words)), return_inverse=True
    )
    windows = local_codes[:-1].reshape(-1, bags.shape[2])
    features = model.inputs(distinct_words.take(unique_codes[:-1]))
    vectors = model.embed(features, len(unique_codes) - 1)
    logits, _ = gru.forward(model.weights, _embed_windows(vectors, windows))
    top_windows = windows[
        np.arange(len(bags)) * bags.shape[1] + logits.reshape(len(bags), -1).argmax(1)
    ]

    logits, trace = gru.forward(
        model.weights, _embed_windows(vectors, top_windows), learn=True
    )
    d_logits = (sample_weights * (gru.sigmoid(logits) - labels)).astype(np.float32)
    gradients, d_sequences = gru.backward(model.weights, trace, d_logits)
    d_positions = d_sequences.transpose(1, 2, 0).reshape(len(vectors), -1)
    d_vectors = scatter_add(
        d_positions, np.arange(top_windows.size), top_windows.ravel(), len(unique_codes)
    )
    d_embeddings = sum(
        scatter_add(d_features, word_ids, feature_ids, len(model.vocabulary))
        for d_features, (word_ids, feature_ids) in zip(np.split(d_vectors, 2), features)
    )
    return gradients, d_embeddings


def _build_windows(
    words: TokenizedTexts, settings: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of word codes and the offset of each text's first window.

    Short windows are padded with the code ``len(words.distinct)``.
    """
    stride = settings.window - settings.overlap
    counts = np.maximum(1, -(-(np.diff(words.offsets) - settings.overlap) // stride))
    starts = np.repeat(words.offsets[:-1], counts) + stride * positions_within_segments(
        counts
    )
    positions = starts[:, None] + np.arange(settings.window)
    positions[positions >= np.repeat(words.offsets[1:], counts)[:, None]] = len(
        words.codes
    )
    return np.append(words.codes, np.int32(len(words.distinct)))[
        positions
    ], lengths_to_offsets(counts)


def _embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Build the GRU input tensor from windows of word codes."""
    return vectors.take(windows.T, axis=1).transpose(1, 0, 2)
