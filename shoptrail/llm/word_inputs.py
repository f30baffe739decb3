"""Input features for the toxicity model: whole words and their character n-grams.

Each word is wrapped in boundary markers, and its n-grams are all trigrams plus longer prefixes and
suffixes. They let the model generalize to unseen inflections and misspellings. An n-gram is at most
eight bytes long, so its bytes serve directly as a 64-bit key.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import (
    ASCII_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    positions_within_segments,
    to_bytes_and_offsets,
)

SEPARATORS = ASCII_SPACE + b'.,;:!?"()[]{}<>|'

_AFFIX_LENGTHS = (4, 5, 6, 7, 8)
_TRIGRAM_MASK = 0xFFFFFF
_WORDS_PER_CHUNK = 1 << 15

# Minimum gain, measured in uncovered toxic texts, for a feature to be selected as a cue.
_MIN_CUE_GAIN = 2.0

# Remaining weight of a toxic text once cues cover 0, 1, 2 or more of its words.
_COVERAGE_WEIGHTS = np.array([1.0, 0.4, 0.02, 0.0])

# Assumed probability that a text containing an insult is toxic; the rest may only be quoting it.
_INSULT_PRECISION = 0.9

# Number of LSH bands, each of two MinHash values. Texts that match in any band are near-duplicates.
_MINHASH_BANDS = 8


class WordFeatures(NamedTuple):
    """Parallel arrays of word indices and features, given as keys or as vocabulary indices."""

    words: np.ndarray
    values: np.ndarray


def lookup_features(
    words: pa.BinaryArray, vocabulary: np.ndarray
) -> list[WordFeatures]:
    """Return the ``vocabulary`` indices of the words and of their n-grams, dropping unknown keys."""

    def lookup_indices(features: WordFeatures) -> WordFeatures:
        indices = (
            pc.index_in(features.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(indices >= 0)
        return WordFeatures(features.words[matched], indices[matched])

    chunks = [
        list(map(lookup_indices, feature_groups))
        for feature_groups in _iter_feature_key_chunks(words)
    ]
    return [_concat_features(group_chunks) for group_chunks in zip(*chunks)]


def _concat_features(parts: Iterable[WordFeatures]) -> WordFeatures:
    return WordFeatures(*map(np.concatenate, zip(*parts)))


def _iter_feature_key_chunks(
    words: pa.BinaryArray,
) -> Iterator[tuple[WordFeatures, WordFeatures]]:
    for start in range(0, max(len(words), 1), _WORDS_PER_CHUNK):
        feature_groups = _extract_feature_keys(words[start : start + _WORDS_PER_CHUNK])
        yield tuple(
            WordFeatures(start + word_ids, keys) for word_ids, keys in feature_groups
        )


def _extract_feature_keys(words: pa.BinaryArray) -> tuple[WordFeatures, WordFeatures]:
    """Lowercase the words and return their whole-word keys and character n-gram keys."""
    marked_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.cast(pa.string())), ">", ""
    )
    word_bytes = marked_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_ids = np.arange(len(words), dtype=np.int32)
    whole_words = WordFeatures(
        word_ids, np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    )

    data, offsets = to_bytes_and_offsets(marked_words)
    lengths = np.diff(offsets)
    padded = np.pad(data, (0, 8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)
    ngram_word_ids = [np.repeat(word_ids, lengths - 2)]
    keys = [
        uint64_windows[
            offsets[ngram_word_ids[0]] + positions_within_segments(lengths - 2)
        ]
        & _TRIGRAM_MASK
    ]
    for length in _AFFIX_LENGTHS:
        longer_word_ids = word_ids[lengths > length]
        mask = np.uint64(256**length - 1)
        for starts in (offsets[longer_word_ids], offsets[longer_word_ids + 1] - length):
            ngram_word_ids.append(longer_word_ids)
            keys.append(uint64_windows[starts] & mask)
    return whole_words, WordFeatures(
        np.concatenate(ngram_word_ids), np.concatenate(keys)
    )


def scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Add each column ``sources[i]`` to column ``targets[i]`` of a new matrix of ``size`` columns."""
    sources, targets = sources.astype(np.intp), targets.astype(np.intp)
    return np.array(
        [np.bincount(targets, row[sources], size) for row in matrix], matrix.dtype
    )


class Vocabulary(NamedTuple):
    """The feature keys that have an embedding. The first ``cues`` keys are predictive of toxicity."""

    keys: np.ndarray
    cues: int


def build_vocabulary(
    texts: TokenizedTexts, is_toxic: np.ndarray, clean_weight: float, size: int
) -> Vocabulary:
    """Build a vocabulary of toxicity cues followed by the most frequent features.

    A label applies to a whole text but may be caused by only a word or two. Initializing the
    embeddings of such cues separately saves training from having to discover them. Cues are the
    features that best cover the toxic texts, plus words significantly overrepresented in them.
    Near-duplicates count once; otherwise every rare word in a heavily duplicated text would look
    like a cue.

    Args:
        clean_weight: Sampling weight of a clean text relative to a toxic one.
    """
    word_ids, text_ids = _word_text_pairs(
        texts, np.flatnonzero(_first_occurrence_mask(texts, is_toxic))
    )
    toxic_counts = np.bincount(
        word_ids[is_toxic[text_ids]], minlength=len(texts.distinct)
    )
    clean_counts = np.bincount(word_ids, minlength=len(texts.distinct)) - toxic_counts
    keys, support, cost = _sum_by_key(
        texts.distinct, toxic_counts, clean_weight * clean_counts
    )

    # Exclude trigrams as cues, since they are bound to occur in harmless words outside the sample.
    candidates = np.flatnonzero(
        (support - cost >= _MIN_CUE_GAIN) & (keys > _TRIGRAM_MASK)
    )
    candidate_words, feature_ids = _concat_features(
        lookup_features(texts.distinct, keys[candidates])
    )
    repeats = toxic_counts[candidate_words]
    pair_indices = np.repeat(
        lengths_to_offsets(toxic_counts)[candidate_words], repeats
    ) + positions_within_segments(repeats)
    occurrences = WordFeatures(
        np.repeat(candidate_words, repeats),
        np.repeat(feature_ids.astype(np.int64), repeats),
    )
    # Break ties in favor of the longest feature (largest key), which has the fewest false positives.
    adjusted_costs = cost[candidates] + 1 / np.log2(keys[candidates])
    occurrence_text_ids = text_ids[is_toxic[text_ids]][pair_indices]
    cues = candidates[
        _select_covering_features(
            occurrences, occurrence_text_ids, adjusted_costs, size // 8
        )
    ]

    # Insults tend to co-occur, so a few cover the texts containing all the rest. Add the rest too.
    extra_words = _select_discriminative_words(toxic_counts, clean_counts)
    extra_words = extra_words[
        ~np.isin(extra_words, candidate_words[np.isin(candidates[feature_ids], cues)])
    ][: size // 8]
    whole_words, _ = _extract_feature_keys(texts.distinct.take(extra_words))
    cues = np.concatenate(
        [cues, candidates[np.isin(keys[candidates], whole_words.values)]]
    )

    most_frequent = np.argsort(-(support + cost), kind="stable")[:size]
    selected = np.concatenate([cues, most_frequent[~np.isin(most_frequent, cues)]])
    return Vocabulary(keys[selected[:size]], len(cues))


def _word_text_pairs(
    texts: TokenizedTexts, selected_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (word id, text id) pairs of the selected texts, sorted by word id."""
    words_per_text = [
        np.unique(texts.codes[slice(*texts.offsets[text_id : text_id + 2])])
        for text_id in selected_ids
    ]
    word_ids = np.concatenate([texts.codes[:0], *words_per_text])
    text_ids = np.repeat(
        selected_ids.astype(np.int32), [len(words) for words in words_per_text]
    )
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], text_ids[order]


def _first_occurrence_mask(texts: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Flag texts with no earlier near-duplicate in their class, using MinHash on 3-word shingles."""
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=len(texts.distinct), dtype=np.uint64)[texts.codes]
    hashes = np.pad(hashes, (0, 3))
    shingles = hashes[:-2] ^ hashes[1:-1] >> 1 ^ hashes[2:] >> 2
    is_original = np.ones(len(is_toxic), bool)
    for band in rng.integers(2**64, size=(_MINHASH_BANDS, 2), dtype=np.uint64) | 1:
        minhash_a, minhash_b = (
            np.minimum.reduceat(shingles * multiplier, texts.offsets[:-1])
            for multiplier in band
        )
        _, first_indices = np.unique(
            minhash_a ^ minhash_b ^ is_toxic, return_index=True
        )
        is_original &= np.isin(np.arange(len(is_toxic)), first_indices)
    return is_original


def _select_discriminative_words(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Select likely insults by a likelihood-ratio test against the base rate, highest ratio first.

    The ratio must exceed the number of words, to correct for multiple comparisons.
    """
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    if base_rate >= _INSULT_PRECISION:
        return np.empty(0, np.int64)
    log_ratio = toxic_counts * np.log(_INSULT_PRECISION / base_rate)
    log_ratio += clean_counts * np.log((1 - _INSULT_PRECISION) / (1 - base_rate))
    significant = np.flatnonzero(log_ratio > np.log1p(len(log_ratio)))
    return significant[np.argsort(-log_ratio[significant], kind="stable")]


def _sum_by_key(words: pa.BinaryArray, *metrics: np.ndarray) -> list[np.ndarray]:
    """Return the distinct feature keys, followed by each per-word metric summed by key."""

    def aggregate(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return [
            unique_keys,
            *(np.bincount(inverse, weights).astype(np.float32) for weights in values),
        ]

    partial_sums = [
        aggregate(keys, *(metric[word_ids] for metric in metrics))
        for word_ids, keys in map(_concat_features, _iter_feature_key_chunks(words))
    ]
    return aggregate(*map(np.concatenate, zip(*partial_sums)))


def _select_covering_features(
    occurrences: WordFeatures, text_ids: np.ndarray, costs: np.ndarray, limit: int
) -> list[int]:
    """Greedily select the features that occur in the most toxic texts not yet covered.

    Args:
        occurrences: The word and feature of each occurrence, aligned with ``text_ids``.
        costs: Each feature's penalty for also occurring in clean texts.
    """
    word_ids, feature_ids = occurrences
    cover_counts = np.zeros(text_ids.max(initial=0) + 1, np.int64)
    # Split each (feature, text) pair's weight evenly across its words, so the text counts once.
    pairs = np.unique_all(feature_ids * len(cover_counts) + text_ids)
    weights = 1 / pairs.counts[pairs.inverse_indices]
    selected = []
    while len(selected) < limit and len(feature_ids):
        residual_weights = _COVERAGE_WEIGHTS.take(cover_counts, mode="clip")
        gains = (
            np.bincount(feature_ids, weights * residual_weights[text_ids], len(costs))
            - costs
        )
        if gains.max() < _MIN_CUE_GAIN:
            break
        selected.append(gains.argmax())
        np.add.at(cover_counts, text_ids[feature_ids == selected[-1]], 1)
        uncovered = ~np.isin(word_ids, word_ids[feature_ids == selected[-1]])
        word_ids = word_ids[uncovered]
        feature_ids = feature_ids[uncovered]
        text_ids = text_ids[uncovered]
        weights = weights[uncovered]
    return selected
