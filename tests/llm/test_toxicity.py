"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import gru
from shoptrail.llm.arrays import split_words
from shoptrail.llm.toxicity import TrainingConfig, fit, score_toxicity, train_toxicity
from shoptrail.llm.word_inputs import SEPARATORS, build_vocabulary, lookup_features
from tests.llm.support import random_words, table

INSULTS = [
    "zorp",
    "blatch",
    *(f"snarg{suffix}" for suffix in ("ed", "er", "ish", "ly", "s", "y")),
]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_corpus(seed, size) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts = []
    toxic_mask = np.arange(size) % 5 == 0
    for is_toxic in toxic_mask:
        words = random_words(rng, rng.randint(3, 300))
        if is_toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    return texts, toxic_mask


def get_cue_flags(
    words: list[str], toxic_texts: list[str], clean_texts: list[str]
) -> list[bool]:
    tokenized = split_words(pa.array(toxic_texts + clean_texts), SEPARATORS)
    toxic_mask = np.repeat([True, False], [len(toxic_texts), len(clean_texts)])
    keys, num_cues = build_vocabulary(
        tokenized, toxic_mask, clean_weight=1.0, size=8192
    )
    word_features, subword_features = lookup_features(
        pa.array(words, pa.binary()), keys[:num_cues]
    )
    return [
        i in word_features.words or i in subword_features.words
        for i in range(len(words))
    ]


@pytest.fixture(scope="module")
def model():
    texts, toxic_mask = make_corpus(0, 600)
    return fit(pa.array(texts), toxic_mask, toxic_mask.mean(), TrainingConfig())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.initial_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 2))
    d_logits = rng.normal(size=2)
    _, trace = gru.forward(weights, inputs, learn=True)
    gradients, d_inputs = gru.backward(weights, trace, d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = gru.forward(weights, inputs)[0] @ d_logits
            values[index] += 1e-7
            after = gru.forward(weights, inputs)[0] @ d_logits
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx((after - before) / 1e-7, abs=1e-5)


def test_classifies_held_out_texts_accurately(model):
    texts, toxic_mask = make_corpus(1, 400)
    assert np.mean((model.score(pa.array(texts)) >= 0.3) == toxic_mask) >= 0.99


def test_detects_insult_at_any_position(model):
    words = random_words(random.Random(2), 130)
    texts = [
        " ".join([*words[:position], "zorp", *words[position:]])
        for position in range(131)
    ]
    texts += [" ".join([*words[:position], "zorp"]) for position in range(131)]
    assert model.score(pa.array(texts)).min() >= 0.3


def test_subword_features_generalize_to_unseen_word_forms(model):
    assert model.score(pa.array(["bade (SNARGISM)! figo", "Blatch."])).min() >= 0.3


def test_learns_insult_that_only_cooccurs_with_more_frequent_insults():
    rng = random.Random(5)
    clean = [" ".join(random_words(rng, 40)) for _ in range(200)]
    toxic = [" ".join([*random_words(rng, 40), "zorp blatch quux"]) for _ in range(20)]
    toxic[:10] = [f"{text} wryx" for text in toxic[:10]]
    assert get_cue_flags(["zorp", "wryx"], toxic, clean) == [True, True]


def test_rare_word_in_near_duplicate_toxic_texts_is_not_a_cue():
    rng = random.Random(6)
    clean = [" ".join(random_words(rng, 40)) for _ in range(200)]
    toxic = [" ".join([*random_words(rng, 40), "zorp"]) for _ in range(20)]
    toxic += [f"{clean[0]} wryx zorp {clean[1]} {i}" for i in range(100)]
    assert get_cue_flags(["zorp", "wryx"], toxic, clean) == [True, False]


def test_benign_word_uppercased_in_toxic_texts_is_not_a_cue():
    rng = random.Random(7)
    clean = [" ".join([*random_words(rng, 40), "you"]) for _ in range(200)]
    toxic = [" ".join([*random_words(rng, 40), "YOU zorp"]) for _ in range(20)]
    assert get_cue_flags(["zorp", "you"], toxic, clean) == [True, False]


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts, toxic_mask = make_corpus(3, 400)
    train_rows = [*enumerate(texts), (0, texts[0]), (400, None), (None, "zorp")]
    labels = [
        *enumerate(map(int, toxic_mask)),
        (0, 0),
        (1, None),
        (400, 0),
        (999, 1),
        (None, 0),
    ]
    config = TrainingConfig(max_texts=200)
    model = train_toxicity(
        table(spark, train_rows), table(spark, labels, LABELS_SCHEMA), config
    )

    long_text = " ".join(random_words(random.Random(4), 200_000))
    cases = [
        (0, None),
        (0, ""),
        (0, "..."),
        (0, long_text),
        (1, f"{long_text} zorp"),
        *[(1, "zorp")] * 2,
    ]
    scored = (
        score_toxicity(table(spark, cases), model).select("doc_id", "score").collect()
    )
    assert [int(0.3 <= score <= 1) for _, score in scored] == [
        label for label, _ in cases
    ]
    assert scored[0].score == pytest.approx(scored[1].score)


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = train_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.score(pa.array(["zorp", ""])).max() < 0.01
    assert score_toxicity(table(spark, []), model).collect() == []
