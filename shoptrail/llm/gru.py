"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Inputs have shape (time, feature, window), so that each time step works on contiguous rows. The two
directions are stacked along an extra axis and computed together.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    votes: np.ndarray


def initial_weights(
    input_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize random GRU weights and a zero head, so every window starts with the same logit."""
    weights = {
        "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "head": np.zeros((2, 2, hidden_dim)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the cache, which is complete only if ``learn`` is set.

    The head projects each position's hidden states to an attention score and a per-step logit.
    Pooling these logits is equivalent to classifying the pooled states, but much cheaper.
    """
    seq_len, _, batch_size = inputs.shape
    hidden_dim = weights["recurrent"].shape[2]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_dim, batch_size), inputs.dtype)
    steps = []
    for t in range(seq_len):
        x_proj = weights["input"] @ bidirectional_inputs[t]
        x_proj += weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[t]
        gates = sigmoid(x_proj[:, hidden_dim:] + h_proj[:, hidden_dim:])
        reset = gates[:, :hidden_dim]
        update = gates[:, hidden_dim:]
        candidate = np.tanh(x_proj[:, :hidden_dim] + reset * h_proj[:, :hidden_dim])
        np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
        if learn:
            steps.append((gates, candidate, h_proj[:, :hidden_dim]))

    head_out = weights["head"] @ states[1:]
    scores, step_logits = (head_out[:, 0] + head_out[::-1, 1]).transpose(1, 0, 2)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(
        bidirectional_inputs, states, steps, attention, step_logits
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
    inputs, states, steps, attention, step_logits = cache
    seq_len, hidden_dim = len(steps), states.shape[2]
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    d_head_out = np.stack([d_scores, d_step_logits], axis=1)
    d_head_out = np.stack([d_head_out, d_head_out[::-1]], axis=1)
    d_states = weights["head"].mT @ d_head_out

    d_x_proj = np.empty((seq_len, 2, 3 * hidden_dim, len(d_logits)), states.dtype)
    d_h_proj = np.empty_like(d_x_proj)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(seq_len)):
        gates, candidate, h_proj = steps[t]
        reset = gates[:, :hidden_dim]
        update = gates[:, hidden_dim:]
        d_state += d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = np.hstack([d_candidate * h_proj, d_state * (states[t] - candidate)])
        d_x_proj[t, :, hidden_dim:] = d_h_proj[t, :, hidden_dim:] = (
            d_gates * gates * (1 - gates)
        )
        d_x_proj[t, :, :hidden_dim] = d_candidate
        d_h_proj[t, :, :hidden_dim] = d_candidate * reset
        d_state = d_state * update + weights["recurrent"].mT @ d_h_proj[t]

    gradients = {
        "input": (d_x_proj @ inputs.mT).sum(axis=0),
        "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
        "gate_bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "head": (d_head_out @ states[1:].mT).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_x_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates the weight arrays in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        beta1, beta2 = self._decays
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient * gradient - exp_avg_sq)
            self._weights[name] -= (
                learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
            )
