"""A multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a contiguous range of feature matrix rows, delimited by ``offsets``. Only bags have
labels.
"""

from typing import NamedTuple

import numpy as np

from cohortscope.llm.arrays import lengths_to_offsets, ranges, lengths_to_row_indices

Weights = dict[str, np.ndarray]

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
BATCH_SIZE = 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.001


class ForwardPass(NamedTuple):
    """Intermediate activations and the per-bag ``score`` from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(n_features: int, seed: int) -> Weights:
    """Initialise random weights that give uniform attention and score every bag 0.5."""
    rng = np.random.default_rng(seed)
    return {
        "encoder": rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "content": rng.normal(0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, ATTENTION_UNITS)),
        "gate": rng.normal(0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, ATTENTION_UNITS)),
        "attention": np.zeros(ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> ForwardPass:
    """Encode the instances, apply attention pooling within each bag, and score the bags."""
    starts = offsets[:-1]
    bag_indices = lengths_to_row_indices(np.diff(offsets))
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, instances, offsets
    )
    bag_indices = lengths_to_row_indices(np.diff(offsets))
    grad_logit = (score - labels) / len(labels)
    weighted_grad = attention * grad_logit[bag_indices]
    grad_attn_logits = weighted_grad * (
        (encoded - pooled[bag_indices]) @ weights["output"]
    )
    grad_product = np.outer(grad_attn_logits, weights["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_via_attn = grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    grad_encoder = (np.outer(weighted_grad, weights["output"]) + grad_via_attn) * (
        1 - encoded**2
    )
    return {
        "encoder": instances.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attn_logits @ (content * gate),
        "output": grad_logit @ pooled,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def train(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Minimise cross-entropy with Adam on random mini-batches of bags, with learning rate decay."""
    weights = init_weights(instances.shape[1], seed)
    rng = np.random.default_rng(seed)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_indices = rng.integers(len(labels), size=BATCH_SIZE)
        bag_sizes = np.diff(offsets)[bag_indices]
        batch = instances[ranges(offsets[bag_indices], bag_sizes)].astype(np.float64)
        lr = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, batch, lengths_to_offsets(bag_sizes), labels[bag_indices]
        ).items():
            if name in ("encoder", "output"):
                grad = grad + WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
