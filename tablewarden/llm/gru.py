"""Training and inference for a bidirectional GRU that classifies each byte.

Texts are split into fixed-length windows, so one matrix product computes a time step for a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablewarden.llm.optimizer import Adam

# UTF-8 never uses this byte. Its input weights stay zero, so it leaves a zero state unchanged.
PAD = 0xFF
# Windows per batch: enough to amortize numpy's call overhead, few enough to stay in cache.
INFERENCE_BATCH_SIZE = 1024
MINIBATCH_SIZE = 96

_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, byte, state
    recurrent: np.ndarray  # direction, gate, state, state
    outputs: np.ndarray  # direction, class, state
    bias: np.ndarray  # class


def init_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights, with update gates biased towards retaining the hidden state."""
    inputs = rng.normal(0, 0.3, (2, 3, 256, hidden_size))
    inputs[:, 0] += 1
    inputs[:, :, PAD] = 0
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
    params = (inputs, recurrent, outputs, np.zeros(num_classes))
    return Weights(*(param.astype(np.float32) for param in params))


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows covering all texts, and the source text index of each window."""
    padded = b"".join(text + bytes([PAD]) * (-len(text) % width) for text in texts)
    window_counts = np.array([-(-len(text) // width) for text in texts], dtype=np.int64)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    return np.frombuffer(padded, np.uint8).reshape(-1, width), text_indices


def _compute_hidden_states(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    tokens: np.ndarray,
    tape: list | None,
) -> np.ndarray:
    """Run one direction over ``tokens`` (time, batch), saving activations to ``tape`` for BPTT."""
    states = np.empty((*tokens.shape, input_weights.shape[-1]), input_weights.dtype)
    state = np.zeros_like(states[0])
    for t, step_tokens in enumerate(tokens):
        gates = input_weights.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        # Compute the sigmoid in place using tanh, which can't overflow.
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((state, gates, hidden_proj[2]))
        state = np.subtract(state, candidate, out=states[t])
        state *= update
        state += candidate
    return states


def _forward(
    weights: Weights, tokens: np.ndarray, tapes: Sequence[list | None] = (None, None)
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return probabilities (time, class, batch), zero on padding, and both directions' states."""
    states = [
        _compute_hidden_states(
            weights.inputs[direction],
            weights.recurrent[direction],
            tokens[order],
            tapes[direction],
        )[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    scores = weights.outputs[0] @ states[0].swapaxes(1, 2)
    scores += weights.outputs[1] @ states[1].swapaxes(1, 2)
    scores += weights.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (tokens != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores, states


def label_positions(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted class at each position, and each window's summed probabilities."""
    labels = np.zeros(windows.shape, np.int16)
    prob_sums = np.zeros((len(windows), len(weights.bias)))
    for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
        batch = slice(start, start + INFERENCE_BATCH_SIZE)
        probs, _ = _forward(weights, np.ascontiguousarray(windows[batch].T))
        labels[batch], prob_sums[batch] = probs.argmax(axis=1).T, probs.sum(axis=0).T
    return labels, prob_sums


def loss_and_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over non-padding positions, and its gradient by BPTT."""
    tokens = windows.T
    batch_indices = np.arange(len(windows))
    tapes = ([], [])
    token_mask = tokens != PAD
    grad_logits, states = _forward(weights, tokens, tapes)
    loss = -np.log(grad_logits[:, labels, batch_indices][token_mask] + 1e-30).mean()
    grad_logits[:, labels, batch_indices] -= token_mask
    grad_logits /= token_mask.sum()

    gradient = Weights(*map(np.zeros_like, weights))
    gradient.bias[:] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        gradient.outputs[direction] = (grad_logits @ states[direction]).sum(axis=0)
        grad_states = (grad_logits.swapaxes(1, 2) @ weights.outputs[direction])[order]
        grad_gates, grad_recurrent = _backprop_through_time(
            weights.recurrent[direction], tapes[direction], grad_states
        )
        gradient.recurrent[direction] = grad_recurrent
        unique_bytes, byte_index = np.unique(tokens[order].ravel(), return_inverse=True)
        one_hot = np.eye(len(unique_bytes), dtype=grad_logits.dtype)[byte_index]
        gradient.inputs[direction][:, unique_bytes] = one_hot.T @ grad_gates.reshape(
            3, tokens.size, -1
        )
    gradient.inputs[:, :, PAD] = 0
    return float(loss), gradient


def _backprop_through_time(
    recurrent_weights: np.ndarray, tape: list, grad_states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Backpropagate hidden state gradients to the gate inputs and the recurrent weights."""
    grad_gates = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_hidden = np.zeros_like(grad_states[0])
    for t in reversed(range(len(tape))):
        prev_state, (update, reset, candidate), hidden_proj = tape[t]
        grad_hidden = grad_hidden + grad_states[t]
        grad_candidate = grad_hidden * (1 - update) * (1 - candidate * candidate)
        grad_update = grad_hidden * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_gates[:, t] = grad_proj = np.array(
            [grad_update, grad_reset, grad_candidate]
        )
        grad_proj[2] *= reset
        grad_recurrent += prev_state.T @ grad_proj
        grad_hidden = grad_hidden * update + (
            grad_proj @ recurrent_weights.swapaxes(1, 2)
        ).sum(axis=0)
    return grad_gates, grad_recurrent


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = MINIBATCH_SIZE,
) -> Weights:
    """Train on windows that each have one label, sampling minibatches with a fixed seed."""
    rng = np.random.default_rng(0)
    weights = init_weights(labels.max() + 1, hidden_size, rng)
    optimizer = Adam(weights, rate=0.04, steps=num_steps)
    for _ in range(num_steps):
        batch_indices = rng.integers(len(windows), size=batch_size)
        optimizer.step(
            loss_and_gradient(weights, windows[batch_indices], labels[batch_indices])[1]
        )
    return weights
