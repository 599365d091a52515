"""A NumPy bidirectional gated recurrent unit (GRU) network that classifies every byte in a batch of windows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1
_RESET, _UPDATE, _CANDIDATE = range(3)
_GATE_SATURATION = 20.0


class ByteGru(NamedTuple):
    """Network weights or their gradients. Both directions are computed together along an axis of length 2.

    Shapes: ``inputs`` is (gate, direction * symbol, unit), ``recurrent`` is (gate, direction, unit, unit), ``output``
    is (direction, label, unit) and ``bias`` is (label, 1). Windows are (position, window) arrays of bytes or
    ``PADDING``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(n_labels: int, hidden_size: int, rng: np.random.Generator) -> ByteGru:
    """Initialise random weights. Padding saturates the update gate, so it preserves the state and gets no gradient."""
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
    inputs[_UPDATE, PADDING::_VOCAB_SIZE] = _GATE_SATURATION
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    output = rng.normal(0, 0.1, (2, n_labels, hidden_size))
    return ByteGru(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, output, np.zeros((n_labels, 1)))
        )
    )


def predict_label_probabilities(network: ByteGru, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities as a (position, label, window) array, with zeros at padding positions."""
    return _output_probabilities(
        network,
        windows,
        (
            step.state
            for step in _forward_steps(network, _bidirectional_indices(windows))
        ),
    )


def compute_loss_gradients(
    network: ByteGru, windows: np.ndarray, labels: np.ndarray
) -> ByteGru:
    """Compute gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
    input_indices = _bidirectional_indices(windows)
    byte_mask = windows != PADDING
    steps = list(_forward_steps(network, input_indices))
    states = np.stack([step.state for step in steps])
    grad_logits = _output_probabilities(network, windows, iter(states))
    grad_logits[:, labels, np.arange(len(labels))] -= byte_mask
    grad_logits /= byte_mask.sum()
    grad_dir_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_from_output = grad_dir_logits.swapaxes(2, 3) @ network.output

    grad_gate_inputs = np.empty((3, *states.shape), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[0])
    for position, step in reversed(list(enumerate(steps))):
        reset, update, candidate = step.gates
        grad_state = grad_state + grad_from_output[position]
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_update = grad_state * (step.before - candidate) * 2 * update * (1 - update)
        grad_reset = grad_candidate * step.recalled * 2 * reset * (1 - reset)
        grad_gate_inputs[:, position] = grad_projections = np.stack(
            [grad_reset, grad_update, grad_candidate]
        )
        grad_projections[_CANDIDATE] *= reset
        grad_recurrent += step.before.swapaxes(1, 2) @ grad_projections
        grad_state = grad_state * update + (
            grad_projections @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    flat_indices = (
        np.arange(network.inputs.size)
        .reshape(network.inputs.shape)
        .take(input_indices, axis=1)
    )
    grad_inputs = np.bincount(
        flat_indices.ravel(), grad_gate_inputs.ravel(), network.inputs.size
    ).reshape(network.inputs.shape)
    return ByteGru(
        grad_inputs,
        grad_recurrent,
        (grad_dir_logits @ states).sum(axis=0),
        grad_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    n_updates: int,
    batch_size: int = 64,
    seed: int = 0,
) -> ByteGru:
    """Train a network using Adam with linear learning rate decay. Each byte's target is the label of its window."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_updates + 1):
        batch = rng.integers(len(labels), size=batch_size)
        learning_rate = (
            0.03
            * (1 - (step - 1) / n_updates)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = compute_loss_gradients(network, windows[:, batch], labels[batch])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into ``inputs`` for each time step and direction."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _forward_steps(
    network: ByteGru, input_indices: np.ndarray
) -> Iterator[_StepActivations]:
    """Yield the activations of each time step. Gates use ``(1 + tanh(x)) / 2``, which equals ``sigmoid(2 * x)``."""
    state = np.zeros(
        (*input_indices.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_indices in input_indices:
        gates = network.inputs.take(step_indices, axis=1)
        projections = state @ network.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += projections[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * projections[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _StepActivations(prev_state, gates, projections[_CANDIDATE], state)


def _output_probabilities(
    network: ByteGru, windows: np.ndarray, states: Iterator[np.ndarray]
) -> np.ndarray:
    logits = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for position, state in enumerate(states):
        forward, backward = network.output @ state.swapaxes(1, 2)
        logits[position] += forward
        logits[-1 - position] += backward
    logits -= logits.max(axis=1, keepdims=True)
    probabilities = np.exp(logits, out=logits)
    probabilities *= (windows != PADDING)[:, None] / probabilities.sum(
        axis=1, keepdims=True
    )
    return probabilities
