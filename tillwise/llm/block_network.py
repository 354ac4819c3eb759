"""A bidirectional LSTM for sequence labelling (based on Leonhardt et al., 2020).

The input for each element is the weighted sum of its feature embeddings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm import ragged

INPUT_SIZE = 16
STATE_SIZE = 16
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
_DIRECTIONS = ("forward", "backward")


class Sequences(NamedTuple):
    """A ragged batch: `lengths` elements per sequence, `feature_counts` features per element."""

    features: np.ndarray
    strengths: np.ndarray
    feature_counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Sequences]) -> Sequences:
        """Concatenate several batches into one."""
        return cls(*map(np.concatenate, zip(*batches, strict=True)))


class BlockNetwork:
    """Feature embeddings, one LSTM per direction, and a logistic output on both hidden states."""

    def __init__(self, feature_count: int) -> None:
        rng = np.random.default_rng(0)
        # Features not seen in training keep a zero embedding, so they have no effect.
        weights = {"vectors": np.zeros((INPUT_SIZE, feature_count))}
        for direction in _DIRECTIONS:
            weights[direction, "input"] = rng.normal(
                0, 0.3, (INPUT_SIZE, 4 * STATE_SIZE)
            )
            weights[direction, "state"] = rng.normal(
                0, 0.1, (STATE_SIZE, 4 * STATE_SIZE)
            )
            weights[direction, "bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], STATE_SIZE)
            weights[direction, "output"] = rng.normal(0, 0.3, STATE_SIZE)
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def log_odds(self, batch: Sequences) -> np.ndarray:
        """Return the log-odds of label 1 for each element."""
        inputs = self._inputs(batch)
        return sum(
            _LSTMPass(self.weights, direction, inputs, batch.lengths).votes
            for direction in _DIRECTIONS
        )

    def slopes(self, batch: Sequences, labels: np.ndarray) -> dict:
        """Compute the gradients of the mean cross-entropy loss. NaN labels contribute nothing."""
        inputs = self._inputs(batch)
        passes = [
            _LSTMPass(self.weights, direction, inputs, batch.lengths)
            for direction in _DIRECTIONS
        ]
        probs = _sigmoid(sum(lstm_pass.votes for lstm_pass in passes))
        logit_grads = np.nan_to_num(probs - labels).astype(inputs.dtype) / len(labels)
        grads = {}
        input_grads = sum(
            lstm_pass.propagate(logit_grads, grads) for lstm_pass in passes
        )
        feature_grads = (
            np.repeat(input_grads.T, batch.feature_counts, axis=1) * batch.strengths
        )
        feature_count = self.weights["vectors"].shape[1]
        grads["vectors"] = np.stack(
            [np.bincount(batch.features, row, feature_count) for row in feature_grads]
        )
        return grads

    def fit(self, batches: Iterable[tuple[Sequences, np.ndarray]], steps: int) -> None:
        """Train with Adam on up to `steps` labelled batches, with linear learning rate decay."""
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, (batch, labels) in zip(range(1, steps + 1), batches, strict=False):
            learning_rate = LEARNING_RATE * (1 - step / (steps + 1))
            for name, grad in self.slopes(batch, labels).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
                denom = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-5
                update = (
                    first_moments[name] / (1 - 0.9**step) / denom
                    + WEIGHT_DECAY * self.weights[name]
                )
                self.weights[name] -= learning_rate * update

    def _inputs(self, batch: Sequences) -> np.ndarray:
        offsets = ragged.lengths_to_offsets(batch.feature_counts)
        weighted_dims = (
            row[batch.features] * batch.strengths for row in self.weights["vectors"]
        )
        return np.column_stack(
            [ragged.sum_segments(values, offsets) for values in weighted_dims]
        )


class _LSTMPass:
    """A single-direction LSTM pass over a batch, caching activations for backpropagation."""

    def __init__(
        self, weights: dict, direction: str, inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._weights, self._way = weights, direction
        self._order, self._steps = ragged.get_time_major_order(
            ragged.lengths_to_offsets(lengths), direction == "backward"
        )
        self._inputs = inputs[self._order]
        self._gates = (
            self._inputs @ weights[direction, "input"] + weights[direction, "bias"]
        )
        buffers = np.zeros((4, len(inputs), STATE_SIZE), inputs.dtype)
        self._states, self._cells, self._old_states, self._old_cells = buffers
        state = cell = np.zeros((len(lengths), STATE_SIZE), inputs.dtype)
        for step in self._steps:
            gates = self._gates[step]
            state = state[: len(gates)]
            cell = cell[: len(gates)]
            self._old_states[step], self._old_cells[step] = state, cell
            gates += state @ weights[direction, "state"]
            gates[:, :-STATE_SIZE] = _sigmoid(gates[:, :-STATE_SIZE])
            gates[:, -STATE_SIZE:] = np.tanh(gates[:, -STATE_SIZE:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = self._cells[step] = forget_gate * cell + input_gate * candidate
            state = self._states[step] = output_gate * np.tanh(cell)
        self.votes = (self._states @ weights[direction, "output"])[
            np.argsort(self._order)
        ]

    def propagate(self, logit_grads: np.ndarray, grads: dict) -> np.ndarray:
        """Backpropagate, storing weight gradients in `grads` and returning the input gradients."""
        weights = self._weights
        direction = self._way
        logit_grads = logit_grads[self._order]
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        cell_tanh = np.tanh(self._cells)
        dstate_dcell = output_gate * (1 - cell_tanh**2)
        gate_grads = np.hstack(
            [
                candidate * input_gate * (1 - input_gate),
                self._old_cells * forget_gate * (1 - forget_gate),
                cell_tanh * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ]
        )
        state_grads = np.outer(logit_grads, weights[direction, "output"])
        next_state_grad = next_cell_grad = state_grads[:0]
        for step in reversed(self._steps):
            state_grad = state_grads[step]
            state_grad[: len(next_state_grad)] += next_state_grad
            cell_grad = state_grad * dstate_dcell[step]
            cell_grad[: len(next_cell_grad)] += next_cell_grad
            gate_grads[step] *= np.concatenate(
                [cell_grad, cell_grad, state_grad, cell_grad], axis=1
            )
            next_state_grad = gate_grads[step] @ weights[direction, "state"].T
            next_cell_grad = cell_grad * forget_gate[step]
        grads[direction, "input"] = self._inputs.T @ gate_grads
        grads[direction, "state"] = self._old_states.T @ gate_grads
        grads[direction, "bias"] = gate_grads.sum(axis=0)
        grads[direction, "output"] = logit_grads @ self._states
        return (gate_grads @ weights[direction, "input"].T)[np.argsort(self._order)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, STATE_SIZE).swapaxes(0, 1)
