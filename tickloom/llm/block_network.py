"""A bidirectional LSTM for sequence labeling (based on Leonhardt, Anand and Khosla, 2020).

Sequences are packed into one matrix and processed together per time step, so no padding or truncation is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, concat_ranges
from tickloom.llm.learning import Weights, optimize_adam, init_layer_weights, sigmoid

EMBEDDED, HIDDEN = 24, 12
_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BlockNetwork:
    """A dense embedding layer, a BiLSTM, and a logistic output over the embedding and both hidden states."""

    weights: Weights

    @classmethod
    def untrained(cls, input_dim: int, seed: int = 0) -> BlockNetwork:
        """Initialize a network that predicts 0.5 for every input."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": init_layer_weights(rng, input_dim, EMBEDDED),
            "output": np.zeros(EMBEDDED + 2 * HIDDEN, np.float32),
            "bias": np.zeros(1, np.float32),
        }
        for direction in _DIRECTIONS:
            weights[direction] = init_layer_weights(rng, EMBEDDED + HIDDEN, 4 * HIDDEN)
            weights[f"{direction}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
        return cls(weights)

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int = 300,
        batch_size: int = 24,
        seed: int = 0,
    ) -> BlockNetwork:
        """Train on mini-batches of ``batch_size`` full sequences, bucketed by length."""
        network = cls.untrained(inputs.shape[1], seed)
        rng = np.random.default_rng(seed)
        lengths = np.diff(offsets)

        def compute_batch_gradients() -> Weights:
            sampled = rng.integers(len(lengths), size=4 * batch_size)
            sampled = sampled[np.argsort(lengths[sampled])].reshape(4, batch_size)[
                rng.integers(4)
            ]
            rows = concat_ranges(offsets[sampled], lengths[sampled])
            return network.gradients(
                inputs[rows], lengths_to_offsets(lengths[sampled]), labels[rows]
            )

        optimize_adam(
            network.weights,
            compute_batch_gradients,
            steps if len(inputs) else 0,
            rate=0.02,
        )
        return network

    def probabilities(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._output(self._read(inputs, offsets)[0])

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss with full backpropagation through time."""
        features, lstm_passes = self._read(inputs, offsets)
        d_logits = ((self._output(features) - labels) / len(inputs)).astype(np.float32)
        d_embedded, *d_states = np.split(
            np.outer(d_logits, self.weights["output"]), [EMBEDDED, -HIDDEN], axis=1
        )
        gradients = {"output": d_logits @ features, "bias": d_logits.sum(keepdims=True)}
        for direction, lstm_pass, d_state in zip(_DIRECTIONS, lstm_passes, d_states):
            d_gates = lstm_pass.gate_gradients(d_state)
            gradients[direction] = (
                np.hstack([features[:, :EMBEDDED], lstm_pass.state_before]).T @ d_gates
            )
            gradients[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_embedded += d_gates @ self.weights[direction][:EMBEDDED].T
        gradients["embedding"] = inputs.T @ (
            d_embedded * (1 - features[:, :EMBEDDED] ** 2)
        )
        return gradients

    def _read(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[_LstmPass]]:
        embedded = np.tanh(inputs @ self.weights["embedding"])
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        lstm_passes = []
        for direction, start_rows, sign in zip(
            _DIRECTIONS, (offsets[:-1], offsets[1:] - 1), (1, -1)
        ):
            step_rows = [
                start_rows[longest_first[:count]] + sign * step
                for step, count in enumerate(active_counts)
            ]
            w_input, w_recurrent = np.split(self.weights[direction], [EMBEDDED])
            lstm_passes.append(
                _LstmPass(
                    embedded @ w_input + self.weights[f"{direction}_bias"],
                    w_recurrent,
                    step_rows,
                )
            )
        return (
            np.hstack([embedded, *(lstm_pass.state for lstm_pass in lstm_passes)]),
            lstm_passes,
        )

    def _output(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights["output"] + self.weights["bias"])


class _LstmPass:
    """One direction of the LSTM. ``step_rows`` holds the row indices of each time step, longest sequence first.

    The four parts of ``gates`` are the input, forget and output gates and the candidate cell state.
    """

    def __init__(
        self, gates: np.ndarray, w_recurrent: np.ndarray, step_rows: list[np.ndarray]
    ):
        self._gates = gates.reshape(-1, 4, HIDDEN)
        self._recurrent = w_recurrent
        self._steps = step_rows
        self.state, self.state_before, self._memory_before = np.zeros(
            (3, len(gates), HIDDEN), np.float32
        )
        state = cell = np.zeros(
            (len(step_rows[0]) if step_rows else 0, HIDDEN), np.float32
        )
        for rows in step_rows:
            state = state[: len(rows)]
            cell = cell[: len(rows)]
            self.state_before[rows], self._memory_before[rows] = state, cell
            step_gates = self._gates[rows] + (state @ w_recurrent).reshape(
                -1, 4, HIDDEN
            )
            step_gates[:, :3], step_gates[:, 3] = sigmoid(step_gates[:, :3]), np.tanh(
                step_gates[:, 3]
            )
            cell = step_gates[:, 1] * cell + step_gates[:, 0] * step_gates[:, 3]
            state = step_gates[:, 2] * np.tanh(cell)
            self._gates[rows], self.state[rows] = step_gates, state

    def gate_gradients(self, d_states: np.ndarray) -> np.ndarray:
        """Compute gradients of the gate pre-activations from the upstream hidden state gradients."""
        input_gate, forget_gate, output_gate, candidate = self._gates.transpose(1, 0, 2)
        cell_tanh = np.tanh(forget_gate * self._memory_before + input_gate * candidate)
        local_grads = self._gates * (1 - self._gates)
        local_grads[:, 3] = 1 - candidate**2
        local_grads *= np.stack(
            [candidate, self._memory_before, cell_tanh, input_gate], axis=1
        )
        d_state_d_cell = output_gate * (1 - cell_tanh**2)

        d_gates = np.zeros((len(d_states), 4 * HIDDEN), np.float32)
        d_state_next, d_cell_next = np.zeros(
            (2, len(self._steps[0]), HIDDEN), np.float32
        )
        for rows in reversed(self._steps):
            d_state = d_states[rows] + d_state_next[: len(rows)]
            d_cell = d_state * d_state_d_cell[rows] + d_cell_next[: len(rows)]
            upstream_grads = np.hstack([d_cell, d_cell, d_state, d_cell])
            d_gates[rows] = d_step_gates = (
                local_grads[rows].reshape(len(rows), -1) * upstream_grads
            )
            d_state_next[: len(rows)], d_cell_next[: len(rows)] = (
                d_step_gates @ self._recurrent.T,
                d_cell * forget_gate[rows],
            )
        return d_gates
