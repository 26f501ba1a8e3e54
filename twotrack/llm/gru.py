"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The model outputs one logit per window of words. A batch consists of an ``inputs`` matrix with one row per word, and
``windows`` of shape (steps, batch) holding row indices into it. Short windows are right-padded with ``PADDING``.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

PADDING = -1
_DIRECTIONS = (slice(None), slice(None, None, -1))
_CLOSED_GATE_LOGIT = -1e4


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. GRU weights are indexed by direction, then by gate: update, reset and candidate."""
    shapes = {
        "input": (2, 3, n_inputs, n_hidden),
        "recurrent": (2, 3, n_hidden, n_hidden),
        "attention": (2, n_hidden, n_hidden // 2),
        "context": (n_hidden // 2, 1),
        "output": (2, n_hidden, 1),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-2]), shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3, 1, n_hidden)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """Forward pass that computes ``logits`` for one batch. Set ``training`` to enable ``gradients``."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        windows: np.ndarray,
        training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._windows = windows
        self._tapes: tuple[list, list] | None = ([], []) if training else None
        n_hidden = weights["recurrent"].shape[-1]
        states = np.empty((2, *windows.shape, n_hidden), inputs.dtype)
        # Append a column of ones for the biases and a row for the padding token, which closes the update gate.
        padded_inputs = np.pad(inputs, (0, 1), constant_values=1)
        for direction, order in enumerate(_DIRECTIONS):
            self._run(
                direction, padded_inputs, windows[order], states[direction, order]
            )
        self._states = states.reshape(2, -1, n_hidden)

        self._keys = np.tanh(np.add(*self._states @ weights["attention"]))
        scores = np.where(
            windows == PADDING,
            _CLOSED_GATE_LOGIT,
            (self._keys @ weights["context"]).reshape(windows.shape),
        )
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._votes = (
            (self._states @ weights["output"]).sum(axis=0).reshape(windows.shape)
        )
        self.logits = (self.attention * self._votes).sum(axis=0) + weights["bias"]

    def _run(
        self,
        direction: int,
        padded_inputs: np.ndarray,
        windows: np.ndarray,
        states: np.ndarray,
    ) -> None:
        projected = padded_inputs @ np.hstack(
            [self._weights["input"][direction], self._weights["gate_bias"][direction]]
        )
        projected[0, PADDING] = _CLOSED_GATE_LOGIT
        state = np.zeros_like(states[0])
        for word_indices, next_state in zip(windows, states):
            gates = projected.take(word_indices, axis=1)
            hidden_proj = state @ self._weights["recurrent"][direction]
            gates[:2] += hidden_proj[:2]
            update, reset = sigmoid(gates[:2])
            gates[2] += reset * hidden_proj[2]
            candidate = np.tanh(gates[2], out=gates[2])
            if self._tapes:
                self._tapes[direction].append(
                    (state, update, reset, candidate, hidden_proj[2])
                )
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            state = next_state

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the gradients with respect to the weights and ``inputs``."""
        weights, states = self._weights, self._states
        d_step_logits = self.attention * d_logits
        d_scores = (
            d_step_logits * (self._votes - self.logits + weights["bias"])
        ).reshape(-1, 1)
        d_step_logits = d_step_logits.reshape(-1, 1)
        d_keys = d_scores @ weights["context"].T * (1 - self._keys**2)
        d_states = (
            d_keys @ weights["attention"].mT + d_step_logits @ weights["output"].mT
        )
        d_recurrent, d_gates = map(
            np.stack,
            zip(
                *(
                    self._unroll(direction, d_states[direction])
                    for direction in range(2)
                )
            ),
        )

        word_indices = self._windows.ravel()
        d_inputs = np.zeros_like(self._inputs)
        np.add.at(
            d_inputs, word_indices, (d_gates @ weights["input"].mT).sum(axis=(0, 1))
        )
        gradients = {
            "input": self._inputs[word_indices].T @ d_gates,
            "recurrent": d_recurrent,
            "attention": states.mT @ d_keys,
            "context": self._keys.T @ d_scores,
            "output": states.mT @ d_step_logits,
            "gate_bias": d_gates.sum(axis=2, keepdims=True),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs

    def _unroll(
        self, direction: int, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time in one direction, returning the recurrent weight and gate input gradients."""
        recurrent = self._weights["recurrent"][direction]
        order = _DIRECTIONS[direction]
        d_states = d_states.reshape(*self._windows.shape, -1)[order]
        d_recurrent = np.zeros_like(recurrent)
        d_gates = np.empty((3, *d_states.shape), d_states.dtype)
        d_state = np.zeros_like(d_states[0])
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(self._tapes[direction]))
        ):
            d_state = d_state + d_states[step]
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ recurrent.mT).sum(
                axis=0
            )
        return d_recurrent, d_gates[:, order].reshape(3, self._windows.size, -1)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay. Updates ``weights`` in place."""

    def __init__(self, weights: Weights, decay: float) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
