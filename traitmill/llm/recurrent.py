"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Arrays have shape (step, direction, unit, window), so each time step operates on contiguous rows
for a batch of windows, and both directions are computed in the same call. The backward direction
reads the windows in reverse.
"""

from typing import NamedTuple

import numpy as np


class ByteNetwork(NamedTuple):
    """GRU parameters. Gate weights are stacked in the order update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, n_units: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize random weights. The first input is fixed at 1 to provide the gate biases."""
        embedding_dim = 8
        embedding = rng.normal(0, 1, (256, embedding_dim))
        embedding[:, 0] = 1
        weights = (
            embedding,
            rng.normal(0, 0.5 * embedding_dim**-0.5, (2, 3 * n_units, embedding_dim)),
            rng.normal(0, 0.5 * n_units**-0.5, (2, 3 * n_units, n_units)),
            rng.normal(0, 0.1, (2, n_classes, n_units)),
            np.zeros((n_classes, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities (step, class, window) for input bytes (window, step)."""
        states = self._blank_states(windows)
        for step, inputs in enumerate(self._inputs(windows)[1]):
            self._advance(inputs, states[step], out=states[step + 1])
        return self._classify(states[1:])

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Compute the weighted cross-entropy loss and its gradient by backpropagation through time.

        `weights` has shape (window, step).
        """
        byte_ids, inputs = self._inputs(windows)
        states = self._blank_states(windows)
        activations = [
            self._advance(x, states[t], out=states[t + 1]) for t, x in enumerate(inputs)
        ]
        errors = self._classify(states[1:])
        target_idx = slice(None), labels, np.arange(len(labels))
        loss = -float((np.log(errors[target_idx] + 1e-30) * weights.T).sum())
        errors[target_idx] -= 1
        errors *= weights.T[:, None]
        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_outputs = self.output.mT @ d_logits

        n = states.shape[2]
        d_input_proj = np.empty((len(inputs), 2, 3 * n, len(windows)), states.dtype)
        d_state_proj = np.empty_like(d_input_proj)
        dh_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate, gated_proj = activations[step]
            dh = d_outputs[step] + dh_next
            d_candidate_preact = dh * update * (1 - candidate**2)
            d_input_proj[step, :, :n] = (
                dh * (candidate - states[step]) * 2 * update * (1 - update)
            )
            d_input_proj[step, :, n : 2 * n] = (
                d_candidate_preact * gated_proj * 2 * (1 - reset)
            )
            d_input_proj[step, :, 2 * n :] = d_candidate_preact
            d_state_proj[step] = d_input_proj[step]
            d_state_proj[step, :, 2 * n :] *= reset
            dh_next = dh * (1 - update) + self.from_state.mT @ d_state_proj[step]

        d_inputs = self.from_input.mT @ d_input_proj
        d_embedding = np.zeros_like(self.embedding)
        for dim in range(1, d_embedding.shape[1]):
            d_embedding[:, dim] = np.bincount(
                byte_ids.ravel(), d_inputs[:, :, dim].ravel(), 256
            )
        return loss, ByteNetwork(
            d_embedding,
            (d_input_proj @ inputs.mT).sum(axis=0),
            (d_state_proj @ states[:-1].mT).sum(axis=0),
            (d_logits @ states[1:].mT).sum(axis=0),
            errors.sum(axis=(0, 2))[:, None],
        )

    def _inputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_ids = np.stack([windows.T, windows.T[::-1]], axis=1)
        return byte_ids, np.ascontiguousarray(self.embedding.take(byte_ids, axis=0).mT)

    def _blank_states(self, windows: np.ndarray) -> np.ndarray:
        n_windows, n_steps = windows.shape
        states = np.empty(
            (n_steps + 1, 2, self.output.shape[2], n_windows), self.output.dtype
        )
        states[0] = 0
        return states

    def _advance(self, inputs: np.ndarray, state: np.ndarray, out: np.ndarray) -> tuple:
        """Run one GRU step. Gates use sigmoid(2x), computed as (tanh(x) + 1) / 2."""
        n = state.shape[1]
        x_proj = self.from_input @ inputs
        h_proj = self.from_state @ state
        gates = x_proj[:, : 2 * n]
        candidate = x_proj[:, 2 * n :]
        gated_proj = h_proj[:, 2 * n :]
        gates += h_proj[:, : 2 * n]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :n], gates[:, n:]
        gated_proj *= reset
        candidate += gated_proj
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=out)
        out *= update
        out += state
        return update, reset, candidate, gated_proj

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
