"""A byte-level bidirectional GRU for sequence labelling.

The input is a batch of *windows*: a time-major byte array of shape (position, window). Short windows
are right-padded with ``PAD_BYTE``, which never occurs in UTF-8 and does not affect predictions.
"""

from collections.abc import Iterator

import numpy as np

from railgap.llm.learning import Adam, softmax

PAD_BYTE = 0xFF


class _GRULayer:
    """A single GRU layer. Axis 0 of its cell weights indexes the update gate, reset gate and candidate."""

    def __init__(self, hidden: int, labels: int, rng: np.random.Generator, dtype: type):
        self.inputs = rng.normal(0, 0.1, (3, 256, hidden)).astype(dtype)
        # Bias the update gates towards 0 by varying amounts, so the units cover a range of time scales.
        self.inputs[0] -= np.linspace(0, 1.5, hidden, dtype=dtype)
        self.inputs[:, PAD_BYTE] = 0
        self.recurrent = rng.normal(0, 0.5 / hidden**0.5, (3, hidden, hidden)).astype(
            dtype
        )
        self.outputs = rng.normal(0, 1 / hidden**0.5, (labels, hidden)).astype(dtype)

    def run(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hidden state, the three activations and the candidate's recurrent term per position."""
        state = np.zeros(
            (windows.shape[1], self.recurrent.shape[1]), self.recurrent.dtype
        )
        for input_bytes in windows:
            activations = self.inputs.take(input_bytes, axis=1)
            recurrent_terms = state @ self.recurrent
            gates, (update, reset, candidate) = activations[:2], activations
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since tanh is much faster than exp.
            gates += recurrent_terms[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += reset * recurrent_terms[2]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= update
            state = np.add(state, delta, out=delta)
            yield state, activations, recurrent_terms[2]

    def gradients(
        self, windows: np.ndarray, cache: list[tuple], grad_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate ``grad_logits`` through time, using the ``cache`` from the forward pass."""
        states, activations, recurrent_terms = map(np.stack, zip(*cache))
        update, reset, candidate = activations.swapaxes(0, 1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        grad_candidate = update * (1 - candidate**2)
        grad_update = (candidate - prev_states) * 2 * update * (1 - update)
        grad_reset = grad_candidate * recurrent_terms * 2 * reset * (1 - reset)
        grad_recurrent = np.stack([grad_update, grad_reset, grad_candidate * reset])

        grad_states = grad_logits.swapaxes(1, 2) @ self.outputs
        recurrent_transposed = self.recurrent.swapaxes(1, 2)
        for position in range(len(windows) - 1, -1, -1):
            grad_recurrent[:, position] *= grad_states[position]
            if position:
                grad_prev_state = (
                    grad_recurrent[:, position] @ recurrent_transposed
                ).sum(axis=0)
                grad_states[position - 1] += grad_prev_state + grad_states[position] * (
                    1 - update[position]
                )

        hidden = states.shape[-1]
        grad_inputs = np.stack(
            [*grad_recurrent[:2], grad_states * grad_candidate]
        ).reshape(3, -1)
        flat_indices = (
            windows.reshape(-1, 1).astype(np.intp) * hidden + np.arange(hidden)
        ).ravel()
        grad_input_weights = np.stack(
            [np.bincount(flat_indices, grad, 256 * hidden) for grad in grad_inputs]
        ).reshape(3, 256, hidden)
        grad_input_weights[:, PAD_BYTE] = 0
        grad_recurrent_weights = prev_states.reshape(
            -1, hidden
        ).T @ grad_recurrent.reshape(3, -1, hidden)
        return [
            grad_input_weights,
            grad_recurrent_weights,
            (grad_logits @ states).sum(axis=0),
        ]


class ByteGRU:
    def __init__(
        self, labels: int, hidden: int, seed: int = 0, dtype: type = np.float32
    ):
        self._chance = np.random.default_rng(seed)
        self._layers = [
            (_GRULayer(hidden, labels, self._chance, dtype), slice(None, None, stride))
            for stride in (1, -1)
        ]

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            weight
            for layer, _ in self._layers
            for weight in (layer.inputs, layer.recurrent, layer.outputs)
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with 0 at padded positions."""
        return self._predict(
            windows,
            [layer.run(windows[direction]) for layer, direction in self._layers],
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy loss. Each position's target is its window's label."""
        caches = [
            list(layer.run(windows[direction])) for layer, direction in self._layers
        ]
        grad_logits, valid_mask = self._predict(windows, caches), windows != PAD_BYTE
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(1, int(valid_mask.sum()))
        return [
            gradient
            for (layer, direction), cache in zip(self._layers, caches)
            for gradient in layer.gradients(
                windows[direction], cache, grad_logits[direction]
            )
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 48,
        learning_rate: float = 0.05,
    ) -> None:
        """Train on random mini-batches with class-balanced sampling."""
        optimizer = Adam(self.weights, learning_rate, steps)
        sample_weights = 1 / np.bincount(labels)[labels]
        for batch_idx in self._chance.choice(
            len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
        ):
            optimizer.step(self.gradients(windows[:, batch_idx], labels[batch_idx]))

    def _predict(self, windows: np.ndarray, layer_outputs: list) -> np.ndarray:
        output_weights = self._layers[0][0].outputs
        logits = np.zeros(
            (len(windows), len(output_weights), windows.shape[1]), output_weights.dtype
        )
        for (layer, direction), steps in zip(self._layers, layer_outputs):
            for step_logits, (state, _, _) in zip(logits[direction], steps):
                step_logits += layer.outputs @ state.T
        for step_logits, input_bytes in zip(logits, windows):
            np.multiply(
                softmax(step_logits, axis=0), input_bytes != PAD_BYTE, out=step_logits
            )
        return logits
