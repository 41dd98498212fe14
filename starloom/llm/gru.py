"""A small bidirectional gated recurrent unit (GRU) network that labels every byte in a window.

Arrays have shape (time, direction, unit, window), so each gate is a contiguous block and both
directions are computed in a single NumPy call.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Token ID used to pad a window past the end of its text.
PADDING = 256


@dataclass(frozen=True)
class ByteTagger:
    """Bidirectional GRU weights. Gates are stacked in the order update, reset, candidate."""

    embedding: np.ndarray  # (token, feature)
    from_input: np.ndarray  # (direction, gate unit, feature)
    from_state: np.ndarray  # (direction, gate unit, unit)
    to_label: np.ndarray  # (direction, label, unit)
    label_bias: np.ndarray  # (label, 1)

    @classmethod
    def random(
        cls, n_labels: int, units: int, embedding_dim: int, rng: np.random.Generator
    ):
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            sample_normal(0.3, PADDING + 1, embedding_dim),
            sample_normal(embedding_dim**-0.5, 2, 3 * units, embedding_dim),
            sample_normal(units**-0.5, 2, 3 * units, units),
            sample_normal(units**-0.5, 2, n_labels, units),
            sample_normal(0, n_labels, 1),
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_label,
            self.label_bias,
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Map tokens of shape (time, window) to probabilities of shape (time, label, window)."""
        state = self._initial_state(tokens)
        direction_logits = np.empty(
            (len(tokens), 2, len(self.label_bias), tokens.shape[1]), state.dtype
        )
        for t, token_pair in enumerate(_stack_bidirectional(tokens)):
            state, *_ = self._step(self.embedding.take(token_pair, axis=0), state)
            np.matmul(self.to_label, state, out=direction_logits[t])
        return self._softmax(direction_logits)

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the mean cross-entropy loss through time, ignoring padded positions."""
        token_pairs = _stack_bidirectional(tokens)
        inputs = self.embedding.take(token_pairs, axis=0)
        states = [self._initial_state(tokens)]
        activations = []
        for features in inputs:
            state, *step_activations = self._step(features, states[-1])
            states.append(state)
            activations.append(step_activations)
        states = np.stack(states)

        d_logits = self._softmax(self.to_label @ states[1:])
        d_logits[:, labels, np.arange(len(labels))] -= 1
        loss_mask = tokens != PADDING
        d_logits *= loss_mask[:, None] / loss_mask.sum()
        d_direction_logits = _stack_bidirectional(d_logits)
        d_input_proj, d_hidden_proj = self._unroll(
            self.to_label.mT @ d_direction_logits, states, activations
        )

        d_inputs = (d_input_proj.mT @ self.from_input).reshape(token_pairs.size, -1)
        d_embedding = [
            np.bincount(token_pairs.ravel(), column, PADDING + 1)
            for column in d_inputs.T
        ]
        return (
            np.column_stack(d_embedding).astype(states.dtype),
            (d_input_proj @ inputs).sum(0),
            (d_hidden_proj @ states[:-1].mT).sum(0),
            (d_direction_logits @ states[1:].mT).sum(0),
            d_logits.sum((0, 2))[:, None],
        )

    def _unroll(self, d_states: np.ndarray, states: np.ndarray, activations: list):
        """Compute gradients of the input and hidden projections by iterating backwards in time."""
        d_input_proj = []
        d_hidden_proj = []
        d_recurrent = 0
        for t in reversed(range(len(activations))):
            update, reset, candidate, hidden_proj = activations[t]
            d_state = d_states[t] + d_recurrent
            d_new = d_state * (1 - update)
            d_candidate = d_new * (1 - candidate * candidate)
            d_update = d_new * update * (states[t] - candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_recurrent = d_state * update + self.from_state.mT @ d_hidden_proj[-1]
        return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])

    def _initial_state(self, tokens: np.ndarray) -> np.ndarray:
        return np.zeros(
            (2, self.from_state.shape[2], tokens.shape[1]), self.from_state.dtype
        )

    def _step(self, features: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        units = state.shape[1]
        input_proj = self.from_input @ features.mT
        hidden_proj = self.from_state @ state
        # Compute the sigmoid in place via tanh, which is faster and avoids temporary arrays.
        gates = input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update = gates[:, :units]
        reset = gates[:, units:]
        hidden_proj = hidden_proj[:, 2 * units :]
        candidate = reset * hidden_proj
        candidate += input_proj[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state, update, reset, candidate, hidden_proj

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1]
        logits += self.label_bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def train(
    tagger: ByteTagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Run one Adam step with gradient clipping per ``(tokens, labels)`` batch and learning rate."""
    first_moments = [np.zeros_like(weight) for weight in tagger.weights]
    second_moments = [np.zeros_like(weight) for weight in tagger.weights]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        gradients = tagger.gradients(*batch)
        clip_divisor = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        for weight, gradient, m, v in zip(
            tagger.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
