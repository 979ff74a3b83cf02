"""A small bidirectional GRU that classifies every byte of a segment.

Gates and states use the softsign activation, which is much cheaper to compute than tanh.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SEGMENT_BYTES = 128
# Pads the last segment of a text. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF

_UPDATE, _RESET, _CANDIDATE = range(3)
_SEGMENTS_PER_BATCH = 64


def to_segments(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, fixed-length segments and return them with their text indices."""
    segment_counts = [-(-len(text) // SEGMENT_BYTES) for text in texts]
    padding = bytes([PADDING_BYTE])
    data = b"".join(
        text.ljust(n * SEGMENT_BYTES, padding) for text, n in zip(texts, segment_counts)
    )
    segments = np.frombuffer(data, np.uint8).reshape(-1, SEGMENT_BYTES)
    return segments, np.repeat(np.arange(len(texts)), segment_counts)


class ByteGru(NamedTuple):
    """GRU weights. Both directions are stacked along one axis and computed together."""

    inputs: np.ndarray  # axes: gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # axes: gate, direction, unit, unit
    outputs: np.ndarray  # axes: direction, class, unit

    @classmethod
    def initial(cls, num_classes: int, units: int, rng: np.random.Generator) -> ByteGru:
        """Initialize random weights, saturating the update gate so padding preserves the state."""
        shapes = (3, 512, units), (3, 2, units, units), (2, num_classes, units)
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[_UPDATE] += 2
        network.inputs[_UPDATE, [PADDING_BYTE, 256 + PADDING_BYTE]] = 100
        return network

    @classmethod
    def fit(
        cls, segments: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
    ) -> ByteGru:
        """Train with Adam on mini-batches drawn by class-balanced sampling."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        network = cls.initial(len(class_counts), units, rng)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        for step in range(1, steps + 1):
            batch = rng.choice(len(labels), _SEGMENTS_PER_BATCH, p=sample_probs)
            gradients = network.gradients(segments[batch], labels[batch])
            learning_rate = (
                0.05 * (1.05 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return network

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, segment), zeroed on padding."""
        states = np.stack(
            [state for state, *_ in self._steps(_input_indexes(segments))]
        )
        return self._read_out(states) * _non_padding_mask(segments)

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_indices = _input_indexes(segments)
        mask = _non_padding_mask(segments)
        states, gates, candidates, recurrent_terms = map(
            np.stack, zip(*self._steps(input_indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._read_out(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask / mask.sum()
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = d_logits.swapaxes(-1, -2) @ self.outputs

        # Partial derivatives of the state with respect to each gate's input and recurrent terms.
        update = gates[:, _UPDATE]
        reset = gates[:, _RESET]
        d_candidate = (1 - update) * (1 - np.abs(candidates)) ** 2
        d_update = (prev_states - candidates) * _gate_derivative(update)
        d_reset = d_candidate * recurrent_terms * _gate_derivative(reset)
        d_input = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        d_state = 0
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(-1, -2))
        for t in reversed(range(len(input_indices))):
            d_state = d_state + d_state_from_output[t]
            d_input[t] *= d_state
            d_recurrent[t] *= d_state
            d_state = d_state * update[t] + (d_recurrent[t] @ recurrent_transposed).sum(
                axis=0
            )

        input_weight_grads = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, input_weight_grads.shape[-1]):
            terms = d_input[:, gate, ..., unit].ravel()
            input_weight_grads[gate, :, unit] = np.bincount(
                input_indices.ravel(), terms, 512
            )
        recurrent_weight_grads = (
            prev_states.swapaxes(-1, -2)[:, None] @ d_recurrent
        ).sum(axis=0)
        return ByteGru(
            input_weight_grads, recurrent_weight_grads, (d_logits @ states).sum(axis=0)
        )

    def _steps(self, input_indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the state, both gates, the candidate state and its recurrent term per time step."""
        state = np.zeros(
            (*input_indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_indices in input_indices:
            input_term = self.inputs.take(step_indices, axis=1)
            recurrent_term = state @ self.recurrent
            gates = 0.5 + 0.5 * _softsign(
                input_term[:_CANDIDATE] + recurrent_term[:_CANDIDATE]
            )
            candidate = _softsign(
                input_term[_CANDIDATE] + gates[_RESET] * recurrent_term[_CANDIDATE]
            )
            state = candidate + gates[_UPDATE] * (state - candidate)
            yield state, gates, candidate, recurrent_term[_CANDIDATE]

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits_by_direction = self.outputs @ states.swapaxes(-1, -2)
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _input_indexes(segments: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, segment)."""
    forward_indices = segments.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_indices, forward_indices[::-1] + 256], axis=1)
    )


def _non_padding_mask(segments: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(segments.T != PADDING_BYTE)[:, None]
