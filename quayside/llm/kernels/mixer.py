"""Predict text bit by bit with logistic context mixing (Mahoney, 2005).

An event is one byte and the four bytes before it, packed into an integer. For each of the byte's
bits, several predictors look up how often a 0 and a 1 followed a hashed context from that history.
A mixer sums their log-odds with weights selected by a gate, and an adaptive probability map refines
the result. Both the mixer and the map are trained online from their prediction errors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from quayside.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    counts_to_offsets,
    mix64,
    as_signed,
)
from quayside.llm.kernels.text import TextBatch

# The history bytes each predictor uses: the last 0 to 4 bytes, and the two before the last byte.
CONTEXT_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF, 0xFFFF00], np.uint64)

# UTF-8 never uses this byte. It terminates each text and pads the history before a text's start.
_BOUNDARY_BYTE = 0xFF
_HISTORY_BYTES = 4

_BIT_POSITIONS = np.arange(7, -1, -1)
_PRIOR_COUNT = 0.4
_CONFIDENCE_STEPS = np.array([0.5, 2.5, 10, 50, 500], np.float32)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_STEPS) + 1
_NUM_GATES = 8 * _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MIXER_LEARNING_RATE = 0.05
_MAP_INERTIA = 50.0


def extract_events(texts: TextBatch) -> RaggedArray:
    """Return the events of each text: one per byte, plus an end-of-text event."""
    codes = np.insert(texts.codes, texts.bounds[1:], _BOUNDARY_BYTE)
    offsets = counts_to_offsets(texts.sizes + 1)
    packed = np.ndarray(len(codes), ">u8", bytes(7) + codes.tobytes(), strides=(1,))
    event_mask = (1 << 8 * (_HISTORY_BYTES + 1)) - 1
    events = packed.astype(np.uint64) & np.uint64(event_mask)
    for position in range(_HISTORY_BYTES):
        padding_mask = event_mask >> 8 * (position + 1) << 8 * (position + 1)
        events[offsets[:-1][texts.sizes >= position] + position] |= np.uint64(
            padding_mask
        )
    return RaggedArray(events, offsets)


class EventBits:
    """A batch of events expanded to eight bits each, with every predictor's table slot per bit."""

    def __init__(self, events: np.ndarray, table_size: int) -> None:
        with_sentinel = as_signed(events & np.uint64(0xFF))[:, None] | 0x100
        leading_bits = with_sentinel >> (_BIT_POSITIONS + 1)
        contexts = mix64(
            (events >> np.uint64(8))[:, None] & CONTEXT_MASKS,
            np.arange(len(CONTEXT_MASKS)),
        )
        hashes = (
            contexts[:, None, :] + leading_bits.astype(np.uint64)[:, :, None]
        ) * GOLDEN_RATIO_64
        shift = np.uint64(65 - table_size.bit_length())
        self.slots = as_signed(hashes >> shift).reshape(-1, len(CONTEXT_MASKS))
        self.values = (with_sentinel >> _BIT_POSITIONS & 1).ravel()
        self.leading = leading_bits.ravel()
        self.places = np.tile(_BIT_POSITIONS, len(events))

    def add_to(self, table: np.ndarray, counts: np.ndarray) -> None:
        """Add each event's occurrence count to the table's per-slot counters of zeros and ones."""
        flat_indices = 2 * self.slots + self.values[:, None]
        increments = np.repeat(counts.astype(table.dtype), 8 * len(CONTEXT_MASKS))
        np.add.at(table.reshape(-1), flat_indices.ravel(), increments)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _uniform_weights() -> np.ndarray:
    return np.full((_NUM_GATES, len(CONTEXT_MASKS)), 0.25)


def _identity_map() -> np.ndarray:
    return np.tile(_logistic(np.arange(_NUM_KNOTS, dtype=float) - _MAX_LOG_ODDS), 256)


@dataclass
class Mixer:
    """A logistic mixer with ``weights`` per gate and probability map ``knots`` per bit prefix.

    The gate is selected by the bit position and the confidence levels of the two longest contexts.
    """

    weights: np.ndarray = field(default_factory=_uniform_weights)
    knots: np.ndarray = field(default_factory=_identity_map)

    def __post_init__(self) -> None:
        self.weights = self.weights.reshape(_NUM_GATES, len(CONTEXT_MASKS))
        self._squared_gradients = np.ones_like(self.weights)
        self._visits = np.full_like(self.knots, _MAP_INERTIA)

    def code_lengths(self, table: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode each event."""
        bits = EventBits(events, len(table))
        prob_one = _Prediction(self, bits, table[bits.slots]).final
        return (
            -np.log2(np.where(bits.values, prob_one, 1 - prob_one))
            .reshape(-1, 8)
            .sum(axis=1)
        )

    def learn(
        self, table: np.ndarray, events: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Run one training step on weighted events that are already counted in ``table``.

        Each event's own occurrence is subtracted from the counts (leave-one-out) to mimic unseen text.
        """
        bits = EventBits(events, len(table))
        sample_weights = np.repeat(sample_weights, 8)
        own_counts = np.eye(2, dtype=table.dtype)[bits.values][:, None, :]
        prediction = _Prediction(self, bits, table[bits.slots] - own_counts)

        bit_gradients = (
            prediction.inputs
            * (sample_weights * (bits.values - prediction.mixed))[:, None]
        )
        gradient = np.column_stack(
            [
                np.bincount(prediction.gates, column, _NUM_GATES)
                for column in bit_gradients.T
            ]
        )
        self._squared_gradients += gradient**2
        self.weights += (
            _MIXER_LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
        )

        knot_indices = np.concatenate([prediction.knot, prediction.knot + 1])
        knot_weights = np.concatenate(
            [
                sample_weights * (1 - prediction.beyond),
                sample_weights * prediction.beyond,
            ]
        )
        errors = knot_weights * np.tile(bits.values - prediction.refined, 2)
        self._visits += np.bincount(knot_indices, knot_weights, len(self.knots))
        self.knots += np.bincount(knot_indices, errors, len(self.knots)) / self._visits
        np.clip(self.knots, 0, 1, out=self.knots)


class _Prediction:
    """The probability that each bit is 1, with the intermediate values needed for training."""

    def __init__(self, mixer: Mixer, bits: EventBits, counts: np.ndarray) -> None:
        zero_counts = counts[..., 0]
        one_counts = counts[..., 1]
        self.inputs = np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT))
        longest_contexts = slice(_HISTORY_BYTES - 1, _HISTORY_BYTES + 1)
        levels = np.searchsorted(
            _CONFIDENCE_STEPS,
            zero_counts[:, longest_contexts] + one_counts[:, longest_contexts],
        )
        self.gates = (
            bits.places * _NUM_CONFIDENCE_LEVELS + levels[:, 0]
        ) * _NUM_CONFIDENCE_LEVELS + levels[:, 1]
        log_odds = np.einsum("ij,ij->i", mixer.weights[self.gates], self.inputs)
        log_odds = np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        self.mixed = _logistic(log_odds)
        self.beyond, knot_offset = np.modf(log_odds + _MAX_LOG_ODDS)
        self.knot = bits.leading * _NUM_KNOTS + knot_offset.astype(np.int64)
        lower = mixer.knots[self.knot]
        upper = mixer.knots[self.knot + 1]
        self.refined = lower + self.beyond * (upper - lower)
        self.final = (self.mixed + self.refined) / 2
