"""Numerical routines for a context-mixing model that predicts text bit by bit (Mahoney 2005).

An *event* is a byte and its preceding bytes, packed into one integer with the current byte in the
low bits. Every stage except the final per-document one depends only on the event, so it is
computed once per distinct event.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from windrow.llm.arrays import GOLDEN_RATIO_64

# Additive smoothing for the zero and one counts of every context.
PRIOR = 0.3
# Number of log2 buckets of the longest context's count that the mixer's gate distinguishes.
CONFIDENCE_LEVELS = 9
EVENTS_PER_UPDATE = 256
EVENTS_PER_CHUNK = 2048
MIXER_LEARNING_RATE = 0.05
BYTES_PER_REFINEMENT = 512
SCALE_LEARNING_RATE = 0.02
BIAS_LEARNING_RATE = 0.3
# Gradients for typical text are well below this, so they cause only small refiner updates.
REFINER_DAMPING = 100.0
MAX_LOGIT = 16.0
# Quantization step for mixed logits, which are stored as one byte each.
LOGIT_STEP = MAX_LOGIT / 127

_BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.uint64)
# For each byte value and bit position: a leading 1, then the bits up to and including that one.
_PREFIXES = np.arange(256, 512)[:, None] >> np.arange(7, -1, -1)
# Dequantization table that maps each byte of a mixed prediction to its logit.
_LOGITS = np.arange(256, dtype=np.uint8).view(np.int8) * np.float32(LOGIT_STEP)


@dataclass(frozen=True)
class Contexts:
    """Defines one predictor per order, the number of preceding bytes in its context.

    A bit's context also includes the preceding bits of its own byte. Short contexts are hashed
    into per-predictor tables of at most 2 ** ``table_bits`` slots. The longest context is hashed
    to a bucket and counted exactly, so that predictor grows with the corpus.
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    table_bits: int = 21

    def __post_init__(self) -> None:
        if not self.orders or not all(0 <= order <= 6 for order in self.orders):
            raise ValueError(f"orders must lie between 0 and 6, not {self.orders}")

    @property
    def event_bytes(self) -> int:
        """Number of bytes in an event."""
        return max(self.orders) + 1

    @property
    def short_orders(self) -> list[int]:
        """All orders except the longest."""
        return sorted(self.orders)[:-1]

    def n_slots(self, order: int) -> int:
        """Return the hash table size for ``order``."""
        return 1 << min(self.table_bits, 8 * order + 10)

    def slots(self, events: np.ndarray, order: int) -> np.ndarray:
        """Return the slot in the ``order`` table for each of the eight bits of each event."""
        sentinel_bit = 1 << 8 * (order + 1)
        contexts = (events & sentinel_bit - 1 | sentinel_bit)[
            :, None
        ] >> _BIT_SHIFTS + 1
        contexts *= GOLDEN_RATIO_64
        contexts >>= 65 - self.n_slots(order).bit_length()
        return contexts.view(np.int64)

    def count_bits(
        self, events: np.ndarray, counts: np.ndarray, order: int
    ) -> np.ndarray:
        """Count the zeros and ones in each slot, weighting ``events`` by ``counts``."""
        table = np.zeros(2 * self.n_slots(order), np.int64)
        for chunk in _fixed_size_slices(len(events)):
            indices = 2 * self.slots(events[chunk], order) + _unpack_event_bits(
                events[chunk]
            )
            np.add.at(table, indices.ravel(), np.repeat(counts[chunk], 8))
        return table.reshape(-1, 2)

    def initial_weights(self) -> np.ndarray:
        """Return uniform predictor weights for every gate."""
        n_inputs = len(self.orders)
        return np.full(
            (8 * (n_inputs + CONFIDENCE_LEVELS), n_inputs), 1 / n_inputs, np.float32
        )

    def initial_state(self) -> np.ndarray:
        """Return the initial AdaGrad state: the weights and their sums of squared gradients."""
        weights = self.initial_weights()
        return np.stack([weights, np.full_like(weights, 1e-6)])


def log_counts(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log counts as float16, the compact format stored in the tables."""
    return np.log(counts + PRIOR).astype(np.float16)


class Mixer:
    """Mixes the predictors with gated weights, for a subset of the longest contexts.

    ``events`` holds all training events in those contexts, sorted and distinct, and ``counts``
    their frequencies. ``tables`` holds the corpus-wide `log_counts` of the short orders.
    """

    def __init__(
        self,
        contexts: Contexts,
        tables: list[np.ndarray],
        events: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self._contexts, self._tables = contexts, tables
        self._events = events[counts > 0]
        self._counts = counts[counts > 0]
        self._counted_before = np.concatenate([[0], np.cumsum(self._counts)])

    def learn(self, state: np.ndarray) -> np.ndarray:
        """Run one online pass and return the updated ``state`` (see `Contexts.initial_state`).

        Each event is predicted from leave-one-out counts. Otherwise the mixer would overfit to
        contexts whose only observation is the event being predicted.
        """
        repeats = np.ceil(self._counts / self._counts.mean()).astype(np.int64)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(repeats)), repeats)
        )
        weights, squared_grad_sum = state.copy()
        for chunk in _fixed_size_slices(len(shuffled_indices), EVENTS_PER_UPDATE):
            batch_indices = shuffled_indices[chunk]
            inputs, gates = self._predict(self._events[batch_indices], taken_out=1)
            sample_weights = self._counts[batch_indices] / repeats[batch_indices]
            errors = sample_weights[:, None] / (
                1 + np.exp(_mix_logits(inputs, weights[gates]))
            )
            terms = (errors[:, :, None] * inputs).reshape(gates.size, -1).T
            gradient = np.column_stack(
                [np.bincount(gates.ravel(), t, len(weights)) for t in terms]
            )
            squared_grad_sum += np.square(gradient)
            weights += MIXER_LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return np.stack([weights, squared_grad_sum])

    def log_odds(self, events: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the mixed logit for each bit of each event, in units of `LOGIT_STEP`."""
        quantized_logits = np.empty((len(events), 8), np.int8)
        for chunk in _fixed_size_slices(len(events)):
            inputs, gates = self._predict(events[chunk], taken_out=0)
            quantized_logits[chunk] = np.rint(
                _mix_logits(inputs, weights[gates]) / LOGIT_STEP
            )
        return quantized_logits

    def _predict(
        self, events: np.ndarray, taken_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-predictor logits and the gate index for each bit of each event.

        The gate depends on the bit position, the number of short contexts seen in training, and
        the count of the longest context.
        """
        counts = np.stack(
            [*self._short_counts(events), self._longest_counts(events)], axis=-1
        )
        zeros = counts[:, :, 0]
        ones = counts[:, :, 1]
        is_one = _unpack_event_bits(events)[:, :, None]
        n_matching = np.maximum(np.where(is_one, ones, zeros) - taken_out, 0)
        n_opposite = np.where(is_one, zeros, ones)
        n_total = n_matching + n_opposite
        confidence = np.minimum(np.frexp(n_total[:, :, -1])[1], CONFIDENCE_LEVELS)
        gates = 8 * (
            np.count_nonzero(n_total[:, :, :-1], axis=2) + confidence
        ) + np.arange(8)
        return np.log(n_matching + PRIOR) - np.log(n_opposite + PRIOR), gates

    def _short_counts(self, events: np.ndarray) -> list[np.ndarray]:
        slots_by_order = (
            self._contexts.slots(events, order) for order in self._contexts.short_orders
        )
        log_values = (
            table.take(slots, axis=0)
            for table, slots in zip(self._tables, slots_by_order)
        )
        return [
            np.rint(np.exp(values, dtype=np.float32) - PRIOR) for values in log_values
        ]

    def _longest_counts(self, events: np.ndarray) -> np.ndarray:
        """Look up exact bit counts. A context's sorted events are contiguous: zeros, then ones."""
        lower_bounds = events[:, None] >> _BIT_SHIFTS + 1 << _BIT_SHIFTS + 1
        boundaries = lower_bounds[:, :, None] + (
            np.arange(3, dtype=np.uint64) << _BIT_SHIFTS[:, None]
        )
        cumulative_counts = self._counted_before[
            np.searchsorted(self._events, boundaries)
        ]
        return np.diff(cumulative_counts).astype(np.float32)


class Refiner:
    """The final stage, which adapts online to one text and accumulates its log loss in ``bits``.

    Applies a learned scale to the mixer's logits, plus a bias keyed on the byte's preceding bits.
    It starts as the identity transform and updates on each chunk after predicting it.
    """

    def __init__(self) -> None:
        self.bits = 0.0
        self._trust = 1.0
        self._biases = np.zeros(512, np.float32)

    def read(self, text_bytes: np.ndarray, log_odds: np.ndarray) -> None:
        """Score the next bytes from their `Mixer.log_odds`, then update the scale and biases."""
        prefixes = _PREFIXES.take(text_bytes, axis=0).ravel()
        quantized_logits = log_odds.ravel()
        # exp and log dominate the cost, so apply exp to lookup tables and log to products.
        mixer_odds = _odds_against(self._trust * _LOGITS).take(
            quantized_logits.view(np.uint8)
        )
        odds_against = mixer_odds * _odds_against(self._biases).take(prefixes)
        inverse_probs = 1 + odds_against
        self.bits += float(
            np.log2(inverse_probs.reshape(8, -1).prod(axis=0, dtype=np.float64)).sum()
        )

        errors = odds_against / inverse_probs
        bias_gradients = np.bincount(prefixes, errors, len(self._biases))
        self._trust += SCALE_LEARNING_RATE * _damp_gradient(
            LOGIT_STEP * float(errors @ quantized_logits.astype(np.float32))
        )
        self._biases[1::2] += BIAS_LEARNING_RATE * _damp_gradient(
            bias_gradients[1::2] - bias_gradients[::2]
        )
        self._biases[::2] = -self._biases[1::2]


def _unpack_event_bits(events: np.ndarray) -> np.ndarray:
    """Return the eight bits of each event's current byte, most significant first."""
    return np.unpackbits(events.astype(np.uint8)[:, None], axis=1)


def _mix_logits(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ebi,ebi->eb", inputs, weights).clip(-MAX_LOGIT, MAX_LOGIT)


def _odds_against(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.minimum(np.maximum(logits, -MAX_LOGIT), MAX_LOGIT))


def _damp_gradient(gradient: np.ndarray | float) -> np.ndarray | float:
    return gradient / (abs(gradient) + REFINER_DAMPING)


def _fixed_size_slices(count: int, size: int = EVENTS_PER_CHUNK) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
