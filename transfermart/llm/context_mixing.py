"""Byte-level context-mixing language model, as used by leading compressors (Mahoney, 2005).

Each predictor hashes one context of the next byte and estimates the log-odds of every bit from the
training counts for that context. A logistic mixer combines the predictions, using one weight set
per position in the word (the gate) and bit position. An adaptive probability map (APM) refines the
output. The mixer and APM are trained online: they predict a block, then take a gradient step on it.

Each byte is split into two nibbles. A table has one row per hashed context and one cell per nibble.
After `counts_to_logits`, a cell holds the log-odds in favour of each of its nibble's four bits, so
a byte needs only two lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transfermart.llm import ragged
from transfermart.llm.ragged import Words
from transfermart.llm.tasks import slice_by_size

# Context length in bytes for each predictor. One extra predictor uses the current word prefix.
ORDERS = (2, 3, 5)
PREDICTORS = len(ORDERS) + 1

# The mixer is updated after each block of a text.
BLOCK_BYTES = 1024

_HISTORY_BYTES = 8
_BLANK, _END = b" \n"
_SLICE_BYTES, _RUN_CELLS = 1 << 16, 1 << 15
_STEPS_PER_LOGIT = 12
_MAP_STEPS_PER_LOGIT, _MAP_REACH = 2, 24
_WEIGHTS = _HISTORY_BYTES * PREDICTORS * 8
_RANGES = 2 * _MAP_REACH + 1
_WEIGHT_RATE = 0.001
_MAP_RATE = 0.002
_LARGEST_STEP = 0.1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)

# Masks that hide the previous text from a byte's history, by distance from that text's terminator.
_DISTANCES = np.arange(1, _HISTORY_BYTES)
_HISTORY_MASKS = ~np.uint64(0) << (64 - 8 * _DISTANCES).astype(np.uint64)

# Lookup tables by byte value: the high nibble's contribution to the low nibble's hash, and each
# nibble's offset back from the last cell of its row.
_NIBBLES = np.uint64([divmod(byte, 16) for byte in range(256)])
_AFTER_HIGH = (_NIBBLES[:, 0] + 1) * _OTHER_ODD
_WAY_BACK = np.uint32(15 - _NIBBLES)

# Prebuilt 0-d arrays, so NumPy does not convert a Python scalar on every call.
_ONE = np.array(1, np.float32)
_LOGIT_STEP = np.array(1 / _STEPS_PER_LOGIT, np.float32)

# Sums are computed as matrix products: over predictors, over a byte's bits, and over a gate's bytes.
_BY_BIT = np.full(PREDICTORS, _LOGIT_STEP)
_BY_BYTE = np.ones(8, np.float32)
_BY_GATE = np.eye(_HISTORY_BYTES, dtype=np.float32)

# APM clipping bounds for each bit of a block. Comparing with an array is faster than with a scalar.
_MAX_LOGITS = np.full(8 * BLOCK_BYTES, _MAP_REACH / _MAP_STEPS_PER_LOGIT, np.float32)
_MIN_LOGITS = -_MAX_LOGITS

# At this magnitude, adjacent floats are one APM step apart. Adding the bias to a logit rounds it
# and leaves its bin index in the least significant byte.
_ROUNDING_BIAS = np.array((2**23 + 256 + _MAP_REACH) / _MAP_STEPS_PER_LOGIT, np.float32)


class ByteStream:
    """Normalised model input: ASCII-lowercased, single-spaced texts, each with a terminator byte."""

    def __init__(self, texts: pa.Array, slot_bits: int):
        words = Words.of(pc.ascii_lower(texts))
        normalised = pc.binary_join(ragged.as_lists(words.values, words.offsets), " ")
        data, offsets = ragged.from_binary(
            pc.binary_join_element_wise(normalised, "", chr(_END))
        )
        self.words = words
        self.offsets = offsets
        self._slot_bits = slot_bits
        self._padded = np.concatenate([np.full(_HISTORY_BYTES, _END, np.uint8), data])
        self.data = self._padded[_HISTORY_BYTES:]

    def by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-byte `values` by word, including each word's trailing space or terminator."""
        empty_offsets = self.offsets[:-1][self.words.counts == 0]
        sizes = pc.binary_length(self.words.values).to_numpy() + 1
        return ragged.segment_sums(
            np.delete(values, empty_offsets),
            ragged.lengths_to_offsets(sizes),
            np.float64,
        )

    def count_into(self, counts: np.ndarray) -> None:
        """Increment each nibble's cell in `counts`, the flattened tables of all predictors."""
        size, one = len(self.data), counts.dtype.type(1)
        for start in range(0, size, _SLICE_BYTES):
            cells, _ = self.cells(start, min(start + _SLICE_BYTES, size))
            for chunk in _iter_cache_slices(cells):
                np.add.at(counts, cells[chunk], one)

    def look_up(
        self, table: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits in `table` by predictor, byte and bit, and each byte's gate."""
        cells, gates = self.cells(start, end)
        for chunk in _iter_cache_slices(cells):
            # All indices are in range, and "wrap" is the mode with the cheapest bounds check.
            table.take(cells[chunk].astype(np.intp), out=cells[chunk], mode="wrap")
        return cells.view(np.int8).reshape(PREDICTORS, -1), gates

    def cells(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return cell indices by predictor, byte and nibble, and in-word byte positions (max 7)."""
        size = end - start
        window = self._padded[start : end + _HISTORY_BYTES]
        # Read the eight preceding bytes as little-endian, so the latest is the most significant.
        history = np.ndarray(size, "<u8", window, strides=(1,)).copy()
        after_end = np.flatnonzero(window == _END)[:, None] + (
            _DISTANCES - _HISTORY_BYTES
        )
        ends, distances = np.nonzero((after_end >= 0) & (after_end < size))
        np.bitwise_and.at(
            history, after_end[ends, distances], _HISTORY_MASKS[distances]
        )
        is_word_byte = ((window != _BLANK) & (window != _END)).view(np.uint8)
        pos_in_word = np.zeros(size, np.uint8)
        for offset in range(1, _HISTORY_BYTES):
            pos_in_word += 1
            pos_in_word *= is_word_byte[offset : offset + size]

        targets = window[_HISTORY_BYTES:].astype(np.intp)
        high_hashes = _AFTER_HIGH.take(targets)
        cell_offsets = _WAY_BACK.take(targets, axis=0).ravel()
        context_shifts = [*(64 - 8 * order for order in ORDERS), 56 - 8 * pos_in_word]
        cells = np.empty((PREDICTORS, 2 * size), "<u4")
        hashes = np.empty(size, "<u8")
        for predictor, (pairs, shift) in enumerate(zip(cells, context_shifts)):
            np.right_shift(history, shift, out=hashes)
            hashes *= _ODD
            # Only the upper 32 bits of a hash are used, so both nibbles' hashes fit in one uint64.
            np.add(hashes, high_hashes, out=pairs.view("<u8"))
            pairs[::2] = hashes.view("<u4")[1::2]
            pairs >>= 28 - self._slot_bits
            pairs |= predictor << self._slot_bits + 4 | 15
            pairs -= cell_offsets
        return cells.ravel(), pos_in_word.astype(np.intp)


def count_table_cells(slot_bits: int) -> int:
    """Return the total cell count across all predictors, given ``2 ** slot_bits`` rows each."""
    return PREDICTORS << slot_bits + 4


def counts_to_logits(counts: np.ndarray) -> np.ndarray:
    """Convert whole rows of counts to four packed int8 logits per cell; 0 for unseen contexts."""
    rows = counts.reshape(-1, 16).astype(np.float32)
    packed = np.empty((len(rows), 16, 4), np.int8)
    for bit in reversed(range(4)):
        log_counts = np.log(rows + 0.2).reshape(len(rows), -1, 2)
        logits = np.rint((log_counts - log_counts[:, :, ::-1]) * _STEPS_PER_LOGIT).clip(
            -127, 127
        )
        packed[:, :, bit] = np.repeat(logits.reshape(len(rows), -1), 8 >> bit, axis=1)
        rows = rows[:, ::2] + rows[:, 1::2]
    return packed.view(np.uint32).ravel()


@dataclass(frozen=True)
class Mixer:
    """Mixer parameters: the gated `weights` and the APM `corrections` for each logit bin.

    Corrections are an odd function of the logit, so a bit's two probabilities sum to 1.
    Both are stored in the flat vector `numbers`, which is used for gradient steps and averaging.
    """

    numbers: np.ndarray = field(
        default_factory=lambda: np.float32([1 / PREDICTORS, 0]).repeat(
            [_WEIGHTS, _RANGES]
        )
    )

    @classmethod
    def of(cls, params: np.ndarray) -> Self:
        """Create a mixer from a flat parameter vector."""
        return cls(params.astype(np.float32))

    @property
    def weights(self) -> np.ndarray:
        """The weights, indexed by gate, predictor and bit."""
        return self.numbers[:_WEIGHTS].reshape(_HISTORY_BYTES, PREDICTORS, 8)

    @property
    def corrections(self) -> np.ndarray:
        """The additive APM correction for each logit bin, in ascending bin order."""
        return self.numbers[_WEIGHTS:]

    def read(
        self, inputs: np.ndarray, gates: np.ndarray, learn: bool
    ) -> tuple[np.ndarray, Self]:
        """Return a block's per-byte code lengths in bits, and the mixer, updated if `learn` is set.

        A block has at most `BLOCK_BYTES` bytes. `inputs` keeps the lookup layout (predictor, byte,
        bit), so every operation is vectorised over long rows.
        """
        mixer = _OnlineMixer(self)
        bits = np.empty(len(gates), np.float32)
        mixer.read(inputs.reshape(PREDICTORS, -1), gates, learn, bits)
        return bits, Mixer(mixer.exported(mixer.numbers))


class _Workspace:
    """Work arrays for a block of `size` bytes, laid out contiguously in `buffer`."""

    # Each row holds one float per bit of the block.
    ROWS = 2 * PREDICTORS + 4

    def __init__(self, buffer: np.ndarray, size: int):
        rows = buffer[: self.ROWS * 8 * size].reshape(self.ROWS, -1)
        by_byte = rows.reshape(self.ROWS, size, 8)
        self.inputs = rows[:PREDICTORS]
        self.inputs_by_byte = by_byte[:PREDICTORS]
        self.products = rows[PREDICTORS:-4]
        self.products_by_byte = by_byte[PREDICTORS:-4]
        self.mixed = rows[-4]
        self.mixed_by_byte = by_byte[-4]
        self.surprise = rows[-3]
        self.rounded = self.surprise.view(np.int32)
        self.ranges = rows[-2:].ravel().view(np.int64)
        self.lowest = _MIN_LOGITS[: 8 * size]
        self.highest = _MAX_LOGITS[: 8 * size]


class _OnlineMixer:
    """A mixer that updates its parameters in place and reuses one buffer across blocks.

    Blocks are small enough that per-block allocation would be a significant cost. `numbers` is
    stored in compute layout: weights by predictor, gate and bit, followed by negated corrections.
    """

    def __init__(self, start: Mixer):
        self.numbers = np.append(start.weights.swapaxes(0, 1), -start.corrections)
        self._step = np.empty_like(self.numbers)
        self._weights, self._corrections = self._parts(self.numbers)
        self._weight_step, self._map_step = self._parts(self._step)
        self._rates = np.array(_WEIGHT_RATE, np.float32), np.array(_MAP_RATE)
        self._limits = [
            np.full_like(self._step, sign * _LARGEST_STEP) for sign in (-1, 1)
        ]
        # Arrow buffers are cache-line aligned, unlike NumPy's, so no vector load spans two lines.
        buffer = pa.allocate_buffer(_Workspace.ROWS * _MAX_LOGITS.nbytes)
        self._room = np.frombuffer(buffer, np.float32)
        self._full = _Workspace(self._room, BLOCK_BYTES)

    def read(
        self, inputs: np.ndarray, gates: np.ndarray, learn: bool, bits: np.ndarray
    ) -> None:
        """Write a block's per-byte code lengths to `bits`, then train on it if `learn` is set."""
        work = (
            self._full
            if len(gates) == BLOCK_BYTES
            else _Workspace(self._room, len(gates))
        )
        products = work.products
        mixed = work.mixed
        inverse_probs = work.surprise
        work.inputs[...] = inputs
        self._weights.take(gates, axis=1, out=work.products_by_byte, mode="clip")
        products *= work.inputs
        np.matmul(_BY_BIT, products, out=mixed)
        np.maximum(mixed, work.lowest, out=mixed)
        np.minimum(mixed, work.highest, out=mixed)
        np.add(mixed, _ROUNDING_BIAS, out=inverse_probs)
        work.ranges[...] = work.rounded.astype(np.uint8)
        self._corrections.take(work.ranges, out=inverse_probs, mode="wrap")
        inverse_probs -= mixed
        np.exp(inverse_probs, out=inverse_probs)
        inverse_probs += _ONE
        np.log2(inverse_probs, out=mixed)
        np.matmul(work.mixed_by_byte, _BY_BYTE, out=bits)
        if learn:
            self._learn(work, gates)

    def exported(self, params: np.ndarray) -> np.ndarray:
        """Convert a parameter vector, or a sum of them, from compute layout to `Mixer` layout."""
        weights, corrections = self._parts(params)
        return np.append(weights.swapaxes(0, 1), -corrections)

    def _learn(self, work: _Workspace, gates: np.ndarray) -> None:
        (weight_rate, map_rate), (min_step, max_step), step = (
            self._rates,
            self._limits,
            self._step,
        )
        errors = np.divide(_ONE, work.surprise, out=work.surprise)
        np.subtract(_ONE, errors, out=errors)
        bin_errors = np.bincount(work.ranges, errors, _RANGES)
        self._map_step[...] = map_rate * (bin_errors[::-1] - bin_errors)
        errors *= _LOGIT_STEP
        work.inputs *= errors
        one_hot_gates = _BY_GATE.take(
            gates, axis=0, out=work.mixed_by_byte, mode="clip"
        )
        np.matmul(one_hot_gates.T, work.inputs_by_byte, out=self._weight_step)
        self._weight_step *= weight_rate
        self.numbers += np.minimum(
            np.maximum(step, min_step, out=step), max_step, out=step
        )

    @staticmethod
    def _parts(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[:_WEIGHTS].reshape(PREDICTORS, _HISTORY_BYTES, 8),
            params[_WEIGHTS:],
        )


def code_lengths(
    stream: ByteStream, table: np.ndarray, start: Mixer
) -> tuple[np.ndarray, Mixer]:
    """Return per-byte code lengths in bits under a logit `table`, and the mixer for the next text.

    The mixer is reset to `start` for every text, so a text's result is independent of the others.
    """
    bits = np.empty(len(stream.data), np.float32)
    mixer = _OnlineMixer(start)
    initial_params = mixer.numbers.copy()
    for block, inputs, gates, has_more in _iter_blocks(stream, table):
        mixer.read(inputs, gates, has_more, bits[block])
        if not has_more:
            mixer.numbers[...] = initial_params
    return bits, start


def learn_from(
    stream: ByteStream, table: np.ndarray, start: Mixer
) -> tuple[np.ndarray, Mixer, np.ndarray]:
    """Like `code_lengths`, but train on every block and carry the mixer state across texts.

    The final mixer is biased towards the last blocks, so also return the sum of its parameters
    after each block, weighted by block size. Callers can use it to average over all texts.
    """
    bits = np.empty(len(stream.data), np.float32)
    mixer = _OnlineMixer(start)
    weighted_sum = np.zeros(len(start.numbers))
    for block, inputs, gates, _ in _iter_blocks(stream, table):
        mixer.read(inputs, gates, True, bits[block])
        weighted_sum += len(gates) * mixer.numbers
    return bits, Mixer(mixer.exported(mixer.numbers)), mixer.exported(weighted_sum)


def _iter_blocks(
    stream: ByteStream, table: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, bool]]:
    """Yield each block's slice, inputs and gates, and whether its text has more blocks."""
    counts = -(-np.diff(stream.offsets) // BLOCK_BYTES)
    text_ids = ragged.lengths_to_segment_ids(counts)
    starts = stream.offsets[text_ids] + BLOCK_BYTES * ragged.ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.diff(starts, append=stream.offsets[-1])
    has_more_flags = (starts + sizes < stream.offsets[text_ids + 1]).tolist()
    for batch in slice_by_size(sizes, _SLICE_BYTES):
        offset = int(starts[batch.start])
        bounds = ragged.lengths_to_offsets(sizes[batch]).tolist()
        inputs, gates = stream.look_up(table, offset, offset + bounds[-1])
        for (start, end), has_more in zip(pairwise(bounds), has_more_flags[batch]):
            block = slice(offset + start, offset + end)
            yield block, inputs[:, 8 * start : 8 * end], gates[start:end], has_more


def _iter_cache_slices(cells: np.ndarray) -> Iterator[slice]:
    """Yield slices of `cells` small enough to fit in the CPU cache once cast to ``np.intp``."""
    return (
        slice(start, start + _RUN_CELLS) for start in range(0, len(cells), _RUN_CELLS)
    )
