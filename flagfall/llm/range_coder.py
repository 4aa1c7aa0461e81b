"""An adaptive context-mixing range coder for blocks of token ids.

The probability of an id is a mixture of three predictions: the id that usually follows the previous two (order 2), the
id that usually follows the previous one (order 1), and the frequencies of all ids (order 0). Mixture weights are
learned separately for each confidence level of the first two. The model is reset for every block.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder, but all lanes share one model and
advance in lockstep, so each step takes a few vectorized operations. All arithmetic is exact.

Block layout (little-endian): ``FRC1``, the vocabulary size, the id count, the lane count, the CRC-32 of the ids, each
lane's length in 32-bit words, the encoded words, and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from flagfall.llm.arrays import lengths_to_offsets, concat_ranges

MAX_VOCABULARY = 1 << 19

_MAGIC = b"FRC1"
_HEADER = struct.Struct("<4sIQII")
_WORD_DTYPE = np.dtype("<u4")

_LANE_IDS = 512
_MAX_LANES = 8192

# Order 1 has few contexts, so updating it from more lanes at once would mostly overwrite its own entries.
_ORDER_1_LANES = 1024

_WEIGHT_BITS = 10
_FREQUENCY_BITS = 20
_CONTEXT_BITS = 18

# A range has up to 62 bits. Below 30 it is too narrow to subdivide by weight and frequency, so it is renormalized
# with a 32-bit left shift.
_LOW_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_FULL_RANGE = 1 << _LOW_BITS + 32

# The predictor used to encode an id, and the number of mixing states: two confidence levels and an agreement flag.
_ORDER_2, _ORDER_1, _ORDER_0 = range(3)
_STATES = 4 * 4 * 2


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextPredictor:
    """Predicts the next id for each context by majority vote. Entries are packed as ``id << 2 | confidence``."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        entries = self._table[contexts]
        self._contexts, self.ids, self.confidence = (
            contexts,
            entries >> 2,
            entries.astype(np.int8) & 3,
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the table from the first ``len(ids)`` lanes. If lanes share a context, the last write wins."""
        contexts = self._contexts[: len(ids)]
        predicted = self.ids[: len(ids)]
        votes = self.confidence[: len(ids)]
        delta = ids - predicted
        is_hit, is_replaceable = delta == 0, votes == 0
        confidence = (
            votes
            + (is_hit & (votes < 3)).view(np.int8)
            - (~(is_hit | is_replaceable)).view(np.int8)
        )
        self._table[contexts] = (predicted + delta * is_replaceable) << 2 | confidence


class _Model:
    """Adaptive probability model used by both the encoder and the decoder.

    A *cell* is a (mixing state, predictor) pair with index ``3 * state + order``. The frequency tables have a sentinel
    symbol, ``whole``, that spans the full range and represents a correctly predicted id.
    """

    def __init__(self, vocab_size: int, num_lanes: int, num_steps: int):
        self.whole = vocab_size
        self.order_2 = _ContextPredictor(1 << _CONTEXT_BITS)
        self.order_1 = _ContextPredictor(vocab_size)
        self._last = self._pair = np.zeros(num_lanes, np.int64)
        self._cell_counts = np.ones(3 * _STATES, np.int64)
        self._id_counts = np.zeros(vocab_size + 1, np.int64)
        self._steps = 0
        self._last_rescale = 1 << (num_steps - 1).bit_length() >> 1
        self._rescale()

    def predict(self) -> np.ndarray:
        """Look up the order-2 and order-1 predictions, and return each lane's base cell index."""
        self.order_2.look_up(self._pair)
        self.order_1.look_up(self._last)
        predictions_agree = (self.order_2.ids == self.order_1.ids).view(np.int8)
        state = (
            8 * self.order_2.confidence
            + 2 * self.order_1.confidence
            + predictions_agree
        )
        return (3 * state).astype(np.int64)

    def symbols(self, ids: np.ndarray, missed_both: np.ndarray) -> np.ndarray:
        return ((ids - self.whole) * missed_both + self.whole).astype(np.int64)

    def id_at(self, cumulative_freqs: np.ndarray) -> np.ndarray:
        """Map each cumulative frequency to the id whose interval contains it."""
        if self._id_at is None:
            ids = np.arange(self.whole, dtype=np.min_scalar_type(self.whole))
            self._id_at = np.repeat(ids, self.frequency[: self.whole])
        return self._id_at.take(cumulative_freqs, mode="clip")

    def learn(self, ids: np.ndarray, cells: np.ndarray, symbols: np.ndarray) -> None:
        """Update the predictors at every step, and rescale weights and frequencies whenever the step count doubles."""
        self.order_2.learn(ids)
        self.order_1.learn(ids[:_ORDER_1_LANES])
        prev_ids, self._last = self._last, ids.astype(np.int64)
        self._pair = (prev_ids * 0x9E3779B1 >> 8) + self._last & (
            1 << _CONTEXT_BITS
        ) - 1
        self._steps += 1
        if self._steps <= self._last_rescale:
            self._cell_counts += np.bincount(cells, minlength=3 * _STATES)
            np.add.at(self._id_counts, symbols, 1)
            if self._steps.bit_count() == 1:
                self._rescale()

    def _rescale(self) -> None:
        weights = _quantize_counts(self._cell_counts.reshape(_STATES, 3), _WEIGHT_BITS)
        self.weight, self.weight_below = (
            weights.ravel(),
            (weights.cumsum(axis=1) - weights).ravel(),
        )
        frequencies = _quantize_counts(
            16 * self._id_counts[: self.whole] + 1, _FREQUENCY_BITS
        )
        self.frequency = np.append(frequencies, 1 << _FREQUENCY_BITS)
        self.frequency_below = np.append(frequencies.cumsum() - frequencies, 0)
        self._id_at = None


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts proportionally to positive integers that sum to at most ``2 ** bits``."""
    return 1 + counts * ((1 << bits) - counts.shape[-1]) // counts.sum(
        axis=-1, keepdims=True
    )


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress any number of ids below ``vocab_size`` into a self-contained block."""
    ids = np.ascontiguousarray(ids, _WORD_DTYPE)
    if not ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must be below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    num_lanes = min(len(ids) // _LANE_IDS + 1, _MAX_LANES)
    num_steps = -(-len(ids) // num_lanes)
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T,
        np.int32,
    )

    model = _Model(vocab_size, num_lanes, num_steps)
    low, width = np.zeros(num_lanes, np.int64), np.full(num_lanes, _FULL_RANGE)
    starts = np.arange(num_lanes) * (num_steps + 2)
    digits = np.empty(num_lanes * (num_steps + 2), np.int64)
    cursors = starts.copy()

    def renormalize(lanes: np.ndarray) -> None:
        lane_low, positions = low[lanes], cursors[lanes]
        digits[positions], cursors[lanes] = lane_low >> _LOW_BITS, positions + 1
        low[lanes] = (lane_low & (1 << _LOW_BITS) - 1) << 32
        width[lanes] <<= 32

    for step_ids in ids_by_step:
        cells = model.predict()
        missed_order_2 = step_ids != model.order_2.ids
        missed_both = missed_order_2 & (step_ids != model.order_1.ids)
        cells += missed_order_2.view(np.int8) + missed_both.view(np.int8)
        symbols = model.symbols(step_ids, missed_both)

        unit = width >> _WEIGHT_BITS
        low += unit * model.weight_below[cells]
        unit = unit * model.weight[cells] >> _FREQUENCY_BITS
        low += unit * model.frequency_below[symbols]
        np.multiply(unit, model.frequency[symbols], out=width)
        renormalize(np.flatnonzero(width < 1 << _LOW_BITS))
        model.learn(step_ids, cells, symbols)
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    lengths = cursors - starts
    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), num_lanes, zlib.crc32(ids))
    body = (
        header
        + lengths.astype(_WORD_DTYPE).tobytes()
        + _to_words(digits[concat_ranges(starts, lengths)]).tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def _to_words(digits: np.ndarray) -> np.ndarray:
    """Propagate carries from each digit's 33rd bit, then shift by two so a lane's first 62 bits occupy two words."""
    carry_indices = np.flatnonzero(digits >= 1 << 32)
    while len(carry_indices):
        digits[carry_indices] -= 1 << 32
        carry_indices -= 1
        digits[carry_indices] += 1
        carry_indices = carry_indices[digits[carry_indices] >= 1 << 32]
    words = digits.astype(_WORD_DTYPE)
    return words >> 2 | np.roll(words, 1) << 30


def _quotients(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Compute exact small quotients faster than integer division: a rounded float estimate is at most one too large."""
    estimates = (dividends / divisors + 0.5).astype(np.int64)
    return estimates + (dividends - estimates * divisors >> 63)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the checksums of both the encoded bytes and the decoded ids."""
    body = memoryview(block)[:-4]
    if block[:4] != _MAGIC or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
        raise CorruptBlockError("a block's bytes do not match their checksum")
    _, vocab_size, num_ids, num_lanes, checksum = _HEADER.unpack_from(body)
    lengths, words = np.split(
        np.frombuffer(body, _WORD_DTYPE, offset=_HEADER.size), [num_lanes]
    )

    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    model = _Model(vocab_size, num_lanes, len(ids_by_step))
    cursors = lengths_to_offsets(lengths)[:-1] + 2
    code_offset = words[cursors - 2].astype(np.int64) << 32 | words[cursors - 1]
    width = np.full(num_lanes, _FULL_RANGE)

    for step_ids in ids_by_step:
        cells = model.predict()
        unit = width >> _WEIGHT_BITS
        missed_order_2 = code_offset >= unit * model.weight_below[_ORDER_1:][cells]
        missed_both = code_offset >= unit * model.weight_below[_ORDER_0:][cells]
        cells += missed_order_2.view(np.int8) + missed_both.view(np.int8)
        code_offset -= unit * model.weight_below[cells]
        unit = unit * model.weight[cells] >> _FREQUENCY_BITS

        ids_o2 = model.order_2.ids
        ids_o1 = model.order_1.ids
        ids_o0 = model.id_at(_quotients(code_offset, unit))
        step_ids[:] = (
            ids_o2
            + missed_order_2 * (ids_o1 - ids_o2)
            + missed_both * (ids_o0.astype(np.int32) - ids_o1)
        )
        symbols = model.symbols(step_ids, missed_both)
        code_offset -= unit * model.frequency_below[symbols]
        width = unit * model.frequency[symbols]

        to_refill = np.flatnonzero(width < 1 << _LOW_BITS)
        positions = cursors[to_refill]
        code_offset[to_refill], cursors[to_refill] = (
            code_offset[to_refill] << 32 | words[positions],
            positions + 1,
        )
        width[to_refill] <<= 32
        model.learn(step_ids, cells, symbols)

    ids = np.ascontiguousarray(ids_by_step.T, _WORD_DTYPE).ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return ids
