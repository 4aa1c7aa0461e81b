"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.arrays import RaggedArray, hash_windows, hash_words, odd_constants

# Keep 16 bits of each MinHash value, so unrelated texts collide on four symbols with probability about 2 ** -64.
SYMBOL_DTYPE = np.dtype("<u2")

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text shorter than ``shingle_words`` produces a
    single shingle of all its words. A text that is null or has no words produces no shingles.
    """
    words = hash_words(RaggedArray.of(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    padding = shingle_words - 1
    padded = np.insert(words.data, np.repeat(words.offsets[1:], padding), 0)
    shingles = hash_windows(padded, range(shingle_words))
    starts = words.offsets[:-1] + padding * np.arange(len(words))
    ends = starts + np.maximum(words.lengths - padding, words.lengths > 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_signatures(sets: RaggedArray, num_symbols: int) -> np.ndarray:
    """Return one MinHash signature row per set. The fraction of matching positions estimates Jaccard similarity."""
    values = (sets.data >> 32).astype(np.uint32)
    is_nonempty = sets.lengths > 0
    starts = sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(sets), num_symbols), np.uint32)
    for position, multiplier in enumerate(
        odd_constants(num_symbols, family=1).astype(np.uint32)
    ):
        min_hashes[is_nonempty, position] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return (min_hashes * np.uint32(0x9E3779B1) >> 16).astype(SYMBOL_DTYPE)


def are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Check whether two non-empty sets from ``shingle_sets`` have a Jaccard similarity of at least ``min_percent``."""
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
