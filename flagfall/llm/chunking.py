"""Content-defined chunking: split where a rolling hash is below a threshold, so equal passages yield equal chunks."""

from dataclasses import dataclass

import numpy as np
import xxhash

from flagfall.llm.arrays import RaggedArray, odd_constants

_WINDOW_BYTES = 16
_BYTE_VALUES = (odd_constants(256) >> 32).astype(np.uint32)
_HASH_BASE = 0x01000193


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``mean_bytes``, often mid-word but never inside a UTF-8 character."""

    mean_bytes: int = 1024

    @property
    def min_bytes(self) -> int:
        """The minimum chunk size. Only the last chunk of a text can be shorter."""
        return max(self.mean_bytes // 8, _WINDOW_BYTES)

    def cut(self, texts: RaggedArray) -> RaggedArray:
        """Return the chunks of all texts, in order. Each text is chunked independently of the rest of the batch."""
        boundaries = (
            np.flatnonzero(
                _rolling_hashes(texts.data)[:-1] < (1 << 32) // self.mean_bytes
            )
            + 1
        )
        relative_offsets = boundaries - texts.offsets[texts.owners(boundaries)]
        boundaries = boundaries[
            (relative_offsets >= self.min_bytes)
            & (texts.data[boundaries] & 0xC0 != 0x80)
        ]
        boundaries = boundaries[np.diff(boundaries, prepend=0) >= self.min_bytes]
        return RaggedArray(texts.data, np.union1d(boundaries, texts.offsets))


def digests(chunks: RaggedArray) -> np.ndarray:
    """Return a 128-bit hash of each chunk as a row of two 64-bit integers."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, chunks)), np.int64
    ).reshape(-1, 2)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte by repeatedly doubling the window width."""
    hashes, width = _BYTE_VALUES.take(data), 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
        width *= 2
    return hashes
