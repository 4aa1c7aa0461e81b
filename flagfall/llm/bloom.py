"""A Bloom filter that drops rows with no matching join key before a shuffle.

The filter is capped at 32 MB, so it can be broadcast regardless of input size. Beyond tens of millions of keys the
false positive rate rises. This affects performance but not correctness, because an exact join always follows.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key's high bits select one 64-bit word, and each of these low 6-bit fields sets one bit in that word.
_MAX_ADDRESS_BITS = 22
_BIT_FIELDS = range(0, 36, 6)


@dataclass(frozen=True)
class BloomFilter:
    address_bits: int
    words: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of well-mixed 64-bit hashes. The input is scanned twice."""
        address_bits = min(rows.count().bit_length() + 2, _MAX_ADDRESS_BITS)
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright(`{column}`, {field}) & 63))")
            for field in _BIT_FIELDS
        )
        nonzero_words = (
            rows.groupBy(
                F.shiftrightunsigned(column, 64 - address_bits)
                .cast("int")
                .alias("address")
            )
            .agg(F.bit_or(functools.reduce(Column.bitwiseOR, bits)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(address_bits, rows.sparkSession.sparkContext.broadcast(words))

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain, in ascending order."""
        hashes = hashes.view(np.int64)
        words = self.words.value.take(
            (hashes.view(np.uint64) >> 64 - self.address_bits).view(np.int64)
        )
        candidates = np.flatnonzero((words >> (hashes & 63) & 1).astype(bool))
        for field in _BIT_FIELDS[1:]:
            candidates = candidates[
                (words[candidates] >> (hashes[candidates] >> field & 63) & 1).astype(
                    bool
                )
            ]
        return candidates
