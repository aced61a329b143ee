"""Bloom filter for pruning table rows that cannot match a batch with too many keys to broadcast.

The filter is a small table of 64-bit words, and each key sets a few bits in one of them (Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building it takes one
aggregation, and probing it takes one broadcast join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.limits import BROADCAST_THRESHOLD_BYTES

# Each row holds a 64-bit word and its index.
_ROW_BYTES = 16
_WORD_BITS = 64
_HASH_BITS_PER_PROBE = 6
_MAX_PROBES = 8
# At this size the filter still rejects about 60% of absent keys.
_MIN_BITS_PER_KEY = 2


class BloomFilter:
    """A blocked Bloom filter over a batch's `keys`, with at most `words` words and up to `num_hashes` bits set per key."""

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], words: int, num_hashes: int
    ):
        key_hash = xxhash64(*keys)
        self._word = pmod(key_hash, lit(words))
        self._mask = reduce(
            Column.bitwiseOR,
            (
                _bit_mask(xxhash64(key_hash), hash_index)
                for hash_index in range(num_hashes)
            ),
        )
        self._words = batch.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )

    @classmethod
    def within_limit(
        cls, batch: DataFrame, keys: Sequence[str], row_count: int
    ) -> "BloomFilter | None":
        """Build a filter within the broadcast threshold, or return None if its false positive rate would be too high."""
        words = min(BROADCAST_THRESHOLD_BYTES.of(batch) // _ROW_BYTES, row_count)
        bits_per_key = words * _WORD_BITS / max(row_count, 1)
        if bits_per_key < _MIN_BITS_PER_KEY:
            return None
        return cls(
            batch, keys, words, min(int(bits_per_key * math.log(2)), _MAX_PROBES)
        )

    def candidates(self, table: DataFrame) -> DataFrame:
        """Return every row whose keys are in the batch, plus any false positives."""
        return self._rows_where(table, possible=True)

    def ruled_out(self, table: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, the exact complement of `candidates`."""
        return self._rows_where(table, possible=False)

    def _rows_where(self, table: DataFrame, possible: bool) -> DataFrame:
        all_bits_set = (self._word == col("_word")) & (
            self._mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return table.join(
            broadcast(self._words),
            all_bits_set,
            "left_semi" if possible else "left_anti",
        )


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    position = shiftright(key_hash, hash_index * _HASH_BITS_PER_PROBE).bitwiseAND(
        _WORD_BITS - 1
    )
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
