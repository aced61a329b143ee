"""Shingling and MinHash LSH keys using tensored banding (Andoni and Indyk, 2006).

Standard banding computes separate minhashes for every hash table. Here each text gets a few *half keys* of
several minhashes each, and every pair of them forms the key for one table. So m half keys give m(m-1)/2 tables,
and the hashing cost grows with the square root of the number of tables.
"""

from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, flatten, transform

from tillwatch.llm.batches import apply_text_udf

_SHINGLE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their shingle sets have Jaccard similarity of at least `min_percent`.

    A shingle is `shingle_words` consecutive whitespace-delimited words, with ASCII letters lowercased.
    A text with fewer words forms a single shingle, and a text with no words has none.
    A pair at exactly `min_percent` shares no LSH key with probability at most `miss_chance`;
    more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-5
    hashes_per_half: int = 4

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100
            and min(self.shingle_words, self.hashes_per_half, self.miss_chance) > 0
        ):
            raise ValueError(
                f"Every parameter must be positive, and the percentage at most 100: {self}"
            )

    @property
    def half_keys(self) -> int:
        """The minimum number of half keys for a pair at the threshold to share two with probability 1 - `miss_chance`."""
        match_prob = (self.min_percent / 100) ** self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - match_prob) ** (m - 1) * (1 - match_prob + m * match_prob)
            <= self.miss_chance
        )

    def shingles(self, text: str) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.encode().lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return one 64-bit hash per shingle, sorted by value."""
        return np.sort(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, self.shingles(text)), np.uint64
            ).view(np.int64)
        )

    def sketch(self) -> Column:
        """Compute `n_shingles`, a 128-bit `digest` of the shingle set, and `half_keys` for the `text` column."""
        num_half_keys = self.half_keys
        seeds = (
            xxhash.xxh32_intdigest(b"", seed) | 1
            for seed in range(num_half_keys * self.hashes_per_half)
        )
        # An odd multiplier permutes the 32-bit integers, which suffices because the shingle hashes are already random.
        multipliers = np.fromiter(seeds, np.uint32)[:, None]

        def compute_sketch(text: str) -> tuple[int, bytes | None, np.ndarray | None]:
            hashes = self.shingle_hashes(text)
            if not len(hashes):
                return 0, None, None
            hashes32 = hashes.astype(np.uint32)
            batches = (
                hashes32[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
            )
            signature = np.min(
                [(multipliers * batch).min(axis=1) for batch in batches], axis=0
            )
            keys = map(
                xxhash.xxh3_64_intdigest, signature.reshape(num_half_keys, -1), count()
            )
            return (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                np.fromiter(keys, np.uint64).view(np.int64),
            )

        return apply_text_udf(
            compute_sketch,
            "struct<n_shingles: long, digest: binary, half_keys: array<long>>",
        )


def build_lsh_keys(half_keys: Column) -> Column:
    """Build one LSH key per pair of `half_keys`. Order does not matter, as each half key encodes its own position."""

    def pair_with_subsequent(key: Column, i: Column) -> Column:
        return transform(
            F.slice(half_keys, i + 2, array_size(half_keys)),
            lambda other_key: key.bitwiseXOR(other_key),
        )

    return flatten(transform(half_keys, pair_with_subsequent))
