"""Count byte-level BPE tokens using vectorized merges over ragged arrays.

Each task splits a batch of texts into pre-tokens and stores the distinct ones as a flat symbol array
plus lengths. Each iteration merges the lowest-ranked pair of every pre-token at once. A pre-token with
no mergeable pair leaves the active set, and its remaining symbols are its tokens. No shuffle is needed.
"""

import json
import re
import sys
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from tillwatch.llm.batches import batch_by_size, apply_batch_udf
from tillwatch.llm.rows import with_struct_fields

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes, which byte-level BPE treats as separate pre-tokens.
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Always a pre-token boundary, so long texts can be split here without changing the token count.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")
_PASSAGE_CHARS = 65_536
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, matching the `tokenizers` library for a byte-level BPE tokenizer file.

    No tokens are added or truncated, and a special token in the text counts as one token. The file is
    read on the driver; tasks receive its merge table, whose size is proportional to the vocabulary.

    Rows are counted independently, so duplicates get identical results. Null or empty text has zero
    bytes and zero tokens. Long texts are split into passages to bound memory use.
    """
    counter = _TokenCounter(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return with_struct_fields(
        docs, apply_batch_udf(counter.measure, "struct<n_bytes: long, n_tokens: long>")
    )


class _TokenCounter:
    """Token counter holding the tokenizer state that is sent to tasks."""

    def __init__(self, tokenizer_config: dict):
        _validate_byte_level_bpe(tokenizer_config)
        self._merges = _MergeTable(
            tokenizer_config["model"]["vocab"], tokenizer_config["model"]["merges"]
        )
        self._kinds = _build_character_classes()
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def measure(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Return the byte count and token count of each text."""
        split_texts = [self._special.split(text) for text in texts]
        token_counts = np.array([len(parts) - 1 for parts in split_texts])
        indexed = (
            (i, passage)
            for i, parts in enumerate(split_texts)
            for part in parts
            for passage in _split_into_passages(part)
        )
        for batch in batch_by_size(indexed, lambda item: len(item[1])):
            text_indices, passages = zip(*batch)
            np.add.at(token_counts, list(text_indices), self._count(passages))
        return zip((len(text.encode()) for text in texts), token_counts.tolist())

    def _count(self, passages: tuple[str, ...]) -> np.ndarray:
        joined = "".join(passages)
        passage_starts = np.cumsum([0, *map(len, passages)])
        starts = self._pre_token_starts(joined, passage_starts)
        utf8 = np.frombuffer(joined.encode() + b" ", np.uint8)
        offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)[starts]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(utf8)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        _, bounds, data = pre_tokens.dictionary.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(pre_tokens.dictionary) + 1)
        token_counts = self._merges.survivors(
            np.frombuffer(data, np.uint8, bounds[-1]), np.diff(bounds)
        )
        return np.add.reduceat(
            token_counts[pre_tokens.indices.to_numpy()],
            starts.searchsorted(passage_starts[:-1]),
        )

    def _pre_token_starts(self, joined: str, passage_starts: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last one.

        A pre-token is a contraction or a run of one character class. When text follows a whitespace run,
        the run's last character is split off, and it prefixes the next pre-token if it is a plain space.
        """
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._kinds[code_points]
        is_passage_start = np.zeros(len(code_points) + 1, bool)
        is_passage_start[passage_starts] = True
        is_start = is_passage_start.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        leading_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_passage_start[1:-1]
        )
        is_start[leading_spaces] = True
        is_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False
        for contraction in _CONTRACTION_PATTERN.finditer(joined):
            start, end = contraction.span()
            if is_start[start] and not is_passage_start[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        return np.flatnonzero(is_start)


class _MergeTable:
    """BPE merge pairs and their ranks, sorted for binary search."""

    def __init__(self, vocabulary: dict[str, int], merges: list[str | list[str]]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._width = max(vocabulary.values()) + 1
        self._byte_symbols = np.array(
            [vocabulary[character] for character in _build_byte_alphabet()]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        keys = np.array(
            [
                vocabulary[left] * self._width + vocabulary[right]
                for left, right in pairs
            ],
            np.int64,
        )
        # Append a sentinel larger than every pair key so that searches stay in bounds.
        self._keys = np.append(np.sort(keys), self._width**2)
        self._ranks = np.append(np.argsort(keys), _NO_MERGE)

    def survivors(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count, after all merges, of each byte string concatenated in `data`."""
        counts = np.empty_like(lengths)
        active_indices = np.arange(len(lengths))
        symbols = self._byte_symbols[data]
        # `ranks[i]` caches the rank of the pair starting at symbol i; only stale entries are looked up again.
        ranks = np.empty_like(symbols)
        stale_mask = np.ones(len(symbols), bool)
        while len(active_indices):
            ends = np.cumsum(lengths)
            stale_positions = np.flatnonzero(stale_mask[:-1])
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            can_merge = min_ranks != _NO_MERGE
            counts[active_indices] = lengths

            keep_mask = np.repeat(can_merge, lengths)
            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            merged_mask = np.zeros(len(symbols), bool)
            merged_mask[merge_positions] = True

            lengths = np.add.reduceat(keep_mask, ends - lengths, dtype=np.int64)[
                can_merge
            ]
            active_indices = active_indices[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_mask = merged_mask[keep_mask] | np.roll(merged_mask[keep_mask], -1)
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        positions = self._keys.searchsorted(keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in 'aaaa'), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _split_into_passages(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + _PASSAGE_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _build_character_classes() -> np.ndarray:
    """Classify every code point using `tokenizers`, whose Unicode version may differ from Python's."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 is unchanged, the rest map to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(tokenizer_config: dict) -> None:
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        tokenizer_config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in tokenizer_config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
