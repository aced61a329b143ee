"""Detect benchmark questions and answers in training documents using a single Aho-Corasick automaton.

Documents are matched against the normalized word n-grams of each benchmark item. Adding every n-gram to
the automaton would store each word ten times. Instead, items are split into *anchors* of half that length:
every n-gram contains a full anchor, and each anchor match is verified against the surrounding n-grams.
This keeps the automaton no larger than the benchmark, and documents are scanned once, without a shuffle.

A benchmark that does not fit in one worker's memory is searched shard by shard, with identical results.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)

from tillwatch.llm.batches import batch_by_size, apply_text_udf
from tillwatch.llm.rows import restore_columns, stash_columns, with_struct_fields
from tillwatch.llm.words import let, to_normalized_bytes, tokenize_alphanumeric
from tillwatch.operators.joins import Lookup
from tillwatch.scratch import checkpoint

NGRAM_SIZE = 10
# Each Python worker holds the index for one benchmark shard, which uses about 100x the shard's size in memory.
INDEX_SHARD_BYTES = 8 * 1024 * 1024

_NGRAMS_PER_PASSAGE = 1_000
_HITS_SCHEMA = "struct<item_ids: array<string>, hits: array<struct<word: long, start: long, end: long>>>"
_RESULT_SCHEMA = """struct<n_words: long, n_hit: long, item_ids: array<string>,
                    spans: array<struct<start: long, end: long>>, contaminated: boolean>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_SIZE,
    part_bytes: int = INDEX_SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram match.

    `benchmark` has an `item_id` and `text_columns`, such as a question and an answer, each of which is
    matched independently. A text with fewer than `ngram_size` words is a single n-gram, and one with no
    words is ignored. The documents are scanned once per `part_bytes` of benchmark data.

    Adds `n_words`, `n_hit`, `contaminated`, the distinct matched `item_ids` as sorted strings, and the `spans`
    of matched words: zero-based, end-exclusive code point offsets into the original text.

    Rows are evaluated independently, so duplicate rows get identical results. Null or empty text has no
    words and is not contaminated. Items with a null id still match but are omitted from `item_ids`.
    """
    texts = explode(array(*text_columns)).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), texts)
        .where(col("text") != "")
        .distinct()
    )
    (total_bytes,) = items.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()
    if total_bytes <= part_bytes:
        index = _WindowIndex(
            _split_into_passages(items.collect(), ngram_size), ngram_size
        )
        return with_struct_fields(docs, apply_text_udf(index.search, _RESULT_SCHEMA))
    passages = _split_into_passages(
        items.repartition(
            total_bytes // part_bytes + 1, "item_id", "text"
        ).toLocalIterator(),
        ngram_size,
    )
    shards = batch_by_size(passages, _Passage.size, part_bytes)
    return _search_index_shards(
        docs, (_WindowIndex(shard, ngram_size) for shard in shards)
    )


class _Passage(NamedTuple):
    """A contiguous sequence of words from a benchmark item."""

    item_id: str | None
    words: list[bytes]

    def size(self) -> int:
        return len(self.item_id or "") + len(_to_search_string(self.words))


def _split_into_passages(
    items: Iterable[tuple[str | None, str]], ngram_size: int
) -> Iterator[_Passage]:
    """Split long items into overlapping passages so that each n-gram falls in exactly one passage."""
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(0, max(len(words) - ngram_size + 1, 1), _NGRAMS_PER_PASSAGE):
            yield _Passage(
                item_id, words[start : start + _NGRAMS_PER_PASSAGE + ngram_size - 1]
            )


def _search_index_shards(
    docs: DataFrame, indexes: Iterable["_WindowIndex"]
) -> DataFrame:
    """Search one shard at a time, checkpointing only its hits, then merge hits per distinct text and join them back."""
    keyed_docs = stash_columns(docs, text="text", digest=unhex(sha2("text", 256)))

    def search_shard(index: _WindowIndex) -> DataFrame:
        scanned = with_struct_fields(
            keyed_docs.select("digest", "text"),
            apply_text_udf(index.hits, _HITS_SCHEMA),
        ).drop("text")
        return checkpoint(
            scanned.where(col("hits").isNotNull()).dropDuplicates(["digest"])
        )

    by_digest = reduce(DataFrame.union, map(search_shard, indexes)).groupBy("digest")
    aggregated = by_digest.agg(
        *[
            sort_array(flatten(collect_list(name))).alias(name)
            for name in ("item_ids", "hits")
        ]
    )
    merged = with_struct_fields(
        aggregated, let(col("hits"), _merge_hits_into_spans)
    ).drop("hits")
    result_columns = {
        "n_words": apply_text_udf(
            lambda text: len(tokenize_alphanumeric(text)), "long"
        ),
        "n_hit": zeroifnull("n_hit"),
        "item_ids": coalesce(array_distinct("item_ids"), array()),
        "spans": coalesce("spans", array()),
        "contaminated": col("spans").isNotNull(),
    }
    return restore_columns(
        Lookup(merged)
        .attach_to_few(keyed_docs, ["digest"], "left")
        .withColumns(result_columns),
        docs,
        *result_columns,
    )


def _merge_hits_into_spans(hits: Column) -> Column:
    """Compute `n_hit` and `spans` from sorted word hits, which may contain duplicates."""

    def find_span_boundaries(step: int) -> Column:
        def is_boundary(hit: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(hits, i + step)["word"] - hit["word"]) > 1, lit(True)
            )

        return F.filter(hits, is_boundary)

    spans = arrays_zip(
        find_span_boundaries(-1)["start"].alias("start"),
        find_span_boundaries(1)["end"].alias("end"),
    )
    return struct(
        array_size(array_distinct(hits["word"])).cast("long").alias("n_hit"),
        spans.alias("spans"),
    )


class _WindowIndex:
    """An index of benchmark n-grams, with an Aho-Corasick automaton over their anchors."""

    def __init__(self, passages: Iterable[_Passage], ngram_size: int):
        self._items: dict[str, set[str | None]] = {}
        windows_by_anchor = defaultdict(set)
        for item_id, words in passages:
            length = min(len(words), ngram_size)
            stride = length if len(words) == length else (length + 1) // 2
            for start in range(len(words) - length + 1 if words else 0):
                offset = -start % stride
                windows_by_anchor[
                    _to_search_string(words[start + offset : start + offset + stride])
                ].add((offset, length))
                self._items.setdefault(
                    _to_search_string(words[start : start + length]), set()
                ).add(item_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, windows in windows_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), tuple(windows)))
        self._automaton.make_automaton()

    def search(self, text: str) -> tuple:
        """Return the `_RESULT_SCHEMA` fields for one document."""
        hit_mask, item_ids = self._marked(text)
        return (
            len(hit_mask),
            int(hit_mask.sum()),
            sorted(item_ids - {None}),
            _find_hit_spans(text, hit_mask) if item_ids else [],
            bool(item_ids),
        )

    def hits(self, text: str) -> tuple:
        """Return the matched item ids and each matched word's (index, start, end), or nulls if nothing matches."""
        hit_mask, item_ids = self._marked(text)
        if not item_ids:
            return None, None
        starts, ends = _find_word_bounds(text)
        return list(item_ids - {None}), list(
            zip(
                np.flatnonzero(hit_mask).tolist(),
                starts[hit_mask].tolist(),
                ends[hit_mask].tolist(),
            )
        )

    def _marked(self, text: str) -> tuple[np.ndarray, set[str | None]]:
        words = tokenize_alphanumeric(text)
        hit_mask = np.zeros(len(words), bool)
        item_ids = set()
        for start, length, matched_ids in self._occurrences(words):
            hit_mask[start : start + length] = True
            item_ids |= matched_ids
        return hit_mask, item_ids

    def _occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start index, length and item ids of each benchmark n-gram in `words`."""
        if not self._items:
            return
        search_text = _to_search_string(words)
        word_offsets = None
        for end, (anchor_size, windows) in self._automaton.iter(search_text):
            if word_offsets is None:
                word_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
            anchor_start = int(word_offsets.searchsorted(end + 1 - anchor_size))
            for offset, length in windows:
                start = anchor_start - offset
                if 0 <= start <= len(words) - length:
                    if matched_ids := self._items.get(
                        _to_search_string(words[start : start + length])
                    ):
                        yield start, length, matched_ids


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_hit_spans(text: str, hit_mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end offsets in the original text of each run of matched words."""
    word_starts, word_ends = _find_word_bounds(text)
    run_starts, run_ends = _runs(hit_mask)
    return list(zip(word_starts[run_starts].tolist(), word_ends[run_ends - 1].tolist()))


def _find_word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    utf8_bytes = np.frombuffer(to_normalized_bytes(text), np.uint8)
    leading_bytes = utf8_bytes[utf8_bytes & 0xC0 != 0x80]
    return _runs(leading_bytes != ord(" "))


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
