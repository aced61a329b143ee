"""Score document quality by the likelihood ratio of hashed n-grams under trusted text versus the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets (Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling", 2023). Fitting shuffles one count per bucket
per task. The ratios are then embedded as an array literal, so scoring is a projection with no shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.rows import with_struct_fields
from tillwatch.llm.words import (
    NON_WHITESPACE_PATTERN,
    index_range,
    let,
    tokenize_whitespace,
)

BUCKETS = 2**16
# In nats per n-gram. Text that resembles the trusted corpus scores around 0.
MIN_LOG_RATIO = -0.25

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_REPEAT_NGRAM_SIZE = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Log ratios are stored as integer thousandths of a nat, so sums are identical in any order and on any machine.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of n-gram probability in trusted text to that in the raw corpus."""

    log_ratios: Sequence[int]

    @classmethod
    def fit(
        cls, raw_docs: DataFrame, trusted_docs: DataFrame, buckets: int = BUCKETS
    ) -> "QualityModel":
        """Fit the model on n-gram counts from both `text` columns. If either has no words, all log ratios are 0.

        Both multinomials are smoothed with the same uniform mixture weight, equivalent to one trusted
        n-gram per bucket. Buckets with too few observations therefore have a log ratio close to 0.
        """
        raw_counts = _count_by_bucket(raw_docs, buckets)
        trusted_counts = _count_by_bucket(trusted_docs, buckets)
        if not any(raw_counts):
            return cls([0] * buckets)
        scale = sum(trusted_counts) / sum(raw_counts)
        ratios = (
            (trusted + 1) / (scale * raw + 1)
            for trusted, raw in zip(trusted_counts, raw_counts)
        )
        return cls([round(_STEPS_PER_NAT * math.log(ratio)) for ratio in ratios])

    def mean_log_ratio(self, word_hashes: Column) -> Column:
        """Return a text's mean log-likelihood ratio per n-gram from its word hashes, or 0 if it has no words."""
        # Use one JSON literal, parsed once by the optimiser; `lit` would call the JVM for every element.
        ratio_lookup = from_json(
            lit(json.dumps(list(self.log_ratios), separators=(",", ":"))), "array<int>"
        )

        def add_log_ratios(acc: Column, bigram: Column) -> Column:
            unigram_bucket, bigram_bucket = _buckets(
                bigram["word"], bigram["next"], len(self.log_ratios)
            )
            return acc + (ratio_lookup[unigram_bucket] + ratio_lookup[bigram_bucket])

        total = aggregate(
            _build_bigrams(word_hashes), lit(0).cast("long"), add_log_ratios
        )
        return total / greatest(array_size(word_hashes), lit(1)) / (2 * _STEPS_PER_NAT)


def score_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute metrics on whitespace-delimited words, score each document with `model` and flag those to keep.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line)
    and `n_repeat_words` (words covered by 5-grams that occur more than once). `base_failed` flags documents
    with fewer than ten words or more than 20% repeated words. Any other document is `kept` if its
    `log_ratio` is greater than or equal to `min_log_ratio`.

    Null or empty text has counts of 0 and fails. Duplicate rows get the same result. Time complexity is
    O(n log n) in the text length.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": array_size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(
                    split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
                ),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*count_cols, model.mean_log_ratio(hashes).alias("log_ratio"))

    metrics = let(
        tokenize_whitespace(text),
        lambda words: let(
            _hash_words(words), lambda hashes: compute_metrics(words, hashes)
        ),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    flags = struct(
        failed.alias("base_failed"),
        (~failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
    )
    return with_struct_fields(with_struct_fields(docs, metrics), flags)


def _count_by_bucket(docs: DataFrame, buckets: int) -> list[int]:
    bigrams = docs.select(tokenize_whitespace(col("text")).alias("words")).select(
        inline(_build_bigrams(col("words")))
    )
    hashes = xxhash64("word"), when(col("next").isNotNull(), xxhash64("next"))
    ngrams = bigrams.select(explode(array(*_buckets(*hashes, buckets))).alias("bucket"))
    counts = dict(zip(*ngrams.groupBy("bucket").count().toArrow().to_pydict().values()))
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _build_bigrams(words: Column) -> Column:
    """Pair each `word` with the `next` word, which is null for the last one."""
    return arrays_zip(
        words.alias("word"), F.slice(words, 2, array_size(words)).alias("next")
    )


def _buckets(word_hash: Column, next_hash: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram bucket indices for a word."""
    return [
        pmod(ngram, lit(buckets)).cast("int")
        for ngram in (word_hash, xxhash64(word_hash, next_hash))
    ]


def _count_duplicates(values: Column) -> Column:
    return array_size(values) - array_size(array_distinct(values))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash prefilter rules out most texts, and most n-grams in the rest. Remaining candidates are compared as text.
    """

    def slice_ngram(values: Column, start: Column) -> Column:
        return F.slice(values, start + 1, _REPEAT_NGRAM_SIZE)

    def find_repeated_starts(ngram_hashes: Column) -> Column:
        # Pack the hash into the high 32 bits of a long and the start into the low 32; this sorts far faster than a struct.
        packed = transform(
            ngram_hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32) + start
        )
        candidates = _filter_duplicate_keys(packed, lambda entry: shiftright(entry, 32))
        return _filter_duplicate_keys(
            transform(candidates, decode_ngram), lambda entry: entry["words"]
        )["start"]

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", slice_ngram(words, start)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_NGRAM_SIZE)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(ngram_hashes: Column) -> Column:
        count = let(sort_array(find_repeated_starts(ngram_hashes)), count_covered_words)
        return when(_count_duplicates(ngram_hashes) > 0, count).otherwise(0)

    starts = index_range(array_size(words) - _REPEAT_NGRAM_SIZE + 1)
    return let(
        transform(starts, lambda start: xxhash64(slice_ngram(hashes, start))),
        count_from_hashes,
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep entries whose `key` occurs more than once. Sorting the entries must also order them by `key`."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), filter_sorted)
