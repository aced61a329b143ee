"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalised text.

The lexicon can be handwritten or learnt from labelled documents, which supports languages that have
no existing word list. Scoring scans each text once and needs no shuffle.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode_outer, log, when

from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.folding import tokenize_normalized
from tillwatch.llm.rows import sample_labelled_docs, with_struct_fields
from tillwatch.scratch import checkpoint

MAX_LABELLED = 50_000
MAX_TERMS = 2_000

# Common English phrases that would otherwise cause false positives.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Added to every word count so that a single match does not dominate the score of a short text.
_PADDING_WORDS = 500
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_G_STATISTIC = 10.83
_L2_PENALTY = 0.02
_NUM_ITERATIONS = 1_000


@dataclass(frozen=True)
class Lexicon:
    """Single- or multi-word terms with their `weights`, plus `exceptions`: phrases in which matches are ignored.

    A text's log odds are `bias` plus its weighted matches per 500 words, with its word count padded by 500.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = HARMLESS_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `score` from 0 to 1, `predicted` (1 if score >= 0.5, else 0) and the sorted `terms` that matched.

    Only `text` is read, without truncation, and terms match whole normalised words. Null or empty text
    is scored on the bias alone. Duplicate rows get identical results.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = _Matcher(terms, lexicon.exceptions)

    def score_text(text: str) -> tuple[float, int, list[str]]:
        densities = matcher.densities(text)
        score = float(
            _sigmoid(
                lexicon.bias
                + sum(weights[term_id] * density for term_id, density in densities)
            )
        )
        return (
            score,
            int(score >= 0.5),
            sorted(terms[term_id] for term_id, _ in densities),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            score_text, "struct<score: double, predicted: int, terms: array<string>>"
        ),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn a lexicon of normalised terms from `labels` (`doc_id`, `toxic`), using at most `max_labelled` documents.

    Candidates are the `max_terms` words most associated with toxic documents, with ties broken alphabetically.
    Logistic regression then fits their weights, so words that only co-occur with an insult get no weight.
    The lexicon is empty unless both classes are present; with no labels at all, every score is low.
    """
    sample = checkpoint(sample_labelled_docs(docs, labels, "toxic", max_labelled))
    terms = _select_candidate_terms(sample, max_terms)
    matches = apply_text_udf(
        _Matcher(terms, exceptions).densities,
        "array<struct<term: int, density: double>>",
    )
    examples = (
        sample.select("doc_id", "label", matches.alias("matches"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return Lexicon({}, exceptions=exceptions)
    weights, bias = _fit_logistic_regression(examples, len(terms))
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


class _Matcher:
    """A single Aho-Corasick automaton that matches both terms and exception phrases."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := tokenize_normalized(phrase):
                self._automaton.add_word(
                    _join_padded(words), (term_id, len(_join_padded(words)))
                )
        self._automaton.make_automaton()

    def densities(self, text: str) -> list[tuple[int, float]]:
        """Return the index and length-normalised count of each term that occurs outside an exception phrase."""
        if not len(self._automaton):
            return []
        words = tokenize_normalized(text)
        matches = sorted(
            (end - size, -end, term_id)
            for end, (term_id, size) in self._automaton.iter(_join_padded(words))
        )
        counts, exception_end = Counter(), 0
        for _, negated_end, term_id in matches:
            if term_id is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                counts[term_id] += 1
        return [
            (term_id, count * _PADDING_WORDS / (len(words) + _PADDING_WORDS))
            for term_id, count in counts.items()
        ]


def _join_padded(words: list[str]) -> str:
    return " ".join(["", *words, ""])


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the top words that occur mostly in toxic documents and are significant under a G-test."""
    (base_rate,) = sample.agg(avg("label")).first()
    if base_rate in (None, 0, 1):
        return []
    distinct_words = apply_text_udf(
        lambda text: list(set(tokenize_normalized(text))), "array<string>"
    )
    by_word = sample.select(
        explode_outer(distinct_words).alias("word"), "label"
    ).groupBy("word")
    word_stats = by_word.agg(
        F.count("word").alias("holders"), avg("label").alias("rate")
    )
    rate = col("rate")
    g_statistic = (
        2
        * col("holders")
        * (
            _kl_divergence_term(rate, base_rate)
            + _kl_divergence_term(1 - rate, 1 - base_rate)
        )
    )
    candidates = word_stats.where(
        (rate > (1 + base_rate) / 2) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return [
        row.word
        for row in candidates.orderBy(g_statistic.desc(), "word").take(max_terms)
    ]


def _kl_divergence_term(rate: Column, expected: float) -> Column:
    return when(rate > 0, rate * log(rate / expected)).otherwise(0.0)


def _fit_logistic_regression(
    examples: pa.Table, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with non-negative weights, using AdaGrad to adapt to term frequency."""
    labels = examples["label"].to_numpy()
    matches = examples["matches"].combine_chunks()
    doc_indices = pc.list_parent_indices(matches).to_numpy()
    term_ids, densities = (field.to_numpy() for field in matches.flatten().flatten())
    weights = np.zeros(num_terms + 1)
    squared_gradient_sum = np.ones(num_terms + 1)
    for _ in range(_NUM_ITERATIONS):
        errors = (
            _sigmoid(
                weights[-1]
                + np.bincount(doc_indices, weights[term_ids] * densities, len(labels))
            )
            - labels
        )
        gradient = (
            np.append(
                np.bincount(term_ids, errors[doc_indices] * densities, num_terms),
                errors.sum(),
            )
            + _L2_PENALTY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= 4 * gradient / np.sqrt(squared_gradient_sum)
        weights[:-1] = weights[:-1].clip(min=0)
    return weights[:-1], float(weights[-1])


def _sigmoid(log_odds: float | np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
