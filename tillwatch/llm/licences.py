"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each word in the notices. The index then records
the positions in each notice of the words with the highest inverse document frequency (IDF). The second
pass looks up each document's words in the index; when enough postings imply the same start position,
the key phrases are verified and the match is scored. Only word counts are shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.licence_notices import COMMON_NOTICES, Notice
from tillwatch.llm.rows import with_struct_fields
from tillwatch.llm.words import tokenize_alphanumeric

MIN_SCORE = 0.75

_INDEXED_WORDS = 6
_MIN_MATCHING_POSTINGS = 2
# Number of inserted words tolerated on either side of the matching postings.
_TOLERANCE_WORDS = 8

_RESULT_SCHEMA = """struct<n_words: long, labels: array<string>, score: double,
                    matches: array<struct<start: long, notice: int, label: string, score: double>>>"""


def scan_licences(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find all occurrences of `notices` in each document by comparing normalized words.

    A match must contain all key phrases and score at least `min_score`. The score is the IDF-weighted
    fraction of the notice's words that appear in order. Verbatim notices are always detected.

    Adds `n_words`, the ordered `matches` (`start` is a zero-based word index, `notice` is an index into
    `notices`), their distinct sorted `labels`, and the highest `score`, which is 0 if nothing matches.

    Null or empty text has no words and no matches. Duplicate rows get identical results, and each counts
    towards the document frequencies. IDF ties are broken by word position in the notice.
    """
    vocabulary = {
        word for notice in notices for word in tokenize_alphanumeric(notice.text)
    }
    index = _RareWordIndex(notices, _compute_idf(docs, vocabulary), min_score)
    return with_struct_fields(docs, apply_text_udf(index.search, _RESULT_SCHEMA))


def _compute_idf(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Compute the IDF of each word in `vocabulary`. An empty sentinel token per document gives the document count."""
    doc_terms = apply_text_udf(
        lambda text: [b"", *vocabulary.intersection(tokenize_alphanumeric(text))],
        "array<binary>",
    )
    counts = docs.select(explode_outer(doc_terms).alias("word")).groupBy("word").count()
    doc_freqs = Counter({bytes(word): count for word, count in counts.collect()})
    return {
        word: math.log(1 + (doc_freqs[b""] + 1) / (doc_freqs[word] + 1))
        for word in vocabulary
    }


class _Template:
    """A tokenized notice with an IDF weight for each word."""

    def __init__(self, notice: Notice, idf: Mapping[bytes, float]):
        self.label = notice.label
        self.words = tokenize_alphanumeric(notice.text)
        self._weights = [idf[word] for word in self.words]
        self._key_phrases = [
            _join_padded(tokenize_alphanumeric(phrase))
            for phrase in notice.key_phrases or [notice.text]
        ]
        self.slack = _TOLERANCE_WORDS if notice.key_phrases else 0
        if not self.words or not self._holds_key_phrases(self.words):
            raise ValueError(
                f"The {notice.label} notice must have words and hold its own key phrases"
            )

    def rarest_places(self) -> list[int]:
        """Return the positions of the rarest words to index, including extras unless an exact match is required."""
        by_rarity = sorted(
            range(len(self.words)), key=lambda position: -self._weights[position]
        )
        return by_rarity[: _INDEXED_WORDS if self.slack else _MIN_MATCHING_POSTINGS]

    def score(self, words: list[bytes], start: int) -> float:
        """Return the IDF-weighted fraction of the notice matched near `start`, or 0 if a key phrase is missing."""
        window = words[
            max(start - self.slack, 0) : start + len(self.words) + self.slack
        ]
        if not self._holds_key_phrases(window):
            return 0.0
        blocks = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()
        matched_weights = [
            weight
            for block in blocks
            for weight in self._weights[block.a : block.a + block.size]
        ]
        return math.fsum(matched_weights) / math.fsum(self._weights)

    def _holds_key_phrases(self, words: list[bytes]) -> bool:
        text = _join_padded(words)
        return all(phrase in text for phrase in self._key_phrases)


class _RareWordIndex:
    """An inverted index mapping each rare word to its (notice index, position) postings."""

    def __init__(
        self, notices: Sequence[Notice], idf: Mapping[bytes, float], min_score: float
    ):
        self._templates = [_Template(notice, idf) for notice in notices]
        self._min_score = min_score
        self._postings = defaultdict(list)
        for notice_index, template in enumerate(self._templates):
            for position in template.rarest_places():
                self._postings[template.words[position]].append(
                    (notice_index, position)
                )

    def search(self, text: str) -> tuple:
        """Return the `_RESULT_SCHEMA` fields for one document."""
        words = tokenize_alphanumeric(text)
        matches, last_starts = [], {}
        for start, notice_index in self._candidates(words):
            template = self._templates[notice_index]
            # Postings before and after an insertion imply different starts but belong to the same match.
            if start - last_starts.get(notice_index, -math.inf) <= template.slack:
                continue
            score = template.score(words, start)
            if score and score >= self._min_score:
                matches.append((max(start, 0), notice_index, template.label, score))
                last_starts[notice_index] = start
        labels = sorted({label for _, _, label, _ in matches})
        return (
            len(words),
            labels,
            max((score for *_, score in matches), default=0.0),
            matches,
        )

    def _candidates(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return the (start, notice index) pairs for which enough postings imply the same start position."""
        postings = self._postings
        hit_positions = [i for i, word in enumerate(words) if word in postings]
        votes = Counter(
            (i - position, notice_index)
            for i in hit_positions
            for notice_index, position in postings[words[i]]
        )
        return sorted(
            (start, notice_index)
            for (start, notice_index), count in votes.items()
            if count
            >= min(_MIN_MATCHING_POSTINGS, len(self._templates[notice_index].words))
        )


def _join_padded(words: Iterable[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
