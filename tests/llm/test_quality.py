"""Tests for quality metrics against a Python reference, and for predictions against held-out labels."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    generate_text,
    runs,
    get_sample_dir,
    read_sample_rows,
    split_on_whitespace,
    make_documents,
)
from tests.support.compare import executed_plan
from tillwatch.llm import queries
from tillwatch.llm.quality import QualityModel, score_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(runs(words, 5))
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(runs(words, 5))
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    boundary_texts = [
        f"a b c d e {generate_text(0, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    repetitive_texts = [
        generate_text(seed, seed, vocabulary=2).replace("w1 w1", "w1\nw1")
        for seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *repetitive_texts,
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += ["x " * 100_000, generate_text(2, 200_000, 12)]
    scored_df = score_quality(make_documents(spark, *texts), QualityModel([0]))
    assert in_order(scored_df, *METRIC_COLUMNS) == list(map(measures, texts))
    assert not any(node in executed_plan(scored_df) for node in ("Python", "Exchange"))


def test_log_ratio_matches_smoothed_multinomials(spark):
    model = QualityModel.fit(
        make_documents(spark, "a", "a", "a", "b"), make_documents(spark, "a", "a")
    )
    scores = in_order(
        score_quality(make_documents(spark, "a", "b", "unseen", None), model),
        "log_ratio",
    )
    assert scores == pytest.approx(
        [math.log(3 / 2.5), math.log(1 / 1.5), 0, 0], abs=0.001
    )


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = make_documents(
        spark, generate_text(0, 10), generate_text(0, 5000), "too short"
    )
    scored_df = score_quality(docs, QualityModel([-250]))
    assert in_order(scored_df, "log_ratio", "kept") == [(-0.25, True)] * 2 + [
        (-0.25, False)
    ]
    assert not any(in_order(score_quality(docs, QualityModel([-251])), "kept"))


def test_model_is_neutral_when_either_corpus_has_no_words(spark):
    text_df = make_documents(spark, "a b")
    null_text_df = make_documents(spark, None)
    assert (
        QualityModel.fit(text_df, null_text_df, 8)
        == QualityModel.fit(null_text_df, text_df, 8)
        == QualityModel([0] * 8)
    )


def test_query_keeps_held_out_high_quality_docs_and_drops_low_quality_docs(spark):
    result_df = queries.quality_verdicts(spark, get_sample_dir())
    rows = in_order(result_df, "doc_id", "kept", *METRIC_COLUMNS)
    assert [row[2:] for row in rows] == [
        measures(doc["text"]) for doc in read_sample_rows("documents")
    ]
    kept_by_id = {row[0]: row[1] for row in rows}
    labels = read_sample_rows("labels")
    held_out_labels = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    high_quality_kept = [
        kept_by_id[row["doc_id"]] for row in held_out_labels if row["quality"]
    ]
    low_quality_kept = [
        kept_by_id[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(high_quality_kept) > 0.9 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.1 * len(low_quality_kept)
