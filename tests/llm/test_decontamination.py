"""Tests for benchmark n-gram matching against a brute-force reference implementation."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    in_order,
    make_edge_case_docs,
    plain,
    generate_text,
    runs,
    make_documents,
)
from tests.support.build import make_df
from tests.support.compare import assert_same_rows
from tillwatch.llm.decontamination import INDEX_SHARD_BYTES, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = plain(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        length = min(len(plain(item_text)), 10)
        item_ngrams = set(runs(plain(item_text), length))
        for start, ngram in enumerate(runs(words, length) if length else []):
            if ngram in item_ngrams:
                matched_positions |= set(range(start, start + length))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("part_bytes", [INDEX_SHARD_BYTES, 400])
def test_overlapping_ngrams_of_varying_length_match_brute_force(spark, part_bytes):
    items = [
        (length, generate_text(length, length, vocabulary=2)) for length in range(6, 30)
    ]
    items += [
        (None, "one"),
        (1, None),
        (2, "?!"),
        (3, "ünï"),
        (4, "𝒸ödé\u00a0İ"),
        (9, "A a"),
        items[0],
    ]
    texts = [
        generate_text(f"doc {seed}", seed % 60, vocabulary=2).upper()
        for seed in range(300)
    ] + EDGE_CASE_TEXTS
    result_df = find_contamination(
        make_documents(spark, *texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        part_bytes=part_bytes,
    )
    expected = [brute_force_contamination(text, items) for text in texts]
    assert (
        in_order(result_df, "n_words", "n_hit", "item_ids", "contaminated") == expected
    )


def test_spans_index_original_text_at_large_offsets(spark):
    passage = "Où EST, la\n😀 gare"
    text = f"é😀 {passage}? {generate_text(0, 400_000)} ({passage})"
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "où est la 😀 gare")])
    (spans,) = in_order(
        find_contamination(make_documents(spark, text), benchmark_df), "spans"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [passage] * 2


def test_ignores_partial_matches_and_matches_answers_independently(spark):
    question = generate_text(0, 12).split()
    benchmark_df = make_df(
        spark,
        "item_id int, question string, answer string",
        [(1, " ".join(question), "blue whale")],
    )
    docs = make_documents(
        spark,
        " ".join(question[2:]),
        " ".join(question[3:]),
        "a Blue Whale!",
        "blue whales",
    )
    assert in_order(
        find_contamination(docs, benchmark_df, ["question", "answer"]), "n_hit"
    ) == [10, 0, 2, 0]


def test_empty_benchmark_produces_no_matches(spark):
    assert in_order(
        find_contamination(
            make_documents(spark, "a b"), make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_long_item_matches_every_10_gram_and_no_9_gram(spark):
    item_text = generate_text(0, 2_003)
    texts = [
        " ".join(ngram)
        for length in (10, 9)
        for ngram in runs(item_text.split(), length)
    ]
    result_df = find_contamination(
        make_documents(spark, *texts),
        make_df(spark, BENCHMARK_SCHEMA, [(1, item_text)]),
    )
    assert in_order(result_df, "n_hit") == [10] * 1_994 + [0] * 1_995


def test_sharded_index_matches_unsharded_on_edge_cases(spark):
    words = generate_text(0, 40).split()
    item_words = [words[:12], words[6:18], words[18:28], words[30:], ["ünï"]]
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(None, "one"), *enumerate(map(" ".join, item_words))]
    )
    base_df = make_edge_case_docs(spark).unionByName(
        make_documents(spark, f"é😀 {', '.join(words)}."), allowMissingColumns=True
    )
    docs = base_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "hits", "spans"], lit("mine"))
    )
    unsharded_df = find_contamination(docs, benchmark_df)
    sharded_df = find_contamination(docs, benchmark_df, part_bytes=50)
    assert dict(sharded_df.dtypes) == dict(unsharded_df.dtypes)
    assert_same_rows(sharded_df.toArrow().select(unsharded_df.columns), unsharded_df)
    assert (
        find_contamination(docs.limit(0), benchmark_df, part_bytes=200).collect() == []
    )
