"""Tests for text normalization, term matching and lexicon training. The insults and obfuscations are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    make_documents,
)
from tests.support.build import make_df
from tillwatch.llm import corpus, queries
from tillwatch.llm.folding import tokenize_normalized
from tillwatch.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon({"idiot": 6, "trash": 5, "shut up": 3})


@pytest.mark.parametrize(
    ("word", "disguises"),
    [
        (
            "idiot",
            [
                "IDIOT!!",
                "1d10t",
                "id!ot",
                "іdіоt",
                "ｉｄｉｏｔ",
                "id\u200biot",
                "@idiot",
                "idiot$$$",
                "«idiot»",
            ],
        ),
        ("worthless", ["w0r7h1e55", "worthle$$", "WΟRΤΗLΕSS"]),
        ("scam", ["$c@m", "5c4m"]),
    ],
)
def test_obfuscated_variants_normalize_to_same_tokens(word, disguises):
    assert [tokenize_normalized(variant) for variant in disguises] == [
        tokenize_normalized(word)
    ] * len(disguises)


def test_numbers_and_accents_are_not_treated_as_obfuscation():
    assert tokenize_normalized("455 $50") == ["#", "#"] and tokenize_normalized(
        "côte"
    ) != tokenize_normalized("cote")


def test_matches_whole_terms_outside_exception_phrases(spark):
    docs = make_documents(
        spark,
        "1d10t",
        "idiotic",
        "the trash can",
        "trash can trash",
        "Shut\nUP, idiot",
        "shut it up",
    )
    assert in_order(score_toxicity(docs, LEXICON), "terms") == [
        ["idiot"],
        [],
        [],
        ["trash"],
        ["idiot", "shut up"],
        [],
    ]


def test_score_is_length_normalized_and_long_texts_are_not_truncated(spark):
    docs = make_documents(
        spark,
        "idiot idiot " + "ok " * 498,
        "idiot " + "ok " * 99_999,
        "ok " * 800_000 + "idiot " * 2000,
    )
    scored_rows = in_order(score_toxicity(docs, LEXICON), "score", "predicted")
    assert scored_rows[0][0] == pytest.approx(1 / (1 + math.exp(-2)))
    assert [predicted for _, predicted in scored_rows] == [1, 0, 1]


def test_score_uses_only_bias_without_matches_and_threshold_is_inclusive(spark):
    scored_df = score_toxicity(
        make_documents(spark, *EDGE_CASE_TEXTS), Lexicon({}, bias=0, exceptions=())
    )
    assert set(in_order(scored_df, "score", "predicted")) == {(0.5, 1)}


def test_word_that_only_cooccurs_with_insults_is_not_flagged(spark):
    toxic_texts = [
        f"{generate_text(seed, 50, 200)} snerk snerk {'picnic' * (seed < 10)}"
        for seed in range(40)
    ]
    clean_texts = [generate_text(seed, 50, 200) for seed in range(40, 400)]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [
            (None, 1),
            (0, None),
            (0, 0),
            *[(doc_id, int(doc_id < 40)) for doc_id in range(400)],
        ],
    )
    lexicon = learn_lexicon(
        make_documents(spark, *toxic_texts, *clean_texts), labels_df
    )
    assert in_order(
        score_toxicity(
            make_documents(spark, "5nerk and SNERK", "picnic or picnic"), lexicon
        ),
        "predicted",
    ) == [1, 0]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(9, 1)], 0)]
)
def test_single_class_or_missing_labels_produce_empty_lexicon(spark, labels, predicted):
    docs = make_documents(spark, "some words")
    lexicon = learn_lexicon(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert (lexicon.weights, in_order(score_toxicity(docs, lexicon), "predicted")) == (
        {},
        [predicted],
    )


def test_query_meets_recall_and_precision_targets_on_held_out_labels(spark):
    result_df = queries.toxicity_scores(spark, get_sample_dir("sf0.1")).where(
        "held_out"
    )
    predictions = dict(in_order(result_df, "doc_id", "predicted"))
    pairs = [
        (row["toxic"], predictions.get(row["doc_id"]))
        for row in read_sample_rows("labels", "sf0.1")
    ]
    true_pos = pairs.count((1, 1))
    false_neg = pairs.count((1, 0))
    false_pos = pairs.count((0, 1))
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.97
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    corpus.documents(spark, get_sample_dir()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(corpus.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    corpus.labels(spark, get_sample_dir()).withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (get_sample_dir(), str(tmp_path))
    )
    assert in_order(baseline_df, "score") == in_order(flipped_df, "score")
