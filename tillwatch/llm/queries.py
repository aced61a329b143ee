"""Named queries that run the corpus operators on a data directory with production parameters."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    octet_length,
    sha1,
    sha2,
    sort_array,
    when,
)

from tillwatch.llm import corpus
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.licence_notices import COMMON_NOTICES, Notice
from tillwatch.llm.licences import scan_licences
from tillwatch.llm.line_dedup import remove_repeated_chunks
from tillwatch.llm.minhash import SimilarityConfig
from tillwatch.llm.mixing import DatasetMix, MixConfig, get_source_names
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.quality import QualityModel, score_quality
from tillwatch.llm.rows import sample_labelled_docs
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.toxicity import learn_lexicon, score_toxicity
from tillwatch.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tillwatch.llm.warc_reader import read_warc
from tillwatch.llm.warc_writer import ORIGINAL_PAGE_ID_FIELD, PAGE_ID_FIELD, write_warc
from tillwatch.scratch import new_scratch_path

MAX_TRUSTED_DOCUMENTS = 50_000
PASSAGE_WORDS = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Match positions are reported for these phrases, in addition to the labels of the common notices.
BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return quality metrics and filter flags for each document.

    The trusted corpus is a sample of up to `max_trusted` documents labelled as high quality.
    """
    docs = corpus.documents(spark, data_dir)
    positive_labels = corpus.read_training_labels(spark, data_dir).where(
        col("quality") == 1
    )
    scored = score_quality(
        docs,
        QualityModel.fit(
            docs, sample_labelled_docs(docs, positive_labels, "quality", max_trusted)
        ),
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(corpus.documents(spark, data_dir), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram benchmark overlap: matched word count, spans and a hash of matched item IDs."""
    contamination = find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the URL rules or path templates learned from the pages they match."""
    decisions = filter_urls(
        corpus.pages(spark, data_dir).select("page_id", "url"), URL_RULES
    )
    return decisions.drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a 0.85 similarity threshold."""
    return find_near_duplicates(
        corpus.documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned without the labels of the 20% holdout set."""
    docs = corpus.documents(spark, data_dir)
    scored = score_toxicity(
        docs, learn_lexicon(docs, corpus.read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted", "terms"
    )


def build_training_mix_config(docs: DataFrame) -> MixConfig:
    """Build a config with weights cycling 5, 2, 1 in source name order, a 150% word budget and at most two epochs."""
    return MixConfig(
        dict(zip(get_source_names(docs), cycle([5, 2, 1]))), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    docs = corpus.documents(spark, data_dir)
    return DatasetMix(docs, build_training_mix_config(docs)).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files in the shared scratch directory, then read them back and list the records."""
    archive_dir = new_scratch_path(spark, "archive")
    write_warc(corpus.pages(spark, data_dir), archive_dir)
    headers = col("headers")
    is_response = col("record_type") == "response"
    content_length = col("http_headers")["content-length"].cast("long")
    return read_warc(spark, archive_dir).select(
        headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        headers[ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, and single lines of over 50 words, keeping the first occurrence."""
    return remove_repeated_chunks(
        corpus.documents(spark, data_dir).select("doc_id", "text"), PASSAGE_WORDS
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the first and last positions of `BASE_NOTICES` matches."""
    scanned = scan_licences(
        corpus.documents(spark, data_dir), [*BASE_NOTICES, *COMMON_NOTICES]
    )
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(BASE_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        array_size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
