"""Edge-case tests for every operator: nulls in each column, duplicate rows, empty tables and column name conflicts."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_docs,
    get_tokenizer_path,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillwatch.llm import queries
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.licences import scan_licences
from tillwatch.llm.line_dedup import remove_repeated_chunks
from tillwatch.llm.mixing import DatasetMix
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.quality import QualityModel, score_quality
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.toxicity import learn_lexicon, score_toxicity
from tillwatch.llm.url_filter import filter_urls
from tillwatch.llm.warc_reader import read_warc
from tillwatch.llm.warc_writer import write_warc
from tillwatch.scratch import new_scratch_path


def through_archive(pages: DataFrame) -> DataFrame:
    archive_dir = new_scratch_path(pages.sparkSession, "archive")
    write_warc(pages, archive_dir)
    return read_warc(pages.sparkSession, archive_dir).select(
        "record_type", "target_uri", "payload"
    )


OPERATORS = {
    "quality": lambda df: score_quality(df, QualityModel.fit(df, df, buckets=64)),
    "tokens": lambda df: count_tokens(df, get_tokenizer_path()),
    "benchmark": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "urls": lambda df: filter_urls(df, queries.URL_RULES),
    "near copies": find_near_duplicates,
    "toxicity": lambda df: score_toxicity(
        df, learn_lexicon(df, df.selectExpr("doc_id", "doc_id % 2 toxic"))
    ),
    "mixing": lambda df: DatasetMix(df, queries.build_training_mix_config(df)).usage(),
    "archive": through_archive,
    "lines": remove_repeated_chunks,
    "licences": scan_licences,
}


def make_edge_case_docs_with_pages(spark) -> DataFrame:
    page_columns = {
        "page_id": col("doc_id"),
        "url": concat(lit("x://net/es/"), "text"),
        "html": col("text"),
    }
    return make_edge_case_docs(spark).withColumns(page_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_is_unaffected_by_conflicting_columns(
    spark, name
):
    df = make_edge_case_docs_with_pages(spark)
    baseline = OPERATORS[name](df).toArrow()
    with_conflicts = OPERATORS[name](
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    ).toArrow()
    assert baseline.num_rows == df.count()
    assert_same_rows(with_conflicts.select(baseline.column_names), baseline)
    assert all(
        set(row) == {"mine"}
        for row in collect_rows(with_conflicts.drop_columns(baseline.column_names))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name](make_edge_case_docs_with_pages(spark).limit(0)).collect() == []
    )
