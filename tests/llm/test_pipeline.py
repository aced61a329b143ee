"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    in_order,
    make_edge_case_docs,
    generate_text,
)
from tests.support.build import make_df
from tests.support.compare import get_sorted_values, collect_rows

FOOTER = "\n".join(generate_text(("footer", line), 4) for line in range(30))
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 80, vocabulary=500) for doc_id in range(100)
}
TOXIC_DOCS = {
    doc_id: f"snerk {generate_text(doc_id, 80, vocabulary=500)} snerk"
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: f"{generate_text(200, 80)} 5NERK sn3rk",
    201: f"{generate_text(201, 300)}\n{FOOTER}",
    202: f"{generate_text(202, 300)}\n{FOOTER}",
    203: f"{generate_text(201, 300)}\n{FOOTER}",
    204: f"{CLEAN_DOCS[0]} and more",
    205: f"{generate_text(205, 50)} {generate_text('question', 10)}",
    206: generate_text(206, 100_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    make_df(spark, DOCUMENT_SCHEMA, docs).write.parquet(f"{path}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, generate_text("question", 20))]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    blocks_df = corpus_pipeline.run(spark, folder)
    output_dir = blocks_df.inputFiles()[0].split("/mixing/")[0]
    remaining_ids = set(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS)
    dropped_by_stage = {
        "toxicity": {*TOXIC_DOCS, 200},
        "line_dedup": {203},
        "near_dedup": {204},
        "decontamination": {205},
    }
    for stage_name, dropped_ids in dropped_by_stage.items():
        stage_df, remaining_ids = (
            spark.read.parquet(f"{output_dir}/{stage_name}"),
            remaining_ids - dropped_ids,
        )
        assert get_sorted_values(stage_df, "doc_id") == sorted(remaining_ids)
        assert stage_df.schema == make_df(spark, DOCUMENT_SCHEMA, []).schema
    doc_stats = {
        doc_id: (text.count("\n"), n_chars - len(text))
        for doc_id, text, *_, n_chars in collect_rows(stage_df)
    }
    assert doc_stats[201] == (30, 0) and doc_stats[202] in [
        (n_newlines, 0) for n_newlines in range(6)
    ]
    assert {
        doc_id
        for doc_ids in get_sorted_values(blocks_df, "doc_ids")
        for doc_id in doc_ids
    } == remaining_ids
    assert sum(get_sorted_values(blocks_df, "n_words")) == int(
        1.5 * len(" ".join(get_sorted_values(stage_df, "text")).split())
    )


def test_line_dedup_keeps_only_first_occurrence_of_line_over_fifty_words(spark, folder):
    long_line = generate_text("passage", 51)
    short_line = generate_text("shorter", 50)
    shared_lines = [long_line, long_line, long_line, short_line, short_line]
    texts = [
        f"{generate_text(('above', doc_id), 90)}\n{line}\n{generate_text(('below', doc_id), 90)}"
        for doc_id, line in enumerate(shared_lines)
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in enumerate([*texts, long_line])
        ],
    )
    expected = [texts[0], *(text.replace(f"{long_line}\n", "") for text in texts[1:])]
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert in_order(deduped_df, "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [21, 19, 10, 21, 4])),
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, stage, rows
):
    docs = make_edge_case_docs(spark).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    result = stage(spark, docs, folder).toArrow()
    assert result.num_rows == rows
    if stage is not corpus_pipeline.mix_sources:
        assert result.column_names == docs.columns
        assert set(collect_rows(result.select(CONFLICTING_COLUMNS))) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }
    assert stage(spark, docs.limit(0), folder).collect() == []
