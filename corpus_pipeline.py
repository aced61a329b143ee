"""Pipeline that turns raw documents into training blocks for a language model.

Each stage reads the full output of the previous stage. Its result is written as Parquet to shared
storage and read back, so losing an executor recomputes at most part of one stage.

Nulls, empty or very long texts, duplicate rows and empty tables are handled as documented by each stage's
operator. All stages except the last preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillwatch.llm import corpus
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.line_dedup import remove_repeated_chunks
from tillwatch.llm.mixing import DatasetMix
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.queries import PASSAGE_WORDS, build_training_mix_config
from tillwatch.llm.rows import restore_columns, stash_columns
from tillwatch.llm.toxicity import learn_lexicon, score_toxicity
from tillwatch.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels. Without labels, nothing is dropped."""
    lexicon = learn_lexicon(docs, corpus.read_training_labels(spark, sf_dir))
    scored_df = score_toxicity(stash_columns(docs, text="text"), lexicon)
    return restore_columns(scored_df.where(col("predicted") == 0), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, update `n_chars`, and drop documents that become empty as a result.

    Duplicate passages over 50 words are removed even if they are one line. The next stage compares the remaining text.
    """
    deduped_df = remove_repeated_chunks(
        stash_columns(docs, doc_id="doc_id", text="text", n_chars="n_chars"),
        PASSAGE_WORDS,
    )
    is_modified = col("removed_chunks") > 0
    updated_df = deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    return restore_columns(
        updated_df.where(~is_modified | (col("text") != "")), docs, "text", "n_chars"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    flagged_df = find_contamination(
        stash_columns(docs, text="text"), corpus.benchmark(spark, sf_dir)
    )
    return restore_columns(flagged_df.where(~col("contaminated")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training blocks keyed by `shard` and `slot`, each with its `text` and source `doc_ids`."""
    return DatasetMix(docs, build_training_mix_config(docs)).blocks()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is retained in shared storage."""
    docs = corpus.documents(spark, sf_dir)
    output_dir = new_scratch_path(spark, "corpus")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs
