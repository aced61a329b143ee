"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import os
import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.build import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Ünï 𝒸ödé\u00a0İ x\u2003y\x1cz\x00",
    "a\n\na\r\n \n \na",
    "#*$%&|<>" * 3,
]
# Names that collide with the operators' output or intermediate columns, plus names with special characters.
CONFLICTING_COLUMNS = """row rest text_hash _salt SCORE predicted label labels kept n_words n_tokens contaminated size start chunks
    removed_chunks node component digest payload host path verdict template order offset block _input0
    a.b `c` {d}""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_docs(spark: SparkSession) -> DataFrame:
    """Create three rows per edge-case text: two duplicates and one with nulls in all other columns."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        rows * 2 + [(None, text, None, None, None) for text in EDGE_CASE_TEXTS],
    )


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def generate_text(seed: object, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def in_order(df: DataFrame, *columns: str) -> list:
    """Collect `columns` sorted by `doc_id`, as tuples or as scalars for a single column."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
