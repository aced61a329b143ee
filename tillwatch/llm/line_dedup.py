"""Deduplicate runs of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, with a chunk boundary at each local minimum. A
boundary therefore depends only on the two lines on either side of it, so a passage is split the same
way wherever it occurs. Chunks have at least two lines, and three on average. Only fingerprints are
shuffled at first; chunks with duplicate fingerprints are then fetched and compared byte for byte.

A passage of only a few lines rarely contains two boundaries. To still detect it, the shortest passages
starting and ending at each line are also emitted as chunks. Together they cover every line of
any longer passage without extending beyond it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    restore_columns,
    with_group_aggregates,
)
from tillwatch.llm.words import index_range, let, tokenize_whitespace
from tillwatch.operators.filters import add_pushdown_barrier
from tillwatch.operators.joins import Lookup
from tillwatch.scratch import checkpoint

# Blank lines stay attached to the preceding line, so they never turn a single line into a chunk.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_chunks(
    docs: DataFrame, passage_words: int | None = None
) -> DataFrame:
    """Remove from `text` every chunk that occurs earlier in the corpus, and add `removed_chunks` and `removed_bytes`.

    The first occurrence, by `doc_id` (nulls first) and position, is kept, so no line is lost from the corpus.
    Lines at the edges of a duplicate run may also remain, since they share a chunk with the surrounding text.
    If `passage_words` is set, a passage is one or more lines totalling more than that many whitespace-delimited
    words. A passage with an earlier, non-overlapping occurrence is removed in full regardless of context,
    along with its trailing blank lines. Chunks then overlap, and `removed_chunks` counts each of them.

    Returns one row per input row. Null text stays null, and text with all lines removed becomes empty.
    Rows with the same id and text are one document and get identical results; different texts sharing an id
    are ordered by hash. Runtime is linear in text length, and at worst linear in `passage_words`.
    """
    keyed_docs = with_document_key(docs)
    chunks = let(_split_lines(), lambda lines: _build_chunks(lines, passage_words))
    fingerprints = checkpoint(keyed_docs.select(*DOCUMENT_KEY, inline(chunks)))
    position_key = [*DOCUMENT_KEY, "start"]
    candidates = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        position_key,
        {"copies": F.count("*")},
        having=col("copies") > 1,
    )

    candidate_docs = Lookup(_group_chunks_by_document(candidates)).attach_to_few(
        keyed_docs, DOCUMENT_KEY
    )
    contents = candidate_docs.select(
        *DOCUMENT_KEY, inline(let(_split_lines(), _with_chunk_content))
    )
    aggregates = {"original": F.min(struct(*position_key)), "copies": F.count("*")}
    exact_matches = with_group_aggregates(
        contents, ["content"], position_key, aggregates, having=col("copies") > 1
    )
    last_non_overlapping = struct(
        *DOCUMENT_KEY, (col("start") - col("size")).alias("start")
    )
    duplicates = exact_matches.where(col("original") <= last_non_overlapping)
    deduplicated = _remove_chunks(
        Lookup(_group_chunks_by_document(duplicates)).attach_to_few(
            keyed_docs, DOCUMENT_KEY, "left"
        )
    )
    return restore_columns(
        deduplicated, docs, "text", "removed_chunks", "removed_bytes"
    )


def _split_lines() -> Column:
    return split("text", _LINE_BREAK_PATTERN)


def _build_chunks(lines: Column, passage_words: int | None) -> Column:
    """Build chunk structs with `start`, `size`, `fingerprint` and a `passage` flag marking shortest passages."""

    def split_at_boundaries(boundaries: Column) -> Column:
        return transform(
            index_range(array_size(boundaries) - 1),
            lambda i: _make_chunk_struct(
                boundaries[i], boundaries[i + 1] - boundaries[i]
            ),
        )

    rolling = let(
        transform(lines, lambda line: xxhash64(line)), _compute_rolling_hashes
    )
    chunks = F.filter(
        let(let(rolling, _find_chunk_boundaries), split_at_boundaries),
        lambda chunk: chunk["size"] > 1,
    )
    if passage_words is not None:
        chunks = _with_passages(chunks, lines, passage_words)
    return transform(
        chunks,
        lambda chunk: chunk.withField(
            "fingerprint", xxhash64(_get_chunk_content(lines, chunk))
        ),
    )


def _make_chunk_struct(start: Column, size: Column, is_passage: bool = False) -> Column:
    return struct(
        start.alias("start"), size.alias("size"), lit(is_passage).alias("passage")
    )


def _with_passages(chunks: Column, lines: Column, passage_words: int) -> Column:
    """Extend `chunks` with the shortest passages starting or ending at each line, deduplicated by line range."""

    def compute_bidirectional_sizes(word_counts: Column) -> Column:
        ending = reverse(
            let(
                reverse(word_counts),
                lambda reversed_counts: _compute_passage_sizes(
                    reversed_counts, passage_words
                ),
            )
        )
        return struct(
            _compute_passage_sizes(word_counts, passage_words).alias("starting"),
            ending.alias("ending"),
        )

    def merge_passages(sizes: Column) -> Column:
        def is_not_starting_passage(chunk: Column) -> Column:
            return sizes["starting"][chunk["start"]] != chunk["size"]

        def is_not_ending_passage(chunk: Column) -> Column:
            return sizes["ending"][chunk["start"] + chunk["size"] - 1] != chunk["size"]

        starting = transform(
            sizes["starting"],
            lambda size, i: when(size > 0, _make_chunk_struct(i, size, True)),
        )
        ending = transform(
            sizes["ending"],
            lambda size, i: when(
                size > 0, _make_chunk_struct(i - size + 1, size, True)
            ),
        )
        other_chunks = F.filter(
            chunks,
            lambda chunk: is_not_starting_passage(chunk) & is_not_ending_passage(chunk),
        )
        return concat(
            array_compact(starting),
            F.filter(array_compact(ending), is_not_starting_passage),
            other_chunks,
        )

    return let(
        let(
            transform(lines, lambda line: F.size(tokenize_whitespace(line))),
            compute_bidirectional_sizes,
        ),
        merge_passages,
    )


def _compute_passage_sizes(word_counts: Column, passage_words: int) -> Column:
    """For each start line, return the fewest lines whose total word count exceeds `passage_words`, or 0 if none do."""

    def make_accumulator(num_words: Column, size: Column) -> Column:
        return struct(num_words.alias("words"), size.alias("size"))

    def add_line(acc: Column, count: Column) -> Column:
        return when(acc["words"] > passage_words, acc).otherwise(
            make_accumulator(acc["words"] + count, acc["size"] + 1)
        )

    def finish(acc: Column) -> Column:
        return when(acc["words"] > passage_words, acc["size"]).otherwise(0)

    def compute_size(start: Column) -> Column:
        # Only the first line of a text can be blank, so a shortest passage has at most `passage_words + 2` lines.
        return aggregate(
            F.slice(word_counts, start + 1, passage_words + 2),
            make_accumulator(lit(0), lit(0)),
            add_line,
            finish,
        )

    return transform(index_range(array_size(word_counts)), compute_size)


def _compute_rolling_hashes(hashes: Column) -> Column:
    """Compute one cyclic polynomial hash for each pair of adjacent lines."""

    def hash_pair(i: Column) -> Column:
        rotated = shiftleft(hashes[i], 1).bitwiseOR(shiftrightunsigned(hashes[i], 63))
        return rotated.bitwiseXOR(hashes[i + 1])

    return transform(index_range(array_size(hashes) - 1), hash_pair)


def _find_chunk_boundaries(rolling: Column) -> Column:
    """Return the chunk start indices, then the line count. The first and last hashes never count as local minima."""
    num_hashes = array_size(rolling)
    minima = F.filter(
        index_range(num_hashes),
        lambda i: (rolling[i] < get(rolling, i - 1))
        & (rolling[i] < get(rolling, i + 1)),
    )
    return concat(
        array(lit(0)), transform(minima, lambda i: i + 1), array(num_hashes + 1)
    )


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    """Collect each document's `chunks` into one array, whose size is less than three times the line count."""
    return chunks.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "size", "passage")).alias("chunks")
    )


def _get_chunk_content(lines: Column, chunk: Column) -> Column:
    """Return the bytes used to compare a chunk, excluding trailing blank lines if it is a passage."""
    last_line = lines[chunk["start"] + chunk["size"] - 1]
    tail = when(chunk["passage"], substring_index(last_line, "\n", 1)).otherwise(
        last_line
    )
    return concat_ws(
        "\n", F.slice(lines, chunk["start"] + 1, chunk["size"] - 1), tail
    ).cast("binary")


def _with_chunk_content(lines: Column) -> Column:
    return transform(
        "chunks",
        lambda chunk: chunk.withField("content", _get_chunk_content(lines, chunk)),
    )


def _remove_chunks(df: DataFrame) -> DataFrame:
    """Rebuild `text` without the lines covered by `chunks`, and count the removed chunks and bytes."""
    line_ranges = transform(
        "chunks",
        lambda chunk: sequence(chunk["start"], chunk["start"] + chunk["size"] - 1),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            index_range(array_size(lines)), flatten(line_ranges)
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    remaining_text = when(col("chunks").isNull(), col("text")).otherwise(
        let(_split_lines(), join_remaining_lines)
    )
    removed_bytes = octet_length("text") - octet_length("rest")
    metrics = {"removed_chunks": array_size("chunks"), "removed_bytes": removed_bytes}
    counts = {name: zeroifnull(count).cast("long") for name, count in metrics.items()}
    return add_pushdown_barrier(
        df.withColumn("rest", remaining_text), "rest"
    ).withColumns({**counts, "text": col("rest")})
