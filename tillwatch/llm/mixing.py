"""Mix sources according to target weights, using blocks with a fixed word count.

1. Concatenate each source's documents in pseudorandom order and split them into numbered blocks.
2. Sample a source for every slot of every output shard. Per-shard counts are multinomial, conditioned
   on each source's total across all shards, so sampling variance cannot make a source miss its target.
3. Map each source's n-th slot to a block with a pseudorandom permutation that is reseeded every epoch.
4. Join slots to blocks on source and block index.

Steps 2 and 3 use only index arithmetic and read no documents. No task holds an entire source.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.limits import get_shuffle_partitions
from tillwatch.llm.words import let, tokenize_whitespace
from tillwatch.scratch import checkpoint

MAX_SOURCES = 10_000

_SWAP_ROUNDS = 48
_SHARDS_PER_RANGE = 1_000
_SOURCE_PLAN_SCHEMA = "struct<source: array<string>, source_size: long, target: double, words: long, end_ticket: long>"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a dataset mix. Sizes are measured in whitespace-delimited words.

    The sources in `weights` share a word budget of `budget` times their total size. Each source is read
    at most `max_epochs` times; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float]
    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.budget,
                self.max_epochs,
                self.block_words,
                self.shard_blocks,
                *self.weights.values(),
            )
            <= 0
        ):
            raise ValueError(
                "Weights, the budget, the epochs and the lengths of blocks and shards must be positive"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count for each weighted source, given the source sizes."""
        capacity = {
            source: Fraction(self.max_epochs) * sizes.get(source, 0)
            for source in self.weights
        }
        words_left = Fraction(self.budget) * sum(
            sizes.get(source, 0) for source in self.weights
        )
        weight_left = sum(map(Fraction, self.weights.values()))
        targets = {}
        for source in sorted(
            capacity,
            key=lambda source: capacity[source] / Fraction(self.weights[source]),
        ):
            targets[source] = min(
                capacity[source],
                words_left * Fraction(self.weights[source]) / weight_left,
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - Fraction(self.weights[source])
        return targets

    def slots_for(self, num_words: int, source_size: int) -> int:
        """Return the number of blocks needed for `num_words` words of a source. Each epoch starts a new block."""
        epochs, remainder = divmod(num_words, max(source_size, 1))
        return epochs * math.ceil(source_size / self.block_words) + math.ceil(
            remainder / self.block_words
        )


def get_source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct source names sorted by code point, with null last.

    Raises ValueError if there are more than `MAX_SOURCES`; group the sources first in that case.
    """
    names = [
        name
        for (name,) in docs.select(col("source").cast("string"))
        .distinct()
        .take(MAX_SOURCES + 1)
    ]
    if len(names) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources")
    return sorted(names, key=_nulls_last_key)


class DatasetMix:
    """A weighted mix of `docs` (`doc_id`, `text`, `source`) defined by a `MixConfig`. Other columns are ignored.

    The result depends only on the rows and the config, not on row order or partitioning. Each source
    contributes its target rounded down to a whole word, so its last block and last slot may be partial.

    A null source is treated like any other, and sources without a weight contribute nothing. Null or
    empty text has size 0. Long texts span multiple blocks. Each row is a separate document, even if its
    ID is null or duplicated. Empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._recipe = config
        sort_key = xxhash64(lit(config.seed), "doc_id", "text")
        # Offsets are summed within sort key ranges, a few per task. The number of ranges does not affect results.
        range_bits = (2 * get_shuffle_partitions(docs)).bit_length()
        self._docs = docs.select(
            "doc_id",
            "text",
            # Wrap the source in an array so nulls match as join keys. Each null-safe join would reshuffle the text.
            array(col("source").cast("string")).alias("source"),
            array_size(tokenize_whitespace(col("text"))).cast("long").alias("size"),
            sort_key.alias("order"),
            shiftright(sort_key, 64 - range_bits).alias("stretch"),
        )
        self._stretches = checkpoint(_compute_range_offsets(self._docs))
        has_weight = array_contains(
            _array_literal([[name] for name in config.weights], "array<string>"),
            col("source"),
        )
        sizes = dict(
            self._stretches.where(has_weight)
            .groupBy(_source_name())
            .sum("total")
            .collect()
        )
        targets = config.targets(sizes)
        names = sorted(targets, key=_nulls_last_key)
        slot_ends = list(
            accumulate(
                config.slots_for(math.floor(targets[name]), sizes.get(name, 0))
                for name in names
            )
        )
        self._sources = [
            {
                "source": [name],
                "source_size": sizes.get(name, 0),
                "target": float(targets[name]),
                "words": math.floor(targets[name]),
                "end_ticket": end,
            }
            for name, end in zip(names, slot_ends)
        ]
        self._tickets = max(slot_ends, default=0)

    def slots(self) -> DataFrame:
        """Return the `source`, `block` and number of `words` assigned to each `shard` and `slot`."""
        return self._slots().withColumn("source", _source_name())

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, the source's `target`, words `taken` and `source` per input row.

        `source_size` and `target` are null for sources without a weight.
        """
        segments = self._pieces(self._docs.drop("text")).join(
            self._slots().hint("merge"), ["source", "block"], "left"
        )
        words_taken = greatest(least(zeroifnull("words"), "end") - col("start"), lit(0))
        doc_usage = segments.groupBy("source", "order", "copy", "doc_id", "size").agg(
            F.sum(words_taken).alias("taken")
        )
        with_targets = doc_usage.join(self._source_table(), "source", "left")
        return with_targets.select(
            "doc_id", "size", "source_size", "target", "taken", _source_name()
        )

    def blocks(self) -> DataFrame:
        """Return the mixed dataset: `source`, `n_words`, `text` and `doc_ids` for each `shard` and `slot`.

        Words are separated by single spaces, and segments of different documents by newlines.
        """
        segments = self._pieces(self._docs).where(col("size") > 0)
        # The collected list is bounded: a block has at most one segment per word.
        sorted_segments = sort_array(collect_list(struct("start", "doc_id", "piece")))
        packed_blocks = segments.groupBy("source", "block").agg(
            sorted_segments.alias("pieces")
        )
        filled_slots = packed_blocks.join(
            self._slots().hint("merge"), ["source", "block"]
        )
        used_segments = F.filter(
            "pieces", lambda segment: segment["start"] < col("words")
        )

        def truncate_segment(segment: Column) -> Column:
            max_words = (col("words") - segment["start"]).cast("int")
            return call_function(
                "substring_index", segment["piece"], lit(" "), max_words
            )

        text = concat_ws("\n", transform(used_segments, truncate_segment))
        content_cols = (
            col("words").alias("n_words"),
            text.alias("text"),
            used_segments["doc_id"].alias("doc_ids"),
        )
        return filled_slots.select("shard", "slot", _source_name(), *content_cols)

    def _slots(self) -> DataFrame:
        config, size = self._recipe, col("source_size")
        counts = checkpoint(self._shard_counts()).withColumn(
            "stretch", _int_div(col("shard"), _SHARDS_PER_RANGE)
        )
        shard_offsets = _with_offset(counts, _compute_range_offsets(counts), ["shard"])
        # Each count row explodes into many slots, so prevent AQE from coalescing partitions by byte size.
        shard_offsets = shard_offsets.repartition(
            get_shuffle_partitions(shard_offsets), "shard"
        )
        samples = explode(sequence("offset", col("offset") + col("size") - 1)).alias(
            "turn"
        )
        samples = shard_offsets.join(self._source_table(), "source").select(
            "shard", "source", size, "words", samples
        )

        full_blocks = _int_div(size, config.block_words)
        total_blocks = _int_div(size + config.block_words - 1, config.block_words)
        epoch = _int_div(col("turn"), total_blocks)
        index = col("turn") % total_blocks
        epoch_key = xxhash64(lit(config.seed), "source", epoch)
        # A partial block always comes last in an epoch, so word offsets can be computed without reading any block.
        block = when(
            index < full_blocks, permute_index(index, full_blocks, epoch_key)
        ).otherwise(index)
        word_offset = index * config.block_words
        num_words = least(
            lit(config.block_words),
            size - word_offset,
            col("words") - epoch * size - word_offset,
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64(epoch_key, "turn"), "source", "turn"
        )
        slot = row_number().over(shard_window) - 1
        return samples.select(
            "shard",
            slot.alias("slot"),
            "source",
            block.alias("block"),
            num_words.alias("words"),
        )

    def _source_table(self) -> DataFrame:
        """Return a broadcast lookup table with one row per weighted source."""
        return broadcast(
            self._docs.sparkSession.range(1).select(
                inline(_array_literal(self._sources, _SOURCE_PLAN_SCHEMA))
            )
        )

    def _shard_counts(self) -> DataFrame:
        """Count slots (`size`) per shard and source, sampling from the sources' slot quotas without replacement."""
        slot_ends = _array_literal(
            [source["end_ticket"] for source in self._sources], "long"
        )
        names = _array_literal(
            [source["source"] for source in self._sources], "array<string>"
        )
        strides = lit(
            [2**power for power in range(len(self._sources).bit_length(), -1, -1)]
        )

        def find_source(sample_index: Column) -> Column:
            def binary_search_step(index: Column, stride: Column) -> Column:
                return when(
                    get(slot_ends, index + stride - 1) <= sample_index, index + stride
                ).otherwise(index)

            return get(names, aggregate(strides, lit(0), binary_search_step))

        sample_index = permute_index(
            col("id"), lit(max(self._tickets, 1)), lit(self._recipe.seed)
        )
        shard = _int_div(col("id"), self._recipe.shard_blocks)
        source = let(sample_index, find_source)
        samples = self._docs.sparkSession.range(self._tickets).select(
            shard.alias("shard"), source.alias("source")
        )
        return samples.groupBy("shard", "source").agg(F.count("*").alias("size"))

    def _pieces(self, docs: DataFrame) -> DataFrame:
        """Split each document into one [`start`, `end`) segment per `block`.

        If `docs` has a `text` column, the segment's text is included as `piece`.
        """
        block_size = self._recipe.block_words
        offset = col("offset")
        last_offset = greatest(offset + col("size") - 1, offset)

        def build_segments(words: Column | None) -> Column:
            def build_segment(block: Column) -> Column:
                start = greatest(offset - block * block_size, lit(0))
                end = least(offset + col("size") - block * block_size, lit(block_size))
                segment = struct(
                    block.alias("block"), start.alias("start"), end.alias("end")
                )
                if words is None:
                    return segment
                segment_words = F.slice(
                    words,
                    (block * block_size + start - offset + 1).cast("int"),
                    (end - start).cast("int"),
                )
                return segment.withField("piece", concat_ws(" ", segment_words))

            return transform(
                sequence(
                    _int_div(offset, block_size), _int_div(last_offset, block_size)
                ),
                build_segment,
            )

        with_offsets = _with_offset(docs, self._stretches, ["order", "doc_id"])
        segments = (
            let(tokenize_whitespace(col("text")), build_segments)
            if "text" in docs.columns
            else build_segments(None)
        )
        return with_offsets.select(
            "source", "order", "copy", "doc_id", "size", inline(segments)
        )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `count`) seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any count without a lookup table.
    """

    def shuffle(params: Column) -> Column:
        def swap_or_not(position: Column, step: Column) -> Column:
            partner = pmod(
                pmod(xxhash64(params["key"], step), params["count"]) - position,
                params["count"],
            )
            return when(
                xxhash64(params["key"], step, greatest(position, partner)) < 0, partner
            ).otherwise(position)

        return aggregate(
            sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
        )

    return let(struct(key.alias("key"), count.cast("long").alias("count")), shuffle)


def _compute_range_offsets(df: DataFrame) -> DataFrame:
    """Compute the `total` size and starting offset (`before`) of each range (`stretch`) within each source."""
    totals = df.groupBy("source", "stretch").agg(F.sum("size").alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("source").orderBy("stretch"))
    return totals.withColumn("before", running_total - col("total"))


def _with_offset(
    df: DataFrame, range_offsets: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add `offset`, the total size of the preceding rows in the source, and `copy`, a tie-breaking row number."""
    range_window = Window.partitionBy("source", "stretch").orderBy(*order_by)
    local_offset = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    with_local_offsets = df.withColumns(
        {"offset": local_offset, "copy": row_number().over(range_window)}
    )
    joined = with_local_offsets.join(range_offsets.hint("merge"), ["source", "stretch"])
    return joined.withColumn("offset", col("before") + col("offset"))


def _source_name() -> Column:
    return col("source")[0].alias("source")


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _nulls_last_key(name: str | None) -> tuple[bool, str]:
    return name is None, name or ""
