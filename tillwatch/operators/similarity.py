"""String and set similarity joins that use signature blocking to avoid comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    overlay,
    reverse,
    right,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillwatch.operators.filters import add_pushdown_barrier
from tillwatch.operators.joins import HotGroups, Lookup, lookup_join
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.scratch import checkpoint

# Theta sketches are exact up to 2^12 members. Beyond that, the standard error of the similarity is below 0.01.
_SKETCH_BITS = 12
# Frequent signatures have a high join fan-out, so they are salted at a lower row count.
_SIGNATURE_COST = 25
_SEGMENTS = 5


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find text pairs `a` < `b` in each group that differ by one character insertion or substitution.

    `texts` must be distinct (`group`, `text`) rows. Signatures are generated by substituting or
    inserting a wildcard at each position. Two texts share a signature if and only if they are one
    edit apart, so the join produces no false positives.
    """
    text, position = col("text"), col("at")
    edit_positions = _find_candidate_edit_positions(texts)
    substitutions = edit_positions.where(position < F.length(text)).select(
        "group", "at", overlay(text, lit(""), position + 1, 1).alias("rest"), "text"
    )
    insertions = edit_positions.select("group", "at", text.alias("rest"), "text")
    all_signatures = substitutions.union(insertions).withColumnRenamed("text", "other")
    matches = substitutions.join(
        all_signatures.hint("merge"), ["group", "at", "rest"]
    ).where(text != col("other"))
    pairs = matches.select(
        "group", least("text", "other").alias("a"), greatest("text", "other").alias("b")
    )
    return pairs.distinct()


def one_swap_pairs(texts: DataFrame) -> DataFrame:
    """Find text pairs that differ by one adjacent transposition. Input and output schemas match `one_edit_pairs`."""
    text, position = col("text"), col("at")
    swapped = overlay(text, reverse(text.substr(position, lit(2))), position)
    swap_positions = texts.where(F.length(text) > 1).withColumn(
        "at", explode(sequence(lit(1), F.length(text) - 1))
    )
    variants = swap_positions.select(
        "group", text.alias("a"), swapped.alias("b")
    ).where(col("a") < col("b"))
    return variants.join(
        texts.withColumnRenamed("text", "b"), ["group", "b"], "left_semi"
    ).select("group", "a", "b")


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int, margin: float = 0.0
) -> DataFrame:
    """Find owner pairs `a` < `b` whose sets have a Jaccard `similarity` of at least `threshold`.

    `members` must be non-null (`owner`, `member`) rows. Candidates are generated by prefix filtering
    (Xiao, Wang, Lin and Yu, 2008), which has no false negatives: with members sorted by ascending
    frequency, the prefixes of two similar sets overlap. Very frequent members sort last and generate
    no candidates. Each candidate is then scored with theta sketches. `margin` lowers the threshold
    for all pairs to allow for estimation error on very large sets.
    """
    members = checkpoint(members.distinct())
    threshold = threshold - margin
    sketch = theta_sketch_agg(xxhash64("member"), _SKETCH_BITS)
    sets = members.groupBy("owner").agg(
        count("*").alias("size"), sketch.alias("sketch")
    )
    sets = Lookup(sets.where(col("size") >= min_size))

    pairs = _find_prefix_candidates(members, sets.rows.drop("sketch"), threshold)
    for side in ("a", "b"):
        pairs = sets.attach(
            pairs, [side], owner=side, size=f"size_{side}", sketch=f"sketch_{side}"
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS + 1)
    )
    scored_pairs = add_pushdown_barrier(
        pairs.withColumn("similarity", intersection_size / union_size), "similarity"
    )
    return scored_pairs.where(col("similarity") >= threshold - 1e-9).select(
        "a", "b", "similarity"
    )


def _find_candidate_edit_positions(texts: DataFrame) -> DataFrame:
    """Return each text's candidate edit positions (`at`).

    A segment's positions are candidates if the rest of the text matches another text. This prunes
    most texts using a few signatures instead of two per character. Segment boundaries depend on the
    shorter text's length, so each text also emits signatures as the longer text of a pair.
    """
    text = col("text")
    length = col("length")
    segment = col("segment")
    prefix_length = (length * segment / _SEGMENTS).cast("int")
    suffix_length = length - (length * (segment + 1) / _SEGMENTS).cast("int")
    signatures = (
        texts.withColumn("length", explode(array(F.length(text), F.length(text) - 1)))
        .withColumn("segment", explode(lit(list(range(_SEGMENTS)))))
        .withColumn(
            "signature",
            xxhash64(
                "group",
                length,
                segment,
                left(text, prefix_length),
                right(text, suffix_length),
            ),
        )
    )
    shared_signatures = (
        signatures.groupBy("signature").count().where(col("count") > 1).drop("count")
    )
    candidates = lookup_join(signatures, shared_signatures, ["signature"], "left_semi")
    positions = candidates.select(
        "group",
        "text",
        explode(sequence(prefix_length, length - suffix_length)).alias("at"),
    )
    return checkpoint(positions.distinct())


def _find_prefix_candidates(
    members: DataFrame, set_sizes: DataFrame, threshold: float
) -> DataFrame:
    member_frequencies = members.groupBy("member").agg(count("*").alias("owners"))
    enriched_members = lookup_join(
        lookup_join(members, set_sizes, ["owner"]), member_frequencies, ["member"]
    )
    ranked = (
        OrderedGroups.of(enriched_members, ["owner"], ["owners", "member"])
        .running_sum(rank=lit(1))
        .rows
    )
    size = col("size")
    remaining = col("size") - col("rank") + 1

    # Sets of sizes m <= n must share `overlap_ratio` * (m + n) members, all at or after their first common member.
    threshold *= 1 - 1e-9
    overlap_ratio = threshold / (1 + threshold)
    prefixes = checkpoint(
        ranked.where((col("owners") > 1) & (remaining >= threshold * size))
    )
    entry = struct("size", "owner", remaining.alias("remaining"))
    larger_prefixes = prefixes.select("member", entry.alias("larger"))
    smaller_prefixes = prefixes.where(remaining >= 2 * overlap_ratio * size).select(
        "member", entry.alias("smaller")
    )

    smaller = col("smaller")
    larger = col("larger")
    positional_filter = least(smaller.remaining, larger.remaining) >= overlap_ratio * (
        smaller["size"] + larger["size"]
    )
    matches = HotGroups.find(larger_prefixes, ["member"], _SIGNATURE_COST).join(
        larger_prefixes, smaller_prefixes, ["member"]
    )
    owner_pair = least(smaller.owner, larger.owner).alias("a"), greatest(
        smaller.owner, larger.owner
    ).alias("b")
    return (
        matches.where((smaller < larger) & positional_filter)
        .select(*owner_pair)
        .distinct()
    )
