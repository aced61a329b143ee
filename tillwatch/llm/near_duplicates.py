"""Cluster near-duplicates: generate candidates with tensored MinHash LSH, then verify them on full shingle sets.

Texts with identical shingle sets are first collapsed into one *node*. The smallest node in an LSH bucket
is its *pivot*, and all buckets with the same pivot form a *candidate group*, so every candidate pair
falls within a group. Pairs are never materialized. Tasks receive blocks of bounded size and return only
the edges that merge connected components:

1. Assign each node to one block of its smallest pivot. This resolves almost all duplicate clusters.
2. Verify candidate groups that still contain multiple components, block by block.
3. If such a group has multiple blocks, compare them pairwise, skipping pairs within the group's largest
   component and nodes that share too few shingles with other nodes to reach the similarity threshold.

No candidate is missed. Only the last step can scale superlinearly: this happens when very many texts
are similar but below the threshold, and the shingles they differ in also occur in the other texts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.limits import IntConfig, get_shuffle_partitions
from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.minhash import SimilarityConfig, build_lsh_keys
from tillwatch.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    restore_columns,
    with_struct_fields,
    with_group_aggregates,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import Lookup, lookup_join
from tillwatch.scratch import checkpoint

# Average number of shingles per block. A task holds the shingle sets of at most two blocks.
SHINGLES_PER_BLOCK = IntConfig("spark.tillwatch.blockShingles", 200_000)

# Even a short text counts as 1 / _MAX_BLOCK_NODES of a block, which bounds the comparisons per block.
_MAX_BLOCK_NODES = 200


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row. Other columns are ignored.

    `component_id` is the smallest ID in the document's connected component, and the document with that
    ID is marked `kept`. Null texts and texts without words match nothing. Null IDs sort last. Rows with
    the same ID and text get the same result; if different texts tie for the smallest ID, the text hash
    breaks the tie. Texts are compared in full, regardless of length.
    """
    return _assign_clusters(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`, deduplicated by ID and text."""
    decisions = (
        _assign_clusters(docs, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicate_lookup = Lookup(
        decisions.where(~col("kept") | (col("count") > 1)).drop("count")
    )
    flagged = duplicate_lookup.attach_to_few(
        with_document_key(docs), DOCUMENT_KEY, "left"
    )
    deduplicated = flagged.where("kept").dropDuplicates(DOCUMENT_KEY)
    return restore_columns(
        flagged.where(isnull("kept")).unionByName(deduplicated), docs
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = with_document_key(docs).select(*DOCUMENT_KEY, "text")
    sketches = checkpoint(with_struct_fields(texts, similarity.sketch()).drop("text"))
    nodes = _checkpoint_and_coalesce(_build_nodes(sketches))
    node_components = nodes.join(
        _find_components(texts, nodes, similarity), "node", "left"
    )
    clustered = node_components.where(
        col("component").isNotNull() | (col("copies") > 1)
    )
    clustered = clustered.select(
        "digest", "first", coalesce("component", "node").alias("component")
    )
    canonical_docs = with_group_aggregates(
        clustered, ["component"], ["digest"], {"keeper": F.min("first")}
    )
    canonical = coalesce("keeper", _rank())
    return lookup_join(
        sketches.drop("half_keys"),
        canonical_docs.select("digest", "keeper"),
        ["digest"],
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical == _rank()).alias("kept"),
    )


def _rank() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with a unique ID and its `first` document in rank order."""
    set_attributes = [
        any_value(name).alias(name) for name in ("n_shingles", "half_keys")
    ]
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min(_rank()).alias("first"), F.count("*").alias("copies"), *set_attributes
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each `pivot` with every `node` in its LSH buckets. Only shared half keys are combined into LSH keys."""
    shared_half_keys = _filter_shared_keys(
        nodes.select("node", explode("half_keys").alias("key"))
    )
    node_keys = shared_half_keys.groupBy("node").agg(
        collect_list("key").alias("half_keys")
    )
    buckets = _filter_shared_keys(
        checkpoint(node_keys).select(
            "node", explode(build_lsh_keys(col("half_keys"))).alias("key")
        )
    )
    return buckets.select("pivot", "node").distinct()


def _filter_shared_keys(postings: DataFrame) -> DataFrame:
    aggregates = {"pivot": F.min("node"), "holders": F.count("*")}
    return with_group_aggregates(
        postings, ["key"], ["node"], aggregates, having=col("holders") > 1
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has an edge, using the three steps in the module docstring."""
    block_fraction = least(
        greatest(
            col("n_shingles") / SHINGLES_PER_BLOCK.of(nodes), lit(1 / _MAX_BLOCK_NODES)
        ),
        lit(1),
    )
    node_metadata = nodes.select(
        "node", "first.doc_id", "first.text_hash", block_fraction.alias("share")
    )
    members = _checkpoint_and_coalesce(
        _build_candidate_groups(nodes).join(node_metadata, "node")
    )
    min_pivots = _checkpoint_and_coalesce(
        members.groupBy(*node_metadata.columns).agg(F.min("pivot").alias("pivot"))
    )
    node_texts = Lookup(min_pivots.select("node", *DOCUMENT_KEY)).attach_to_few(
        texts, DOCUMENT_KEY
    )
    texts = _checkpoint_and_coalesce(
        node_texts.select("node", make_valid_utf8("text").alias("text")).distinct()
    )

    initial_members = min_pivots.where(~_is_pivot()).unionByName(
        members.where(_is_pivot())
    )
    candidates = _filter_multi_component_groups(
        initial_members.select("pivot", "node", "share", col("node").alias("component"))
    )
    components = _checkpoint_and_coalesce(
        connected_components(
            _verify_candidates(_assign_blocks(candidates), texts, similarity)
        )
    )
    for assign_tasks in (
        _assign_blocks,
        lambda remaining: _build_block_pairs(
            _prune_candidates(remaining, texts, similarity)
        ),
    ):
        labelled = members.select("pivot", "node", "share").join(
            components, "node", "left"
        )
        members = _checkpoint_and_coalesce(
            _filter_multi_component_groups(
                labelled.withColumn("component", coalesce("component", "node"))
            )
        )
        if members.isEmpty():
            break
        components = _checkpoint_and_coalesce(
            connected_components(
                _verify_candidates(assign_tasks(members), texts, similarity).union(
                    components
                )
            )
        )
        members = members.where((col("blocks") > 1) & ~_is_pivot())
    return components


def _checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce to at most about one partition per MiB, since each step leaves far fewer rows."""
    checkpointed = Lookup(df)
    return checkpointed.rows.coalesce(checkpointed.size_bytes // 2**20 + 1)


def _is_pivot() -> Column:
    return col("node") == col("pivot")


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep members of candidate groups with more than one `component`, adding each group's number of `blocks`."""
    aggregates = {
        "mixed": F.min("component") != F.max("component"),
        "blocks": _block_count(col("share")),
    }
    return with_group_aggregates(
        members, ["pivot"], ["node"], aggregates, having=col("mixed")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks, one per `task`. The pivot is replicated to every block."""
    num_blocks = col("blocks")
    tasks = when(_is_pivot(), sequence(lit(0), num_blocks - 1)).otherwise(
        array(_hash_to_block(num_blocks))
    )
    return members.select("pivot", "node", "component", explode(tasks).alias("task"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other members to reach the similarity threshold."""
    hashes = apply_text_udf(similarity.shingle_hashes, "array<long>")
    node_hashes = texts.join(members.select("node"), "node", "left_semi").select(
        "node", hashes.alias("hashes")
    )
    shingles = node_hashes.select(
        "node",
        array_size("hashes").alias("size"),
        explode_outer("hashes").alias("shingle"),
    )
    node_attributes = [F.min(name).alias(name) for name in ("node", "size")]
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *node_attributes
    )
    unshared_counts = (
        shingle_frequencies.where(col("holders") == 1).groupBy("node", "size").count()
    )
    unmatchable = unshared_counts.where(
        100 * (col("size") - col("count"))
        < similarity.min_percent * col("size").cast("long")
    )
    return _checkpoint_and_coalesce(
        members.join(unmatchable.select("node"), "node", "left_anti")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Create one `task` per pair of blocks in a candidate group, skipping pairs within its largest component."""
    component_sizes = members.groupBy("pivot", "component").agg(
        F.count("*").alias("nodes")
    )
    largest = component_sizes.groupBy("pivot").agg(
        F.max(struct("nodes", "component"))["component"].alias("largest")
    )
    in_largest, num_outer, num_inner, block_fraction = (
        col(name) for name in ("inside", "outer", "inner", "share")
    )
    flagged = lookup_join(members, largest, ["pivot"]).withColumn(
        "inside", col("component") == col("largest")
    )
    block_counts = {
        "outer": _block_count(when(~in_largest, block_fraction)),
        "inner": _block_count(when(in_largest, block_fraction)),
    }
    assigned = with_group_aggregates(
        flagged, ["pivot"], ["node"], block_counts, having=num_outer > 0
    )
    assigned = assigned.withColumn(
        "block",
        when(in_largest, num_outer + _hash_to_block(num_inner)).otherwise(
            _hash_to_block(num_outer)
        ),
    )
    blocks_to_compare = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    block_pairs = assigned.select(
        "pivot", "node", "component", "block", explode(blocks_to_compare).alias("other")
    )
    return block_pairs.select(
        "pivot", sort_array(array("block", "other")).alias("task"), "node", "component"
    )


def _block_count(block_fraction: Column) -> Column:
    """Return the number of blocks needed. Summing decimals keeps task retries deterministic in any row order."""
    return ceil(F.sum(block_fraction.cast("decimal(7,6)"))).cast("long")


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "node"), num_blocks)


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all components with a near-duplicate pair in the same task."""

    def verify_task(task: pa.Table) -> pa.Table:
        nodes, components, node_texts = (
            task.select(["node", "component", "text"]).to_pydict().values()
        )
        members_by_component = defaultdict(list)
        for component, member in zip(
            components, _encode_bitsets(nodes, map(similarity.shingles, node_texts))
        ):
            members_by_component[component].append(member)
        edges = [
            {"a": a, "b": b}
            for a, b in _find_spanning_edges(members_by_component, similarity)
        ]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    # Near-duplicates compress so well that AQE would coalesce them into far too few partitions.
    partitioned = assignments.join(texts.hint("merge"), "node").repartition(
        get_shuffle_partitions(assignments), "pivot", "task"
    )
    return partitioned.groupBy("pivot", "task").applyInArrow(
        verify_task, "a long, b long"
    )


class _Member(NamedTuple):
    """A node's shingle set in a task: its full `size` and a bitset (`bits`) of shingles shared with other members."""

    node: int
    size: int
    bits: int

    def is_linked_to(self, other: "_Member", similarity: SimilarityConfig) -> bool:
        return similarity.links(
            (self.bits & other.bits).bit_count(), self.size, other.size
        )


def _encode_bitsets(
    nodes: Sequence[int], shingle_sets: Iterable[set[bytes]]
) -> Iterator[_Member]:
    shingle_ids = defaultdict(count().__next__)
    encoded_sets = [
        np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64)
        for shingles in shingle_sets
    ]
    is_shared = np.bincount(np.concatenate(encoded_sets)) > 1
    bit_positions = np.cumsum(is_shared)
    for node, shingles in zip(nodes, encoded_sets):
        bitmap = np.zeros(bit_positions[-1] + 1, bool)
        bitmap[bit_positions[shingles[is_shared[shingles]]]] = True
        yield _Member(node, len(shingles), int.from_bytes(np.packbits(bitmap)))


def _find_spanning_edges(
    unvisited: dict[int, list[_Member]], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the components. Visited members are not compared with each other."""
    while unvisited:
        _, frontier = unvisited.popitem()
        while frontier and unvisited:
            member = frontier.pop()
            for component, group in list(unvisited.items()):
                if neighbour := next(
                    (
                        other
                        for other in group
                        if member.is_linked_to(other, similarity)
                    ),
                    None,
                ):
                    frontier += unvisited.pop(component)
                    yield member.node, neighbour.node
