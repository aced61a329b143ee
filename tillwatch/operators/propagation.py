"""Score propagation over a bipartite graph."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, explode, lit, monotonically_increasing_id

from tillwatch.operators.joins import HotGroups, Lookup
from tillwatch.scratch import cached, checkpoint

_STEPS_PER_CHECKPOINT = 5


def propagate(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Propagate seed scores along the edges and return each `node` with its final `score`.

    `edges` must be distinct (`left`, `right`, `seed`) rows, where `seed` belongs to the left node.
    Scores are initialised to the seed, which is 0 for right nodes. Each step updates all nodes
    synchronously to `damping * mean(neighbour scores) + (1 - damping) * seed`.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    edges = checkpoint(edges)
    # Every pass sorts and hashes the nodes, so assign numeric IDs first. The lookup's checkpoint keeps the IDs stable.
    distinct_nodes = edges.select(
        explode(array("left", "right")).alias("node")
    ).distinct()
    node_ids = Lookup(
        distinct_nodes.withColumn("number", monotonically_increasing_id())
    )
    for side in ("left", "right"):
        edges = (
            node_ids.attach(edges, [side], node=side)
            .drop(side)
            .withColumnRenamed("number", side)
        )
    return (
        _compute_scores(checkpoint(edges), steps, damping)
        .join(node_ids.rows, "number")
        .select("node", "score")
    )


def _compute_scores(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute the `score` for each node ID (`number`).

    Each side's scores depend only on the other side, so a pass propagates two consecutive steps,
    `now` and `next`, in a single direction. This halves the number of edges read. The edges are
    cached once per side, partitioned by that side's join key, so a pass shuffles only partial means.
    """
    seed = F.max("seed")
    scores = edges.groupBy("left").agg(
        seed.alias("now"), ((1 - damping) * seed).alias("next")
    )
    hot_groups = {side: HotGroups.find(edges, [side]) for side in ("left", "right")}
    join_keys = {side: [side, *groups.salt] for side, groups in hot_groups.items()}

    with ExitStack() as stack:
        edges_by_side = {
            side: stack.enter_context(
                cached(
                    hot_groups[side]
                    .spread(edges)
                    .repartition(*keys)
                    .sortWithinPartitions(*keys)
                )
            )
            for side, keys in join_keys.items()
        }
        source, target = "left", "right"
        for remaining_steps in reversed(range(steps)):
            seed_term = (1 - damping) * seed if target == "left" else lit(0.0)
            messages = (
                edges_by_side[source]
                .hint("merge")
                .join(hot_groups[source].copied(scores), join_keys[source])
            )
            previous_scores = scores
            scores = messages.groupBy(target).agg(
                *[
                    (seed_term + damping * avg(step)).alias(step)
                    for step in ("now", "next")
                ]
            )
            if remaining_steps == 0 or remaining_steps % _STEPS_PER_CHECKPOINT == 1:
                scores = checkpoint(scores)
            source, target = target, source

    return (
        scores.select(source, "now")
        .union(previous_scores.select(target, "next"))
        .toDF("number", "score")
    )
