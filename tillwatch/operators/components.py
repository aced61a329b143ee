"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative: whichever of itself and its neighbours has the
smallest hash. This removes a constant fraction of the nodes regardless of graph topology, so even
a long chain takes a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwatch.limits import MAX_EDGES_PER_TASK
from tillwatch.operators.joins import Lookup, lookup_join
from tillwatch.schema import record
from tillwatch.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component`, identified by one of its members.

    Isolated nodes and nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions: list[Lookup] = []
    while edges.count() > MAX_EDGES_PER_TASK.of(edges):
        representatives = Lookup(_select_representatives(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            edges = (
                representatives.attach(edges, [endpoint], node=endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _normalize_edges(edges)
        contractions.append(representatives)

    node_type = edges.schema["a"].dataType
    # coalesce(1) is safe: the loop condition guarantees that the remaining edges fit in one task.
    labels = edges.coalesce(1).mapInArrow(
        _label_contracted_graph, record(node=node_type, component=node_type)
    )
    for representatives in reversed(contractions):
        labelled = lookup_join(
            representatives.rows,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return lookup_join(df, labels, [node_col], "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return checkpoint(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _label_contracted_graph(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the contracted graph's components in memory, using union-find with pointer jumping."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
