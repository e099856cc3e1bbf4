"""Connected components, by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
removes a constant fraction of the nodes on average regardless of topology, so even a long chain
takes a logarithmic number of iterations, and each processes fewer edges than the one before.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tapstand.operators.joins import join_materialized
from tapstand.sources.scratch import staged, make_rolling_checkpointer

MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Self-loops are ignored. Once at most ``max_local_edges`` edges remain, a single task resolves
    them with union-find.
    """
    rolling_checkpoint = make_rolling_checkpointer()
    leader_mappings = []
    edges = rolling_checkpoint(_normalize_edges(edges))
    with ExitStack() as stack:
        while edges.count() > max_local_edges:
            leader_mappings.append(
                stack.enter_context(
                    staged(_choose_leaders(edges, len(leader_mappings)))
                )
            )
            edges = rolling_checkpoint(_relabel(edges, "a", leader_mappings[-1]))
            edges = rolling_checkpoint(
                _normalize_edges(_relabel(edges, "b", leader_mappings[-1]))
            )

        components = rolling_checkpoint(_compute_components_locally(edges))
        # Later mappings are smaller, so composing them in reverse minimises the size of each join.
        for leaders in reversed(leader_mappings):
            components = rolling_checkpoint(_relabel(leaders, "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("owner"))
        for endpoint in "ab"
    ]
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    return endpoints.groupBy("node").agg(
        F.min(least(*hashed_nodes))["owner"].alias("component")
    )


def _relabel(df: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its leader, if it has one.

    The salt is a hash of the whole row. The rows of a high-degree node differ in their other
    column, so this distributes them across tasks.
    """
    joined_df = join_materialized(
        df, leaders.toDF(name, "_leader"), [name], "left", xxhash64(*df.columns)
    )
    return joined_df.withColumn(name, coalesce("_leader", name)).select(df.columns)


def _compute_components_locally(edges: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        node_type = None
        for batch in batches:
            node_type = batch.column("a").type
            for a, b in zip(
                batch.column("a").to_pylist(), batch.column("b").to_pylist()
            ):
                parent[find_root(a)] = find_root(b)
        if parent:
            columns = [
                pa.array(parent, node_type),
                pa.array(map(find_root, list(parent)), node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(
        run_union_find, edges.toDF("node", "component").schema
    )
