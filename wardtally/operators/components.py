"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration shuffles the edges by node, contracts each task's local components to their roots, and keeps
only the edges between different roots. Roots are chosen by a reseeded hash, so even a sorted chain loses a
constant fraction of its nodes per iteration and the iteration count is logarithmic. Every iteration is
checkpointed to shared storage, so losing an executor causes a task retry rather than a job failure.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.skew import skew_join
from wardtally.sources.scratch import materialize, workspace


def connected_components(
    edges: DataFrame, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Nodes are strings or integers. A task holds at most roughly `edges_in_memory` edges at a time, regardless of
    node degree. The graph is contracted until the remaining edges fit within that limit.
    """
    with workspace() as checkpoint:
        mappings = []
        edges = checkpoint(edges.select("a", "b"), "edges")
        while 2 * edges.count() > edges_in_memory:
            # Rebalancing splits the skewed partition of a high-degree node across several tasks.
            edges_by_node = (
                _symmetrize_edges(edges)
                .hint("rebalance", "a")
                .sortWithinPartitions("a")
            )
            local_roots = checkpoint(
                _find_local_roots(edges_by_node, len(mappings), edges_in_memory),
                "leaders",
            )
            assignments = (
                local_roots.where("home")
                .groupBy("node")
                .agg(F.min("leader").alias("component"))
            )
            mappings.append(assignments)
            contracted_edges = (
                local_roots.join(assignments, "node")
                .where(F.col("leader") != F.col("component"))
                .select(
                    F.least("leader", "component").alias("a"),
                    F.greatest("leader", "component").alias("b"),
                )
            )
            edges = checkpoint(contracted_edges.distinct(), "edges")

        final_roots = _find_local_roots(
            _symmetrize_edges(edges).coalesce(1), len(mappings), edges_in_memory
        )
        labels = final_roots.select("node", F.col("leader").alias("component"))
        for mapping in reversed(mappings):
            parent_labels = checkpoint(labels, "components").toDF("component", "merged")
            merged = skew_join(mapping, parent_labels, ["component"], "left")
            labels = merged.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        return materialize(labels, "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))


def _find_local_roots(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Find each node's root (`leader`) in every edge chunk containing it. `home` flags chunks with its outgoing edges.

    The helpers are nested so that they are serialized with the task and executors need not import this package.
    """

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        hash_order = np.argsort(
            pd.util.hash_array(
                pd.util.hash_array(nodes, categorize=False) + np.uint64(seed)
            )
        )
        nodes = nodes[hash_order]
        src, dst = np.split(np.argsort(hash_order)[codes], 2)
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[src], parent[dst]):
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        has_outgoing_edges = np.bincount(src, minlength=len(nodes)) > 0
        return pd.DataFrame(
            {"node": nodes, "leader": nodes[parent], "home": has_outgoing_edges}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_in_memory:
                yield contract_chunk(pd.concat(chunk))
                chunk = []
        if chunk:
            yield contract_chunk(pd.concat(chunk))

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(
        contract_partition, f"node {node_type}, leader {node_type}, home boolean"
    )
