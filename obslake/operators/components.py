"""Connected components by iterative local contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.sources.scratch import materialize
from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of every ``node`` in the string or integer columns ``left`` and ``right``.

    Each iteration sorts the edges into chunks of bounded size and contracts each component of a chunk to one node.
    Nodes that appear in several chunks produce the cross-chunk edges for the next iteration. When adjacent nodes
    have ids that sort close together, few edges remain after one iteration, regardless of path length. Every
    iteration is materialized to shared storage, so losing an executor only reruns its in-flight tasks.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    edges, levels = materialize(edges, "edges"), []
    while num_edges := edges.count():
        # Fewer, larger chunks leave fewer cross-chunk edges, so coalesce regardless of the session's partition count.
        chunks = edges.orderBy("left", "right").coalesce(
            math.ceil(num_edges / edges_per_chunk)
        )
        contract = partial(_contract_chunks, edges_per_chunk)
        roots = materialize(
            chunks.mapInPandas(contract, f"node {node_type}, root {node_type}"),
            "components",
        )
        levels.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        if num_edges <= edges_per_chunk:
            break
        cross_edges = roots.join(levels[-1], "node").where("component != root")
        edges = materialize(
            cross_edges.selectExpr("component AS left", "root AS right").distinct(),
            "edges",
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = labels.selectExpr("node AS component", "component AS merged")
        labels = level.join(merged, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def _contract_chunks(
    edges_per_chunk: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), edges_per_chunk):
            buffer.append(batch.iloc[start : start + edges_per_chunk])
            buffered_rows += len(buffer[-1])
            if buffered_rows >= edges_per_chunk:
                yield contract_edges(pd.concat(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield contract_edges(pd.concat(buffer))


def contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each ``node`` in a chunk of edges to the ``root`` of its component within that chunk.

    The root is the node with the smallest hash. Hashing gives a pseudorandom order that is consistent across chunks,
    so a path shrinks by a constant factor per iteration even when it is poorly partitioned.
    """
    codes, nodes = pd.factorize(np.concatenate([edges["left"], edges["right"]]))
    hash_order = np.argsort(pd.util.hash_array(nodes))
    left, right = np.split(np.argsort(hash_order)[codes], 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes[hash_order], "root": nodes[hash_order][root]})
