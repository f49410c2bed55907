"""Find near-duplicate vectors by small-world graphs, one for each shard.

Equal vectors count as one.  The others are dealt into shards, every shard gets a
graph, and every pair of shards meets once: the vectors of one search the other's
graph.  A search whose beam holds nothing but links widens until it doesn't.  What
it finds is verified in double precision.  A pair of shards reports how many links
each vector has and enough of them to tell what hangs together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainline.llm.components import connected_components
from chainline.llm.storage import store
from chainline.llm.vector_graph import Graph, audited_beam, build_graph, search
from chainline.llm.workers import find_package

#: Shards there are at least, so that small tables spread too, and vectors that one holds at most.
LEAST_SHARDS, SHARD_ROWS = 16, 20_000

SHARD_TYPE = ("size int, shard int, nodes binary, counts binary, vectors binary, graph array<binary>, beam int")


def _shard(least: float):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")  # a hash, so this is a random order that reruns keep
        vectors = np.stack(rows["vector"].to_list()).astype(np.float32)
        exact = vectors.astype(np.float64)
        graph = build_graph((exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32))
        return pd.DataFrame({
            "size": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]], "nodes": [rows["node"].to_numpy().tobytes()],
            "counts": [rows["copies"].to_numpy().tobytes()], "vectors": [vectors.tobytes()],
            "graph": [[layer.tobytes() for layer in graph.layers]], "beam": [audited_beam(graph, least)]})

    return build


def links_between(graph: Graph, targets: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``targets`` whose cosine in double precision is ``least`` or more."""
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    found_rows, found_nodes = [], []
    waiting = np.arange(len(queries))
    while len(waiting):
        beam = min(beam, len(targets))
        nodes, similar = search(graph, unit[waiting].astype(np.float32), beam)
        near = similar >= least - 1e-4
        full = near.all(axis=1) & (beam < len(targets))
        row, place = np.nonzero(near & ~full[:, None])
        found_rows.append(waiting[row])
        found_nodes.append(nodes[row, place])
        waiting = waiting[full]
        beam *= 2
    rows, nodes = np.concatenate(found_rows), np.concatenate(found_nodes).astype(np.int64)
    pairs = np.unique(rows * len(targets) + nodes)
    rows, nodes = pairs // len(targets), pairs % len(targets)
    linked = np.zeros(len(rows), dtype=bool)
    for at in range(0, len(rows), 100_000):
        part = slice(at, at + 100_000)
        a, b = unit[rows[part]], targets[nodes[part]]
        linked[part] = np.einsum("id,id->i", a, b) / np.linalg.norm(b, axis=1) >= least
    return rows[linked], nodes[linked]


def _tree(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as keep everything together that they join."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = root.get(above, above)
            node = above
        return node

    kept = []
    for one, other in zip(a.tolist(), b.tolist()):
        top, low = find(one), find(other)
        if top != low:
            root[low] = top
            kept.append((one, other))
    return kept


def _meet(least: float):
    def read(row: pd.Series, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = np.frombuffer(row[f"nodes{side}"], dtype=np.int64)
        vectors = np.frombuffer(row[f"vectors{side}"], dtype=np.float32).reshape(len(nodes), -1).astype(np.float64)
        return nodes, np.frombuffer(row[f"counts{side}"], dtype=np.int64), vectors

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                nodes, copies, targets = read(row, "")
                others, other_copies, queries = read(row, "_q")
                unit = (targets / np.linalg.norm(targets, axis=1, keepdims=True)).astype(np.float32)
                layers = [np.frombuffer(layer, dtype=np.int32) for layer in row["graph"]]
                width = len(layers[0]) // len(nodes)
                graph = Graph(unit, [layer.reshape(-1, width) for layer in layers])
                asked, found = links_between(graph, targets, queries, least, int(row["beam"]))
                if row["shard"] == row["shard_q"]:  # both ends may have found each other, and all have found themselves
                    pairs = np.unique(np.stack([np.minimum(asked, found), np.maximum(asked, found)], axis=1), axis=0)
                    asked, found = pairs[pairs[:, 0] != pairs[:, 1]].T
                ends = np.concatenate([others[asked], nodes[found]])
                weight = np.concatenate([copies[found], other_copies[asked]])
                linked, place = np.unique(ends, return_inverse=True)
                total = np.bincount(place, weight, len(linked)).astype(np.int64)
                yield pd.DataFrame({"node": linked, "links": total, "to": linked})
                tree = _tree(others[asked], nodes[found])
                yield pd.DataFrame(tree, columns=["node", "to"], dtype=np.int64).assign(links=0)[["node", "links", "to"]]

    return meet


def vector_links(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between vectors of cosine ``least`` or more, whatever their labels.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors linked
    directly, the least ``vec_id`` that links lead to, and whether that is the vector's
    own.  A vector that is null, empty or zero, or has a null or non-finite component,
    links with nothing, nor do vectors of different lengths.
    """
    find_package()
    vector = F.col("embedding")
    usable = (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))
    keyed = embeddings.select("vec_id", vector, F.when(usable, F.xxhash64(vector)).alias("node"))
    distinct = store(keyed.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("vector")), "vectors")
    shards = max(LEAST_SHARDS, math.ceil(distinct.count() / SHARD_ROWS))
    built = store(distinct.withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards)).cast("int"))
                  .withColumn("size", F.size("vector"))
                  .groupBy("size", "shard").applyInPandas(_shard(least), SHARD_TYPE), "vector-shards")
    asking = built.select("size", *(F.col(name).alias(f"{name}_q") for name in ("shard", "nodes", "counts", "vectors")))
    # a shard meets itself and the half of the others that follow it, so that all shards work alike
    gap = F.pmod(F.col("shard_q") - F.col("shard"), F.lit(shards))
    once = (2 * gap < shards) | ((2 * gap == shards) & (F.col("shard") < F.col("shard_q")))
    met = store(built.join(asking, "size").where(once).repartition(shards * (shards + 1) // 2)
                .mapInPandas(_meet(least), "node long, links long, to long"), "vector-links")

    counts = met.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(met.select(F.col("node").alias("a"), F.col("to").alias("b")))
    known = (distinct.select("node", "copies", "vec_id").join(counts, "node", "left").join(joined, "node", "left")
             .select("node", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    least_id = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (keyed.select("vec_id", "node").join(known.drop("vec_id").join(least_id, "component").drop("component"), "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    (F.col("vec_id") == F.col("component_id")).alias("kept")))
