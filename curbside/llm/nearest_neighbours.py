"""Approximate nearest neighbours by greedy search in a neighbour graph that NN-descent builds.

The graph starts from blocks of vectors that random splits put together. Then joins compare the neighbours
of each vector's neighbours, round by round, as long as this finds many closer ones. A search starts at the
vector searched for and keeps the nearest vectors seen so far; each step visits the neighbours of those
that are new among them. Equal vectors are one node of the graph and searched for once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.whitening import is_finite_vector
from curbside.sinks.storage import StagedSteps

# Neighbours of each vector in the graph.
NEIGHBOURS = 20
# Vectors compared all with all at the start, once for each tree of splits and once for a random deal,
# which gives every vector its neighbours and connects what lies far apart.
BLOCK_VECTORS = 1_000
TREES = 2
# Splits are chosen on so many vectors at most, picked by a hash of their id.
SAMPLE_VECTORS = 16_384
LEAST_SAMPLE_IN_LEAF = 8
# A round that replaces a smaller share of all neighbours is the last.
LEAST_CHANGE = 0.2
MAX_ROUNDS = 12
# Nearest vectors that a search keeps. It is doubled until the true neighbours of CHECKED searches are
# found to this share.
BEAM = 160
LEAST_RECALL = 0.92
CHECKED = 100
# Vectors and searches that one group of a join holds.
SHARD_VECTORS = 2_048
SHARD_SEARCHES = 256
POOL = "node bigint, vector array<double>, ids array<bigint>, distances array<double>, asked array<struct<shard: bigint, nodes: array<bigint>>>"


@dataclass
class SplitTree:
    """Hyperplanes that halve a sample again and again; node i is followed by 2 * i + 1 and 2 * i + 2."""

    normals: np.ndarray
    limits: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, rng: np.random.Generator) -> SplitTree:
        tree = cls(np.zeros(((1 << depth) - 1, sample.shape[1])), np.zeros((1 << depth) - 1), depth)
        parts = [np.arange(len(sample))]
        for i in range(len(tree.limits)):
            own = parts[i]
            a, b = sample[rng.choice(own, 2)] if len(own) else (0, 0)
            tree.normals[i] = a - b
            side = sample[own] @ tree.normals[i]
            tree.limits[i] = np.median(side) if len(own) else 0
            parts += [own[side <= tree.limits[i]], own[side > tree.limits[i]]]
        return tree

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, self.normals[at]) > self.limits[at])
        return at


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of one length as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def shard_numbers(ids: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each id, by a hash."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def shard_of(node: Column, shards: int) -> Column:
    @F.arrow_udf("bigint")
    def number(ids: pa.Array) -> pa.Array:
        return pa.array(shard_numbers(ids.to_numpy(), shards))

    return number(node)


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """id, copies and vector for each distinct vector: its smallest ids, `copies` at most, and the first."""
    by_id = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= copies)
    ids = first.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("copies"))
    return ids.select(F.col("copies")[0].alias("id"), "copies", "vector")


def starting_pairs(nodes: DataFrame, count: int, neighbours: int) -> DataFrame:
    """id, neighbour and distance of close vectors, found within blocks of bounded size."""
    sample = nodes.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("vector").toArrow()
    sample, rng = matrix(sample.column(0)), np.random.default_rng(3)
    depth = int(np.log2(max(1, min(count / BLOCK_VECTORS * 1.5, len(sample) / LEAST_SAMPLE_IN_LEAF))))
    trees = [SplitTree.fit(sample, depth, rng) for _ in range(TREES)]

    @F.arrow_udf("array<bigint>")
    def leaves(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        found = np.stack([*(tree.leaves(x) for tree in trees), np.zeros(len(x), np.int64)], 1)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    placed = nodes.select("id", "vector", F.posexplode(leaves("vector")).alias("tree", "leaf"))
    # One row per leaf, whose number the sample bounds.
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK_VECTORS)).alias("parts"))
    dealt = placed.join(F.broadcast(parts), ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id", "tree"), "parts"))

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table.column("id").to_numpy(), matrix(table.column("vector"))
        x -= x.mean(0)
        size, k = np.square(x).sum(1), min(neighbours, len(x) - 1)
        squares = np.maximum(size[:, None] + size - 2 * x @ x.T, 0)
        np.fill_diagonal(squares, np.inf)
        near = np.argpartition(squares, max(k - 1, 0), 1)[:, :k]
        distance = np.sqrt(np.take_along_axis(squares, near, 1))
        return pa.table({"id": np.repeat(ids, k), "neighbour": ids[near].ravel(), "distance": distance.ravel()})

    return dealt.groupBy("tree", "leaf", "part").applyInArrow(compare, "id bigint, neighbour bigint, distance double")


def nearest_of(pairs: DataFrame, neighbours: int) -> DataFrame:
    """The nearest neighbours of each id among pairs of id, neighbour, distance and fresh."""
    once = pairs.repartition("id").groupBy("id", "neighbour").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    by_distance = Window.partitionBy("id").orderBy("distance", "neighbour")
    return once.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= neighbours).drop("place")


def packed_vector(vector: Column) -> Column:
    """A vector in two bytes per entry, after a scale of eight."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        scale = np.maximum(np.abs(x).max(1, initial=0), 1e-300) / 32_767
        return pa.array([s.tobytes() + v.tobytes() for s, v in zip(scale, np.rint(x / scale[:, None]).astype("<i2"))], pa.binary())

    return pack(vector)


def closer_pairs(pairs: DataFrame, packed: DataFrame, count: int, neighbours: int) -> DataFrame:
    """id, neighbour and distance of vectors that share a neighbour and are nearer than what one of them has.

    Pairs are compared where a neighbour they share is, if one of them is new there. What a vector is a
    neighbour of counts as its neighbour too; long lists are cut into pieces that are compared in themselves.
    """
    reach = pairs.groupBy("id").agg(F.max("distance").alias("reach"))
    known = packed.join(reach, "id").withColumnRenamed("id", "member")
    ends = [("id", "neighbour"), ("neighbour", "id")]
    both = [pairs.select(F.col(a).alias("centre"), F.col(b).alias("member"), "fresh") for a, b in ends]
    members = both[0].unionByName(both[1]).join(known, "member")
    width = 2 * neighbours

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("centre", "ascending"), ("member", "ascending")])
        centre, member = table.column("centre").to_numpy(), table.column("member").to_numpy()
        fresh, reach = table.column("fresh").to_numpy(), table.column("reach").to_numpy()
        raw = np.stack([np.frombuffer(v.as_buffer(), np.uint8) for v in table.column("packed")])
        x = (raw[:, 8:].copy().view("<i2") * raw[:, :8].copy().view(float)).astype(np.float32)
        size = np.square(x).sum(1)
        start = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
        place = np.arange(len(centre)) - np.repeat(start, np.diff(np.append(start, len(centre))))
        group = np.cumsum(place % width == 0) - 1
        rows = np.full((group[-1] + 1, width), -1)
        rows[group, place % width] = np.arange(len(centre))
        found = []
        for at in range(0, len(rows), 512):
            own = rows[at : at + 512]
            v = x[own]
            squares = size[own][:, :, None] + size[own][:, None] - 2 * v @ v.transpose(0, 2, 1)
            use = (own >= 0)[:, :, None] & (own >= 0)[:, None] & (fresh[own][:, :, None] | fresh[own][:, None])
            use &= (squares < np.square(reach[own])[:, :, None]) & (member[own][:, :, None] != member[own][:, None])
            g, a, b = np.nonzero(use)
            found.append((member[own[g, a]], member[own[g, b]], np.sqrt(np.maximum(squares[g, a, b], 0)).astype(float)))
        ids, near, distance = map(np.concatenate, zip(*found))
        return pa.table({"id": ids, "neighbour": near, "distance": distance})

    shard = F.pmod(F.xxhash64("centre"), F.lit(max(1, count // SHARD_VECTORS)))
    return members.groupBy(shard.alias("shard")).applyInArrow(compare, "id bigint, neighbour bigint, distance double")


def neighbour_graph(nodes: DataFrame, count: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    """id, neighbour and distance: about the nearest `neighbours` of each vector (columns id and vector)."""
    rounds = StagedSteps("neighbours")
    pairs = rounds.write(nearest_of(starting_pairs(nodes, count, neighbours).withColumn("fresh", F.lit(True)), neighbours))
    if count > 2 * BLOCK_VECTORS:
        packed = nodes.select("id", packed_vector(F.col("vector")).alias("packed")).checkpoint()
        for _ in range(MAX_ROUNDS):
            closer = closer_pairs(pairs, packed, count, neighbours).withColumn("fresh", F.lit(True))
            pairs = rounds.write(nearest_of(pairs.withColumn("fresh", F.lit(False)).unionByName(closer), neighbours))
            if pairs.agg(F.avg(F.col("fresh").cast("int"))).first()[0] < LEAST_CHANGE:
                break
    return pairs.drop("fresh")


def visit_nodes(asked: pa.Table, graph: pa.Table) -> pa.Table:
    """What each search finds in one shard of the graph: vectors within its limit, and their neighbours."""
    ids, x = graph.column("id").to_numpy(), matrix(graph.column("vector"))
    links = graph.column("neighbours").combine_chunks()
    first, last, flat = links.offsets.to_numpy()[:-1], links.offsets.to_numpy()[1:], links.values.to_numpy()
    order = np.argsort(ids)
    wanted, searched, limits = asked.column("nodes"), matrix(asked.column("vector")), asked.column("limit").to_numpy()
    out = []
    for i, node in enumerate(asked.column("node").to_pylist()):
        at = order[np.searchsorted(ids, wanted[i].values.to_numpy(), sorter=order)]
        distance = np.sqrt(np.square(x[at] - searched[i]).sum(1))
        near = distance < limits[i]  # ties would be found again and again
        at, distance = at[near], distance[near]
        if len(at):
            ahead = np.unique(np.concatenate([flat[a:b] for a, b in zip(first[at], last[at])]))
            out.append((node, ids[at], distance, ahead))
    columns = list(zip(*out)) or [()] * 4
    kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64()))
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["node", "ids", "distances", "ahead"])


def by_shard(ahead: list[np.ndarray], shards: int) -> pa.ListArray:
    """Lists of nodes as lists of (shard, nodes)."""
    search = np.repeat(np.arange(len(ahead)), [len(a) for a in ahead])
    nodes = np.concatenate(ahead).astype(np.int64)
    shard = shard_numbers(nodes, shards)
    order = np.lexsort((shard, search))
    search, nodes, shard = search[order], nodes[order], shard[order]
    start = np.flatnonzero(np.append(True, (search[1:] != search[:-1]) | (shard[1:] != shard[:-1]))[: len(search)])
    lists = pa.ListArray.from_arrays(np.append(start, len(nodes)).astype(np.int32), nodes)
    pairs = pa.StructArray.from_arrays([pa.array(shard[start]), lists], ["shard", "nodes"])
    return pa.ListArray.from_arrays(np.searchsorted(search[start], np.arange(len(ahead) + 1)).astype(np.int32), pairs)


def greedy_search(graph: DataFrame, pool: DataFrame, shards: int, searches: int, beam: int) -> DataFrame:
    """`pool` (see POOL) once no search finds anything nearer. Each keeps the `beam` nearest vectors it saw.

    `graph` has shard, id, vector and neighbours. Every step sends each search to the shards that hold the
    nodes it asks for, and its findings back.
    """
    part = F.pmod(F.xxhash64("node"), F.lit(max(1, searches // SHARD_SEARCHES)))

    def merge(pool: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("node").combine_chunks()
        node = found.column("node").to_numpy()
        starts, ends = (np.searchsorted(node, pool.column("node").to_numpy(), side) for side in ("left", "right"))
        kept = []
        for old, old_distance, a, b in zip(pool.column("ids"), pool.column("distances"), starts, ends):
            own = found.slice(a, b - a)
            new, near, ahead = (own.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "distances", "ahead"))
            ids, distances = np.append(old.values, new).astype(np.int64), np.append(old_distance.values, near).astype(float)
            ids, once = np.unique(ids, return_index=True)
            best = np.lexsort((ids, distances[once]))[:beam]
            kept.append((ids[best], distances[once][best], np.setdiff1d(ahead, ids)))
        ids, distances, ahead = zip(*kept)
        return pa.table({
            "node": pool.column("node"), "vector": pool.column("vector"), "ids": pa.array(ids, pa.list_(pa.int64())),
            "distances": pa.array(distances, pa.list_(pa.float64())), "asked": by_shard(ahead, shards),
        })

    steps = StagedSteps("search")
    while True:
        full = F.size("ids") >= beam
        asked = pool.select(
            "node", "vector", F.when(full, F.array_max("distances")).otherwise(float("inf")).alias("limit"), F.inline("asked")
        )
        if asked.isEmpty():
            return pool
        found = asked.groupBy("shard").cogroup(graph.groupBy("shard")).applyInArrow(
            visit_nodes, "node bigint, ids array<bigint>, distances array<double>, ahead array<bigint>"
        )
        pool = steps.write(pool.groupBy(part).cogroup(found.groupBy(part)).applyInArrow(merge, POOL))


def share_found(nodes: DataFrame, pool: DataFrame, k: int) -> float:
    """The share of true neighbours that CHECKED searches found, by comparing these with every vector."""
    checked = pool.orderBy(F.xxhash64("node")).limit(CHECKED).select("node", "vector", "distances").toArrow()
    own, searched = checked.column("node").to_numpy(), matrix(checked.column("vector"))

    def compare(batches):
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), matrix(batch.column(1))
            distance = np.sqrt(np.stack([np.square(x - v).sum(1) for v in searched]))
            near = np.argsort(distance, 1)[:, : k + 1]
            yield pa.RecordBatch.from_pydict({
                "node": np.repeat(own, near.shape[1]), "distance": np.take_along_axis(distance, near, 1).ravel()
            })

    place = F.row_number().over(Window.partitionBy("node").orderBy("distance"))
    true = nodes.select("id", "vector").mapInArrow(compare, "node bigint, distance double")
    farthest = dict(true.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("node").agg(F.max("distance")).collect())
    counts = [np.sum(np.array(d[: k + 1]) <= farthest[n]) - 1 for n, d in zip(own.tolist(), checked.column("distances").to_pylist())]
    return float(np.mean(counts)) / max(1, min(k, nodes.count() - 1))


def nearest_neighbours(
    vectors: DataFrame, searched: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k nearest other rows of each row for which `searched` holds: query_id, rank, vec_id and score.

    Nearness is the Euclidean distance of the original vectors, in double precision; ties go to the smaller
    id. Nearest are those that the search finds, about LEAST_RECALL of the true ones or more. With fewer
    than k other rows, all are returned. Vectors that are NULL, empty, zero, or hold NULL or non-finite
    entries take no part, nor do those of another length than the first id's. Ids are whole numbers; rows
    with a NULL id are left out, and rows equal in id and vector count once. An empty input gives no rows;
    other columns are ignored.
    """
    usable = vectors.select(
        vectors[id_column].cast("bigint").alias("id"), vectors[vector_column].alias("vector"), F.coalesce(searched, F.lit(False)).alias("searched")
    ).where(F.col("id").isNotNull() & is_finite_vector(F.col("vector")) & F.exists("vector", lambda c: c != 0))
    length = usable.agg(F.min(F.struct("id", F.size("vector").alias("size")))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == length["size"])
    nodes = distinct_vectors(usable, k + 1).checkpoint()
    count = nodes.count()
    shards = max(1, count // SHARD_VECTORS)

    by_distance = F.transform(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), lambda p: p["neighbour"])
    lists = neighbour_graph(nodes, count).groupBy("id").agg(by_distance.alias("neighbours"))
    graph = nodes.join(lists, "id", "left").select(
        shard_of(F.col("id"), shards).alias("shard"), "id", "vector", F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours")
    ).checkpoint()

    queries = usable.where("searched").select(F.col("id").alias("query_id"), "vector").distinct()
    queries = queries.join(nodes.select("id", "vector"), "vector").withColumnRenamed("id", "node").checkpoint()
    pool = queries.groupBy("node").agg(F.first("vector").cast("array<double>").alias("vector"))
    searches, beam = pool.count(), BEAM
    pool = pool.withColumn("found", F.array("node"))
    while True:
        pool = pool.select("node", "vector", F.explode("found").alias("first")).withColumn("shard", shard_of(F.col("first"), shards))
        pool = pool.groupBy("node", "shard").agg(F.first("vector").alias("vector"), F.collect_list("first").alias("nodes"))
        pool = pool.groupBy("node").agg(F.first("vector").alias("vector"), F.collect_list(F.struct("shard", "nodes")).alias("asked"))
        pool = pool.select(
            "node", "vector", F.array().cast("array<bigint>").alias("ids"), F.array().cast("array<double>").alias("distances"), "asked"
        )
        pool = greedy_search(graph, pool, shards, searches, beam)
        if beam >= count or share_found(nodes, pool, k) >= LEAST_RECALL:
            break
        beam, pool = 2 * beam, pool.withColumnRenamed("ids", "found")

    near = pool.select("node", F.explode(F.slice(F.arrays_zip("ids", "distances"), 1, k + 1)).alias("near"))
    near = near.select("node", F.col("near.ids").alias("id"), F.col("near.distances").alias("score"))
    candidates = near.join(nodes.select("id", "copies"), "id").select("node", "score", F.explode("copies").alias("vec_id"))
    found = queries.select("query_id", "node").join(candidates, "node").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
