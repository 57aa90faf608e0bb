"""Groups of near-duplicate documents by the similarity of their five-word shingles.

Each set of shingles is sketched by registers that hold exponentially spaced, truncated minima. Sketches
that agree on a band of registers are candidates. Candidates are gathered in bounded groups of tasks,
where the likeliest pairs are compared first, on full sets, and pairs already connected not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.exact_dedup import filter_bits, may_repeat, repeat_filter
from curbside.llm.text_blocks import BLOCK_ROWS, TextBlock, map_text_blocks, split_words, text_blocks
from curbside.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# A pair at the threshold shares no band with probability (1 - 0.75**4)**32, about 5 in a million.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
# Neighbouring register values stand for minima this factor apart.
BASE = 1.001
# Pairs estimated this far below the threshold (four standard errors of the estimate) are not compared.
LEAST_ESTIMATE = 0.60
# Documents gathered in one task: small clusters share tasks, larger ones are dealt in blocks and every
# two blocks meet once.
TASK_DOCUMENTS = 512
BLOCK_DOCUMENTS = 1024
HASH_BITS = 52
# Bytes of text worked on at once: every byte takes about twenty of memory.
BLOCK_BYTES = 1 << 20

SEEDS = np.random.default_rng(7).integers(0, 1 << 32, (2, REGISTERS), dtype=np.uint32)


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 52-bit hashes, and where each text's begin."""
    words = split_words(block, lower=True)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)[words.ids]
    counts = np.diff(words.first)
    size = np.minimum(counts, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(block)), counts - size + (counts > 0))
    starts = np.repeat(words.first[:-1] - np.append(0, np.cumsum(counts - size + (counts > 0)))[:-1], counts - size + (counts > 0))
    at = starts + np.arange(len(text))
    value = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = i < size[text]
        word = np.where(inside, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))] if len(hashes) else 0, np.uint64(i))
        value = (value ^ word) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    keys = np.sort(text.astype(np.uint64) << np.uint64(HASH_BITS) | value >> np.uint64(64 - HASH_BITS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    first = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    if len(block) == BLOCK_ROWS:
        first[-1] = len(keys)
    return keys & np.uint64((1 << HASH_BITS) - 1), first


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per set. The sketch of a union is the larger register of each pair."""
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    low = (shingles >> np.uint64(HASH_BITS - 32)).astype(np.uint32)
    starts = first[:-1][some]
    for j in range(REGISTERS):
        least = np.minimum.reduceat((low ^ SEEDS[0, j]) * (SEEDS[1, j] | np.uint32(1)), starts)
        waiting = -np.log1p(-(least + 0.5) / 2.0**32)  # the smallest of that many exponential times
        out[some, j] = np.clip(1 - np.log(waiting) / np.log(BASE) + 4000, 0, 65_535)
    return out


def sketch_documents(texts: DataFrame) -> DataFrame:
    """Sizes, set hashes and bands for rows of (doc_id, row_key, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            shingles, first = shingle_sets(block)
            registers = sketches(shingles, first).reshape(len(block), BANDS, BAND_REGISTERS).astype(np.uint64)
            band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(block), 1))
            for i in range(BAND_REGISTERS):
                band = (band ^ registers[:, :, i]) * np.uint64(0xD6E8FEB86659FD93)
                band ^= band >> np.uint64(32)
            raw, some = shingles.tobytes(), np.diff(first) > 0
            return {
                "doc_id": rows.column(0),
                "row_key": rows.column(1),
                "n_shingles": np.diff(first),
                "set_hash": pa.array([xxhash.xxh3_128_digest(raw[8 * a : 8 * b]) for a, b in zip(first[:-1], first[1:])], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(some * BANDS)).astype(np.int32), band[some].ravel().view(np.int64)
                ),
            }

        return map_text_blocks(batches, make, block_bytes=BLOCK_BYTES)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        sketch, f"doc_id {kind}, row_key bigint, n_shingles bigint, set_hash binary, bands array<bigint>"
    )


def estimated_similarity(equal: np.ndarray, above: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of two sets of known sizes, from how many registers are equal and
    how many are larger in the first: the smaller root of the likelihood's derivative."""
    u = size / (size + other)
    v, below = 1 - u, REGISTERS - equal - above
    a = u * v * REGISTERS
    b = equal * (u * u + v * v) + above * v * v + below * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def similar_links(table: pa.Table) -> pa.Table:
    """Links that connect all similar texts of a task, and no others."""
    keys = table.column("row_key").to_numpy()
    sets: list[np.ndarray] = []
    registers = np.zeros((len(keys), REGISTERS), np.uint16)
    for batch in table.select(["text"]).combine_chunks().to_batches():
        for _, block in text_blocks(batch.column(0), BLOCK_BYTES):
            shingles, first = shingle_sets(block)
            registers[len(sets) : len(sets) + len(first) - 1] = sketches(shingles, first)
            sets += np.split(shingles, first[1:-1])
    sizes = np.array([len(s) for s in sets], float)
    pairs = []
    for i in range(len(keys) - 1):
        equal = (registers[i + 1 :] == registers[i]).sum(1)
        near = np.flatnonzero(equal >= REGISTERS * (LEAST_ESTIMATE - 0.1))
        if len(near):
            above = (registers[i] > registers[i + 1 + near]).sum(1)
            likely = estimated_similarity(equal[near], above, sizes[i], sizes[i + 1 + near])
            keep = likely >= LEAST_ESTIMATE
            pairs.append(np.stack([np.full(keep.sum(), i), i + 1 + near[keep], -likely[keep]]))
    found: list[tuple[int, int]] = []
    if pairs:
        left, right, order = np.concatenate(pairs, 1)
        order = np.argsort(order, kind="stable")
        left, right = left[order].astype(int), right[order].astype(int)
        group = np.arange(len(keys))
        while len(left):
            for a, b in zip(left[:256].tolist(), right[:256].tolist()):
                if group[a] != group[b]:
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * both >= SIMILAR_PERCENT * (len(sets[a]) + len(sets[b]) - both):
                        group[group == group[b]] = group[a]
                        found.append((a, b))
            left, right = left[256:], right[256:]
            apart = group[left] != group[right]
            left, right = left[apart], right[apart]
    a, b = np.array(found, int).reshape(-1, 2).T
    return pa.table({"a": keys[a], "b": keys[b]})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, row_key, n_shingles, component_id and kept.

    Words are runs without white space, A-Z count as a-z. Documents are linked when their sets of
    five-word shingles share at least 75 % of their union; a shorter text is one shingle. component_id is
    the smallest id that links reach. NULL texts and texts without words have no shingles and no links.
    row_key is the hash of id and text: rows equal in both count as one document and are kept or dropped
    together. A NULL id counts as the smallest. An empty input gives no rows; other columns are ignored.
    """
    texts = docs.select(
        docs[id_column].alias("doc_id"), F.xxhash64(docs[id_column], docs[text_column]).alias("row_key"),
        docs[text_column].alias("text"),
    )
    sketched = sketch_documents(texts).checkpoint()
    sets = sketched.where("n_shingles > 0").groupBy("set_hash").agg(F.min("row_key").alias("node"), F.first("bands").alias("bands"))
    banded = sets.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    clusters = connected_components(banded.join(buckets, "band").select(F.col("node").alias("a"), "b"))

    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("nodes")).checkpoint()
    small = F.col("nodes") <= 2 * BLOCK_DOCUMENTS
    tasks = max(1, clusters.count() // TASK_DOCUMENTS)
    blocks = F.ceil(F.col("nodes") / BLOCK_DOCUMENTS)
    own = F.pmod(F.xxhash64("node"), blocks)
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.concat_ws("-", "component", F.least(own, other), F.greatest(own, other)),
    )
    dealt = clusters.join(sizes, "component").select(
        F.col("node").alias("row_key"),
        F.when(small, F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"))).otherwise(meetings).alias("tasks"),
    ).checkpoint()
    # Only texts that a bounded filter finds among the clusters' nodes are shuffled.
    slot = F.pmod("row_key", F.lit(filter_bits(dealt.count()))).alias("slot")
    twice = dealt.select(slot).unionByName(dealt.select(slot))
    wanted = may_repeat(texts.select("row_key", "text", slot), repeat_filter(twice)).where("may_repeat").drop("may_repeat")
    links = (
        wanted.join(dealt, "row_key").select("row_key", "text", F.explode("tasks").alias("task"))
        .groupBy("task").applyInArrow(similar_links, "a bigint, b bigint")
    )
    components = connected_components(links)

    nodes = sketched.select("doc_id", "row_key", "n_shingles", "set_hash").join(
        sets.select("set_hash", "node"), "set_hash", "left"
    )
    # Written once, as the plans of all steps together would take much of the driver's memory.
    placed = nodes.join(components, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "node", "row_key").alias("group_key")
    ).checkpoint()
    # A computed key gives the join a shuffle of its own, of which Spark can split skewed partitions.
    smallest = placed.groupBy("group_key").agg(F.min(F.struct("doc_id", "row_key")).alias("least"))
    smallest = smallest.withColumn("group_key", F.col("group_key").bitwiseXOR(F.lit(0).cast("long")))
    return placed.join(smallest, "group_key").select(
        "doc_id", "row_key", "n_shingles", F.col("least.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("least.row_key")).alias("kept"),
    )
