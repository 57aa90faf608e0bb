"""Removes every passage of 50 bytes or more that an earlier document has too, wherever it starts.

Two equal passages of LENGTH bytes have the same smallest hash of shorter strings inside them. A first
scan finds which of these anchors several documents share. A second cuts the texts into stretches with
one anchor each and sends those with shared anchors to the task of their anchor. There a suffix array
puts equal passages side by side. Only suffixes smaller than their successor are sorted directly; the
order of the others follows from it in one scan over the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.text_blocks import TextBlock, map_text_blocks, slices_of

LENGTH = 50
ANCHOR = 20
# The filter of shared anchors is sent to every executor: at most 64 MB. When it is fuller than
# planned, more stretches are compared than need be.
MAX_FILTER_BITS = 1 << 29
BITS_PER_BYTE = 0.6
SLICE_BITS = 1 << 22
# Bytes of text for which one more task compares stretches, and that are cut into stretches at once.
BYTES_PER_TASK = 2 << 20
CUT_BYTES = 3 << 20
STRETCH = np.dtype([("doc_id", "<i8"), ("row_key", "<i8"), ("anchor", "<u4"), ("start", "<i4"), ("windows", "<i4")])


def pack_stretches(found: np.ndarray) -> bytes:
    """Compressed column by column and byte by byte, where most values change little."""
    columns = found.view(np.uint8).reshape(len(found), STRETCH.itemsize).T
    return zstandard.ZstdCompressor().compress(columns.tobytes())


def unpack_stretches(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(columns.reshape(STRETCH.itemsize, -1).T).view(STRETCH).ravel()


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the data."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(data),), (1,)).astype(np.uint64)


def stretches(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same anchor: anchor, text, first passage and number of passages."""
    n = len(block.data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n < 1:
        return none.astype(np.uint64), none, none, none
    words = words_at(block.data)
    last = len(words) - ANCHOR + 1
    least = np.zeros(last, np.uint64)
    for i in (*range(0, ANCHOR - 8, 8), ANCHOR - 8):
        least = (least ^ words[i : i + last]) * np.uint64(0x9E3779B97F4A7C15)
        least ^= least >> np.uint64(32)
    reach, wanted = 1, LENGTH - ANCHOR + 1
    while reach < wanted:  # the least of `reach` neighbours, doubled until it spans a passage
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    changes = np.append(True, least[1:] != least[:-1])
    inner = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    changes[inner] = True
    # The last LENGTH - 1 positions of a text start no passage.
    ends = np.unique(np.clip(block.offsets[1:] - LENGTH + 1, 0, n))
    changes[ends[ends < n]] = True
    first = np.flatnonzero(changes)
    count = np.diff(np.append(first, n))
    text = np.searchsorted(block.offsets, first, "right") - 1
    whole = first + LENGTH <= block.offsets[text + 1]
    return least[first][whole], text[whole], first[whole], count[whole]


def suffix_order(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes of `data`, sorted by at least their first `depth` bytes."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than its successor if the next different byte is larger.
    differs = np.flatnonzero(data[1:] != data[:-1])
    following = np.append(differs, n - 1)[np.searchsorted(differs, np.arange(n))]
    rises = np.zeros(n, bool)
    inside = following < n - 1
    rises[inside] = data[following[inside] + 1] > data[following[inside]]

    words = words_at(data)
    order = np.flatnonzero(rises)
    order = order[np.argsort(words[order], kind="stable")]
    tied = np.append(False, words[order][1:] == words[order][:-1])[: len(order)]
    for skip in range(8, depth, 8):
        # Only runs of ties are sorted on, by the next eight bytes within each run.
        member = tied | np.append(tied[1:], False)[: len(order)]
        places = np.flatnonzero(member)
        if not len(places):
            break
        run = np.cumsum(~tied[places])
        some = order[places]
        ahead = some + skip
        key = np.where(ahead < n, words[np.minimum(ahead, n - 1)], np.uint64(0))
        by_key = np.argsort(key, kind="stable")
        by_run = by_key[np.argsort(run[by_key].astype(np.int32), kind="stable")]
        order[places] = some[by_run]
        key, run = key[by_run], run[by_run]
        tied[places] = np.append(False, (key[1:] == key[:-1]) & (run[1:] == run[:-1]))

    heads: list[list[np.ndarray]] = [[] for _ in range(256)]
    heads[data[-1]].append(np.array([n - 1]))  # the shortest suffix comes before all that extend it
    bounds = np.searchsorted(data[order], np.arange(257))
    out = []
    for byte in range(256):
        found = np.concatenate(heads[byte]) if heads[byte] else np.zeros(0, np.int64)
        fresh = found
        while len(fresh):  # runs of one byte induce each other inside their bucket
            before = fresh[fresh > 0] - 1
            fresh = before[(data[before] == byte) & ~rises[before]]
            found = np.concatenate([found, fresh])
        bucket = np.concatenate([found, order[bounds[byte] : bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        sort = np.argsort(first, kind="stable")
        edges = np.searchsorted(first[sort], np.arange(257))
        for larger in np.flatnonzero(np.diff(edges)).tolist():
            heads[larger].append(before[sort[edges[larger] : edges[larger + 1]]])
    return np.concatenate(out)


def partly_repeated(data: np.ndarray, ids: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of stretches that a stretch of a smaller id has too: stretch, start and end within it.

    `data` holds the stretches one after the other; `windows` is the number of passages in each.
    """
    sizes = windows + LENGTH - 1
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(ids)), sizes)
    starts_passage = np.arange(len(data)) - begin[owner] < windows[owner]
    order = suffix_order(data)
    order = order[starts_passage[order]]
    words = words_at(data)
    same = np.ones(max(len(order) - 1, 0), bool)
    for skip in (*range(0, LENGTH - 8, 8), LENGTH - 8):  # common prefixes of neighbours, up to LENGTH
        ahead = words[order + skip]
        same &= ahead[1:] == ahead[:-1]
    heads = np.flatnonzero(np.append(True, ~same)[: len(order)])
    own = ids[owner[order]]
    least = np.repeat(np.minimum.reduceat(own, heads), np.diff(np.append(heads, len(own)))) if len(own) else own
    at = np.sort(order[own > least])
    new = np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0))[: len(at)]
    first, last = at[new], at[np.append(new[1:], True)[: len(at)]]
    stretch = owner[first]
    return stretch, first - begin[stretch], last - begin[stretch] + LENGTH


def repeated_passages(data: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index in `found`, start and end (in its text) of passages that a smaller doc_id has among `found`,
    the stretches whose bytes `data` holds one after the other.

    Stretches equal to one of a smaller id are repeated as a whole. Only where an anchor has different
    stretches, the first of each is compared with the others passage by passage.
    """
    sizes = found["windows"].astype(np.int64) + LENGTH - 1
    bounds = np.append(0, np.cumsum(sizes))
    content = slices_of(data, bounds).dictionary_encode().indices.to_numpy()
    n = int(content.max(initial=-1)) + 1
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, content, found["doc_id"])
    whole = np.flatnonzero(found["doc_id"] > least[content])

    _, sample = np.unique(content, return_index=True)
    _, anchor, uses = np.unique(found["anchor"][sample], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(uses[anchor] > 1)
    size = sizes[sample[mixed]]
    ends = np.append(0, np.cumsum(size))
    text = data[np.repeat(bounds[sample[mixed]] - ends[:-1], size) + np.arange(ends[-1])]
    stretch, start, end = partly_repeated(text, least[mixed], found["windows"][sample[mixed]].astype(np.int64))

    # The first document of a stretch can have it in several places.
    first = np.flatnonzero(found["doc_id"] == least[content])
    first = first[np.argsort(content[first], kind="stable")]
    begin = np.searchsorted(content[first], mixed[stretch])
    times = np.searchsorted(content[first], mixed[stretch], "right") - begin
    span = np.repeat(np.arange(len(stretch)), times)
    place = first[begin[span] + np.arange(len(span)) - np.repeat(np.cumsum(times) - times, times)]
    at = found["start"].astype(np.int64)
    return (
        np.append(whole, place),
        np.append(at[whole], at[place] + start[span]),
        np.append(at[whole] + sizes[whole], at[place] + end[span]),
    )


def shared_anchors(texts: DataFrame, bits: int) -> np.ndarray:
    """A filter of `bits` bits, packed, with those set that anchors of several texts fall on."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            anchor, text, _, _ = stretches(block)
            slot = (anchor >> np.uint64(8)) % np.uint64(bits)
            pairs = np.unique(slot << np.uint64(12) | text.astype(np.uint64))  # once per text
            slot = (pairs >> np.uint64(12)).astype(np.int64)
            third = np.append([False, False], slot[2:] == slot[:-2])[: len(slot)]
            slot = slot[~third]  # two of a kind say enough
            part = slot // SLICE_BITS
            used, first = np.unique(part, return_index=True)
            packed = (slot % SLICE_BITS).astype("<u4").tobytes()
            ends = np.append(first[1:], len(slot))
            return {"part": used, "slots": pa.array([packed[4 * a : 4 * b] for a, b in zip(first, ends)], pa.binary())}

        return map_text_blocks(batches, make)

    def merge(table: pa.Table) -> pa.Table:
        times = np.zeros(SLICE_BITS, np.uint8)
        for slots in table.column("slots"):
            own = np.frombuffer(slots.as_buffer(), "<u4")
            again = np.append(False, own[1:] == own[:-1])[: len(own)]
            times[own] = np.minimum(times[own] + 1, 2)
            times[own[again]] = 2
        return pa.table({"part": table.column("part").slice(0, 1), "filter": pa.array([np.packbits(times > 1).tobytes()])})

    parts = (
        texts.mapInArrow(anchors, "part bigint, slots binary").groupBy("part")
        .applyInArrow(merge, "part bigint, filter binary").toArrow()
    )
    out = np.zeros((bits // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for part, packed in zip(parts.column("part").to_pylist(), parts.column("filter")):
        out[part] = np.frombuffer(packed.as_buffer(), np.uint8)
    return out.ravel()


def repeated_spans(texts: DataFrame) -> DataFrame:
    """row_key, start and end of repeated passages for rows of (doc_id, row_key, text); they may overlap."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, min(MAX_FILTER_BITS, int(size * BITS_PER_BYTE)) // SLICE_BITS) * SLICE_BITS
    tasks = max(16, -(-size // BYTES_PER_TASK))
    shared = texts.sparkSession.sparkContext.broadcast(shared_anchors(texts, bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            anchor, text, first, count = stretches(block)
            slot = (anchor >> np.uint64(8)) % np.uint64(bits)
            hit = (shared.value[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1 == 1
            task = (anchor[hit] % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            task, text, first, count = task[order], text[hit][order], first[hit][order], count[hit][order]
            found = np.zeros(len(task), STRETCH)
            found["doc_id"], found["row_key"] = rows.column(0).to_numpy()[text], rows.column(1).to_numpy()[text]
            found["anchor"] = anchor[hit][order] >> np.uint64(32)
            found["start"], found["windows"] = first - block.offsets[text], count
            sizes = count + LENGTH - 1
            ends = np.append(0, np.cumsum(sizes))
            data = block.data[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
            used, at = np.unique(task, return_index=True)
            at = np.append(at, len(task))
            pack = zstandard.ZstdCompressor().compress
            return {
                "task": used,
                "stretches": pa.array([pack_stretches(found[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                "data": pa.array([pack(data[ends[a] : ends[b]]) for a, b in zip(at, at[1:])], pa.binary()),
            }

        return map_text_blocks(batches, make, block_bytes=CUT_BYTES)

    def compare(table: pa.Table) -> pa.Table:
        found = np.concatenate([unpack_stretches(x) for x in table.column("stretches").to_pylist()])
        unpack = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(b"".join(map(unpack, table.column("data").to_pylist())), np.uint8)
        stretch, start, end = repeated_passages(data, found)
        return pa.table({"row_key": found["row_key"][stretch], "start": start, "end": end})

    return (
        texts.mapInArrow(cut, "task bigint, stretches binary, data binary").groupBy("task")
        .applyInArrow(compare, "row_key bigint, start bigint, end bigint")
    )


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (start and end of what is removed) and kept, the
    remaining bytes.

    A byte goes when it lies in a string of LENGTH bytes that also starts in a document with a smaller
    id; what is removed elsewhere does not matter. Ids are whole numbers, NULL the smallest; rows with
    the same id do not count against each other. NULL texts are empty. An empty input gives no rows;
    other columns are ignored.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    texts = docs.select(
        docs[id_column].alias("doc_id"), F.xxhash64(docs[id_column], text).alias("row_key"), text.alias("text")
    )
    ordered = texts.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    spans = repeated_spans(ordered).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            found = rows.column(1)
            text = np.repeat(np.arange(len(block)), found.value_lengths().fill_null(0).to_numpy())
            span = found.flatten()
            change = np.zeros(len(block.data) + 1, np.int64)
            np.add.at(change, span.field(0).to_numpy() + block.offsets[text], 1)
            np.add.at(change, span.field(1).to_numpy() + block.offsets[text], -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.append(True, gone[1:] != gone[:-1])[: len(gone)]
            edge[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
            bounds = np.append(np.flatnonzero(edge), len(gone))
            removed = gone[bounds[:-1]]
            start, end = bounds[:-1][removed], bounds[1:][removed]
            of = np.searchsorted(block.offsets, start, "right") - 1
            merged = pa.StructArray.from_arrays(
                [pa.array(start - block.offsets[of]), pa.array(end - block.offsets[of])], ["start", "end"]
            )
            left = np.append(0, np.cumsum(~gone))[block.offsets]
            rest = block.data[~gone].tobytes()
            return {
                "doc_id": rows.column(0),
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(block) + 1)).astype(np.int32), merged),
                "kept": pa.array([rest[a:b] for a, b in zip(left, left[1:])], pa.binary()),
            }

        return map_text_blocks(batches, make)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row_key", "left").select("doc_id", "found", "text").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
