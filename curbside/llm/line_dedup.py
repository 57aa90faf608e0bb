"""Removes runs of lines that other documents have too.

Each text is cut into chunks of lines where a rolling hash over the last lines says so, so that an
inserted or deleted line only changes the chunks around it. Every two neighbouring lines are a chunk
too, so that a repeated run is found from its first line to its last, wherever the cuts fall. Chunks
that occur more than once in the whole collection are kept where they come first and removed
everywhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.exact_dedup import filter_bits, may_repeat, repeat_filter
from curbside.llm.text_blocks import TextBlock, map_text_blocks, slices_of

# Lines the rolling hash sees, and lines between two cuts on average.
ROLLING_LINES = 2
LINES_PER_CHUNK = 2
CHUNK = "struct<start: int, size: int, hash: bigint>"
# Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def line_chunks(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and hash of each chunk of two lines or more; offsets count from the block's start.

    Blank lines do not count. A chunk ends before the line break of its last line, so it is the same at the end of a text.
    """
    breaks = np.flatnonzero(block.data == 10)
    bounds = np.unique(np.concatenate([block.offsets, breaks, breaks + 1]))
    if len(bounds) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    pieces = slices_of(block.data, bounds).dictionary_encode()
    distinct = pieces.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in distinct], np.uint64)
    visible = np.array([bool(x.strip(b" \t\n\v\f\r")) for x in distinct])
    at = pieces.indices.to_numpy()
    lines = np.flatnonzero(visible[at])  # blank lines neither cut nor count
    start, end, line = bounds[:-1][lines], bounds[1:][lines], hashes[at[lines]]
    text = np.searchsorted(block.offsets, start, "right") - 1
    rolling = line.copy()
    for back in range(1, ROLLING_LINES):
        same = text[back:] == text[:-back]
        rolling[back:] = rolling[back:] * np.uint64(31) + np.where(same, line[:-back], np.uint64(0))
    new_text = np.append(text[1:] != text[:-1], True)[: len(text)]
    last = np.flatnonzero((mix(rolling) % np.uint64(LINES_PER_CHUNK) == 0) | new_text)
    first = np.append(0, last[:-1] + 1)[: len(last)]
    count = last - first + 1
    place = np.arange(len(line)) - np.repeat(first, count)
    combined = np.add.reduceat(mix(line + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first) if len(first) else line
    longer = count > 2
    pair = np.flatnonzero(~new_text)
    both = mix(line[pair]) + mix(line[pair + 1] + np.uint64(0x9E3779B97F4A7C15))
    first, last = np.append(pair, first[longer]), np.append(pair + 1, last[longer])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    return text[first], start[first], end[last], mix(np.append(both, combined[longer])[order])


def chunk_column(text: Column) -> Column:
    """Array of CHUNK for each text: byte offset from the text's start, size and hash."""

    def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
        of, start, end, hashes = line_chunks(block)
        found = pa.StructArray.from_arrays(
            [pa.array((start - block.offsets[of]).astype(np.int32)), pa.array((end - start).astype(np.int32)), pa.array(hashes.view(np.int64))],
            ["start", "size", "hash"],
        )
        return {"chunks": pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(block) + 1)).astype(np.int32), found)}

    @F.arrow_udf(f"array<{CHUNK}>")
    def chunks(texts: pa.Array) -> pa.Array:
        blocks = map_text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], make, block_bytes=BLOCK_BYTES)
        return pa.concat_arrays([b.column(0) for b in blocks])

    return chunks(text)


def runs_of(spans: Column) -> Column:
    """The arrays of (start, size), sorted by start, with overlapping spans made one."""

    @F.arrow_udf("array<struct<start: int, size: int>>")
    def merge(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        found = arrays.flatten()
        base = np.repeat(np.arange(len(arrays)), lengths) << 32  # spans of different texts lie apart
        start = found.field("start").to_numpy().astype(np.int64) + base
        reach = np.maximum.accumulate(start + found.field("size").to_numpy())
        first = np.flatnonzero(np.append(True, start[1:] >= reach[:-1])[: len(start)])
        last = np.append(first[1:], len(start))[: len(first)] - 1
        runs = pa.StructArray.from_arrays(
            [pa.array((start - base)[first].astype(np.int32)), pa.array((reach[last] - start[first]).astype(np.int32))],
            ["start", "size"],
        )
        ends = np.searchsorted(first, np.append(0, np.cumsum(lengths)))
        return pa.ListArray.from_arrays(ends.astype(np.int32), runs)

    return merge(spans)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the bytes of `spans`, an array of (start, size) in order, and without the line
    break that follows each."""
    raw = text.cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["size"] + 1))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(raw)))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(raw, a + 1, F.greatest(b - a, F.lit(0))).cast("string"))
    return F.array_join(kept, "")


def repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """row_key and spans (start and size in bytes, in order) of runs of lines that come earlier too.

    Earlier is the smaller id (NULL first), then the smaller row_key, then the earlier place in the
    text, if the two do not overlap. row_key is the hash of id and text: rows equal in both count as one document.
    """
    chunks = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(id_column, text_column).alias("row_key"),
        F.col(text_column).alias("text"), F.inline(chunk_column(F.col(text_column))),
    )
    counted = chunks.select("hash").checkpoint()
    slot = F.pmod("hash", F.lit(filter_bits(counted.count()))).alias("slot")
    # Chunks that may repeat are compared as bytes; only they are shuffled.
    candidates = (
        may_repeat(chunks.select("*", slot), repeat_filter(counted.select(slot))).where("may_repeat")
        .select("doc_id", "row_key", "start", "size", "hash", F.expr("substring(cast(text as binary), start + 1, size)").alias("chunk"))
    )
    place = F.struct("doc_id", "row_key", "start")
    firsts = candidates.groupBy("hash", "chunk").agg(F.min(place).alias("first"))
    # A computed key gives the join a shuffle of its own, of which Spark can split skewed partitions.
    firsts = firsts.withColumn("chunk", F.concat("chunk", F.lit(b"")))
    again = candidates.join(firsts, ["hash", "chunk"]).where(
        (F.col("row_key") != F.col("first.row_key")) | (F.col("start") >= F.col("first.start") + F.col("size"))
    )
    spans = again.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))
    return spans.select("row_key", runs_of(F.col("spans")).alias("spans"))


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: tuple[str, str] = ("removed_chunks", "removed_bytes")
) -> DataFrame:
    """The rows of `docs` with all their columns, the text without repeated runs of lines, and two columns
    more, named by `counts`: how many runs were removed, and how many bytes. They replace columns of `docs`
    that have the same names.

    A text that only repeats others ends up empty; its row stays. NULL texts, texts of fewer than two
    lines and texts without repeats stay as they are. Rows equal in id and text are treated alike. An
    empty input gives no rows.
    """
    spans = repeated_chunks(docs, id_column, text_column).select(F.col("row_key").alias("_key"), F.col("spans").alias("_spans"))
    text = docs[text_column]
    shorter = F.when(F.col("_spans").isNull(), text).otherwise(without_spans(text, F.col("_spans")))
    joined = docs.join(spans, F.xxhash64(docs[id_column], text) == F.col("_key"), "left").select(
        *[docs[c] for c in docs.columns if c not in counts], F.col("_spans"), shorter.alias("_shorter")
    )
    return joined.select(
        *[F.col("_shorter").alias(c) if c == text_column else F.col(c) for c in docs.columns if c not in counts],
        F.when(F.col("_spans").isNull(), 0).otherwise(F.size("_spans")).alias(counts[0]),
        F.coalesce(F.octet_length(text_column) - F.octet_length("_shorter"), F.lit(0)).alias(counts[1]),
    )
