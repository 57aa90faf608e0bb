"""Whole CSV records from large files, each read by many tasks although quoted fields may hold line breaks.

Spark splits a text file into blocks and gives each line to one task, but where a block starts, only the
quotes before it tell whether a quoted field is still open. So a first scan learns for every block what
it does to an open or a closed field (two flags a block), which gives the state at each block's start. The second
scan joins the lines of each record in reading order. Lines are never shuffled; only a record that runs
from one block into the next is put together by a small aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import BROADCAST_ROW_LIMIT

# A quoted field, doubled quotes included; a quote inside an unquoted field opens nothing. Possessive
# quantifiers keep long fields cheap.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'
_BLOCK = ["source_file", "_block"]


def without_quoted_fields(text: Column) -> Column:
    return F.regexp_replace(text, _QUOTED_FIELD, "$1")


def _leaves_open(text: Column) -> Column:
    return without_quoted_fields(text).rlike('(^|,)"')


def _open_after(opens: np.ndarray, stays: np.ndarray, start: bool) -> np.ndarray:
    """Whether a quoted field is open after each line, when `start` says whether one is before the first.

    `opens` and `stays` say whether one is open after the line if none, or if one, was open before it.
    """
    places = np.arange(len(opens))
    known = np.maximum.accumulate(np.where(opens == stays, places, -1))  # the last line that settles it
    turns = np.cumsum(opens & ~stays)
    since = turns - np.where(known >= 0, turns[known], 0)
    return np.where(known >= 0, opens[known], start) ^ (since % 2 == 1)


def _flags(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(rows.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("opens", "stays"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Runs of lines from one block, with the block's file and start."""
    for batch in batches:
        block = batch.column("_block").to_numpy()
        file = batch.column("source_file").dictionary_encode().indices.to_numpy()
        new = np.append(True, (block[1:] != block[:-1]) | (file[1:] != file[:-1]))[: len(block)]
        at = np.append(np.flatnonzero(new), len(block)).tolist()
        for first, end in zip(at, at[1:]):
            yield (batch.column("source_file")[first].as_py(), int(block[first])), batch.slice(first, end - first)


def _block_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block as a whole does to a closed and to an open field."""
    effects: dict[tuple[str, int], tuple[bool, bool]] = {}  # a row per block of this task
    for block, lines in _by_block(batches):
        opens, stays = _flags(lines)
        effects[block] = tuple(bool(_open_after(opens, stays, s)[-1]) for s in effects.get(block, (False, True)))
    yield pa.RecordBatch.from_pydict({
        "source_file": pa.array([file for file, _ in effects], pa.string()),
        "_block": pa.array([start for _, start in effects], pa.int64()),
        "opens": pa.array([e[0] for e in effects.values()], pa.bool_()),
        "stays": pa.array([e[1] for e in effects.values()], pa.bool_()),
    })


def _starts_of_blocks(blocks: pa.Table) -> pa.Table:
    """The blocks of one file that start inside a quoted field."""
    blocks = blocks.sort_by("_block")
    inside = np.append(False, _open_after(*_flags(blocks), False)[:-1])
    return blocks.select(_BLOCK).filter(pa.array(inside))


def _records_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that start in each block, numbered from 1, and as number 0 the end of an earlier one.

    The last record is held back until the next lines of its block have come, as it may go on there.
    """
    block, held, number, inside, modified = None, None, 1, False, None

    def output(texts: pa.Array, first: int, unfinished: bool) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_pydict({
            "source_file": pa.array([block[0]] * n, pa.string()),
            "_block": np.full(n, block[1]),
            "_modified": modified.take(pa.array(np.zeros(n, np.int64))),
            "_number": np.arange(first, first + n),
            "record": texts,
            "unfinished": np.full(n, unfinished),
        })

    for here, lines in _by_block(batches):
        if here != block:
            if held is not None:
                yield output(held, number, inside)
            inside = lines.column("inside")[0].as_py()
            block, held, number, modified = here, None, 0 if inside else 1, lines.column("_modified").slice(0, 1)
        after = _open_after(*_flags(lines), inside)
        starts = ~np.append(inside, after[:-1])
        inside = bool(after[-1])
        text = lines.column("value").cast(pa.string())
        blank = starts & pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        text, starts = text.filter(pa.array(~blank)), starts[~blank]
        if held is not None:
            text, starts = pa.concat_arrays([held, text]), np.append(True, starts)
        if not len(text):
            continue
        starts[0] = True
        bounds = np.append(np.flatnonzero(starts), len(text)).astype(np.int32)
        records = pc.binary_join(pa.ListArray.from_arrays(bounds, text), "\n")
        if len(records) > 1:
            yield output(records[:-1], number, False)
        held, number = records[-1:], number + len(records) - 1
    if held is not None:
        yield output(held, number, inside)


def records_by_block(lines: DataFrame) -> DataFrame:
    """Records of text lines (value, source_file, _block, _modified) that come in reading order.

    One row per record: source_file, _block (where its block starts), _modified, _number (within the block),
    record and unfinished. A record that runs on into the next block is unfinished there, and
    its rest has number 0; `join_unfinished` puts such parts together. Empty lines between records are left out.
    """
    value = F.col("value")
    quoted = value.contains('"')
    flagged = lines.withColumns({
        "opens": quoted & _leaves_open(value),
        "stays": ~quoted | _leaves_open(F.concat(F.lit('"'), value)),
    })
    fields = "source_file string, _block bigint"
    inside = (
        flagged.select(*_BLOCK, "opens", "stays").mapInArrow(_block_effects, f"{fields}, opens boolean, stays boolean")
        .groupBy("source_file").applyInArrow(_starts_of_blocks, fields)
    )
    few = inside.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(few) <= BROADCAST_ROW_LIMIT:
        known = lines.sparkSession.createDataFrame(few, fields).withColumn("inside", F.lit(True))
        placed = flagged.join(F.broadcast(known), _BLOCK, "left")
    else:  # a join by shuffle mixes the lines, so they are put in order again
        known = inside.withColumn("inside", F.lit(True))
        placed = flagged.withColumn("_place", F.monotonically_increasing_id()).join(known, _BLOCK, "left")
        placed = placed.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK, "_place").drop("_place")
    return placed.withColumn("inside", F.coalesce("inside", F.lit(False))).mapInArrow(
        _records_of_blocks,
        f"{fields}, _modified timestamp, _number bigint, record string, unfinished boolean",
    )


def is_part(number: str = "_number", unfinished: str = "unfinished") -> Column:
    """Whether a row of records_by_block holds only part of a record: at most two rows a block do."""
    return (F.col(number) == 0) | F.col(unfinished)


def join_unfinished(parts: DataFrame) -> DataFrame:
    """The records whose parts lie in several blocks, each under the block and number of its first part."""
    so_far = Window.partitionBy("source_file").orderBy("_block", "_number")
    part = F.struct("_block", "_number", "_modified", "record")
    joined = (
        parts.withColumn("_which", F.count_if(F.col("_number") > 0).over(so_far))
        .groupBy("source_file", "_which").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    )
    first = F.col("parts")[0]
    return joined.select(
        "source_file", first["_block"].alias("_block"), first["_modified"].alias("_modified"),
        first["_number"].alias("_number"), F.array_join("parts.record", "\n").alias("record"),
    )
