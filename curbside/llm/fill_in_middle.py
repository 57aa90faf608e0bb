"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut into units (runs of ASCII letters, and every other character alone) and at two places between
units into prefix, middle and suffix. The middle moves to the end, behind a mark. Where the cuts fall and
which texts are rearranged depends on a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.text_blocks import TextBlock, map_text_blocks, slices_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Bytes of text worked on at once: every byte can be a unit, which takes about fifty bytes of memory.
BLOCK_BYTES = 1 << 20
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def text_units(block: TextBlock) -> pa.ListArray:
    """The units of each text."""
    letter = LETTER[block.data]
    first = (block.data & 0xC0) != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    bounds = np.append(np.flatnonzero(first), len(block.data))
    return pa.ListArray.from_arrays(np.searchsorted(bounds, block.offsets).astype(np.int32), slices_of(block.data, bounds))


def parts(units: pa.ListArray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """The text of each list's units before `low`, from there to before `high`, and from `high` on."""
    flat, text = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(flat)) - units.offsets.to_numpy()[text]
    role = (ordinal >= low[text]).astype(np.int8) + (ordinal >= high[text])
    out = []
    for own in (role == 0, role == 1, role == 2):
        ends = np.append(0, np.cumsum(np.bincount(text[own], minlength=len(units)))).astype(np.int32)
        chosen = pa.ListArray.from_arrays(ends, pc.filter(flat, pa.array(own)))
        out.append(pc.binary_join(chosen, b"").cast(pa.string()))
    return out


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    form `psm` is `<P>` prefix `<S>` suffix `<M>` middle, `spm` is `<S>` suffix `<P>` prefix `<M>` middle, and
    `plain` the text as it is: plain_percent of all texts, empty ones, and those that hold a mark already.
    The lengths count characters and are NULL for plain texts. A NULL text counts as empty and a NULL id as
    an empty one. Texts of any length are cut as a whole. Repeated rows give repeated results, an empty
    input none; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_column].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    chosen = docs.select(
        docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"), *draws
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            text = rows.column("text")
            draw = [rows.column(f"draw_{i}").to_numpy() for i in range(4)]
            units = text_units(block)
            n = units.value_lengths().to_numpy().astype(np.int64)
            one, other = draw[0] % (n + 1), draw[1] % (n + 1)
            prefix, middle, suffix = parts(units, np.minimum(one, other), np.maximum(one, other))
            marked = pc.match_substring_regex(text, MARKS).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (draw[2] % 100 >= 100 - plain_percent)
            suffix_first = draw[3] % 100 < suffix_first_percent
            kinds = pa.StructArray.from_arrays([pa.array(plain), pa.array(suffix_first)], ["plain", "spm"])
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            known = pa.array(~plain)
            return {
                "doc_id": rows.column("doc_id"),
                "n": n,
                "form": pc.case_when(kinds, "plain", "spm", "psm"),
                "prefix_chars": pc.if_else(known, pc.utf8_length(prefix).cast(pa.int64()), None),
                "middle_chars": pc.if_else(known, pc.utf8_length(middle).cast(pa.int64()), None),
                "output": pc.case_when(kinds, text, spm, psm),
            }

        return map_text_blocks(batches, make, block_bytes=BLOCK_BYTES)

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        rearrange, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""

    @F.arrow_udf("string")
    def restore(output: pa.Array, form: pa.Array) -> pa.Array:
        plain, suffix_first = pc.equal(form, "plain"), pc.equal(form, "spm")
        pieces = pc.split_pattern_regex(pc.if_else(plain, PREFIX + SUFFIX + MIDDLE, output), MARKS)
        one, two, middle = (pc.list_element(pieces, i) for i in (1, 2, 3))
        prefix, suffix = pc.if_else(suffix_first, two, one), pc.if_else(suffix_first, one, two)
        return pc.if_else(plain, output, pc.binary_join_element_wise(prefix, middle, suffix, ""))

    return restore(output, form)
