"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has, since pieces are cut at their
edges. Here each document is encoded once and its tokens are assigned by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.byte_bpe import ByteBPE
from curbside.llm.text_blocks import TextBlock, map_text_blocks


def section_token_counts(
    docs: DataFrame, bpe: ByteBPE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per section: doc_id, section_no, start_char, end_char, n_tokens, n_crossing.

    A section is a line with the line break that ends it, numbered from 0; character positions count
    code points of the whole text. A token belongs to the section in which it starts, so the sections
    of a document add up to its tokens; n_crossing of them run on into later sections. NULL and empty
    texts have no sections. Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value

        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            tokens = coder.encode(block)
            bounds = np.unique(np.concatenate([block.offsets, np.flatnonzero(block.data == 10) + 1]))
            starts = np.append(0, tokens.ends)[:-1]
            # Join of token spans to sections: both are sorted, so each token's section is found by search.
            section = np.searchsorted(bounds, starts, "right") - 1
            crossing = tokens.ends > bounds[np.minimum(section + 1, len(bounds) - 1)]
            n = len(bounds) - 1
            text = np.searchsorted(block.offsets, bounds[:-1], "right") - 1
            chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
            before = chars[block.offsets[text]]
            return {
                "doc_id": rows.column(0).take(pa.array(text)),
                "section_no": np.arange(n) - np.searchsorted(bounds, block.offsets)[text],
                "start_char": chars[bounds[:-1]] - before,
                "end_char": chars[bounds[1:]] - before,
                "n_tokens": np.bincount(section, minlength=n),
                "n_crossing": np.bincount(section[crossing], minlength=n),
            }

        return map_text_blocks(batches, make)

    chosen = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        count, f"doc_id {kind}, section_no bigint, start_char bigint, end_char bigint, n_tokens bigint, n_crossing bigint"
    )
