"""Columns of texts as flat byte arrays, for operators that scan texts with array operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Texts in a block at most, so that a text's number fits 12 bits.
BLOCK_ROWS = 4096


@dataclass
class TextBlock:
    """Whole UTF-8 texts one after the other: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_block(texts: pa.Array) -> TextBlock:
    """The texts of an Arrow string column; NULL becomes the empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return TextBlock(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Runs of about `block_bytes` of text, each with the place of its first text."""
    sizes = np.cumsum(np.diff(text_block(texts).offsets)) if len(texts) else np.zeros(0, np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + block_bytes, "right")))
        stop = min(stop, start + BLOCK_ROWS)
        yield start, text_block(texts.slice(start, stop - start))
        start = stop


def map_text_blocks(
    batches: Iterable[pa.RecordBatch],
    make: Callable[[pa.RecordBatch, TextBlock], dict[str, pa.Array | np.ndarray]],
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Apply `make` to runs of rows with about `block_bytes` of text; it returns the output columns."""
    for batch in batches:
        for start, block in text_blocks(batch.column(batch.schema.get_field_index(text_column)), block_bytes):
            made = make(batch.slice(start, len(block)), block)
            yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in made.items()})
    pa.default_memory_pool().release_unused()  # workers live on when their task is done


def slices_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The adjoining slices data[bounds[i]:bounds[i + 1]] as an Arrow binary array, without copying."""
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


@dataclass
class Words:
    """The words of a block: ids (equal words share one), byte starts and ends, and the first word of
    each text (one more entry closes the last text). `distinct` holds the word of each id."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    distinct: pa.Array


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return data + ((data - 65 < 26).view(np.uint8) << 5)


# Whether each byte belongs to a word: anything but a space or a control character from tab to
# carriage return; or, for words without punctuation, ASCII letters, digits and all other scripts.
VISIBLE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def split_words(block: TextBlock, lower: bool = False, word_bytes: np.ndarray = VISIBLE) -> Words:
    """Words are the longest runs of `word_bytes`; with `lower`, A-Z count as a-z."""
    data = lower_ascii(block.data) if lower else block.data
    in_word = word_bytes[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = True, True
    np.not_equal(in_word[1:], in_word[:-1], out=edge[1:-1])
    edge[block.offsets] = True
    bounds = np.flatnonzero(edge)
    pieces = slices_of(data, bounds).dictionary_encode()
    is_word = in_word[bounds[:-1]]
    ids, starts, ends = pieces.indices.to_numpy()[is_word], bounds[:-1][is_word], bounds[1:][is_word]
    return Words(ids, starts, ends, np.searchsorted(starts, block.offsets), pieces.dictionary)
