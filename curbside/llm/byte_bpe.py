"""Byte-level BPE encoding and decoding of whole texts with array operations.

Texts are cut into pieces without regular expressions: every code point has a class, every class a
function from the cutter's state before it to the state after it, and composing neighbouring functions
in doubling steps gives the state at every character at once. Equal pieces are merged once and kept
for later blocks. Each token keeps the byte offset of its end, from which decoding lays out its result.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from curbside.llm.text_blocks import TextBlock, map_text_blocks, slices_of

# Classes of code points, and what a character can be to the cutter.
LETTER, NUMBER, OTHER, BLANK = range(4)
# A blank before visible text ends its run: a space joins the text, any other blank stands alone.
JOINING_SPACE, LAST_BLANK = 4, 5
# An apostrophe before a contraction's ending of one letter or of two.
ENDING_OF_1, ENDING_OF_2 = 6, 7
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

STATES = ("fresh", "letters", "numbers", "others", "joining", "blanks", "one_more", "two_more", "ended")
# Per kind of character: the states it continues a piece from, with the state it leads to, and the state
# it leads to when it starts a piece.
STEPS = {
    LETTER: ({"letters": "letters", "joining": "letters", "one_more": "ended", "two_more": "one_more"}, "letters"),
    NUMBER: ({"numbers": "numbers", "joining": "numbers"}, "numbers"),
    OTHER: ({"others": "others", "joining": "others"}, "others"),
    BLANK: ({"blanks": "blanks"}, "blanks"),
    JOINING_SPACE: ({}, "joining"),
    LAST_BLANK: ({}, "fresh"),
    ENDING_OF_1: ({"others": "others", "joining": "others"}, "one_more"),
    ENDING_OF_2: ({"others": "others", "joining": "others"}, "two_more"),
}

# Bytes of text encoded at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, by Unicode's letter, number and white-space properties."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(every[run.start()]), ord(every[run.end() - 1])
            classes[first : last + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


@dataclass
class Cutter:
    """The state functions that can arise, numbered, and how they compose."""

    of_kind: np.ndarray  # function of each kind of character
    from_fresh: np.ndarray  # constant function: the state after the kind at the start of a text
    compose: np.ndarray  # compose[first, then]
    value: np.ndarray  # the state a constant function leads to, -1 for any other function
    starts: np.ndarray  # starts[state before, kind]: whether a piece starts here


@lru_cache(1)
def cutter() -> Cutter:
    number = {name: i for i, name in enumerate(STATES)}
    steps = [tuple(number[go.get(s, start)] for s in STATES) for go, start in STEPS.values()]
    functions = list(dict.fromkeys(steps + [(i,) * len(STATES) for i in range(len(STATES))]))
    for f in functions:  # grows until no composition is new
        for g in steps:
            if (both := tuple(g[s] for s in f)) not in functions:
                functions.append(both)
    for f in list(functions):
        for g in list(functions):
            if (both := tuple(g[s] for s in f)) not in functions:
                functions.append(both)
    index = {f: i for i, f in enumerate(functions)}
    return Cutter(
        np.array([index[f] for f in steps], np.uint8),
        np.array([index[(f[0],) * len(STATES)] for f in steps], np.uint8),
        np.array([[index.get(tuple(g[s] for s in f), 0) for g in functions] for f in functions], np.uint8),
        np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8),
        np.array([[s not in go for go, _ in STEPS.values()] for s in STATES]),
    )


def piece_bounds(block: TextBlock) -> np.ndarray:
    """Byte offsets where the pieces of all texts start, then the end of the data."""
    if not len(block.data):
        return np.zeros(1, np.int64)
    points = np.frombuffer(
        block.data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32
    )
    if len(points) == len(block.data):
        at, first = None, block.offsets[:-1]
    else:
        escaped = (points >= 0xD800) & (points < 0xE000)  # bytes that are not valid UTF-8
        width = 1 + (points > 0x7F).view(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.concatenate([[0], np.cumsum(np.where(escaped, 1, width), dtype=np.int64)])
        first = np.searchsorted(at, block.offsets[:-1])
    first = np.unique(first[np.diff(block.offsets) > 0])
    kinds = code_point_classes()[points]
    ends_text = np.zeros(len(points) + 1, bool)
    ends_text[first], ends_text[-1] = True, True  # true at i + 1: character i is a text's last

    blanks = np.flatnonzero(kinds == BLANK)
    following = np.minimum(blanks + 1, len(points) - 1)
    before_text = blanks[(kinds[following] != BLANK) & ~ends_text[blanks + 1]]
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[~ends_text[quotes + 1]]
    after = points[quotes + 1]
    short = quotes[np.isin(after, [ord(c) for c in SHORT_ENDINGS])]
    pairs = ~ends_text[np.minimum(quotes + 2, len(points))]
    second = points[np.minimum(quotes + 2, len(points) - 1)]
    long = quotes[pairs & np.isin(after.astype(np.int64) << 32 | second, [ord(a) << 32 | ord(b) for a, b in LONG_ENDINGS])]
    kinds[before_text] = np.where(points[before_text] == 32, JOINING_SPACE, LAST_BLANK)
    kinds[short], kinds[long] = ENDING_OF_1, ENDING_OF_2

    machine = cutter()
    scan = machine.of_kind[kinds]
    scan[first] = machine.from_fresh[kinds[first]]
    flat, width, reach = machine.compose.ravel(), len(machine.compose), 1
    while (machine.value[scan] < 0).any():
        scan[reach:] = flat[scan[:-reach].astype(np.uint16) * np.uint16(width) + scan[reach:]]
        reach *= 2
    starts = np.ones(len(points), bool)
    starts[1:] = machine.starts.ravel()[machine.value[scan[:-1]] * np.uint8(len(STEPS)) + kinds[1:]]
    starts[first] = True
    cuts = np.flatnonzero(starts)
    return np.append(cuts if at is None else at[cuts], len(block.data))


@dataclass
class Encoded:
    """Token ids of all texts of a block; text i has ids[first[i]:first[i + 1]]. `ends` are byte offsets."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class ByteBPE:
    """A byte-level vocabulary: the token at position i has id and merge rank i."""

    #: Pieces up to this many bytes are merged together in array steps, longer ones one by one.
    SHORT = 64
    #: Pieces kept with their tokens between blocks. Every block looks its own up among them, so that more
    #: take memory without saving time.
    CACHED = 100_000

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBPE:
        """Read lines of a base64 token and its rank, ranks counting up from 0."""
        ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in Path(path).read_bytes().splitlines() if x)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError(f"{path}: ranks must count up from 0 without gaps")
        return cls(tokens)

    def __reduce__(self):
        return ByteBPE, (self.tokens,)

    @cached_property
    def vocabulary(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens], np.int64)

    @cached_property
    def byte_ids(self) -> np.ndarray:
        ids = {t: i for i, t in enumerate(self.tokens) if len(t) == 1}
        return np.array([ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Every pair of tokens that together are a token, with its id."""
        ids = {t: i for i, t in enumerate(self.tokens)}
        found = {}
        for token, i in ids.items():
            for cut in range(1, len(token)):
                if (a := ids.get(token[:cut])) is not None and (b := ids.get(token[cut:])) is not None:
                    found[a, b] = i
        return found

    @cached_property
    def merge_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        return np.append(keys[order], np.iinfo(np.int64).max), np.append(np.array(list(self.merges.values()), np.int64)[order], 0)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or the vocabulary's size where they do not merge."""
        keys, ranks = self.merge_arrays
        wanted = left << 32 | right
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, ranks[at], len(self.tokens))

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece, lowest rank first, then leftmost, with a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := self.merges.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (r := self.merges.get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (r, i, rank, ids[k]))
            if (h := before[i]) >= 0 and (r := self.merges.get((ids[h], rank))) is not None:
                heapq.heappush(heap, (r, h, ids[h], rank))
        return [i for i in ids if i >= 0]

    def merge_short(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces side by side, one pair of each per step. Returns ids and counts."""
        none = len(self.tokens)
        ids, piece, counts, done = self.byte_ids[data], np.arange(len(sizes)), sizes.copy(), []
        starts = np.cumsum(sizes) - sizes
        ranks = np.full(len(ids), none, np.int64)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        ranks[starts + sizes - 1] = none
        while len(piece):
            place = np.arange(len(ids)) - np.repeat(starts, sizes)
            best = np.minimum.reduceat(ranks * self.SHORT + place, starts)
            rank, at = best // self.SHORT, starts + best % self.SHORT
            going = rank < none
            keep = np.repeat(going, sizes)
            if not going.all():
                done.append((piece[~going], sizes[~going], ids[~keep]))
                counts[piece[~going]] = sizes[~going]
            at, rank = at[going], rank[going]
            ids[at] = rank
            keep[at + 1] = False
            last = np.zeros(len(ids), bool)
            last[starts + sizes - 1] = True
            ended = last[at + 1]
            new_at = (np.cumsum(keep) - 1)[at]
            ids, ranks = ids[keep], ranks[keep]
            piece, sizes = piece[going], sizes[going] - 1
            starts = np.cumsum(sizes) - sizes
            ranks[new_at] = none
            more = new_at[~ended]
            ranks[more] = self.pair_ranks(ids[more], ids[more + 1])
            more = new_at[new_at > starts]
            ranks[more - 1] = self.pair_ranks(ids[more - 1], ids[more])
        out, begin = np.empty(counts.sum(), np.int64), np.cumsum(counts) - counts
        for pieces, lengths, found in done:
            within = np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            out[np.repeat(begin[pieces], lengths) + within] = found
        return out, counts

    def merge_pieces(self, pieces: pa.Array) -> pa.Array:
        """Token ids of each piece, as a list array."""
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        short = sizes <= self.SHORT
        some = pieces.filter(pa.array(short))
        data = np.frombuffer(b"".join(some.to_pylist()), np.uint8)
        ids, counts = self.merge_short(data, sizes[short])
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids.astype(np.int32))
        if short.all():
            return lists
        long = pa.array([self.merge_long(p) for p in pieces.filter(pa.array(~short)).to_pylist()], pa.list_(pa.int32()))
        place = np.where(short, np.cumsum(short) - 1, len(lists) + np.cumsum(~short) - 1)
        return pa.concat_arrays([lists, long]).take(pa.array(place))

    def encode(self, block: TextBlock) -> Encoded:
        """Encode all texts of a block, looking up pieces that earlier blocks had."""
        bounds = piece_bounds(block)
        if len(bounds) == 1:
            return Encoded(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64))
        coded = slices_of(block.data, bounds).dictionary_encode()
        known, known_ids = self.__dict__.get("cache") or (pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32())))
        found = pc.index_in(coded.dictionary, known)
        new = coded.dictionary.filter(pc.is_null(found))
        merged = self.merge_pieces(new) if len(new) else known_ids.slice(0, 0)
        place = found.to_numpy(zero_copy_only=False)
        missing = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
        place = np.where(missing, len(known) + np.cumsum(missing) - 1, place).astype(np.int64)
        lists = pa.concat_arrays([known_ids, merged])
        if len(lists) <= self.CACHED:
            self.__dict__["cache"] = pa.concat_arrays([known, new]), lists
        offsets, ids = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
        at = place[coded.indices.to_numpy()]
        counts = offsets[at + 1] - offsets[at]
        before = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(offsets[at] - before[:-1], counts) + np.arange(before[-1])]
        return Encoded(ids, np.cumsum(self.lengths[ids]), before[np.searchsorted(bounds, block.offsets)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens, one after the other."""
        if not len(ids):
            return np.zeros(0, np.uint8)
        _, offsets, data = self.vocabulary.take(pa.array(ids)).buffers()
        return np.frombuffer(data, np.uint8)[: np.frombuffer(offsets, np.int32)[len(ids)]]


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as one binary value each."""
    width = values.dtype.itemsize
    return slices_of(values.view(np.uint8), bounds * width)


def encode_documents(
    docs: DataFrame,
    bpe: ByteBPE,
    id_column: str = "doc_id",
    text_column: str = "text",
    decoded: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per document: doc_id, the `carried` columns of `docs`, n_tokens, ids and token_ends (both
    little-endian unsigned 32-bit), and with `decoded` the bytes that the ids stand for.

    token_ends are the byte offsets in the text at which its tokens end. NULL and empty texts have no
    tokens. Rows are independent of each other, so repeated rows give repeated results; other columns
    of `docs` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value

        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            got = coder.encode(block)
            counts = np.diff(got.first)
            columns = {
                **{name: rows.column(i) for i, name in enumerate(["doc_id", *carried])},
                "n_tokens": counts,
                "ids": packed(got.ids.astype("<u4"), got.first),
                "token_ends": packed((got.ends - np.repeat(block.offsets[:-1], counts)).astype("<u4"), got.first),
            }
            if decoded:
                ends = np.append(0, got.ends)[got.first]
                columns["decoded"] = slices_of(coder.decode(got.ids), ends)
            return columns

        return map_text_blocks(batches, make, block_bytes=BLOCK_BYTES)

    chosen = docs.select(docs[id_column].alias("doc_id"), *[docs[c] for c in carried], docs[text_column].alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    schema = f"{kept}, n_tokens bigint, ids binary, token_ends binary" + ", decoded binary" * decoded
    return chosen.mapInArrow(encode, schema)
