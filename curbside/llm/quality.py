"""Quality rules for documents: plain text statistics, and how well a public vocabulary fits the text.

A tokeniser that fits a text needs few tokens for it. Text in an unknown encoding, random characters or
endless repetition shows as few characters per token, many tokens that hold only a part of a character,
or low token entropy. What is usual differs by language, so each language gets its own limits, taken
from the spread of all its documents. Entropy also falls with length and is compared among texts of
similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.byte_bpe import ByteBPE
from curbside.llm.text_blocks import TextBlock, Words, map_text_blocks, slices_of, split_words
from curbside.operators.joins import join_small

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Limits lie this many interquartile ranges outside the quartiles: far beyond any usual text.
REACH = 5.0
# An interquartile range counts as this much at least, so that uniform collections reject nothing.
MIN_SPREAD = {"chars_per_token": 0.1, "partial_share": 0.02, "evenness": 0.02}
# Texts of similar length that a language needs for an entropy limit of their own.
LEAST_TEXTS = 20
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_tokens bigint, chars_per_token double, partial_share double, evenness double"


def count_in(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many entries of `mask` are true in each slice between neighbouring bounds."""
    return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[bounds])


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(block.data == 10)
    bounds = np.unique(np.concatenate([block.offsets, breaks, breaks + 1]))
    if len(bounds) < 2:
        return np.zeros(len(block), np.int64)
    visible = ~((block.data == 32) | (block.data - 9 < 5))
    with_word = count_in(visible, bounds) > 0
    lines = slices_of(block.data, bounds).dictionary_encode().indices.to_numpy()[with_word]
    text = np.searchsorted(block.offsets, bounds[:-1][with_word], "right") - 1
    distinct = np.unique(text << 32 | lines) >> 32
    return np.bincount(text, minlength=len(block)) - np.bincount(distinct, minlength=len(block))


def repeated_words(words: Words) -> np.ndarray:
    """Per text: words that lie in a window of WINDOW words found at least twice in the text."""
    n, texts = len(words.ids), len(words.first) - 1
    if n < WINDOW:
        return np.zeros(texts, np.int64)
    text = np.repeat(np.arange(texts), np.diff(words.first))
    mixed = (words.ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    window = text[: n - WINDOW + 1].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    for i in range(WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + mixed[i : n - WINDOW + 1 + i]
        window ^= window >> np.uint64(32)
    whole = np.flatnonzero(text[: n - WINDOW + 1] == text[WINDOW - 1 :])
    window = window[whole]
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(window), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, whole[again], 1)
    np.add.at(cover, whole[again] + WINDOW, -1)
    return count_in(np.cumsum(cover[:-1]) > 0, words.first)


def token_evenness(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: entropy of its tokens over the most that so many tokens can have; 1 for under two."""
    counts = np.diff(first)
    keys = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | ids)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(starts, len(keys)))
    weight = np.bincount(keys[starts] >> 32, times * np.log(times), len(counts))
    most = np.log(np.maximum(counts, 2))
    return np.where(counts > 1, (most - weight / np.maximum(counts, 1)) / most, 1.0)


def measure_documents(docs: DataFrame, bpe: ByteBPE, id_column: str, text_column: str, group: str) -> DataFrame:
    """doc_id, language and the columns of MEASURES for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        partial = np.array([not t.decode("utf-8", "ignore").encode() == t for t in coder.tokens])
        symbol = np.isin(np.arange(256), list(SYMBOLS))

        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            words, tokens = split_words(block), coder.encode(block)
            n_tokens = np.diff(tokens.first)
            starts_char = (block.data & 0xC0) != 0x80
            visible = starts_char & ~((block.data == 32) | (block.data - 9 < 5))
            some = np.maximum(n_tokens, 1)
            return {
                "doc_id": rows.column(0),
                "language": rows.column(1),
                "n_words": np.diff(words.first),
                "word_chars": count_in(visible, block.offsets),
                "n_symbols": count_in(symbol[block.data], block.offsets),
                "n_dup_lines": repeated_lines(block),
                "n_repeat_words": repeated_words(words),
                "n_tokens": n_tokens,
                "chars_per_token": count_in(starts_char, block.offsets) / some,
                "partial_share": count_in(partial[tokens.ids], tokens.first) / some,
                "evenness": token_evenness(tokens.ids, tokens.first),
            }

        return map_text_blocks(batches, make)

    chosen = docs.select(
        docs[id_column].alias("doc_id"), docs[group].cast("string").alias("language"), docs[text_column].alias("text")
    )
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(measure, f"doc_id {kind}, language string, {MEASURES}")


def evenness_quartiles(rated: DataFrame) -> DataFrame:
    """Quartiles of token evenness for each group_key and length_class of `rated`.

    A class with few texts takes those of the nearest class with enough. Where that holds shorter texts,
    they are lowered as if longer texts had no more entropy. Without any such class there is no row.
    """
    usual = (
        rated.where(~F.col("base_failed")).groupBy("group_key", F.col("length_class").alias("near"))
        .agg(F.percentile_approx("evenness", [0.25, 0.75], 1000).alias("quartiles"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
    )
    distance = F.struct(F.abs(F.col("near") - F.col("length_class")), -F.col("near"))
    lower = F.least(F.lit(1.0), (F.col("near") + 1) / (F.col("length_class") + 1))
    return (
        rated.select("group_key", "length_class").distinct().join(usual, "group_key")
        .groupBy("group_key", "length_class")
        .agg(F.min_by(F.transform("quartiles", lambda q: q * lower), distance).alias("similar_quartiles"))
    )


def quality_rules(
    docs: DataFrame, bpe: ByteBPE, id_column: str = "doc_id", text_column: str = "text", group_column: str = "lang"
) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, fits_vocabulary and kept.

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT % of them in windows that
    repeat. fits_vocabulary: characters per token, share of tokens that are parts of characters and
    token evenness all lie within the limits of the document's group, for evenness those of its texts of
    similar length; documents without a group form one. NULL and blank texts have no words and fail. Repeated rows give repeated results, an empty
    input none; other columns are ignored.
    """
    measured = measure_documents(docs, bpe, id_column, text_column, group_column).checkpoint()
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rated = measured.withColumns(
        {
            "base_failed": base_failed,
            "group_key": F.coalesce(F.concat(F.lit("="), "language"), F.lit("")),
            "length_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
        }
    )
    limits = rated.where(~F.col("base_failed")).groupBy("group_key").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in MIN_SPREAD]
    )

    def beyond(measure: str, side: int) -> Column:
        low, high = F.col(f"{measure}_quartiles")[0], F.col(f"{measure}_quartiles")[1]
        reach = REACH * F.greatest(high - low, F.lit(MIN_SPREAD[measure]))
        return F.col(measure) > high + reach if side > 0 else F.col(measure) < low - reach

    outside = beyond("chars_per_token", -1) | beyond("chars_per_token", 1) | beyond("partial_share", 1) | beyond("evenness", -1)
    fits = F.coalesce(~outside, F.lit(True))
    return (
        join_small(join_small(rated, limits, "group_key", "left"), evenness_quartiles(rated), ["group_key", "length_class"], "left")
        .withColumn("evenness_quartiles", F.coalesce("similar_quartiles", "evenness_quartiles"))
        .withColumn("fits_vocabulary", fits)
        .withColumn("kept", ~F.col("base_failed") & F.col("fits_vocabulary"))
        .select("doc_id", *[m.split()[0] for m in MEASURES.split(", ")], "base_failed", "fits_vocabulary", "kept")
    )
