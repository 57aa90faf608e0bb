"""Language identification with interpolated Kneser-Ney models of characters.

Every language's model predicts each character of a text from the three before it. The language whose
model needs the fewest bits per character wins; a text that surprises even that model more than texts of
its language and length do is rejected. What is usual is measured on texts held out from learning. Models
are kept as arrays sorted by the hash of the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.llm.byte_bpe import LETTER, code_point_classes
from curbside.llm.text_blocks import TextBlock, map_text_blocks

ORDER = 4
CHAR_BITS = 16
# Letters beyond CHAR_BITS bits share the codes of the private use area, where no letter lies.
RARE_FROM, RARE_CODES = 0xE000, 6_400
# Bytes of text worked on at once: every byte takes about a hundred of memory.
BLOCK_BYTES = 256 << 10
# One text in so many is held out to measure how much whole texts surprise their language's model.
HOLD_OUT = 4
# A text is rejected when its mean surprise lies this many interquartile ranges above the upper quartile
# of held-out texts of similar length. A range counts as MIN_SPREAD nats at least.
REACH, MIN_SPREAD = 4.0, 0.1
# Held-out texts of similar length that a language needs for a limit of their own.
LEAST_TEXTS = 20
# Lengths are told apart by their power of two.
LENGTH_CLASSES = 32
# Without held-out texts: standard deviations of single characters above the language's mean.
REJECT_BEYOND = 3.0
UNKNOWN = "und"


@lru_cache(1)
def lower_letters() -> np.ndarray:
    """Every letter's lower case in CHAR_BITS bits; a space for any other code point."""
    letters = np.flatnonzero(code_point_classes() == LETTER)
    lower = np.array([ord(chr(c).lower()[0]) for c in letters.tolist()])
    table = np.full(0x110000, 32, np.uint64)
    table[letters] = np.where(lower >> CHAR_BITS, RARE_FROM + lower % RARE_CODES, lower)
    return table


def character_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each letter or gap between words, and each text's first one (plus the end).

    Characters before a text's start count as spaces.
    """
    points = np.frombuffer(
        block.data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32
    )
    chars = lower_letters()[points]
    first = block.offsets
    if len(points) != len(block.data):
        lead = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
        first = np.minimum(lead[block.offsets], len(points))
    keep = np.append(True, (chars[1:] != 32) | (chars[:-1] != 32))[: len(chars)]
    starts = np.unique(first[:-1][np.diff(first) > 0])
    keep[starts] = True
    first = np.append(0, np.cumsum(keep))[first]
    chars = chars[keep]
    grams, starts = chars.copy(), first[:-1][np.diff(first) > 0]
    for back in range(1, ORDER):
        before = np.full(len(chars), 32, np.uint64)
        before[back:] = chars[:-back]
        for i in range(back):
            before[np.minimum(starts + i, len(chars) - 1)[starts + i < np.append(starts[1:], len(chars))]] = 32
        grams |= before << np.uint64(CHAR_BITS * back)
    return grams, first


class HashedRows:
    """Rows of numbers looked up by key, sorted by the key's hash with an index of leading bits."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self.bits = max(1, int(len(keys)).bit_length() + 1)
        order = np.argsort(self.hash(keys))
        self.keys, self.rows = np.append(keys[order], keys[:1] * 0), rows[order]
        self.index = np.searchsorted(self.hash(keys[order]) >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))
        self.deepest = int(np.diff(self.index).max(initial=0))

    @staticmethod
    def hash(keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is missing."""
        at = self.index[self.hash(keys) >> np.uint64(64 - self.bits)]
        found = np.where(self.keys[at] == keys, at, -1)
        open_ = np.flatnonzero(found < 0)
        for step in range(1, self.deepest):
            at_next = np.minimum(at[open_] + step, len(self.keys) - 1)
            hit = self.keys[at_next] == keys[open_]
            found[open_[hit]] = at_next[hit]
            open_ = open_[~hit]
        found[found >= len(self.rows)] = -1
        return found


@dataclass
class Level:
    """One n-gram length: log probabilities per language, and log back-off weights by context."""

    probabilities: HashedRows
    back_off: HashedRows


class LanguageModels:
    """Kneser-Ney models of several languages over the same tables."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = languages
        n_gram = {ORDER: (language, grams, counts.astype(float))}
        for order in range(ORDER - 1, 0, -1):  # shorter n-grams count in how many longer ones they end
            of, keys, _ = n_gram[order + 1]
            tails = keys & np.uint64((1 << CHAR_BITS * order) - 1)
            free = np.uint64(CHAR_BITS * (ORDER - 1))  # bits above the tails, which hold the language
            pairs, times = np.unique(of.astype(np.uint64) << free | tails, return_counts=True)
            n_gram[order] = (pairs >> free).astype(np.int64), pairs & (np.uint64(1) << free) - np.uint64(1), times.astype(float)
        self.unseen = np.log(1 / (1 << CHAR_BITS))
        self.levels: dict[int, Level] = {}
        for order in range(1, ORDER + 1):
            self.levels[order] = self._level(order, *n_gram[order])
        surprise = -self.log_probabilities(grams)[np.arange(len(grams)), language]
        total = np.maximum(np.bincount(language, counts, len(languages)), 1)
        self.mean = np.bincount(language, counts * surprise, len(languages)) / total
        spread = np.bincount(language, counts * (surprise - self.mean[language]) ** 2, len(languages)) / total
        self.limits = np.repeat((self.mean + REJECT_BEYOND * np.sqrt(spread))[:, None], LENGTH_CLASSES, 1)

    def set_limits(self, measured: list[Row]) -> None:
        """Take the limits from held-out texts: rows of language, length_class, texts and quartiles.

        Lengths with few texts take the limit of the nearest with enough, wider for shorter texts.
        """
        for i, name in enumerate(self.languages):
            own = [r for r in measured if r.language == name]
            usual = [r for r in own if r.texts >= LEAST_TEXTS] or sorted(own, key=lambda r: r.texts)[-1:]
            for length in range(LENGTH_CLASSES) if usual else ():
                near = min(usual, key=lambda r: (abs(r.length_class - length), r.length_class))
                low, high = near.quartiles
                wider = 2 ** (max(0, near.length_class - length) / 2)
                self.limits[i, length] = high + REACH * max(high - low, MIN_SPREAD) * wider

    def _level(self, order: int, language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Level:
        distinct, row = np.unique(keys, return_inverse=True)
        contexts, context = np.unique(distinct >> np.uint64(CHAR_BITS), return_inverse=True)
        times = np.zeros((len(distinct), len(self.languages)))
        times[row, language] = counts
        once, twice = (times == 1).sum(0), (times == 2).sum(0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5).clip(0.1, 0.95)
        total, kinds = np.zeros((2, len(contexts), len(self.languages)))
        np.add.at(total, context, times)
        np.add.at(kinds, context, times > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(self.log_probabilities(distinct & np.uint64((1 << CHAR_BITS * (order - 1)) - 1), order - 1))
        own = np.maximum(times - discount, 0) / np.maximum(total, 1)[context]
        return Level(
            HashedRows(distinct, np.log(own + weight[context] * lower).astype(np.float32)),
            HashedRows(contexts, np.log(weight).astype(np.float32)),
        )

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per n-gram: its last character's log probability in every language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.unseen, np.float32)
        level = self.levels[order]
        at = level.probabilities.find(grams)
        out = level.probabilities.rows[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            rest = grams[missing]
            context = level.back_off.find(rest >> np.uint64(CHAR_BITS))
            weight = np.where(context[:, None] >= 0, level.back_off.rows[context], 0)
            out[missing] = weight + self.log_probabilities(rest & np.uint64((1 << CHAR_BITS * (order - 1)) - 1), order - 1)
        return out


def usual_surprise(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Per language and length class of `texts` (language and text): how many texts the models recognise,
    and the quartiles of their nats per character.

    Texts that are not recognised count as NULL. Spark would run the models once more to filter them out, in
    Python workers of their own that each hold the models.
    """
    found = language_column(F.col("text"), models, texts.sparkSession)
    recognised = F.col("language") == F.col("found.language")
    nats = F.when(recognised, F.col("found.nats_per_char"))
    return texts.select("language", found.alias("found")).groupBy("language", "found.length_class").agg(
        F.count_if(recognised).alias("texts"), F.percentile_approx(nats, [0.25, 0.75], 1000).alias("quartiles")
    ).where("texts > 0")


def fit_language_models(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModels:
    """Count the n-grams of every labelled text; rows without text or language are left out.

    The models hold every n-gram of every row, so they grow with what is distinct in the texts. They are
    built on the driver and sent whole to the executors, whose memory has to hold them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            grams, first = character_ngrams(block)
            coded = rows.column(0).dictionary_encode()
            part = 2 * coded.indices.to_numpy() + rows.column(1).to_numpy(zero_copy_only=False)
            part = np.repeat(part, np.diff(first))
            found = []
            for i in range(2 * len(coded.dictionary)):
                own = np.sort(grams[part == i])
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
                found.append((np.full(len(starts), i), own[starts], np.diff(np.append(starts, len(own)))))
            of, keys, times = map(np.concatenate, zip(*found))
            return {
                "language": coded.dictionary.take(pa.array(of // 2)), "ngram": keys.view(np.int64), "times": times,
                "learned": np.where(of % 2 == 0, times, 0),
            }

        return map_text_blocks(batches, make, block_bytes=BLOCK_BYTES)

    texts = labelled.select(
        labelled[label_column].cast("string").alias("language"),
        (F.pmod(F.xxhash64(labelled[text_column]), F.lit(HOLD_OUT)) == 0).alias("held_out"),
        labelled[text_column].alias("text"),
    ).where("language IS NOT NULL AND text IS NOT NULL")
    counts = (
        texts.mapInArrow(count, "language string, ngram bigint, times bigint, learned bigint")
        .groupBy("language", "ngram").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned"))
        .toArrow()
    )
    names = sorted(counts.column("language").unique().to_pylist())
    number = {name: i for i, name in enumerate(names)}
    language = counts.column("language").combine_chunks().dictionary_encode()
    if isinstance(language, pa.ChunkedArray):
        language = language.unify_dictionaries().combine_chunks()
    of = np.array([number[x] for x in language.dictionary.to_pylist()], np.int64)[language.indices.to_numpy()] if names else np.zeros(0, np.int64)
    grams = counts.column("ngram").to_numpy().astype(np.int64).view(np.uint64)
    models = LanguageModels(names, of, grams, counts.column("times").to_numpy())
    learned = counts.column("learned").to_numpy()
    some = learned > 0
    if some.any():
        partial = LanguageModels(names, of[some], grams[some], learned[some])
        models.set_limits(usual_surprise(texts.where("held_out"), partial).collect())
    return models


def language_column(text: Column, models: LanguageModels, spark: SparkSession) -> Column:
    """A struct for each text: language, score, nats_per_char, accepted and length_class."""
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<language: string, score: double, nats_per_char: double, accepted: boolean, length_class: int>")
    def identify(texts: pa.Array) -> pa.Array:
        models = shared.value
        names = pa.array([*models.languages, UNKNOWN])

        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            grams, first = character_ngrams(block)
            letters = np.append(0, np.cumsum(grams & np.uint64((1 << CHAR_BITS) - 1) != 32))[first]
            known, some = np.diff(letters) > 0, np.diff(first) > 0
            length = np.maximum(np.diff(first), 1)
            entropy = np.zeros((len(block), len(models.languages)))
            if some.any():
                entropy[some] = -np.add.reduceat(models.log_probabilities(grams), first[:-1][some], dtype=np.float64)
            entropy /= length[:, None]
            length_class = np.log2(length).astype(np.int32)
            best = entropy.argmin(1)
            lowest = entropy[np.arange(len(block)), best]
            odds = np.exp((lowest[:, None] - entropy) * np.sqrt(length)[:, None])
            return {
                "language": names.take(pa.array(np.where(known, best, len(models.languages)))),
                "score": np.where(known, 1 / odds.sum(1), 0.0),
                "nats_per_char": lowest,
                "accepted": known & (lowest <= models.limits[best, length_class]),
                "length_class": length_class,
            }

        found = map_text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], make, block_bytes=BLOCK_BYTES)
        return pa.concat_arrays([batch.to_struct_array() for batch in found])

    return identify(text)


def identify_languages(
    docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, language, score (0 to 1), nats_per_char and accepted.

    The score compares the languages by their likelihood, tempered for neighbouring characters not being
    independent. A NULL text and one without a letter is `und` with score 0 and not accepted; so is
    every text where no language was learned. Repeated rows give repeated results, an empty input none;
    other columns are ignored.
    """
    found = language_column(docs[text_column], models, docs.sparkSession)
    if not models.languages:
        found = F.expr(f"struct('{UNKNOWN}' AS language, 0D AS score, 0D AS nats_per_char, false AS accepted)")
    return docs.select(docs[id_column].alias("doc_id"), found.alias("found")).select(
        "doc_id", "found.language", "found.score", "found.nats_per_char", "found.accepted"
    )


def in_known_languages(docs: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose text is accepted as one of the models' languages, unchanged."""
    if not models.languages:
        return docs.limit(0)
    found = language_column(docs[text_column], models, docs.sparkSession)
    return docs.where(found["accepted"])
