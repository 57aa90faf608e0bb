"""Toxic passages: the segments of a text whose words speak most for toxicity.

Each word has log-odds between toxic and other texts, drawn to zero by a Dirichlet prior. A passage is a
run of words whose scores add up to more than chance explains; one scan in linear time finds every
maximal one, also where the text between two of them is short.
How high a passage must score depends on the length of the text, by the extreme-value distribution of
the highest segment in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.text_blocks import ALPHANUMERIC, TextBlock, Words, map_text_blocks, split_words

# Labelled texts learned from, chosen by a hash of their id when there are more.
MAX_LABELLED = 50_000
# Words with a score of their own are found in toxic texts so many standard deviations more or less often
# than their share of all texts explains.
LEAST_Z = 3.0
# Texts that the prior adds: for every word alike, and spread over words as they are in all texts.
PRIOR_EACH = 0.5
PRIOR_SPREAD = 1_000.0
# Taken off every word, so that ordinary text adds up to less than nothing.
DRIFT = 0.5
# Passages reported are expected less often than this in an ordinary text of the same length.
MAX_EXPECTED = 0.01


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value parameters, and the logistic scale from evidence to a score."""

    terms: pa.Array
    scores: np.ndarray
    decay: float = 1.0
    rate: float = 0.1
    intercept: float = -5.0
    slope: float = 1.0

    def word_scores(self, words: Words) -> np.ndarray:
        """The score of every word of a block."""
        at = pc.index_in(words.distinct, self.terms).fill_null(len(self.scores)).to_numpy()
        return np.append(self.scores, 0.0)[at][words.ids] - DRIFT

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every maximal segment: its text, first word, last word and score."""
        steps = self.word_scores(words)
        up = np.append(steps > 0, False)
        new_text = np.zeros(len(up), bool)
        new_text[words.first] = True
        starts = np.flatnonzero(up & (new_text | ~np.append(False, up[:-1])))
        ends = np.flatnonzero(up[:-1] & (new_text[1:] | ~up[1:]))
        total = np.append(0.0, np.cumsum(steps))
        text = np.searchsorted(words.first, starts, "right") - 1
        found = maximal_segments(text.tolist(), total[starts].tolist(), total[ends + 1].tolist())
        first, last = np.array(found, np.int64).reshape(-1, 2).T
        return text[first], starts[first], ends[last], total[ends[last] + 1] - total[starts[first]]

    def expected(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many segments with such a score an ordinary text of this length has."""
        return self.rate * lengths * np.exp(-self.decay * scores)

    def evidence(self, text: np.ndarray, scores: np.ndarray, words: Words) -> np.ndarray:
        """Per text: the summed surprise of its passages beyond what its length explains."""
        rare = np.maximum(-np.log(np.maximum(self.expected(scores, np.diff(words.first)[text]), 1e-300)), 0)
        return np.bincount(text, rare, len(words.first) - 1).astype(float)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -30, 30)))


def maximal_segments(text: list[int], before: list[float], after: list[float]) -> list[tuple[int, int]]:
    """First and last rise of every maximal segment, in order, in one pass over the rises of a running total.

    A rise leads from `before` to `after`; in between the total falls. A segment is maximal if no part of
    it scores as much and no longer one that contains it has this property too.
    """
    done: list[tuple[int, int]] = []
    open_: list[tuple[int, int, float, float, int]] = []  # first, last, low, high, place of the nearest lower start
    current = -1
    for i, (of, low, high) in enumerate(zip(text, before, after)):
        if of != current:
            done += [s[:2] for s in open_]
            open_, current = [], of
        first = i
        while True:
            lower = len(open_) - 1
            while lower >= 0 and open_[lower][2] >= low:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][3] >= high:
                open_.append((first, i, low, high, lower))
                break
            first, low = open_[lower][0], open_[lower][2]
            del open_[lower:]
    return done + [s[:2] for s in open_]


def extreme_value_decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(shares * exp(decay * scores)) = 1, at which high segments thin out."""
    if not (scores[shares > 0] > 0).any() or (scores * shares).sum() >= 0:
        return 1.0
    low, high = 1e-9, 1.0
    while (shares * np.exp(np.minimum(high * scores, 700))).sum() < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(np.minimum(middle * scores, 700))).sum() < 1 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with one made-up example of each kind against infinite slopes."""
    x, y = np.append(x, [x.min(initial=0.0), x.max(initial=0.0)]), np.append(y, [1.0, 0.0])
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, design.T @ (y - p) - 1e-3 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Learn from the documents that `labels` marks 0 or 1 (1 wins where an id has both).

    At most max_labelled labels are used, which bounds what is broadcast to the documents and how many words
    get a score. Without
    labels of both kinds no word has a score, and every text gets the same low one.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(labels[label_column].isin(0, 1) & labels[id_column].isNotNull())
        .groupBy(labels[id_column].alias("doc_id")).agg(F.max(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            words = split_words(block, lower=True, word_bytes=ALPHANUMERIC)
            text = np.repeat(np.arange(len(block)), np.diff(words.first))
            once = np.unique(text << 32 | words.ids)  # each word counts once per text
            toxic, ids = rows.column(0).to_numpy()[once >> 32] == 1, once & 0xFFFFFFFF
            n = len(words.distinct)
            counts = [np.bincount(ids[kind], minlength=n) for kind in (toxic, ~toxic)]
            used = (counts[0] + counts[1]) > 0
            return {
                "word": words.distinct.filter(pa.array(used)),
                "toxic_times": counts[0][used], "other_times": counts[1][used],
            }

        return map_text_blocks(batches, make)

    counts = (
        labelled.mapInArrow(count, "word binary, toxic_times bigint, other_times bigint")
        .groupBy("word").agg(F.sum("toxic_times").alias("toxic_times"), F.sum("other_times").alias("other_times"))
        .checkpoint()
    )
    sums = counts.agg(F.sum("toxic_times"), F.sum("other_times")).first()
    n_toxic, n_other = float(sums[0] or 0), float(sums[1] or 0)
    if not n_toxic or not n_other:
        return ToxicityModel(pa.array([], pa.binary()), np.zeros(0))
    share = (F.col("toxic_times") + F.col("other_times")) / (n_toxic + n_other)
    prior = PRIOR_EACH + PRIOR_SPREAD * share
    toxic, other = F.col("toxic_times") + prior, F.col("other_times") + prior
    odds = F.log(toxic / (n_toxic + PRIOR_SPREAD)) - F.log(other / (n_other + PRIOR_SPREAD))
    chance = share * n_toxic
    terms = (
        counts.withColumns({"odds": odds, "z": (F.col("toxic_times") - chance) / F.sqrt(chance + 1)})
        .where(F.abs("z") >= LEAST_Z)
        .select("word", "odds", "other_times").toArrow().combine_chunks()
    )
    model = ToxicityModel(pa.array(terms.column("word").to_pylist(), pa.binary()), terms.column("odds").to_numpy())
    share = terms.column("other_times").to_numpy() / n_other
    model.decay = extreme_value_decay(
        np.append(model.scores, 0.0) - DRIFT, np.append(share, max(0.0, 1 - share.sum()))
    )
    shared = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            words = split_words(block, lower=True, word_bytes=ALPHANUMERIC)
            text, _, _, scores = shared.value.passages(words)
            return {"toxic": rows.column(0), "evidence": shared.value.evidence(text, scores, words)}

        return map_text_blocks(batches, make)

    seen = labelled.mapInArrow(weigh, "toxic int, evidence double").toArrow()
    model.intercept, model.slope = fit_logistic(
        np.log1p(seen.column("evidence").to_numpy()), seen.column("toxic").to_numpy().astype(float)
    )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and passages (start_byte, end_byte, score).

    Passages are those that an ordinary text of the same length has less than MAX_EXPECTED of. NULL and
    empty texts have none and get the lowest score. Repeated rows give repeated results, an empty input
    none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def make(rows: pa.RecordBatch, block: TextBlock) -> dict:
            words = split_words(block, lower=True, word_bytes=ALPHANUMERIC)
            text, first, last, scores = model.passages(words)
            clear = model.expected(scores, np.diff(words.first)[text]) < MAX_EXPECTED
            at = block.offsets[text[clear]]
            found = pa.StructArray.from_arrays(
                [pa.array(words.starts[first[clear]] - at), pa.array(words.ends[last[clear]] - at), pa.array(scores[clear])],
                ["start_byte", "end_byte", "score"],
            )
            ends = np.searchsorted(text[clear], np.arange(len(block) + 1)).astype(np.int32)
            return {
                "doc_id": rows.column(0),
                "score": model.probability(model.evidence(text, scores, words)),
                "passages": pa.ListArray.from_arrays(ends, found),
            }

        return map_text_blocks(batches, make)

    chosen = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        score, f"doc_id {kind}, score double, passages array<struct<start_byte: bigint, end_byte: bigint, score: double>>"
    )
