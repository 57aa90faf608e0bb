"""Toxic passages against a search through all segments. Words and scores are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm.text_blocks import ALPHANUMERIC, split_words, text_block
from curbside.llm.toxicity import DRIFT, ToxicityModel, fit_toxicity, score_toxicity


def best_segments(scores, start):
    """The best segment, then the best ones left and right of it, as long as they score above nothing."""
    best = max(((sum(scores[a:b]), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[1], best[2]
    return best_segments(scores[:a], start) + [(start + a, start + b - 1)] + best_segments(scores[b:], start + b)


@pytest.mark.parametrize("seed", range(8))
def test_segments_match_searching_all(seed):
    rng = random.Random(seed)
    values = {w: rng.gauss(0.4, 1.5) for w in "abcdefghijklmnop"}
    texts = [" ".join(rng.choices("abcdefghijklmnopxyz", k=rng.randint(0, 30))) for _ in range(25)]
    model = ToxicityModel(pa.array([w.encode() for w in values], pa.binary()), np.array(list(values.values())))
    words = split_words(text_block(pa.array(texts)), lower=True, word_bytes=ALPHANUMERIC)
    text, first, last, scores = model.passages(words)
    got = [(t, a - words.first[t], b - words.first[t]) for t, a, b in zip(text, first, last)]
    steps = [[values.get(w, 0) - DRIFT for w in t.split()] for t in texts]
    assert got == [(t, a, b) for t, s in enumerate(steps) for a, b in best_segments(s, 0)]
    np.testing.assert_allclose(scores, [sum(steps[t][a : b + 1]) for t, a, b in got])


def test_two_passages_forty_words_apart(spark):
    calm = [f"word{i}" for i in range(40)]
    bad = "grumble snarl growl " * 3
    rows = [(i, " ".join(random.Random(i).sample(calm, 30)) + (f" {bad}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    rows.append((999, f"{bad}{bad}{' '.join(calm)} {bad}", 0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 999").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(found[999].passages) == 2 and found[999].score > 0.7
    assert len(found[4].passages) == 1 and found[1].passages == []


def test_partitions_without_a_toxic_word(spark):
    rows = [(i, "calm words only" if i else "grumble snarl", int(i == 0)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(8, "doc_id")
    assert score_toxicity(docs, fit_toxicity(docs, docs.select("doc_id", "toxic"))).count() == 40
