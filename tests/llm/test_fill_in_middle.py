"""Rearranged texts against a plain version that works unit by unit. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from curbside.llm import fill_in_middle as module
from curbside.llm.fill_in_middle import fill_in_middle, restored_text

TEXTS = [
    None, "", " ", "a", "ab", "two words", "line\n\nbreaks\r\n", "é中文 mixed 😀 text", "x" * 5000, "a1b2c3" * 900,
    "holds <P> already", "nearly <P a mark <S", "ends with <", "don't stop, it's 3€", "Z", "tab\there",
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("block_bytes", [1, module.BLOCK_BYTES])
def test_every_form_matches_and_restores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    rows = [(i if i % 50 else None, TEXTS[i % len(TEXTS)], 7, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int, form string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    want = sorted((str(i), *map(str, expected(i, t)), t or "") for i, t, _, _ in rows)
    assert sorted((str(r.doc_id), *map(str, r[1:6]), r.restored) for r in found) == want


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
