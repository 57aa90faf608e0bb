"""Held-out rows teach the models nothing; tokens per line match the public tokeniser's."""

import os
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from curbside.llm import jobs
from curbside.llm.token_counts import section_token_counts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.mark.parametrize("job, table, column, folds, out, names", [
    (jobs.toxicity, "labels", "toxic", 3, 1, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.language_identification, "documents", "lang", 4, 2, ["doc_id", "held_out", "lang_pred", "score"]),
])
def test_held_out_labels_change_no_score(spark, data_root, scratch, job, table, column, folds, out, names):
    tables = {n: spark.read.parquet(str(data_root / "sf0.001" / f"{n}.parquet")) for n in ("documents", "labels")}
    # Made up: every held-out row gets a wrong label.
    wrong = (1 - F.col(column)) if column == "toxic" else F.lit("made-up")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == out
    tables[table] = tables[table].withColumn(column, F.when(held_out, wrong).otherwise(F.col(column)))
    for name, rows in tables.items():
        rows.write.parquet(str(scratch / f"{name}.parquet"))
    found, changed = (job(spark, str(f)) for f in (data_root / "sf0.001", scratch))
    assert found.columns[:4] == names
    verdict = "predicted" if column == "toxic" else "lang_pred"
    rows, others = ({r.doc_id: r for r in x.select(names).collect()} for x in (found, changed))
    assert len(rows) == tables["documents"].count() and rows.keys() == others.keys()
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == out)
        assert r.score == pytest.approx(others[i].score, abs=1e-9)
        assert r[verdict] == others[i][verdict]


def test_tokens_of_each_line_match_the_public_tokeniser(spark):
    bpe = jobs.vocabulary(jobs.ENGLISH_VOCABULARY, os.environ["TOKENIZER_DIR"])
    known = tiktoken.Encoding("known", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    texts = ["one line", "a\n\n\n  b 中文\r\nlast\n", "\n", "", None, "x  \n\n\ty\n\n\n\n\nz", "héé\nwörld " * 50]
    want = []
    for i, text in enumerate(texts):
        lines = re.findall(rb"[^\n]*\n|[^\n]+", (text or "").encode())
        ends = [sum(map(len, lines[: k + 1])) for k in range(len(lines))]
        counts, crossing, at = [0] * len(lines), [0] * len(lines), 0
        for token in known.encode_ordinary(text or ""):
            line = next(k for k, end in enumerate(ends) if at < end)
            at += len(bpe.tokens[token])
            counts[line] += 1
            crossing[line] += at > ends[line]
        want += [(i, k, counts[k], crossing[k]) for k in range(len(lines))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = section_token_counts(docs, bpe).select("doc_id", "section_no", "n_tokens", "n_crossing")
    assert sorted(tuple(r) for r in found.collect()) == want
    assert any(row[3] for row in want)
