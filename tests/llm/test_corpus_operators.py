"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts are made up; some are NULL, empty, repeated, or full of odd characters.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import near_dedup
from curbside.llm.byte_bpe import ByteBPE, encode_documents
from curbside.llm.exact_dedup import exact_duplicates
from curbside.llm.language_id import fit_language_models, identify_languages, in_known_languages, usual_surprise
from curbside.llm.line_dedup import remove_repeated_lines
from curbside.llm.near_dedup import near_duplicates
from curbside.llm.quality import quality_rules
from curbside.llm.source_mixing import mix_sources, mixed_documents
from curbside.llm.suffix_dedup import remove_repeated_passages, suffix_order
from curbside.llm.text_blocks import text_block
from curbside.llm.token_counts import section_token_counts
from curbside.llm.toxicity import fit_toxicity, score_toxicity
from tests.test_plans import plan_text

WORD = re.compile(r"[^\x20\x09-\x0d]+")
# `kept` and `size` clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, size string"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def words(rng, n, stem):
    return " ".join(stem + rng.choice("abcdefgh") + rng.choice("rstuvw") * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = []
    for i in range(60):
        base = "\n".join(words(rng, 14, rng.choice(["lo", "mi", "né"])) for _ in range(6))
        out += [base, base.replace("a", "o", 3), base + " " + words(rng, 8, "zu")]
        if i % 6 == 0:
            out += [base, base + "\n", out[0].split("\n", 2)[2] + "\nnew end"]
    return out + [None, "", " \n\t", "x", "one two", "!" * 3000, "Don't  stop\r\n\n it's 3€ 中文   'll", "a b " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "k", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe():
    return ByteBPE.from_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_exact_duplicates(docs, texts, empty):
    plain = [re.sub(r"[\x20\x09-\x0d]", "", t or "") for t in texts]
    best = {}
    for i, t in enumerate(texts):
        best[plain[i]] = min(best.get(plain[i], (1, 0)), (-len(t or ""), i))
    size = Counter(plain)
    for r in exact_duplicates(docs).collect():
        p = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (best[p][1], size[p], best[p][1] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(p.encode()).hexdigest()
    assert exact_duplicates(empty).count() == 0


def test_one_of_fully_equal_rows_stays(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "ab")], "doc_id bigint, text string")
    assert sorted(r.kept for r in exact_duplicates(rows).collect()) == [False, False, True]


def check_near_duplicates(docs, texts):
    """Compare with linking all pairs of texts, whose ids are their places."""
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for r in near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
        assert r.kept == (r.doc_id == group[r.doc_id])


def test_near_duplicates_match_comparing_all_pairs(docs, texts, empty):
    check_near_duplicates(docs, texts)
    assert near_duplicates(empty).count() == 0


def test_large_groups_of_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_dedup, "TASK_DOCUMENTS", 8)
    rng = random.Random(4)
    texts = []
    for stem in ("lo", "mi"):
        base = words(rng, 120, stem).split()
        for i in range(70):
            copy = list(base)
            for _ in range(rng.randint(0, 7)):  # some copies are linked to few others, some to none
                copy[rng.randrange(len(copy))] = f"new{i}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    check_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), texts)


def test_one_of_repeated_rows_leaves_the_pipeline_stage(spark, scratch):
    rng = random.Random(6)
    text, other = words(rng, 40, "lo"), words(rng, 40, "mi")
    # Made up: a file loaded twice, and a near copy under another id.
    rows = [(1, text, len(text)), (2, other, len(other)), (3, text + " end", len(text) + 4)] * 2 + [(None, "x y", 3)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint").repartition(3)
    docs = docs.withColumns({n: F.lit("other") for n in ("row_no", "row_key", "removed_runs", "removed_chunks", "stays")})
    corpus_pipeline.unrepeated_lines(spark, docs, "").write.parquet(str(scratch / "lines"))
    left = corpus_pipeline.distinct_documents(spark, spark.read.parquet(str(scratch / "lines")), "")
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "None"]


def test_repeated_passages_match_comparing_all_strings(docs, texts, empty):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        passages = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for k, p in enumerate(passages):
            if p in seen:
                gone[k : k + 50] = True
        seen.update(passages)
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(docs).collect()} == want
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_order(letters):
    data = np.random.default_rng(letters).integers(97, 97 + letters, 700).astype(np.uint8)
    raw = data.tobytes()
    assert [raw[i : i + 50] for i in suffix_order(data)] == sorted(raw[i : i + 50] for i in range(700))


def test_repeated_lines_stay_where_they_come_first(spark, empty):
    rng = random.Random(1)
    shared = [words(rng, 9, "ba") for _ in range(40)]
    rows = [(i, "\n".join([words(rng, 9, "du") for _ in range(12)] + shared * (i % 2))) for i in range(8)] + [(8, None), (9, "")]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[i].text == t for i, t in rows if i in (0, 1, 2, 4, 6, 8, 9))
    for i in (3, 5, 7):
        left = found[i].text.split("\n")
        assert found[i].removed_chunks > 0 and len(left) < 35
        assert left[:12] == rows[i][1].split("\n")[:12]
    assert remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("size", [2, 3, 4, 5, 6])
def test_short_repeated_runs_inside_other_lines_go(spark, size):
    rng = random.Random(size)
    rows, want = [], {}
    for i in range(0, 60, 2):
        shared = [words(rng, 9, "ba") for _ in range(size)]
        for k in (i, i + 1):
            before, after = [[words(rng, 9, "du") for _ in range(rng.randint(0, 3))] for _ in range(2)]
            rows.append((k, "\n".join(before + shared + after)))
            want[k] = rows[-1][1].split("\n") if k == i else before + after
    rows.append((60, "la\nla\nla"))  # overlaps only itself
    want[60] = ["la"] * 3
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in found} == want
    assert all(r.removed_chunks == r.doc_id % 2 for r in found)


def test_encoding_matches_the_public_tokeniser(docs, texts, bpe, empty):
    known = tiktoken.Encoding("known", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    for r in encode_documents(docs, bpe, decoded=True).collect():
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert ids == known.encode_ordinary(text) and r.n_tokens == len(ids)
        assert bytes(r.decoded) == text.encode()
        assert np.frombuffer(bytes(r.token_ends), "<u4").tolist() == np.cumsum([len(bpe.tokens[i]) for i in ids]).tolist()
    assert encode_documents(empty, bpe).count() == 0


def test_random_characters_encode_like_the_public_tokeniser(bpe):
    known = tiktoken.Encoding("known", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    rng = random.Random(2)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "1", "!", "é", "中", "😀", "\x85", " "]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    got = bpe.encode(text_block(pa.array(made)))
    for i, text in enumerate(made):
        assert got.ids[got.first[i] : got.first[i + 1]].tolist() == known.encode_ordinary(text)


def test_sections_add_up_to_the_document(docs, texts, bpe, empty):
    total, ends = Counter(), {}
    for r in section_token_counts(docs, bpe).collect():
        total[r.doc_id] += r.n_tokens
        ends[r.doc_id] = max(ends.get(r.doc_id, 0), r.end_char)
    tokens = {r.doc_id: r.n_tokens for r in encode_documents(docs, bpe).collect()}
    assert total == Counter({i: n for i, n in tokens.items() if n}) and all(ends[i] == len(texts[i]) for i in ends)
    assert section_token_counts(empty, bpe).count() == 0


def test_quality_measures(docs, texts, bpe, empty):
    for r in quality_rules(docs, bpe).collect():
        text = texts[r.doc_id] or ""
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered.update(range(i, i + 8) if times[w] > 1 else ())
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert not (r.kept and r.base_failed)
    assert quality_rules(empty, bpe).count() == 0


def test_texts_of_few_different_words_fail(spark, bpe):
    rng = random.Random(8)
    known = [t.decode().strip() for t in bpe.tokens if re.fullmatch(rb" [a-z]{4}", t)][:900]
    # Made up: word frequencies fall as in real text; the last texts draw from five words only.
    weights = [1 / (i + 3) for i in range(len(known))]
    rows = [(i, " ".join(rng.choices(known, weights, k=rng.choice([25, 30, 600, 3000]))), "en") for i in range(300)]
    rows += [(300 + i, " ".join(rng.choices(known[50:55], k=600)), "en") for i in range(3)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), bpe).collect()
    assert {r.doc_id for r in found if not r.fits_vocabulary} == {300, 301, 302}
    assert not any(r.base_failed for r in found if r.doc_id < 300)


def test_mix_meets_targets_and_is_repeatable(spark, empty):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 10, 2)] if i % 11 else None) for i in range(3000)] + [(None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    taken = Counter()
    for r in found:
        taken[r.source_size, r.target] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(n - target) <= 7 and target <= 3 * size for (size, target), n in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(sum(r.size for r in found))
    assert mixed_documents(docs).count() == sum(r.repeats for r in found)
    assert mix_sources(empty).count() == 0


def test_weights_share_all_words(spark):
    sizes = {"a": 50, "b": 400, "c": 400, "d": 1000, "e": 30, None: 120}
    rows = [(i, "w " * (n // 10), source) for source, n in sizes.items() for i in range(10)]
    found = mix_sources(spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)], "doc_id bigint, text string, source string"))
    weight, target, full = dict(zip(sizes, [1, 2, 3] * 2)), {}, set()
    while len(target) < len(sizes):  # whoever is above three times its size stops there; the others share the rest
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[o] for o in sizes if o not in full) for s in sizes if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s]}
        full |= over
        if not over:
            target = share | {s: 3 * sizes[s] for s in full}
    source = {i: s for i, (_, _, s) in enumerate(rows)}
    assert full and all(r.target == pytest.approx(target[source[r.doc_id]]) for r in found.collect())


def test_a_source_with_one_dominant_text_comes_near_its_target(spark):
    for seed in range(3):
        rows = [(1000 * seed, "w " * 3000, "a")] + [(1000 * seed + i, "w " * 20, "a") for i in range(1, 150)]
        rows += [(1000 * seed + 500 + i, "w " * 50, "b") for i in range(40)]
        found = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
        for size in {r.source_size for r in found}:
            own = [r for r in found if r.source_size == size]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 50
            assert all(r.taken <= 3 * r.size for r in own)


def test_languages_and_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        stem, lang = (("lo", "x"), ("ští", "y"))[i % 2]
        toxic = i % 5 == 0
        rows.append((i, words(rng, 30, stem) + " grumble snarl" * toxic, lang, int(toxic)))
    rows += [(600, None, "x", 0), (601, "123 !", "y", 0), (602, "漢字仮名交文章読書" * 5, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    learned = docs.where("doc_id % 3 <> 0")
    models = fit_language_models(learned)
    found = {r.doc_id: r for r in identify_languages(docs, models).collect()}
    assert all(found[i].language == lang and found[i].accepted for i, _, lang, _ in rows[:600])
    assert found[600].language == found[601].language == "und" and not found[602].accepted
    assert in_known_languages(docs, models).count() == 600
    model = fit_toxicity(learned, learned.select("doc_id", "toxic"))
    scores = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all((scores[i].score >= 0.7) == bool(toxic) for i, _, _, toxic in rows)
    assert len(scores[0].passages) == 1
    assert score_toxicity(empty, model).count() == identify_languages(empty, models).count() == 0
    assert identify_languages(docs, fit_language_models(empty)).where("accepted").count() == 0
    assert score_toxicity(docs, fit_toxicity(docs, learned.limit(0))).count() == len(rows)


def test_a_language_left_out_of_learning_is_rejected(spark):
    rng = random.Random(9)
    # Made up: all three use the same letters, each with its own frequent ones.
    letters = {"x": ("bdfgklmnprst", "aeiou"), "y": ("tsrpnmlkgfdb", "uoiea"), "z": ("mlnkpgrfsdtb", "iaueo")}

    def word(lang):
        return "".join(rng.choices(s, [0.6**k for k in range(len(s))])[0] for s in letters[lang] * rng.randint(1, 3))

    rows = [(i, lang, " ".join(word(lang) for _ in range(rng.choice([40, 150])))) for i, lang in enumerate(list(letters) * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    models = fit_language_models(docs.where("lang <> 'z' AND doc_id % 5 <> 0"))
    found = Counter((rows[r.doc_id][1], r.accepted) for r in identify_languages(docs.where("doc_id % 5 = 0"), models).collect())
    assert found == {("x", True): 60, ("y", True): 60, ("z", False): 60}


def test_language_models_hold_every_ngram(spark):
    rng = np.random.default_rng(4)
    # Made up: characters drawn at random, so that nearly every n-gram is new.
    many = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 1500))) for _ in range(400)]
    rows = [("zh", t) for t in many] + [("en", "the water under the house " * 3)]
    models = fit_language_models(spark.createDataFrame(rows, "lang string, text string").repartition(4))
    grams = {(" " * 3 + t)[i : i + 4] for t in many for i in range(len(t))}
    assert len(grams) > 590_000
    assert len(models.levels[4].probabilities.rows) >= len(grams)


def test_held_out_texts_meet_the_models_once(spark):
    rows = [("en", "the water under the house"), ("en", "the house"), ("fr", "une maison près de l'eau"), ("en", "une maison")]
    texts = spark.createDataFrame(rows, "language string, text string")
    found = usual_surprise(texts, fit_language_models(texts.where("text <> 'une maison'"), label_column="language"))
    assert plan_text(found).count("- ArrowEvalPython (") == 1
    assert sorted((r.language, r.length_class, r.texts) for r in found.collect()) == [("en", 3, 1), ("en", 4, 1), ("fr", 4, 1)]


def test_memory_of_pieces_is_bounded(bpe):
    # Made up: numbers in letters, so that nearly every piece is new.
    texts = [" ".join(f"{i:06d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(a, a + 20_000)) for a in range(0, 300_000, 20_000)]
    coder, before = ByteBPE(bpe.tokens), pa.total_allocated_bytes()
    assert coder.vocabulary and len(coder.encode(text_block(pa.array(texts[:1]))).ids)
    for text in texts:
        encoded = coder.encode(text_block(pa.array([text])))
        assert coder.decode(encoded.ids).tobytes().decode() == text
    del encoded
    assert pa.total_allocated_bytes() - before < 6_000_000


def test_near_duplicates_leave_a_short_plan(spark):
    docs = spark.createDataFrame([(i, f"made up text number {i % 3} for the test") for i in range(9)], "doc_id bigint, text string")
    found = near_duplicates(docs)
    assert plan_text(found).count("- Exchange (") <= 4
    assert found.where("kept").count() == 3
