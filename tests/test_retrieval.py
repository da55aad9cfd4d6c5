import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablelens.operators import retrieval

# Knowledge files made up for the test.
FILES = [
    ("kb/missing_values.md", "# Missing values\n\nImpute numbers with the median.\n \t\r\nKeep a flag column.\n\n" + "x" * 500
     + "\n\n" + "y" * 400 + "\n\nz\n\n" + "w" * 1000 + "\n\nshort"),
    ("kb/class_balance.md", "No heading here.\n\nUse stratified splits for imbalanced targets.\n\n缺失值 处理 方法"),
    ("kb/archive/old.md", "# Old\n\nignored"),
    ("kb/notes.txt", "# Notes\n\nignored"),
    ("kb/UPPER.MD", "# Upper\n\nignored"),
    ("kb/empty_tokens.md", "# Symbols\n\n!!! ??? ...\n\nÉtude café"),
]


def split_expected(text):
    paras = [p.strip() for p in re.split(r"\n\s*\n", text)]
    return [p for p in paras if p]


def pack_expected(paras, budget=900):
    chunks, cur, size = [], [], 0
    for p in paras:
        if cur and size + len(p) > budget:
            chunks.append(cur)
            cur, size = [], 0
        cur.append(p)
        size += len(p)
    if cur:
        chunks.append(cur)
    return ["\n\n".join(c) for c in chunks]


def tokens_expected(text):
    return [t.lower() for t in re.findall(r"[A-Za-z0-9_]+|[一-鿿]", text)]


def test_corpus_chunks_tokens_and_titles(spark):
    files = spark.createDataFrame(FILES, "path string, content string")
    corpus = retrieval.read_corpus(files)
    titles = {r.source: r.title for r in corpus.collect()}
    assert titles == {"missing_values.md": "Missing values", "class_balance.md": "Class Balance",
                      "empty_tokens.md": "Symbols"}
    chunks = retrieval.chunk_documents(corpus)
    got = {}
    for r in chunks.collect():
        got.setdefault(r.source, {})[r.chunk_no] = r.text
    for path, text in FILES:
        name = path.split("/")[-1]
        if name not in titles:
            continue
        exp = pack_expected(split_expected(text))
        assert [got[name][i] for i in range(len(got[name]))] == exp
    counts = {(r.source, r.chunk_no, r.token): r["count"] for r in retrieval.chunk_tokens(chunks).collect()}
    for name, per in got.items():
        for no, text in per.items():
            for tok, c in Counter(tokens_expected(text)).items():
                assert counts[(name, no, tok)] == c


def test_retrieve_matches_brute_force_cosine(spark):
    files = spark.createDataFrame(FILES, "path string, content string")
    ix = retrieval.RetrievalIndex(retrieval.read_corpus(files))
    # Questions made up for the test; 3 repeats 2, 4 is blank, 5 has no known token.
    qs = [(1, "How to impute missing values?"), (2, "imbalanced targets stratified"), (3, "imbalanced targets stratified"),
          (4, "   "), (5, "qqqq"), (6, "缺失值怎么办")]
    questions = spark.createDataFrame(qs, "question_id bigint, question string")
    hits = ix.search(questions).collect()
    chunks = [(r.source, r.chunk_no, r.text) for r in ix.chunks.collect()]
    n = len(chunks)
    df = Counter(t for _, _, text in chunks for t in set(tokens_expected(text)))
    idf = {t: math.log((n + 1) / (d + 1)) + 1 for t, d in df.items()}

    def vec(text):
        c = Counter(tokens_expected(text))
        tot = sum(c.values())
        return {t: k / tot * idf.get(t, 1.0) for t, k in c.items()}

    for qid, q in {q[0]: q[1] for q in qs}.items():
        qv = vec(q)
        scored = []
        for s, no, text in chunks:
            cv = vec(text)
            if not qv or not cv:
                continue
            dot = sum(w * cv.get(t, 0.0) for t, w in qv.items())
            denom = math.sqrt(sum(w * w for w in qv.values())) * math.sqrt(sum(w * w for w in cv.values()))
            if dot / denom > 0:
                scored.append((round(dot / denom, 4), s, no))
        scored.sort(key=lambda x: (-x[0], x[1], x[2]))
        exp = [(i + 1, s, no, sc) for i, (sc, s, no) in enumerate(scored[:4])]
        got = sorted((h.rank, h.source, h.chunk_no, h.score) for h in hits if h.question_id == qid)
        assert got == exp, qid


def test_best_chunks_are_the_same_however_questions_and_chunks_are_parted(spark, monkeypatch):
    # Files and questions made up for the test; several chunks are equal, so their order decides.
    words = ["churn", "rate", "median", "gap", "score", "index"]
    files = [(f"kb/f{i:02}.md", " ".join(words[j % 6] for j in range(i % 9, i % 9 + 2 + i % 4))) for i in range(40)]
    asked = [(i, f"{words[i % 6]} {words[i // 6 % 6]} {words[i % 5]}") for i in range(60)]
    questions = spark.createDataFrame(asked, "question_id bigint, question string")
    corpus = retrieval.read_corpus(spark.createDataFrame(files, "path string, content string"))
    found = []
    for chunks, parted in ((25_000, 10_000), (7, 11)):
        monkeypatch.setattr(retrieval, "CHUNKS_PER_BLOCK", chunks)
        monkeypatch.setattr(retrieval, "QUESTIONS_PER_PART", parted)
        found.append(sorted(tuple(r) for r in retrieval.RetrievalIndex(corpus).search(questions).collect()))
    assert found[0] == found[1] and len(found[0]) == 4 * len(asked)
    for a, b in zip(found[0], found[0][1:]):
        assert a[0] != b[0] or (-a[5], a[2]) < (-b[5], b[2])


def test_snippet_cut(spark):
    long_text = ("word " * 100).strip()
    df = spark.createDataFrame([(long_text,), ("a  b\n\tc",), ("x" * 380,), ("x" * 381,)], "t string")
    got = [r.s for r in df.select(retrieval.snippet(F.col("t")).alias("s")).collect()]
    collapsed = " ".join(long_text.split())
    assert got[0] == collapsed[:377].rstrip() + "..."
    assert got[1] == "a b c"
    assert got[2] == "x" * 380
    assert got[3] == "x" * 377 + "..."


def test_rare_words_cost_only_their_chunks_and_frequent_ones_add_up_the_same():
    rng = np.random.default_rng(3)
    held = [np.flatnonzero(rng.random(400) < share) for share in (0.004, 0.01, 0.5, 0.9)]
    held[1] = np.unique(np.append(held[1], held[0][:1]))   # one chunk has both rare words
    weights = [rng.random(len(no)) for no in held]
    block = retrieval._Block(held + [np.arange(400)], weights + [np.ones(400)])
    for words in ([0], [0, 1], [2], [0, 2, 3], [0, 1, 2, 3]):
        asked = rng.random(len(words))
        expected = np.zeros(400)
        for word, a in zip(words, asked):
            expected[held[word]] += weights[word] * a
        nos, sums = block.sums(np.array(words), asked)
        assert np.allclose(sums, expected[nos]) and set(np.flatnonzero(expected)) <= set(nos)
        if max(words) < 2:
            assert list(nos) == list(np.flatnonzero(expected))
