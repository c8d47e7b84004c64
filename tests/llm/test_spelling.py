"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from vitrine.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def rows(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def made_up(n, letters, longest, seed):
    rnd = random.Random(seed)
    words = {"".join(rnd.choices(letters, k=rnd.randint(5, longest))) for _ in range(n)}
    return {w: int(3 * rnd.paretovariate(0.4)) % 10**9 + 3 for w in words}


def test_matches_all_pairs(spark):
    for counts in (made_up(900, "abé", 9, 1), made_up(900, "abcdeßthnorsÿÀ", 6, 2), {"chain" + "x" * i: 3 * 2**i for i in range(20)},
                   {"a" * 30_000: 5, "a" * 29_999 + "b": 50, "short": 4}, {"alone": 3}):
        found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
        assert rows(found) == brute(counts)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_large_blocks_are_cut_into_parts(spark):
    counts = made_up(700, "abé", 8, 3)
    words = spark.createDataFrame([(w.encode("latin-1"), n) for w, n in counts.items()], "letters binary, n long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {w: sum(one_edit(w, v) for v in counts) for w in counts}
    try:
        for batch in (size, "7"):  # blocks go on over several batches
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            near = {bytes(r.letters).decode("latin-1"): r.n_near for r in spelling.near_words(spelling.in_blocks(words, 10)).collect()}
            assert near == {w: n for w, n in expected.items() if n}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def damaged(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            found[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 97 == 0 else word] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def test_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = rows(spelling.run_spelling_variants(spark, sf001))
    counts = damaged(docs)
    assert {(r[0], r[3]) for r in found} == set(counts.items())
    sample = sorted(counts)[::40]
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in sample}
    for word, form, _, n, n_near, form_n in found:
        if word in near:
            best = min(near[word], key=lambda v: (-counts[v], v), default=None)
            best = best if best and counts[best] >= 2 * n else None
            assert (form, n_near, form_n) == (best or "", len(near[word]), counts[best] if best else 0)


def test_odd_documents(spark):
    odd = [(1, None), (2, ""), (None, "Étable étable ÉTABLE Étable stable Stable STABLE"), (2, "stable x-stable9stable"), (2, "stable x-stable9stable")]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in odd], "doc_id long, text string, word string, letters string")
    words = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert words == {"stable": 9, "Étable": 3}
    assert spelling.spelling_variants(spelling.word_counts(docs)).collect()[0].n_near in (0, 1)
