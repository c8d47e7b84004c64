"""Collocations against counts of all phrases, made one by one."""

import random
import re
from collections import Counter

from vitrine.llm import collocations

SCHEMA = "doc_id long, lang string, text string, n long, words string, a string"


def brute(rows, min_count, percent, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    phrases = {p for p, a in f.items() if len(p) > 2 and a >= min_count}
    out = {}
    for p in phrases:
        lang, words, a = p[0], p[1:], f[p]
        if any(q[0] == lang and len(q) > len(p) and 100 * f[q] >= percent * a and any(q[i : i + len(words)] == words for i in range(1, len(q))) for q in phrases):
            continue
        cuts = [(2_000_000 * a // (f[lang, *words[:k]] + f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def made_up(seed=4):
    rnd = random.Random(seed)
    words, marks = ["The", "of", "é", "new", "york", "City", "a b", "x", "ß", "tea", "pot"], [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; "]
    rows = []
    for i in range(300):
        text = "".join(rnd.choice(["new york city ", "tea pot", "Tea  Pot of ", rnd.choice(words)]) + rnd.choice(marks) for _ in range(rnd.randint(0, 40)))
        rows.append((rnd.choice(["en", "fr", None]), text))
    return [*rows, rows[0], rows[0], ("en", None), ("en", ""), ("de", " . "), ("en", "new york " * 3000), (None, "one " * 40)]


def test_matches_brute_force(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, lang, text, None, "clash", None) for i, (lang, text) in enumerate(rows)], SCHEMA)
    for min_count, percent, top in ((30, 80, 2000), (5, 60, 7)):
        found = sorted(tuple(r) for r in collocations.collocations(docs, min_count, percent, top).collect())
        assert found == brute(rows, min_count, percent, top)
        assert len(found) > 10
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = sorted(tuple(r) for r in collocations.run_collocations(spark, sf001).collect())
    assert found == brute([(r.lang, r.text) for r in docs.collect()], 30, 80, 2000)
