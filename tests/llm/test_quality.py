"""Counts of the quality rules against plain Python, and the verdict on made-up junk."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.rows import SCHEMA, documents
from vitrine.llm import quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), n < 50 or 100 * len(inside) > 50 * n


def test_counts_match_plain_python(spark):
    rows = documents()
    rows += [(800, "é# à* a b c a b c a b c\nline\n line\nline\n\n\n" * 9, None, None, None, None), (801, "x\x1cy z\x0bq " * 30, None, None, None, None)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA), np.zeros(quality.BUCKETS)).collect()
    keys = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((str(r.doc_id), *(r[k] for k in keys)) for r in found) == sorted((str(r[0]), *counts(r[1])) for r in rows)
    assert all(r.kept != r.base_failed for r in found)


def test_junk_is_told_from_good_text(spark):
    rnd = random.Random(2)
    good, junk = (["%s%03d" % (c, i) for i in range(300)] for c in "gj")
    rows = [(i, " ".join(rnd.choices(good if i % 4 else junk, k=120)), i % 4 > 0 and i < 100) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, quality.log_ratios(docs)).collect()}
    assert kept == {i: i % 4 > 0 for i in range(200)}
    assert abs(quality.log_ratios(docs.limit(0))).max() < 1e-9
