"""Benchmark passages against a brute-force search of every window."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.rows import SCHEMA, documents
from vitrine.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(rows, items):
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).update([] if item is None else [str(item)])
    for r in rows:
        w, hit, found = split(r[1]), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        yield str(r[0]), len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("pass_words", [contamination.PASS_WORDS, 60])
def test_matches_brute_force(spark, pass_words):
    rows, rnd = documents(), random.Random(5)
    whole = [r[1] for r in rows if r[1] and len(r[1].split()) > 40]
    items = [(i, " ".join(rnd.choice(whole).split()[3 : 3 + rnd.randint(8, 30)])) for i in range(12)]
    items += [(50, "one"), (51, "ÉTÉ, two-words!"), (52, None), (53, ""), (None, "two words"), (1, items[0][1]), (54, "never seen words in a row")]
    rows.append((900, "x " + items[2][1].replace(" ", " , ") + " y", None, None, None, None))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contamination(docs, benchmark, pass_words=pass_words).collect()
    expected = sorted(brute(rows, items))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found) == expected
    kept = contamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not e[-1] for e in expected)


def test_near_matches_and_empty_tables(spark):
    item = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, "a b c d X e f g h i j"), (2, item), (3, "a b c d X Y Z e f g h i j")], "doc_id long, text string")
    found = {r.doc_id: (r.n_items, r.n_near_items) for r in contamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert found == {1: (0, 1), 2: (1, 1), 3: (0, 0)}
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(docs, none).filter("contaminated").count() == 0
    assert contamination.contamination(docs.limit(0), none).count() == 0


def test_index_segments_are_written_and_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(contamination, "_SEGMENT_BYTES", 10)
    docs = spark.createDataFrame([(i, "some words") for i in range(6)], "doc_id long, text string").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata for f in contamination.build_index(docs).inputFiles()]
    assert all(f.num_row_groups == f.num_rows for f in files) and max(f.num_rows for f in files) > 1
