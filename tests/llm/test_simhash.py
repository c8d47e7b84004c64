"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from tests.llm.rows import SCHEMA, documents
from vitrine.llm import contamination, mixture, simhash


def brute_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(fps, max_bits):
    group = {f: f for f in fps}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= max_bits:
                group[root(a)] = root(b)
    return {f: root(f) for f in fps}


def test_groups_match_brute_force(spark):
    rows = documents()
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    fps = [brute_fingerprint(r[1]) for r in rows]
    roots = brute_groups(set(fps), 3)
    smallest = {}
    for r, f in zip(rows, fps):
        if r[0] is not None:
            smallest[roots[f]] = min(r[0], smallest.get(roots[f], r[0]))
    expected = sorted((str(r[0]), f"{f:016x}", smallest.get(roots[f])) for r, f in zip(rows, fps))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == [tuple(x) for x in expected]


def test_links_join_chains_and_crowded_buckets(spark, monkeypatch):
    rnd, fps = random.Random(3), set()
    for _ in range(30):  # clouds of fingerprints a few bits apart
        centre = rnd.getrandbits(64)
        fps |= {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for _ in range(12)}
    signed = [(int(np.uint64(f).astype(np.int64)),) for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long")).collect()
    group = {f: f for (f,) in signed}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for r in links:
        assert 0 < ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3
        group[root(r.a)] = root(r.b)
    expected = brute_groups(fps, 3)
    assert len({root(f) for (f,) in signed}) == len(set(expected.values()))

    base = rnd.getrandbits(64)  # one bucket: equal lower half, many upper halves
    bucket = np.array(sorted({base ^ (rnd.getrandbits(8) << 32) ^ (rnd.getrandbits(6) << 50) for _ in range(300)}), np.uint64)
    segments = simhash._segments(0, 64, 2)
    plain = list(simhash.links_of_bucket(bucket, segments[0], segments, 3))
    monkeypatch.setattr(simhash, "CROWDED", 10)
    cut = list(simhash.links_of_bucket(bucket, segments[0], segments, 3))
    sizes = []
    for links in (plain, cut):
        group = {int(f): int(f) for f in bucket}
        for a, b in links:
            for x, y in zip(a.tolist(), b.tolist()):
                group[root(x)] = root(y)
        sizes.append(len({root(f) for f in group}))
    assert sizes[0] == sizes[1]


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).filter("keeper").select("fingerprint").distinct().count()
    assert kept.count() == groups
    empty = docs.limit(0)
    assert simhash.keep_one_of_each(empty).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    names = ["_id", "_text", "_size", "kept_id", "row", "trusted"]
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{n}" for n in range(900)), "s", *names) for i in range(3)], f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    benchmark = spark.createDataFrame([("b", "other words")], "item_id string, text string")
    for stage in (simhash.keep_one_of_each, lambda d: contamination.without_benchmark(d, benchmark), mixture.mixed_documents):
        kept = stage(docs)
        assert kept.columns == docs.columns and {tuple(r)[3:] for r in kept.collect()} == {tuple(names)}
