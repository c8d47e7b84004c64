"""Targets, quotas and what the mix takes."""

import heapq
import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from vitrine.llm import mixture


def shared_out(sizes, weights, budget, most):
    """Share by weight again and again, each time stopping what is full."""
    left, target, open_ = budget * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and left > 1e-9:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else level * weights[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def test_targets_match_repeated_sharing(spark):
    rnd = random.Random(4)
    sizes = [rnd.choice([0, rnd.randint(1, 50), rnd.randint(1, 10**6)]) for _ in range(23)]
    names = [f"s{i:02d}" for i in range(22)] + [None]
    rows = mixture.source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()
    found = {r.source: r.target for r in rows}
    for name, want in zip(names, shared_out(sizes, [(5, 2, 1)[i % 3] for i in range(23)], 1.5, 2)):
        assert abs(found[name] - want) <= 1e-6 * max(1, want)


def test_apportion_is_the_highest_quotient_method(spark):
    rnd = random.Random(6)
    rows = [(g, k, rnd.choice([0, 1, rnd.randint(1, 9999)]), seats) for g, (n, seats) in enumerate([(1, 7), (5, 3), (40, 1000), (9, 0)]) for k in range(n)]
    found = mixture.apportion(spark.createDataFrame(rows, "g int, k int, votes long, seats long"), ["g"], "k", "votes", "seats", "won").collect()
    for g in range(4):
        mine = [r for r in rows if r[0] == g]
        won, heap = {r[1]: 0 for r in mine}, [(-r[2], r[1], r[2]) for r in mine if r[2]]
        heapq.heapify(heap)
        for _ in range(mine[0][3] if heap else 0):
            _, k, votes = heapq.heappop(heap)
            won[k] += 1
            heapq.heappush(heap, (-votes / (2 * won[k] + 1), k, votes))
        assert {r.k: r.won for r in found if r.g == g} == won


def test_mix_is_near_its_targets_and_repeatable(spark):
    docs = spark.createDataFrame(documents(300), SCHEMA)
    mix = mixture.mix(docs)
    rows = sorted(map(str, mix.collect()))
    assert rows == sorted(map(str, mixture.mix(docs.repartition(7)).collect())) and len(rows) == docs.count()
    assert mix.filter("taken > 2 * size or taken < 0").count() == 0
    for r in mix.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 2 * mixture.BLOCK_WORDS
    mixed = mixture.mixed_documents(docs)
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(words)).first()[0] == mix.agg(F.sum("taken")).first()[0]
    assert mixture.mix(docs.limit(0)).count() == 0
