"""The factorization machine on made-up labels: single words, pairs and odd rows."""

import random
import zlib

from vitrine.llm import toxicity


def test_held_out_accuracy_and_odd_texts(spark):
    rnd = random.Random(9)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti") for c in ("po", "du", "ge", "vi")]
    rows, labels = [], []
    for i in range(900):
        insult = i % 5 == 0  # "zlorp" is a made-up insult
        rows.append((i, " ".join([*rnd.choices(words, k=30), *["Zlorp!"] * insult, *rnd.choices(words, k=5)]), "x"))
        labels.append((i, int(insult)))
    rows += [(5000, None, "x"), (5001, "", "x"), (None, "zlorp", "x")]
    labels += [(None, 1), (5000, None), (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    kept_back = [i for i in range(900) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(scored[i].predicted == (i % 5 == 0) for i in kept_back) >= 0.98 * len(kept_back)
    assert 0 <= scored[5000].score == scored[5001].score < 0.7 and scored[None].predicted == 1
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(not r.predicted for r in scored.values())


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score < 1e-6
