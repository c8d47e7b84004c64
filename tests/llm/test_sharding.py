"""The lookup table and the placement of odd rows."""

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, documents
from vitrine.llm import sharding


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 10_007)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    stayed = table < 9
    assert (table[stayed] == fewer[stayed]).mean() > 0.85
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad, 7)
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 10)


def test_rows_with_one_id_share_a_shard(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    placed = sharding.place(docs, ["a", "b", "c"], 101)
    assert placed.count() == docs.count() and set(placed.columns) == {*docs.columns, "slot", "shard"}
    assert placed.filter("shard is null").count() == 0
    assert placed.filter("doc_id = 3").select("shard").distinct().count() == 1
    assert sharding.place(docs.limit(0)).count() == 0
