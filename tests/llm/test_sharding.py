from collections import Counter

import numpy as np
import pytest

from crease.llm import sharding
from crease.llm.sharding import assign_shards, permute
from tests.llm.texts import ODD, frame


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 65537])
def test_permutation_is_one_to_one(total):
    images = permute(np.arange(total), total, seed=3)
    assert sorted(images) == list(range(total))
    assert total < 1000 or (images != permute(np.arange(total), total, seed=4)).any()


def test_shards_are_even_and_reproducible(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 50)
    docs = frame(spark, [(i, f"text {i}") for i in range(500)] + ODD)
    rows = assign_shards(docs, 7, order=["text"]).collect()
    again = assign_shards(docs.repartition(5), 7, order=["text"]).collect()
    place = lambda rows: sorted((r.doc_id or -1, r.text or "", r.shard, r.slot) for r in rows)
    assert place(rows) == place(again)
    sizes = Counter(r.shard for r in rows)
    assert sum(sizes.values()) == 510 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert rows[0].__fields__ == ["doc_id", "text", "count", "shard", "slot"]


def test_empty_table(spark):
    assert assign_shards(frame(spark, []), 4).collect() == []
