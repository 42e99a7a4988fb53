import math
from collections import Counter, defaultdict

import pytest

from crease.llm import mixing
from crease.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    """A large source, smaller ones, one without a name, and odd texts."""
    rows = [(i, s, "w " * (1 + i % 5), "old") for i, s in enumerate(["big"] * 400 + ["mid"] * 100 + [None] * 50)]
    return spark.createDataFrame([*rows, (600, "mid", None, "old"), (601, "mid", "", "old"), rows[0]], SCHEMA).cache()


def shares(rows):
    tokens = Counter()
    for r in rows:
        tokens[r.source] += r.tokens
    return {s: n / sum(tokens.values()) for s, n in tokens.items()}


def test_every_document_is_used_and_none_too_often(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 30)
    rows = mix_sources(docs, max_repeats=2.0).collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == {r.doc_id for r in docs.collect()}
    assert uses.pop(0) == 2 and max(uses.values()) == 2
    assert all(uses[i] == 2 for i in range(500, 550)) and all(uses[i] == 1 for i in range(1, 400))
    assert all(0 <= r.place < 1 for r in rows)


def test_sources_keep_their_weights_along_the_order(docs):
    rows = sorted(mix_sources(docs, max_repeats=8.0).collect(), key=lambda r: r.place)
    whole, half = shares(rows), shares(rows[:len(rows) // 2])
    assert all(abs(whole[s] - 1 / 3) < 0.02 and abs(half[s] - whole[s]) < 0.03 for s in whole)


def test_exponent_reaches_the_entropy(docs):
    found = shares(mix_sources(docs, max_repeats=50.0, min_entropy=0.9).collect())
    assert abs(-sum(w * math.log(w) for w in found.values()) / math.log(3) - 0.9) < 0.01


def test_budget_is_met_by_every_source(docs):
    rows = mix_sources(docs, max_repeats=4.0, min_entropy=0.8, budget=600).collect()
    assert abs(sum(r.tokens for r in rows) - 600) < 3 * 5
    order = defaultdict(list)
    for r in rows:
        order[r.source, r.epoch].append(r.doc_id)
    assert len(order["big", 0]) < 401


def test_empty_table_and_native_plan(spark):
    mixed = mix_sources(spark.createDataFrame([], SCHEMA))
    assert mixed.collect() == []
    plan = mixed._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_no_budget_gives_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s")], "doc_id long, text string, source string")
    none = mix_sources(docs, budget=0)
    assert none.collect() == [] and none.columns == mix_sources(docs).columns
