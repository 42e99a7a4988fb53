import random

import pytest

from crease.llm import scratch
from crease.llm import similar_documents as module
from crease.llm.similar_documents import keep_one_per_group, similar_documents
from tests.llm.texts import ODD, frame, lower, sentence, words


def shingles(text):
    own = [lower(w) for w in words(text)]
    size = min(5, len(own))
    return {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()


def groups(rows):
    """Smallest id of each document's component, from comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def near_copies():
    """Exact copies, copies with a few changed words, a chain of small changes, and others."""
    rng = random.Random(5)
    rows = []
    for group in range(6):
        own = sentence(rng, rng.choice([12, 60, 150])).split()
        for _ in range(9):
            rows.append((len(rows), " ".join(own)))
            if rng.random() < 0.7:
                own[rng.randrange(len(own))] = f"new{rng.randrange(9999)}"
    shared = sentence(rng, 30)
    rows += [(100 + i, f"{sentence(rng, 40)} {shared} {sentence(rng, 40)}") for i in range(12)]
    return rows


@pytest.mark.parametrize("family", [100, 3])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, family):
    # With families of 3 nodes and blocks of 2 the same data takes the other way.
    monkeypatch.setattr(module, "FAMILY_NODES", family)
    monkeypatch.setattr(module, "BLOCK_NODES", 2 if family == 3 else module.BLOCK_NODES)
    rows = near_copies() + ODD
    got = similar_documents(frame(spark, rows)).collect()
    want = groups(rows)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {*want.items(), (None, None)}
    sizes = {i: len(shingles(t)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in got)
    assert want[904] == 903 and want[901] == 901


def test_one_row_of_each_group_stays_whole(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, None), (3, None), (None, "p q r"), (None, "p q r")]
    kept = keep_one_per_group(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "shard", "count"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "p q r"), (0, "p q r"), (1, "a b c d e f g")]
    assert kept.where("doc_id = 3").count() == 1


def test_most_frequent_shingles_are_listed_as_far_as_there_is_room(spark, monkeypatch):
    monkeypatch.setattr(module, "FREQUENT_SHINGLES", 3)
    texts = ["a b c d e f g"] * 20 + ["h i j k l m"] * 5
    listed, counts = module._frequent_shingles(frame(spark, list(enumerate(texts))).coalesce(1), 5,
                                               scratch.Scratch(spark, "test"))
    assert sorted(listed) == sorted(module.shingle_set(texts[0], 5)) and set(counts) == {20}


def test_family_members_of_unlike_size_are_not_compared(spark):
    rows = spark.createDataFrame([(1, i, 10 ** (i % 3 + 1)) for i in range(30)], "shingle long, node long, size long")
    blocks = module._family_blocks(rows, 80, scratch.Scratch(spark, "test")).collect()
    sizes = {}
    for r in blocks:
        sizes.setdefault((r.component, r.i, r.j), set()).add(r.node % 3)
    assert len(blocks) == 30 and sorted(map(sorted, sizes.values())) == [[0], [1], [2]]


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_tables_of_ids_too_large_to_broadcast(spark, monkeypatch, broadcast):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast)
    rows = [(i, t) for i, t in near_copies() + ODD if i is not None]
    want = groups(rows)
    docs = frame(spark, [*rows, (None, "p q r")])
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect() if r.doc_id is not None} == want
    kept = [r.doc_id for r in keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([*{*want.values()}, None], key=str)
    wide = docs.select("doc_id", "text")
    ids = spark.createDataFrame([(i,) for i in range(0, 50, 3)], "_id long")
    moved = scratch.without_ids(wide, "doc_id", ids)._jdf.queryExecution().optimizedPlan().toString()
    assert ("is_set" in moved) == (broadcast == 0)


def test_empty_table(spark):
    assert similar_documents(frame(spark, [])).collect() == []
