import random

from crease.llm.decontamination import find_items, remove_contaminated
from tests.llm.texts import ODD, frame, sentence


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(3)
    tests = [(i, sentence(rng, n)) for i, n in enumerate((6, 12, 25, 60))]
    damaged = tests[3][1].split()
    damaged[20] = "changed"
    docs = [(10 + i, f"{sentence(rng, 3000)}\n{t.upper()}, {sentence(rng, 50)}") for i, t in tests]
    docs += [(20, f"{sentence(rng, 9)} {' '.join(damaged)}"), (21, sentence(rng, 500)),
             (22, " ".join(tests[3][1].split()[:30])), (23, tests[0][1]), (24, tests[0][1] * 2)] + ODD
    bench = items(spark, [*tests, (7, "one two"), (8, None), (None, tests[0][1]), tests[1]])
    found = find_items(frame(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 0), (11, 1), (12, 2), (13, 3), (20, 3), (23, 0), (24, 0)}
    assert {(r.n_found, r.n_shingles) for r in found if r.doc_id == 20} == {(51, 56)}
    kept = remove_contaminated(frame(spark, docs), bench)
    assert kept.count() == len(docs) - 7 and kept.columns == ["doc_id", "text", "shard", "count"]


def test_empty_tables(spark):
    assert find_items(frame(spark, []), items(spark, [(1, "a b c d e f")])).collect() == []
    assert remove_contaminated(frame(spark, ODD), items(spark, [])).count() == len(ODD)


def test_no_python_runs_on_the_executors(spark):
    plan = find_items(frame(spark, []), items(spark, []))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
