import random
from hashlib import sha256

from pyspark.sql import functions as F

from crease.llm.manifest import fold_proof, proof_text, prove_rows, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(digests):
    """The top digest and each leaf's siblings, by plain recursion over levels."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(digests)], [""] * len(digests)
    while len(nodes) > 1:
        runs, nodes = [nodes[s:s + 8] for s in range(0, len(nodes), 8)], []
        for run in runs:
            for k, (_, own) in enumerate(run):
                for leaf in own:
                    proofs[leaf] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            nodes.append((digest("".join(d for d, _ in run)), [leaf for _, own in run for leaf in own]))
    return nodes[0][0], proofs


def manifest(spark, rows):
    """Rows (doc_id, lang, text) with a column that is named like an inner one."""
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, lang string, text string, tree int")
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    proven = prove_rows(docs.select("doc_id", "lang", "tree", leaf.alias("leaf")))
    return proven.select("*", proof_text(F.col("proof")).alias("flat"), fold_proof(F.col("leaf"), F.col("proof")).alias("folded"))


def test_proofs_equal_plain_python(spark):
    rng = random.Random(5)
    sizes = {"en": 1200, "de": 513, "fr": 8, "é": 1, None: 9}
    rows = [(i, lang, f"Text {rng.random()}") for lang, n in sizes.items() for i in rng.sample(range(10_000), n)]
    rows += [(None, "fr", None), (77_777, "fr", ""), (77_777, "fr", "")]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for doc_id, lang, text in rows:
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(value(doc_id) + value(text))))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, _, d in sorted(leaves[g])]) for g in order}
    root, upper = tree([trees[g][0] for g in order])
    want = sorted((d, trees[g][0], root, own + above) for g, above in zip(order, upper)
                  for (_, _, d), own in zip(sorted(leaves[g]), trees[g][1]))
    got = manifest(spark, rows).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.flat) for r in got) == want
    assert {r.folded for r in got} == {root} and {r.tree for r in got} == {7}


def test_altered_rows_do_not_lead_to_the_root(spark):
    proven = manifest(spark, [(i, "en", f"Text {i}") for i in range(20)])
    altered = row_digest(F.col("doc_id"), F.lit("another text"))
    assert proven.where(fold_proof(altered, F.col("proof")) == F.col("root")).count() == 0


def test_small_tables(spark):
    assert manifest(spark, []).collect() == []
    one = manifest(spark, [(1, "en", "alone")]).first()
    assert one.leaf == one.subroot == one.root == one.folded and one.proof == []


def test_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc")], "x string, y string")
    assert rows.select(row_digest(F.col("x"), F.col("y"))).distinct().count() == 5
