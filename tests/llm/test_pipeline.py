import random

import corpus_pipeline
from tests.llm.texts import ODD, sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, root, docs, bench, labels):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_every_stage_does_its_part(spark, tmp_path):
    rng = random.Random(6)
    clean = [(i, sentence(rng, 60), "big" if i < 90 else "small") for i in range(120)]
    junk = [(200 + i, " ".join(w.upper() + "!!#" for w in sentence(rng, 60).split()), "big") for i in range(60)]
    copies = [(400 + i, clean[i][1] + " one more word", "big") for i in range(5)]
    leaked = sentence(rng, 20)
    leaks = [(500, f"{sentence(rng, 50)} {leaked} {sentence(rng, 50)}", "big")]
    odd = [(i, t, "big" if i == 907 else None) for i, t in ODD]
    write_tables(spark, str(tmp_path), clean + junk + copies + leaks + odd, [(1, leaked)],
                 [(i, 1, 0) for i, *_ in clean] + [(i, 0, 0) for i, *_ in junk])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert {i for i, *_ in clean} <= kept
    assert not kept & {i for i, *_ in junk + copies + leaks}
    assert max(r.shard for r in rows) == 23
    uses = [r.source for r in rows if r.doc_id is not None and r.doc_id < 120]
    # Rows without a source make the smallest one, which is used twice; "small" lies in between.
    assert uses.count("big") == 90 and 30 < uses.count("small") < 60


def test_no_documents(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
