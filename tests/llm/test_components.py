import random

from crease.llm.components import connected_components
from crease.llm.scratch import Scratch


def test_components_equal_flooding(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100)] + [(200, 200 + i) for i in range(30)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)] + [(5, 4)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in root.items() if n != c}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).collect() == []
