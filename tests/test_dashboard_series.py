"""The dashboard after every poll doesn't depend on how polls arrive."""

import os

from crease.operators.ordered import running_sums


def test_running_sums(spark):
    rows = [(7 * i % 101, i, -i) for i in range(1, 60)]
    got = running_sums(spark.createDataFrame(rows, "at int, a int, b int"), "at", ["a", "b"], buckets=5).collect()
    assert sorted(map(tuple, got)) == sorted(
        (at, sum(a for k, a, _ in rows if k <= at), sum(b for k, _, b in rows if k <= at)) for at, *_ in rows)
