import random
from collections import Counter

import numpy as np
import pytest

from crease.llm import repeated_passages
from crease.llm.repeated_lines import drop_repeated_lines
from crease.llm.repeated_passages import drop_repeated_passages
from tests.llm.texts import ODD, WHITE, frame, lower, sentence, words


def test_lines_equal_plain_python(spark):
    rng = random.Random(1)
    common = ["Home | About", "  home | ABOUT\t", "Licence: free", "Ünique Ü"]
    rows = ODD + [(i, "\n".join(rng.choice([*common, "", sentence(rng, 5)]) for _ in range(rng.randrange(1, 9))))
                  for i in range(60)]
    key = lambda line: lower(line.strip(WHITE))
    docs = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")} if k)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if docs[key(line)] < 10]
        want.append((i or -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = drop_repeated_lines(frame(spark, rows), min_docs=10).collect()
    assert sorted((r.doc_id or -1, r.n_lines, r.n_dropped, r.kept) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 20


@pytest.mark.parametrize("width", [1 << 24, 1 << 8, 1])
def test_passages_equal_plain_python(spark, monkeypatch, width):
    """Whatever the sketch's width: with too few cells it rules out less, but the exact pass decides."""
    monkeypatch.setattr(repeated_passages, "WIDTH", width)
    monkeypatch.setattr(repeated_passages, "CHUNK_DOCS", 7)
    monkeypatch.setattr(repeated_passages, "SEGMENT_DOCS", 20)
    rng = random.Random(2)
    shared = [sentence(rng, n) for n in (4, 5, 9, 30)]
    rows = ODD + [(i, " \n".join(rng.choice([*shared, sentence(rng, 8)]) for _ in range(5))) for i in range(40)]
    first = {}
    at = lambda i: float("inf") if i is None else i
    starts = [(at(i), words(t)) for i, t in rows]
    for i, own in sorted(starts, key=lambda x: x[0]):
        for k in range(len(own) - 4):
            first.setdefault(tuple(own[k:k + 5]), i)
    want = []
    for i, own in starts:
        gone = set()
        for k in range(len(own) - 4):
            if first[tuple(own[k:k + 5])] < i:
                gone.update(range(k, k + 5))
        want.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    got = drop_repeated_passages(frame(spark, rows), window=5).collect()
    assert sorted((at(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 100


def test_a_sketch_has_a_fixed_number_of_cells():
    rng = np.random.default_rng(3)
    windows = rng.integers(0, 1 << 63, 200_000, dtype=np.uint64)
    rows = [repeated_passages._cell(windows, row, 1, 1 << 16) for row in range(repeated_passages.ROWS)]
    for row, cells in enumerate(rows):
        assert set(np.unique(cells >> np.uint64(32))) == {row}
        columns = np.sort(cells.astype(np.uint32))
        assert columns.max() < 1 << 16
        assert (repeated_passages._from_steps(repeated_passages._steps(columns)) == columns).all()
    first, second = (np.isin(c, c[:1000])[1000:] for c in rows)
    assert (first & second).mean() < min(first.mean(), second.mean()) / 10


@pytest.mark.parametrize("columns", [[], [0], [0, 0, 65534, 65535, 131070, 131071, 4_000_000, 4_000_000]])
def test_columns_survive_packing(columns):
    packed = repeated_passages._steps(np.array(columns, np.uint32))
    assert repeated_passages._from_steps(packed).tolist() == columns


def test_empty_tables(spark):
    assert drop_repeated_lines(frame(spark, [])).collect() == []
    assert drop_repeated_passages(frame(spark, [])).collect() == []
