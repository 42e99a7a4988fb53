import re
from hashlib import sha256

from pyspark.sql import functions as F

from crease.llm import fill_in_middle as fim
from tests.llm.texts import ODD, frame

ROWS = ODD + [(i, f"Text no. {i}: an é, a\nline <b> and <P") for i in range(200)] + [(990, "it has <S> in it")]


def arranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draw = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(draw[i:i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    before, middle, after = ("".join(p) for p in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_equals_plain_python(spark):
    got = fim.fill_in_middle(frame(spark, ROWS)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *arranged(i, t)) for i, t in ROWS), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_texts_come_back(spark):
    done = fim.fill_in_middle(frame(spark, ROWS))
    got = done.select("doc_id", fim.restore(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), t or "") for i, t in ROWS)
    assert fim.fill_in_middle(frame(spark, [])).collect() == []


def test_long_texts_are_matched_in_blocks(monkeypatch):
    text = "abc def,  " * 50 + "x" * 100 + " é."
    whole = fim.unit_ends(text).tolist()
    monkeypatch.setattr(fim, "BLOCK_CHARS", 7)
    assert fim.unit_ends(text).tolist() == whole == [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
