"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end.  Cuts fall between units (a run of letters or one other
character), so no word is torn.  The cuts follow from the document's id and a
seed, so every run gives the same text, and :func:`restore` gives the original
back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters matched at a time; the matcher keeps some 100 bytes for every repetition.
BLOCK_CHARS = 1_000_000

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_NO_LETTER = regex.compile(r"[^A-Za-z]")
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of ``text`` ends, in order.

    One match covers a whole block, and its repeated group has kept the end of
    every repetition.  Longer texts are cut into blocks beside a character
    that is no letter, which is always the edge of a unit.
    """
    ends, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        edge = _NO_LETTER.search(text, start + BLOCK_CHARS)
        stop = edge.start() if edge else len(text)
        ends.append(np.array(_UNITS.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the units of the text.  ``percent`` of the documents are
    rearranged, ``suffix_first_percent`` of these as ``spm`` (suffix, prefix,
    middle) and the others as ``psm`` (prefix, suffix, middle), each part
    behind its mark.  The rest are ``plain``: ``output`` is the text and the
    two lengths, in code points, are null.  So are empty texts and those that
    contain a mark.  A null text counts as empty.  A null id draws like an
    empty one; rows that repeat an id and a text get the same output.  Other
    columns are ignored.  An empty table gives no rows.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_rearranged(i, text.as_py() or "", seed, percent, suffix_first_percent)
                    for i, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            n, form, before, middle, output = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                [c.split()[0] for c in _SCHEMA.split(", ")])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(rearrange, _SCHEMA)


def _rearranged(doc_id: int | None, text: str, seed: int, percent: int,
                suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    ends = unit_ends(text)
    n = len(ends)
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, whether, which = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    before, middle, after = text[:first], text[first:second], text[second:]
    if which % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output``.  Rearranged texts hold each mark exactly once."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
