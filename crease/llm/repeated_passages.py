"""Removal of passages that already occur in an earlier document.

A count-min sketch picks the windows worth an exact look.  The documents are
dealt to chunks.  Every chunk counts its windows in a sketch of its own, in
several rows of cells that hash differently; the sketches are merged by adding
up their cells, segment by segment, and each chunk gets back which of its cells
were hit more than once.  Sketches only overestimate, so every repeated window
has such a cell in each row.  A second pass groups just the windows that do
exactly and tells each chunk the first document that holds each of them.

A segment of a row has a fixed number of cells, so its size has a bound that
does not depend on how many windows it counts.  Cells without a hit take no
space.

What two chunks exchange is one packed row per segment, and a passage found
everywhere is sent once per chunk, so no task receives a hot window more often
than there are chunks.  A segment and a chunk keep their size as data grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import ngrams, word_hashes

#: Mean number of documents in a chunk, and per segment of the sketch.
CHUNK_DOCS = 2_000
SEGMENT_DOCS = 4_000

#: Rows of the sketch, and cells in a segment of one row.
ROWS = 2
WIDTH = 1 << 24

_MIX = 0x9E3779B97F4A7C15
_FULL_STEP = np.iinfo(np.uint16).max
_LAST = np.iinfo(np.int64).max


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word goes when a window of ``window`` consecutive words covers it whose
    words also stand in a document with a smaller id.  Windows are judged on
    the input, so the first copy always stays whole.  ``kept`` joins the other
    words by single spaces.  A null or empty text has no words.  Rows without
    an id count as later than all others; rows that repeat an id do not count
    as earlier than each other.  Other columns are ignored.

    Windows are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    count = texts.select("doc_id").count()
    chunks, segments = (max(1, -(-count // n)) for n in (CHUNK_DOCS, SEGMENT_DOCS))
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    def sketch(table: pa.Table) -> pa.Table:
        own = np.concatenate([np.unique(w) for _, w in _windows(table, window)])
        cells = np.concatenate([np.sort(_cell(own, row, segments, WIDTH)) for row in range(ROWS)])
        again = np.concatenate(([False], cells[1:] == cells[:-1]))
        # Two hits say as much as more of them.
        more = again & np.concatenate(([False], again[:-1]))
        return _packed(_chunk(table), cells[~more] >> np.uint64(32), _steps, cells=cells[~more].astype(np.uint32))

    def merge(table: pa.Table) -> pa.Table:
        own = [_from_steps(c.as_py()) for c in table["cells"]]
        cell, hits = np.unique(np.concatenate(own), return_counts=True)
        repeated = cell[hits > 1]
        found = [_steps(np.unique(c[_among(c, repeated)])) for c in own]
        return pa.table({"chunk": table["chunk"], "segment": table["segment"],
                         "cells": pa.array(found, pa.binary())})

    def list_windows(table: pa.Table, repeated: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            _from_steps(c.as_py()) + (np.uint64(s.as_py()) << np.uint64(32))
            for s, c in zip(repeated["segment"], repeated["cells"])]))
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for doc_id, own in _windows(table, window):
            for row in range(ROWS):
                own = own[_among(_cell(own, row, segments, WIDTH), cells)]
            hashes.append(own)
            owners.append(np.full(len(own), doc_id))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((owners, hashes, _segment(hashes, segments)))
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
        last = np.concatenate((first[1:], [len(hashes)])) - 1 if len(hashes) else order
        return _packed(_chunk(table), _segment(hashes[first], segments), np.ndarray.tobytes,
                       cells=hashes[first], first=owners[first], last=owners[last])

    def group(table: pa.Table) -> pa.Table:
        hashes, first, last = ([np.frombuffer(c.as_py(), kind) for c in table[name]] for name, kind in
                               (("cells", np.uint64), ("first", np.int64), ("last", np.int64)))
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        every = every[order]
        starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
        window_hash, smallest = every[starts], np.minimum.reduceat(np.concatenate(first)[order], starts)
        found = []
        for own, latest in zip(hashes, last):
            earliest = smallest[np.searchsorted(window_hash, own)]
            late = earliest < latest
            found.append((own[late].tobytes(), earliest[late].tobytes()))
        return pa.table({"chunk": table["chunk"], "cells": pa.array([f[0] for f in found], pa.binary()),
                         "first": pa.array([f[1] for f in found], pa.binary())})

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        hashes, first = (np.concatenate([np.zeros(0, kind)] + [np.frombuffer(c.as_py(), kind) for c in earlier[name]])
                         for name, kind in (("cells", np.uint64), ("first", np.int64)))
        order = np.argsort(hashes)
        hashes, first = hashes[order], first[order]
        rows = []
        for text, (doc_id, own) in zip(table["text"], _windows(table, window)):
            covered = np.flatnonzero(_among(own, hashes))
            covered = covered[first[np.searchsorted(hashes, own[covered])] < doc_id]
            rows.append(_without(text.as_py(), covered, window))
        n, removed, kept = zip(*rows)
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    packed = "chunk int, segment int, cells binary"
    own = texts.groupBy("chunk")
    repeated = own.applyInArrow(sketch, packed).groupBy("segment").applyInArrow(merge, packed)
    windows = own.cogroup(repeated.groupBy("chunk")).applyInArrow(
        list_windows, f"{packed}, first binary, last binary")
    earlier = windows.groupBy("segment").applyInArrow(group, "chunk int, cells binary, first binary")
    return own.cogroup(earlier.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def _windows(table: pa.Table, window: int) -> Iterator[tuple[int, np.ndarray]]:
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
        words = word_hashes((text.as_py() or "").encode("utf-8", "surrogatepass"))
        yield _LAST if doc_id is None else doc_id, ngrams(words, window)


def _segment(windows: np.ndarray, segments: int) -> np.ndarray:
    return (windows >> np.uint64(32)) % np.uint64(segments)


def _cell(windows: np.ndarray, row: int, segments: int, width: int) -> np.ndarray:
    """Row and segment of the sketch in the upper half, column in the lower half."""
    mixed = windows * np.uint64(pow(_MIX, row, 1 << 64))
    segment = _segment(mixed, segments) + np.uint64(row * segments)
    return (segment << np.uint64(32)) | ((mixed >> np.uint64(8)) % np.uint64(width))


def _steps(columns: np.ndarray) -> bytes:
    """Ascending columns as 16-bit steps from one to the next; a full step leads to no column of its own."""
    full, rest = np.divmod(np.diff(columns, prepend=columns.dtype.type(0)), _FULL_STEP)
    steps = np.full(len(columns) + int(full.sum()), _FULL_STEP, np.uint16)
    steps[np.cumsum(full + 1, dtype=np.int64) - 1] = rest
    return steps.tobytes()


def _from_steps(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint16)
    return np.cumsum(steps, dtype=np.uint32)[steps != _FULL_STEP]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _chunk(table: pa.Table) -> int:
    return table["chunk"][0].as_py()


def _packed(chunk: int, segments: np.ndarray, pack: Callable[[np.ndarray], bytes],
            **columns: np.ndarray) -> pa.Table:
    """One row per segment, whose values stand side by side in every column."""
    found, starts = np.unique(segments, return_index=True)
    ends = [*starts[1:], len(segments)]
    packed = {name: pa.array([pack(v[a:b]) for a, b in zip(starts, ends)], pa.binary())
              for name, v in columns.items()}
    return pa.table({"chunk": pa.array([chunk] * len(found), pa.int32()),
                     "segment": pa.array(found.astype(np.int32)), **packed})


def _without(text: str | None, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the words that no window from ``starts`` covers."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    covered = np.cumsum(edges)[:len(words)] > 0
    return len(words), int(covered.sum()), b" ".join(w for w, gone in zip(words, covered) if not gone)
