"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.scratch import Scratch
from crease.llm.shingles import WHITESPACE


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``docs``.

    Texts are split at newlines.  A line's key is the line without the white
    space at its ends, A-Z lower-cased.  A key that at least ``min_docs`` rows
    contain loses all its lines everywhere; blank lines always stay.  The
    lines left keep their order and are joined by newlines in ``kept``.  A
    null or empty text is one empty line.  Rows that repeat an id or have a
    null id are processed like any other.  Other columns are ignored.

    Keys are compared by 64-bit hashes.  Each document sends a key once, and
    Spark adds up the counts before the shuffle, so a line found everywhere
    costs no more than others.
    """
    scratch = Scratch(docs.sparkSession, "repeated_lines")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    lines = texts.mapInArrow(_distinct_lines, "doc_id long, line long")
    frequent = scratch.save(lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
                            .where(F.col("docs") >= min_docs).select("line"))
    found = (lines.join(frequent, "line").groupBy(F.col("doc_id").alias("owner"))
             .agg(F.collect_set("line").alias("repeated")))
    return (texts.join(found, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
            .select("doc_id", "text", "repeated")
            .mapInArrow(_reassemble, "doc_id long, n_lines long, n_dropped long, kept string"))


def _split(text: str | None) -> tuple[list[bytes], list[int | None]]:
    """The lines of a text and the hash of each line's key, None for a blank line."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    keys = (line.strip(WHITESPACE).lower() for line in lines)
    return lines, [xxhash.xxh3_64_intdigest(k) - (1 << 63) if k else None for k in keys]


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = set(_split(text.as_py())[1]) - {None}
            keys.extend(own)
            ids.extend([doc_id] * len(own))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "line"])


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeated in zip(batch.column(1), batch.column(2)):
            lines, keys = _split(text.as_py())
            repeated = set(repeated.as_py() or ())
            kept = [line for line, key in zip(lines, keys) if key not in repeated]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
        n, dropped, kept = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                               pa.array(kept, pa.binary()).cast(pa.string())],
                              ["doc_id", "n_lines", "n_dropped", "kept"])
