"""Token counts of whole documents, however long.

Huge texts are encoded in overlapping chunks, so memory stays bounded, and the
chunks are spliced where the count is sure to equal that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts of more characters than this are encoded in chunks of this length.
CHUNK_CHARS = 50_000
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 500
#: A split of the text depends on so many characters behind it at most.
LOOKAHEAD_CHARS = 64


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer's .json file.  It is read once
    and sent to the tasks, so executors need not see the path.  Texts are
    encoded whole, without added special tokens, truncation or padding; a
    special token's string inside a text counts as the tokenizer has it by
    default.  ``n_bytes`` is the length in UTF-8.  A null text counts as
    empty, which has no tokens.  Rows with repeated or null ids are counted
    like any other.  Other columns are ignored.  An empty table gives no rows.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(definition)
        for batch in batches:
            found = [text_tokens(encoder, text.as_py() or "") for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def load(definition: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads, on one thread: Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_str(definition)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def text_tokens(encoder: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``.

    A tokenizer first splits a text into words, from left to right, and merges
    within words only.  Where a word starts in the whole text and also in a
    chunk, both go on alike from there, up to the last few characters of the
    chunk.  The first chunk starts right, so each word start that it shares
    with the next one, short of its own end, is a start in the whole text too,
    and the count may change over to the next chunk there.  Chunks that share
    none overlap more, until they do or the text ends.
    """
    if len(text) <= chunk:
        return len(encoder.encode_batch_fast([text], add_special_tokens=False)[0])
    total, start, stop, least = 0, 0, chunk + overlap, overlap
    starts, before = _word_starts(encoder, text, start, stop)
    while stop < len(text):
        following = stop - overlap
        next_starts, next_before = _word_starts(encoder, text, following, following + chunk + overlap)
        shared, here, there = np.intersect1d(starts[starts < stop - LOOKAHEAD_CHARS], next_starts,
                                             return_indices=True)
        if len(shared):
            total += before[here[0]]
            starts, before = next_starts[there[0]:], next_before[there[0]:] - next_before[there[0]]
            start, stop = int(shared[0]), following + chunk + overlap
            overlap = least
        else:
            overlap *= 2
            stop += overlap
            starts, before = _word_starts(encoder, text, start, stop)
    return total + int(before[-1])


def _word_starts(encoder: Tokenizer, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in the text between two places, and the tokens before each; last the end and all tokens."""
    found = encoder.encode(text[start:stop], add_special_tokens=False)
    words = np.array(found.word_ids, dtype=np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    places = np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0] + start
    return np.append(places, min(stop, len(text))), np.append(first, len(words))
