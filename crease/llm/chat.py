"""Conversations as training text, with the spans a model is trained on.

The chat template is a black box: a function from turns to text.  It is called
on every prefix of a conversation.  What a longer prefix adds is the span of
its last turn, and a template that changes earlier text is found out because
the shorter output is no longer a prefix of the longer one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

END = "</turn>"
_HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
_SPANS = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("loss", pa.bool_())]))


def escape(text: str) -> str:
    """Break up every control string of :func:`plain_template` with a backslash."""
    text = text.replace("\\", "\\\\").replace(END, "<\\/turn>")
    return re.sub("(?<=#)#", r"\\#", text) if "##" in text else text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def plain_template(turns: list[Turn]) -> str:
    """``### role: text</turn>`` and a newline per turn; the texts cannot imitate the marks."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`plain_template` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        end = formatted.index(END, header.end())
        turns.append((unescape(header[1]), unescape(formatted[header.end():end])))
        at = end + len(END) + 1
    return turns


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], int | None]:
    """Formatted text, the span of each turn's own text, and the first turn that rewrites history.

    Two one-letter texts in place of the turn's own differ exactly where the
    text begins; what follows the letter is the template's again.  A turn whose
    text the template leaves out gets an empty span.  After a rewrite no span
    is certain, and none is returned.
    """
    before, spans = "", []
    for n, (role, _) in enumerate(turns, 1):
        after = template(turns[:n])
        one, other = (template([*turns[:n - 1], (role, letter)]) for letter in "xy")
        if not all(t.startswith(before) for t in (after, one, other)):
            return template(turns), [], n - 1
        start = next((i for i in range(len(before), len(one)) if one[i] != other[i]), None)
        if start is None:
            start, one = len(after), after + " "
        spans.append((start, len(after) - (len(one) - start - 1)))
        before = after
    return before, spans, None


def format_conversations(rows: DataFrame, template: Template = plain_template, trained: str = "assistant",
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``conv_id, formatted, spans, rewritten_at``, one row per conversation.

    ``spans`` has the role and the place of every turn's text in ``formatted``
    (in code points, end excluded) and whether a model is trained on it, which
    holds for the role ``trained``.  ``rewritten_at`` is the first turn,
    counted from 0, at which the template changed earlier text; it is null for
    a stable template, and ``spans`` is empty otherwise.

    Turns are put in the order of ``turn``, then role and text; repeated rows
    stay.  Null roles and texts count as empty, null turns come first, and rows
    without a conversation id form a conversation of their own.  Other columns
    are ignored.  A conversation has to fit into one row, as its text does.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))))
    whole = rows.groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(turns.alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, rewritten = [], [], []
            for own in batch.column(1):
                own = [(t["role"], t["text"]) for t in own.as_py()]
                text, places, at = locate_turns(own, template)
                texts.append(text)
                rewritten.append(at)
                spans.append([{"role": role, "start": a, "end": b, "loss": role == trained}
                              for (role, _), (a, b) in zip(own, places)])
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(spans, _SPANS),
                                   pa.array(rewritten, pa.int32())],
                                  ["conv_id", "formatted", "spans", "rewritten_at"])

    return whole.mapInArrow(write, "conv_id long, formatted string, "
                            "spans array<struct<role:string,start:bigint,end:bigint,loss:boolean>>, rewritten_at int")
