"""Column functions for innings scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INNINGS_LABELS = ["1st Innings", "2nd Innings", "3rd Innings", "4th Innings"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_text(runs, wickets) -> Column:
    """"runs/wickets"; NULL when either is NULL."""
    return F.concat(_col(runs).cast("string"), F.lit("/"), _col(wickets).cast("string"))


def run_rate(runs, overs) -> Column:
    """Runs per over to two places, half-up on the exact decimal quotient.

    Overs are divided as plain numbers (18.3 stays 18.3).  NULL unless overs > 0.
    The double is read through its shortest decimal form, so 18.3 is exactly 18.3.
    Overs too large or too small for that form are divided as doubles.
    """
    r = _col(runs).cast("decimal(12,0)")
    o = _col(overs).try_cast("decimal(20,8)")
    exact = F.round(F.try_divide(r, o), 2).cast("double")
    return F.when(_col(overs) > 0, F.coalesce(exact, F.round(F.try_divide(_col(runs).cast("double"), _col(overs)), 2)))


def score_runs(score) -> Column:
    """Leading digits of a score text as an integer, else NULL."""
    return F.regexp_extract(_col(score), r"^[0-9]+", 0).try_cast("int")


def innings_label(order) -> Column:
    """"1st Innings" .. "4th Innings" for orders 1 to 4, else NULL."""
    o = _col(order)
    expr = None
    for i, label in enumerate(INNINGS_LABELS, start=1):
        expr = F.when(o == i, F.lit(label)) if expr is None else expr.when(o == i, F.lit(label))
    return expr


def _json_number(text) -> Column:
    """The double that a text spells in JSON's number syntax, else NULL."""
    return F.when(_col(text).rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
                  _col(text).try_cast("double"))


def json_int(text) -> Column:
    """A JSON number sent as number or numeric text, as INT when integral."""
    d = _json_number(text)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) <= 2147483647) & (d == F.floor(d))
    return F.when(ok, d.cast("int"))


def json_double(text) -> Column:
    """A JSON number sent as number or numeric text, as DOUBLE."""
    d = _json_number(text)
    return F.when(F.abs(d) < float("inf"), d)
