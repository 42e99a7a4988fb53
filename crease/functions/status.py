"""Column functions that read a match's free-text status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result labels, as the dashboard shows them.
MATCH_TIED = "Match Tied"
NO_RESULT = "No Result"
ABANDONED = "Abandoned"
COMPLETED = "Completed"
LIVE = "Live"
STALE = "⚠️ LIVE STATUS OUTDATED"
SUPER_OVER_MARGIN = "Won the Super Over"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_ci(status: Column, text: str) -> Column:
    return F.lower(status).contains(text)


def super_over_winner(status) -> Column:
    """The run of ASCII letters and spaces just before the first
    " won the super over", trimmed; NULL when that run is empty."""
    s = _col(status)
    before = F.regexp_extract(s, r"(?is)^(.*?) won the super over", 1)
    run = F.trim(F.regexp_extract(before, r"([A-Za-z ]*)$", 1))
    return F.when(_contains_ci(s, " won the super over") & (run != ""), run)


def winner(status) -> Column:
    """Winning side named in the status.

    Text before the first " won by " (spaces required, any case), trimmed;
    otherwise the super-over winner; otherwise NULL.
    """
    s = _col(status)
    before = F.trim(F.regexp_extract(s, r"(?is)^(.*?) won by ", 1))
    return F.when(_contains_ci(s, " won by "), before).otherwise(super_over_winner(s))


def win_margin(status) -> Column:
    """From the first "won by" to the end in original case, or the super-over
    label, or NULL."""
    s = _col(status)
    return (F.when(_contains_ci(s, "won by"), F.regexp_extract(s, r"(?is)won by.*", 0))
            .when(_contains_ci(s, "won the super over"), F.lit(SUPER_OVER_MARGIN)))


def text_result(status) -> Column:
    """The result that the status text alone settles, first rule wins:
    tie or draw, no result, abandoned, won.  NULL when no rule applies."""
    s = _col(status)
    return (F.when(_contains_ci(s, "tie") | _contains_ci(s, "draw"), F.lit(MATCH_TIED))
            .when(_contains_ci(s, "no result") | _contains_ci(s, "no-result"), F.lit(NO_RESULT))
            .when(_contains_ci(s, "abandoned"), F.lit(ABANDONED))
            .when(_contains_ci(s, "won by") | _contains_ci(s, "won the super over"), F.lit(COMPLETED)))


def is_stale(match_date, matchended, as_of) -> Column:
    """Dated before ``as_of`` and not marked ended (false or NULL)."""
    return (_col(match_date) < _col(as_of)) & ~F.coalesce(_col(matchended), F.lit(False))


def result_type(status, matchended, match_date, as_of) -> Column:
    """Result label: the text rules, then the ended flag, then staleness, else Live.

    ``as_of`` is a Column (a date literal or a per-row day)."""
    ended = _col(matchended)
    return F.coalesce(
        text_result(status),
        F.when(ended, F.lit(COMPLETED))
        .when(is_stale(match_date, ended, as_of), F.lit(STALE))
        .otherwise(F.lit(LIVE)),
    )
