"""Column -> Column functions: status parsing, scores, times and keys."""

from crease.functions.keys import normalize_key
from crease.functions.scoring import (innings_label, json_double, json_int, run_rate,
                                      score_runs, score_text)
from crease.functions.status import (ABANDONED, COMPLETED, LIVE, MATCH_TIED, NO_RESULT,
                                     STALE, SUPER_OVER_MARGIN, is_stale, result_type,
                                     super_over_winner, text_result, win_margin, winner)
from crease.functions.timefmt import (FEED_TIME_ZONE, local_date, local_time,
                                      local_timestamp, parse_iso_date, parse_iso_datetime)

__all__ = [
    "ABANDONED", "COMPLETED", "FEED_TIME_ZONE", "LIVE", "MATCH_TIED", "NO_RESULT", "STALE",
    "SUPER_OVER_MARGIN", "innings_label", "is_stale", "json_double", "json_int", "local_date",
    "local_time", "local_timestamp", "normalize_key", "parse_iso_date", "parse_iso_datetime",
    "result_type", "run_rate", "score_runs", "score_text", "super_over_winner", "text_result",
    "win_margin", "winner",
]
