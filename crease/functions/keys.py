"""Column functions that normalise text keys for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(text) -> Column:
    """Trim spaces and lower-case (Unicode-aware), for team, city and venue matching."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(c))
