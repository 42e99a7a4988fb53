"""A table published as immutable versions plus a commit log.

Each version is written to a new folder; it becomes current only when a row
naming it is appended to the log.  Readers therefore see the old version
until the new one is complete, a failed write leaves an unreferenced folder,
and a restarted job resumes from the last logged entry.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.sources.tables import literal_table

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("extra", T.StringType()),
])


class VersionedTable:
    """Versions of one table below ``root``; the log lives in ``root/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._cache: list[dict] | None = None

    def entries(self, refresh: bool = False) -> list[dict]:
        """All committed entries, oldest first (one small row per commit).

        The log is read once per object and extended by its own commits; pass
        ``refresh`` to see commits made by other writers.
        """
        if self._cache is None or refresh:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
                rows = []
            self._cache = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return list(self._cache)

    def latest(self) -> dict | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def read(self, entry: dict | None = None) -> DataFrame:
        """The current version (or the version of ``entry``)."""
        entry = entry or self.latest()
        if entry is None:
            raise FileNotFoundError(f"no committed version below {self.root}")
        return self.spark.read.parquet(entry["path"])

    def _append_log(self, entry: dict) -> dict:
        known = self.entries()
        row = literal_table(self.spark, [tuple(entry[f.name] for f in LOG_SCHEMA.fields)],
                            LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log_path)
        self._cache = known + [entry]
        return entry

    def adopt(self, path: str, last_day: dt.date | None = None, batch_id: int | None = None) -> dict:
        """Make an existing table folder the first version (no copy)."""
        if self.latest() is not None:
            return self.latest()
        return self._append_log({"version": 0, "path": path, "last_day": last_day,
                                 "batch_id": batch_id, "extra": None})

    def commit(self, df: DataFrame, last_day: dt.date | None = None, batch_id: int | None = None,
               extra: str | None = None) -> dict:
        """Write ``df`` as a new version and log it; returns the entry."""
        prev = self.latest()
        version = 0 if prev is None else prev["version"] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self._append_log({"version": version, "path": path, "last_day": last_day,
                                 "batch_id": batch_id, "extra": extra})

    def entry_before_batch(self, batch_id: int) -> dict | None:
        """The newest entry written before stream batch ``batch_id``."""
        older = [e for e in self.entries() if e["batch_id"] is None or e["batch_id"] < batch_id]
        return older[-1] if older else None

    def has_batch(self, batch_id: int) -> bool:
        return any(e["batch_id"] == batch_id for e in self.entries())


def days_after(df: DataFrame, last_day: dt.date | None, day_col: str = "batch_date") -> list[dt.date]:
    """Distinct days of ``df`` after ``last_day``, ascending (one small row per day)."""
    days = df.select(day_col).distinct()
    if last_day is not None:
        days = days.where(F.col(day_col) > F.lit(last_day))
    return sorted(r[0] for r in days.collect() if r[0] is not None)
