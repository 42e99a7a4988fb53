"""Readers and writers for the clean layer and the warehouse tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ("feed_polls", "match_batches", "score_batches", "base_matches", "base_scores")


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM (no Python workers
    are needed to read it, and the optimizer sees it as a local relation)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def table_path(root: str, name: str) -> str:
    """Location of a named table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def as_date(day) -> dt.date:
    """A date from a date or ISO text."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def read_batch(spark: SparkSession, path: str, day) -> DataFrame:
    """Rows of one ``batch_date`` from a clean-layer table.

    On a folder partitioned by ``batch_date`` this prunes to the day's folder;
    on a single file the filter is pushed into the Parquet scan.
    """
    return read_staged(spark, path).where(F.col("batch_date") == F.lit(as_date(day)))


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load only the ``.parquet`` files of a folder (other files are ignored)."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name, ignoring case and order.

    Extra columns are dropped, absent ones become NULL, and values are converted
    with ``try_cast`` so a bad value becomes NULL instead of failing the load.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def within_limits(limits: dict[str, int]):
    """Column that is true when every limited text column fits its length."""
    ok = F.lit(True)
    for name, limit in limits.items():
        ok = ok & F.coalesce(F.length(F.col(name)) <= limit, F.lit(True))
    return ok


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist."""
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a declared schema; no rows when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return literal_table(spark, [], schema)


def by_day(df: DataFrame, day_col: str = "batch_date") -> DataFrame:
    """Gather rows by day across as many tasks as the session shuffles into."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, day_col)


def write_batch(df: DataFrame, path: str, days: list[dt.date] = ()) -> None:
    """Write Snappy Parquet partitioned by ``batch_date``, replacing only the
    days present in ``df`` and leaving every other day's folder alone.

    Of ``days``, those that are stored but have no rows in ``df`` are emptied.

    Rows are first gathered by day so each day is written as one file by one
    task (a day of clean rows comes from one landed body, so it is small).
    The explicit partition count keeps adaptive execution from merging the
    days into a single writing task.
    """
    emptied = set(days) & stored_days(df.sparkSession, path)
    if emptied:
        emptied -= {r[0] for r in df.select("batch_date").distinct().collect()}
    for day in sorted(emptied):
        (df.drop("batch_date").limit(0).coalesce(1).write.mode("overwrite")
         .parquet(f"{path}/batch_date={day.isoformat()}"))
    (by_day(df).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy("batch_date")
     .parquet(path))


def stored_days(spark: SparkSession, path: str) -> set[dt.date]:
    """The days that have rows in a clean-layer table; none when it does not exist."""
    try:
        rows = read_staged(spark, path).select("batch_date").distinct().collect()
    except AnalysisException as err:
        if is_missing(err):
            return set()
        raise
    return {r[0] for r in rows}


@contextmanager
def create_table(spark: SparkSession, schema: T.StructType, limits: dict[str, int], path: str) -> Iterator[str]:
    """Create an empty Parquet table at ``path`` whose texts have declared lengths.

    Yields its name for ``insertInto``, which then refuses longer texts.  The
    name is gone afterwards; the files stay.
    """
    name = f"table_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` " + (f"VARCHAR({limits[f.name]})" if f.name in limits else f.dataType.simpleString())
                        for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
