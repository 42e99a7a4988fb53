"""Data-quality assertions and the report that gates a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a run's data-quality report has a failing rule."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of NULLs per column."""
    return df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])


def quality_report(df: DataFrame, unique: list[str], not_null: list[str]) -> DataFrame:
    """Failure count per rule as (rule, column_name, failures, passed).

    ``unique`` counts non-null values that occur more than once; ``not_null``
    counts NULL rows.  All not-null rules come from one aggregation pass.
    """
    parts = []
    for c in unique:
        dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
                                F.col("failures")))
    if not_null:
        nulls = check_not_null(df, not_null)
        stacked = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures"))
            for c in not_null])).alias("r"))
        parts.append(stacked.select(F.lit("not_null").alias("rule"), "r.column_name",
                                    "r.failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def enforce(report: DataFrame) -> None:
    """Raise QualityGateError when any rule of a (small) report failed."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['rule']}({r['column_name']})={r['failures']}" for r in failed)
        raise QualityGateError(f"data-quality rules failed: {detail}")
