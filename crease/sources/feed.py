"""Readers for landed feed payloads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.schemas import PAYLOAD_SCHEMA
from crease.sources.tables import is_missing, literal_table

LANDED_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField("batch_date", T.DateType())])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload documents (one JSON object per file) with a declared schema.

    A missing folder gives no rows, so a day without a landed file is a no-op.
    """
    try:
        return spark.read.schema(LANDED_SCHEMA).option("multiLine", True).json(path)
    except AnalysisException as err:
        if is_missing(err):
            return literal_table(spark, [], LANDED_SCHEMA)
        raise
