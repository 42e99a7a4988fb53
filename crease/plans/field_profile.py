"""Which fields and JSON types the raw feed really sends, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.polls import classify_polls, parse_body
from crease.session import cut_lineage
from crease.sources.tables import scan_table

#: Types of variants, and what JSON calls them; all other types are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _kind(value: Column) -> Column:
    """The type of a variant without what it contains."""
    return F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)


def _json_type(kind: Column) -> Column:
    out = F.lit("number")
    for name, json_name in JSON_TYPES.items():
        out = F.when(kind == name, json_name).otherwise(out)
    return out


def _elements(value: Column, path: str) -> Column:
    """The elements of an array, as variants; none for any other value."""
    return F.coalesce(F.try_variant_get(value, path, "array<variant>"), F.array().cast("array<variant>"))


def _level(objects: Column, level: str) -> Column:
    """Name, field by field, what each object of an array has; values that are no objects have no fields at all."""
    return F.transform(objects, lambda o: F.struct(F.lit(level).alias("level"),
                                                   F.try_variant_get(o, "$", "map<string,variant>").alias("fields")))


def field_profile(polls: DataFrame) -> DataFrame:
    """Objects per level, field and JSON type over all accepted polls, with the first and last day.

    Levels are the poll's body, the matches in its ``data`` and the innings in
    their ``score``.  No schema is declared: whatever the feed sends is walked,
    each body once.  Objects are counted per day at once, so only these counts
    are shuffled.  An object that lacks a field counts as ``absent`` for it.
    """
    accepted = classify_polls(polls, keep_body=True).where("accepted")
    body = F.variant_get(parse_body(F.col("body")), "$[0]", "variant")
    parts = accepted.select("batch_date", body.alias("body")).withColumn("matches", _elements(F.col("body"), "$.data"))
    is_object = lambda o: F.try_variant_get(o, "$", "map<string,variant>").isNotNull()
    innings = F.flatten(F.transform(F.filter("matches", is_object), lambda m: _elements(m, "$.score")))
    objects = parts.select("batch_date", F.inline(F.concat(
        _level(F.array("body"), "poll"), _level(F.col("matches"), "match"), _level(innings, "innings")))).where("fields IS NOT NULL")
    named = F.transform(F.map_entries("fields"), lambda f: F.struct(f["key"].alias("field"), _kind(f["value"]).alias("kind")))
    # One more entry without a name counts the object itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("kind")))
    daily = cut_lineage(objects.select("level", "batch_date", F.inline(F.concat(named, itself)))
                        .groupBy("level", "batch_date", "field", "kind").agg(F.count(F.lit(1)).alias("objects")))
    present = daily.where("field IS NOT NULL").select("level", "batch_date", "field", _json_type(F.col("kind")).alias("json_type"), "objects")
    days = daily.where("field IS NULL").select("level", "batch_date", F.col("objects").alias("total"))
    held = present.groupBy("level", "batch_date", "field").agg(F.sum("objects").alias("held"))
    absent = (present.select("level", "field").distinct().join(days, "level").join(held, ["level", "batch_date", "field"], "left")
              .select("level", "batch_date", "field", F.lit("absent").alias("json_type"),
                      (F.col("total") - F.coalesce("held", F.lit(0))).alias("objects")).where("objects > 0"))
    return (present.unionByName(absent).groupBy("level", "field", "json_type")
            .agg(F.sum("objects").alias("objects"), F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day")))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the fields of all accepted polls."""
    return field_profile(scan_table(spark, root, "feed_polls"))
