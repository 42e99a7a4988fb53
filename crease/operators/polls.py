"""Validation of raw feed polls: accept, or reject with the feed's reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.timefmt import local_date

DEFAULT_REASON = "Unknown feed error"
END_MARK = "end of poll body"


def _string_field(v: Column, path: str) -> Column:
    """The value at a path when it is a JSON string, else NULL."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def parse_body(body: Column) -> Column:
    """The body as first element of a JSON array that ends with a mark.

    The parser stops after one value; inside an array, anything behind the
    object shows.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{END_MARK}"]')))


def verdict_columns(body: Column, whole: Column) -> tuple[Column, Column]:
    """(accepted, reason) for a poll body and its :func:`parse_body`.

    Rejected: NULL body, text that is not one JSON object, top-level status
    exactly "failure", or a top-level "error" key (even a null one).  The
    reason is a non-empty string "reason", else a non-empty string "error",
    else the default.  Accepted polls have a NULL reason.
    """
    is_object = (F.coalesce(F.try_variant_get(whole, "$[1]", "string") == END_MARK, F.lit(False))
                 & body.rlike(r"^\s*\{"))
    failed = F.coalesce(F.try_variant_get(whole, "$[0].status", "string") == "failure", F.lit(False))
    has_error = F.variant_get(whole, "$[0].error", "variant").isNotNull()
    accepted = F.coalesce(is_object & ~failed & ~has_error, F.lit(False))
    reason = F.coalesce(F.nullif(_string_field(whole, "$[0].reason"), F.lit("")),
                        F.nullif(_string_field(whole, "$[0].error"), F.lit("")),
                        F.lit(DEFAULT_REASON))
    return accepted, F.when(~accepted, reason)


def classify_polls(polls: DataFrame, keep_body: bool = False) -> DataFrame:
    """Polls with batch_date (Asia/Kolkata day of polled_at), accepted and reason."""
    # JSON lets an object repeat a name; the last value counts, as in Spark's other JSON functions.
    polls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    accepted, reason = verdict_columns(F.col("body"), F.col("_parsed"))
    cols = ["poll_id", "polled_at"] + (["body"] if keep_body else [])
    # Parsed in a step of its own, so every field is read from one parse.
    parsed = polls.withColumn("_parsed", parse_body(F.col("body")))
    return parsed.select(*cols, local_date("polled_at").alias("batch_date"),
                         accepted.alias("accepted"), reason.alias("reason"))


def split_payloads(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted polls with their body, rejected polls with their reason)."""
    classified = classify_polls(polls, keep_body=True)
    accepted = classified.where("accepted").select("poll_id", "polled_at", "batch_date", "body")
    rejected = classified.where(~F.col("accepted")).select("poll_id", "polled_at", "reason")
    return accepted, rejected


def landed_winners(verdicts: DataFrame) -> DataFrame:
    """Per batch_date, the accepted poll with the greatest polled_at (ties to the
    greater poll_id).  Rejected polls never take part."""
    acc = verdicts.where("accepted")
    best = F.max_by(F.struct("poll_id", "polled_at"), F.struct("polled_at", "poll_id"))
    return (acc.groupBy("batch_date").agg(best.alias("w"))
            .select("batch_date", "w.poll_id", "w.polled_at"))
