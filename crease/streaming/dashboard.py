"""The dashboard counts after every poll, kept current from what each poll changes.

A match counts from the poll that lists it to the poll that replaces its row,
and a live one only until the feed's day has passed its date.  Each of these
moments adds to a count or takes from it, so a group of polls costs as much as
the matches that it lists or makes stale, and the counts after each poll are
running sums.  Cities, venues and formats count while some match has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease import functions as cf
from crease.operators import flatten
from crease.operators.merge import upsert_checked
from crease.operators.ordered import prior_max, running_sums
from crease.operators.versions import VersionedTable
from crease.plans.history import DISTINCT_MEASURES, MEASURES
from crease.session import cut_lineage
from crease.sources.tables import literal_table, read_if_there
from crease.streaming.polls import accepted_polls, run_stream

#: Stands for everything before a group of polls; poll ids are greater.
BEFORE = -(1 << 62)

#: A match's current row; the first four columns order its rows, the greatest is current.
CURRENT_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("undated", T.BooleanType()),
    T.StructField("fetch_date", T.DateType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("match_date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in DISTINCT_MEASURES.values()],
])
ROW = CURRENT_SCHEMA.names[1:]
SERIES_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampNTZType()), T.StructField("as_of", T.DateType()),
    *[T.StructField(m, T.LongType()) for m in MEASURES], T.StructField("batch_id", T.LongType())])


def listed_rows(accepted: DataFrame) -> DataFrame:
    """The best row of each match in each poll.  ``outcome`` names the count of a
    settled match and is NULL while only the date tells whether it is live."""
    keys = ["poll_id", "_elem"]
    rows = flatten.project_matches(flatten.explode_matches(flatten.parse_payloads(accepted, ["poll_id"]), ["poll_id"]), keys)
    result = F.coalesce(cf.text_result("status"), F.when(F.col("matchended"), F.lit(cf.COMPLETED)))
    outcome = (F.when(result.isin(cf.COMPLETED, cf.MATCH_TIED), "completed_matches")
               .when(result == cf.ABANDONED, "abandoned_matches").when(result == cf.NO_RESULT, "no_result_matches"))
    full = rows.select("match_id", F.col("fetch_date").isNull().alias("undated"), "fetch_date", "poll_id",
                       (-F.col("_elem")).alias("position"), outcome.alias("outcome"),
                       cf.local_date("datetimegmt").alias("match_date"), *DISTINCT_MEASURES.values())
    return full.groupBy("match_id", F.col("poll_id").alias("at")).agg(F.max(F.struct(*ROW)).alias("row"))


def _change(at: Column, measure: Column, sign: int, value: Column | None = None) -> Column:
    return F.struct(at.alias("poll_id"), measure.alias("measure"), F.lit(sign).alias("delta"),
                    (F.lit(None).cast("string") if value is None else value).alias("value"))


def count_changes(versions: DataFrame, stale_at: Column) -> DataFrame:
    """(poll_id, measure, delta, value) for rows that are current from poll ``start`` until poll ``end``."""
    start, end, outcome = F.col("start"), F.col("end"), F.col("row.outcome")
    new, gone = start > BEFORE, end.isNotNull()
    live = outcome.isNull() & F.coalesce(stale_at > start, F.lit(True))
    live_end = F.least(end, stale_at)
    changes = [F.when(new & live, _change(start, F.lit("live_matches"), 1)),
               F.when(live & live_end.isNotNull(), _change(live_end, F.lit("live_matches"), -1))]
    counted = [(F.lit("total_matches"), F.lit(True), None), (outcome, outcome.isNotNull(), None)]
    counted += [(F.lit(m), F.col(f"row.{c}").isNotNull(), F.col(f"row.{c}")) for m, c in DISTINCT_MEASURES.items()]
    for measure, holds, value in counted:
        changes += [F.when(new & holds, _change(start, measure, 1, value)), F.when(gone & holds, _change(end, measure, -1, value))]
    return versions.select(F.inline(F.filter(F.array(*changes), lambda c: c.isNotNull())))


def after_each_poll(batch: DataFrame, current: DataFrame, last: dict) -> tuple[DataFrame, DataFrame]:
    """The dashboard after each accepted poll of ``batch``, and the rows of the matches it lists.

    ``current`` has the row of every match before the batch and ``last`` the
    dashboard as it was then (empty before the first poll).
    """
    accepted = accepted_polls(batch)
    days = prior_max(cut_lineage(accepted.select("poll_id", "polled_at", "batch_date")), "poll_id", "batch_date", "_prior")
    before = F.lit(last.get("as_of")).cast("date")
    polls = cut_lineage(days.select("poll_id", "polled_at", F.greatest("batch_date", "_prior", before).alias("as_of")))
    first_of_day = polls.groupBy("as_of").agg(F.min("poll_id").alias("poll_id"))
    steps = first_of_day.agg(F.sort_array(F.collect_list(F.struct("as_of", "poll_id")))).first()[0]
    if not steps:
        return polls.select("*", *[F.lit(None).cast("long").alias(m) for m in MEASURES]), current.limit(0)
    known = ([(last["as_of"], BEFORE)] if last else []) + [tuple(s) for s in steps]
    steps = F.array(*[F.struct(F.lit(day).alias("as_of"), F.lit(at).cast("long").alias("poll_id")) for day, at in known])
    stale_at = F.get(F.filter(steps, lambda s: s["as_of"] > F.col("row.match_date")), F.lit(0))["poll_id"]

    listed = cut_lineage(listed_rows(accepted))
    ids = listed.select("match_id").distinct().withColumn("listed", F.lit(True))
    turns = F.col("outcome").isNull() & (F.col("match_date") >= before) & (F.col("match_date") < F.lit(known[-1][0]))
    affected = current.join(ids, "match_id", "left").where(F.col("listed") | turns)
    rows = listed.unionByName(affected.select("match_id", F.lit(BEFORE).alias("at"), F.struct(*ROW).alias("row")))
    order = Window.partitionBy("match_id").orderBy("at")
    versions = cut_lineage(rows.select("match_id", F.col("at").alias("start"), F.lead("at").over(order).alias("end"),
                                       F.max("row").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("row")))

    changes = count_changes(versions, stale_at).groupBy("measure", "value", "poll_id").agg(F.sum("delta").alias("delta"))
    held = (current.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"))
                                              for m, c in DISTINCT_MEASURES.items()])))
            .where("value IS NOT NULL").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("held")))
    so_far = Window.partitionBy("measure", "value").orderBy("poll_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.coalesce("held", F.lit(0)) + F.sum("delta").over(so_far)
    there = lambda n: F.when(n > 0, 1).otherwise(0)
    delta = F.when(F.col("value").isNull(), F.col("delta")).otherwise(there(after) - there(after - F.col("delta")))
    per_poll = (changes.join(held, ["measure", "value"], "left").select("poll_id", "measure", delta.alias("delta"))
                .groupBy("poll_id").pivot("measure", MEASURES).agg(F.sum("delta")))
    sums = running_sums(cut_lineage(polls.join(per_poll, "poll_id", "left").fillna(0, MEASURES)), "poll_id", MEASURES)
    series = sums.select("poll_id", "polled_at", "as_of", *[(F.col(m) + last.get(m, 0)).cast("long").alias(m) for m in MEASURES])
    return series, versions.where(F.col("end").isNull()).select("match_id", "row.*")


def read_series(spark: SparkSession, table: str) -> DataFrame:
    """The counts written so far; none when there is no table yet."""
    return read_if_there(spark, table, SERIES_SCHEMA)


def stream_dashboard_series(polls: DataFrame, current: VersionedTable, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append the dashboard after each arriving poll to ``table`` and keep the current row of every match.

    A micro-batch writes a folder of its own and then commits the rows, both
    from what earlier ones left, so repeating it after a stop changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if current.has_batch(batch_id):
            return
        spark = batch.sparkSession
        entry = current.entry_before_batch(batch_id)
        rows = literal_table(spark, [], CURRENT_SCHEMA) if entry is None else current.read(entry)
        written = read_series(spark, table).where(F.col("batch_id") < batch_id)
        last = written.agg(F.max_by(F.struct("as_of", *MEASURES), "poll_id")).first()[0]
        series, changed = after_each_poll(batch, rows, last.asDict() if last else {})
        series.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        current.commit(upsert_checked(rows, changed, ["match_id"]), batch_id=batch_id)

    return run_stream(polls.writeStream.foreachBatch(apply), checkpoint, available_now)
