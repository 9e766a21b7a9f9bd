"""Reports over the landed topics: activity figures, the geocoder's backlog and the topics' bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json import has_answer
from eventide.functions.text import day_field, moment_field, trim_control
from eventide.operators import enrich
from eventide.operators.activity import activity_counts
from eventide.operators.ingest import parse_activity, parse_timed_values
from eventide.operators.summaries import Summary, summarize
from eventide.plans import inputs
from eventide.sources.collection import number_range


def _named(spark: SparkSession, tables: str, df: DataFrame) -> DataFrame:
    dim = inputs.table(spark, tables, "activity_dim")
    return enrich.lookup(df, dim, "aid", "aid", "name", "activity_name", order="id", default="")


def counts_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Events per activity name and event type; a renamed activity counts under its newest name."""
    named = _named(spark, tables, activity_counts(inputs.activity(spark, tables, "aid", "event_type")))
    return named.groupBy("activity_name", "event_type").agg(F.sum("count").alias("count"))


def daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Events, users and first-time users per day, activity and event type, over both activity topics.

    Events are first counted per user and day, so a busy activity is spread over its users.
    """
    columns = ["uid", "aid", "time", "event_type"]
    topics = [read(spark, tables, *columns).select(*columns) for read in (inputs.activity, inputs.geo_activity)]
    users = (
        topics[0]
        .unionByName(topics[1])
        .groupBy(day_field("time").alias("day"), "aid", "event_type", "uid")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("_first", F.min("day").over(Window.partitionBy("aid", "event_type", "uid")))
    )
    daily = users.groupBy("day", "aid", "event_type").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("day") == F.col("_first")).alias("new_users"),
    )
    return _named(spark, tables, daily).select(
        "day", "aid", "event_type", "activity_name", "events", "users", "new_users"
    )


def _seen_activity(record: tuple) -> tuple:
    """Number of events, and the first and the latest one with a time."""
    timed = (record.time, record.aid) if record.time else None
    return 1, timed, timed


def _both(a: tuple, b: tuple) -> tuple:
    firsts, lasts = ([s[i] for s in (a, b) if s[i]] for i in (1, 2))
    return a[0] + b[0], min(firsts, default=None), max(lasts, default=None)


#: Number of events, first and latest activity of a user.
ACTIVITY_SUMMARY = Summary(
    "events bigint, first_time string, first_aid string, last_time string, last_aid string",
    _seen_activity,
    _both,
    lambda s: (s[0], *(s[1] or (None, None)), *(s[2] or (None, None))),
)


def user_summaries(spark: SparkSession, tables: str, summary: Summary = ACTIVITY_SUMMARY) -> DataFrame:
    """One summary per user over both activity topics, by default of their events, first and latest activity.

    Another ``summary`` gets records with ``uid``, ``aid`` and ``time`` (text as in ISO 8601, NULL if it is no moment).
    """
    topics = [read(spark, tables, "uid", "aid", "time") for read in (inputs.activity, inputs.geo_activity)]
    time = F.when(moment_field("time").isNotNull(), trim_control("time")).alias("time")
    records = [t.select("uid", "aid", time) for t in topics]
    found = summarize(records[0].unionByName(records[1]), ["uid"], summary)
    times = [c for c in ("first_time", "last_time") if c in found.columns]
    return found.withColumns({c: moment_field(c) for c in times})


def hourly_load(spark: SparkSession, tables: str) -> DataFrame:
    """Events of the geo activity topic in every hour from its first to its last one, hours without any included."""
    hour = F.floor(F.unix_seconds(moment_field("time")) / 3600).alias("id")
    counted = inputs.geo_activity(spark, tables, "time").groupBy(hour).agg(F.count(F.lit(1)).alias("events")).where("id IS NOT NULL")
    counted = counted.persist()
    first, last = counted.agg(F.min("id"), F.max("id")).first()
    hours = number_range(spark, first, last) if first is not None else spark.range(0)
    return hours.join(counted, "id", "left").select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour"), F.coalesce("events", F.lit(0)).alias("events")
    )


def hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Events and users of each activity in each hour of the day, over both activity topics; quiet hours have 0."""
    hour = F.substring(trim_control("time"), 12, 2).cast("int")
    topics = [read(spark, tables, "uid", "aid", "time").select("uid", "aid", "time") for read in (inputs.activity, inputs.geo_activity)]
    timed = topics[0].unionByName(topics[1]).where(moment_field("time").isNotNull())
    # Counted per user first, so a busy activity is spread over its users.
    users = timed.groupBy("aid", hour.alias("hour"), "uid").agg(F.count(F.lit(1)).alias("n"))
    busy = users.groupBy("aid", "hour").agg(F.struct(F.sum("n").alias("events"), F.count(F.lit(1)).alias("users")).alias("f"))
    hours = busy.groupBy("aid").agg(F.map_from_entries(F.collect_list(F.struct("hour", "f"))).alias("busy"))
    every = hours.select("aid", "busy", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    figures = [F.coalesce(F.col("busy")[F.col("hour")][c], F.lit(0)).alias(c) for c in ("events", "users")]
    return every.select("aid", "hour", *figures)


def hourly_leaders(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` activities with the most events of each type in each hour of event time; ties at the last rank stay."""
    seconds = F.unix_seconds(moment_field("time"))
    events = (
        inputs.geo_activity(spark, tables, "aid", "time", "event_type")
        .select(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"), "event_type", "aid")
        .groupBy("hour", "event_type", "aid")
        .agg(F.count(F.lit(1)).alias("events"))
        .where("hour IS NOT NULL")
    )
    place = F.rank().over(Window.partitionBy("hour", "event_type").orderBy(F.desc("events")))
    return events.withColumn("rank", place).where(F.col("rank") <= k)


def unanswered_points(spark: SparkSession, tables: str) -> DataFrame:
    """Points of the geo topic without a usable geocoder response: waiting records, attempts and the last status."""
    points = inputs.geo_activity(spark, tables, "lng", "lat").groupBy("lng", "lat").agg(
        F.count(F.lit(1)).alias("records")
    )
    asked = inputs.table(spark, tables, "geo_responses").groupBy("lng", "lat").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(has_answer("status", "body")).alias("_answered"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"),
    )
    waiting = points.join(asked, ["lng", "lat"], "left").where("NOT coalesce(_answered, false)")
    return waiting.select("lng", "lat", "records", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def topic_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows per topic and partition, split into repeated, null, rejected and valid ones, and missing offsets."""
    topics = {
        "geo_activity_lines": ("value", lambda raw: parse_activity(raw, geo=True)),
        "activity_lines": ("value", parse_activity),
        "timed_lines": ("line", parse_timed_values),
    }
    parts = []
    for name, (text, parse) in topics.items():
        raw = inputs.table(spark, tables, name)
        empty = raw.where(F.col(text).isNull()).select("partition", "offset", F.lit(None).cast("boolean").alias("ok"))
        parts.append(parse(raw).checked.unionByName(empty).select(F.lit(name).alias("topic"), "*"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    records = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_and("ok").alias("ok")
    )
    n = F.count(F.lit(1))
    return records.groupBy("topic", "partition").agg(
        F.sum("copies").alias("landed"),
        (F.sum("copies") - n).alias("repeated"),
        F.count_if(F.col("ok").isNull()).alias("null_values"),
        F.count_if(~F.col("ok")).alias("rejected"),
        F.count_if("ok").alias("valid"),
        (F.max("offset") - F.min("offset") + 1 - n).alias("missing_offsets"),
    )
