"""A typed posts table from the arriving feed, and hashtag trends by the day posts were written.

The feed delivers some posts again, at times weeks later. Which ids have been seen is kept in the
stream's state, so that a batch costs in proportion to its own lines and not to the whole table.
The state holds the first line of each id and never expires; for very many ids, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import body_hashtags
from quarry.functions.times import parse_posted_time
from quarry.plans.feed import valid_records
from quarry.streaming.jobs import DEFAULT_TRIGGER, batch_path, start_batches

#: A post counts in the trends if it arrives at most this long after it was written.
LATEST_ARRIVAL_HOURS = 168
#: Days that a trend looks at together.
TREND_DAYS = 7

def _field(record: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", kind)


def first_lines(feed: DataFrame) -> DataFrame:
    """``(id, line_id, arrived, line, body)`` of the first valid record of every id in the stream.

    Records whose id isn't a text are left out. Files of one batch count in the order of their
    arrival, then of their names. ``arrived`` is in microseconds.
    """
    file_arrived = F.col("file_arrived_at" if "file_arrived_at" in feed.columns else "arrived_at")
    record = F.try_parse_json("line")
    named = F.schema_of_variant(_field(record, "id", "variant")) == "STRING"
    line = F.struct(
        # The same for all lines of a batch, also when the batch is retried.
        F.current_timestamp().alias("batch"), file_arrived.alias("file_arrived"), "file_name", "line_id",
        F.unix_micros("arrived_at").alias("arrived"), "line", "body",
    )
    lines = valid_records(feed).where(named).select(_field(record, "id", "string").alias("id"), line.alias("first"))
    # Only the ids of the latest batch come out of this, among them those that earlier batches had.
    firsts = lines.groupBy("id").agg(F.min("first").alias("first"), F.max("first.batch").alias("latest"))
    return firsts.where("first.batch = latest").select("id", *(f"first.{c}" for c in ("line_id", "arrived", "line", "body")))


def typed_posts(lines: DataFrame) -> DataFrame:
    """The posts in the ``line`` and ``body`` columns, one column a field; missing fields are NULL
    and empty lists stay empty."""
    parsed = lines.withColumn("_record", F.try_parse_json("line"))
    record = F.col("_record")
    return parsed.select(
        "id",
        "line_id",
        parse_posted_time(_field(record, "postedTime", "string")).alias("posted_at"),
        _field(record, "actor.displayName", "string").alias("author"),
        _field(record, "actor.languages", "array<string>").alias("languages"),
        _field(record, "actor.friendsCount", "bigint").alias("friends"),
        _field(record, "generator.displayName", "string").alias("device"),
        _field(record, "object.twitter_lang", "string").alias("lang"),
        "body",
        _field(record, "twitter_entities.user_mentions", "array<struct<name:string>>")["name"].alias("mentions"),
        _field(record, "twitter_entities.hashtags", "array<struct<text:string>>")["text"].alias("hashtags"),
    )


def stream_posts(feed: DataFrame, out: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write every post of the feed once, from the first line that delivers it, as a Parquet table
    under ``out`` with one folder per batch. A retried batch replaces its folder."""

    def each(batch: DataFrame, batch_id: int) -> None:
        typed_posts(batch).write.mode("overwrite").parquet(batch_path(out, batch_id))

    return start_batches(first_lines(feed), each, checkpoint, trigger, "update")


def stream_tag_days(
    feed: DataFrame, out: str, checkpoint: str, hours: int = LATEST_ARRIVAL_HOURS, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Count the hashtags of every batch's new posts by the UTC day they were written.

    Posts without a readable time, and those that arrive before it or more than ``hours`` after it,
    don't count, so a day's figures are final once that time is over. Each batch adds its own
    ``(day, tag, count)`` rows under ``out``; :func:`tag_trends` sums them up.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        written = F.unix_micros(parse_posted_time(_field(F.try_parse_json("line"), "postedTime", "string")))
        posts = batch.select("body", "arrived", written.alias("written"))
        posts = posts.where((F.col("arrived") >= F.col("written")) & (F.col("arrived") - F.col("written") <= hours * 3_600_000_000))
        day = F.date_from_unix_date(F.floor(F.col("written") / 86_400_000_000).cast("int"))
        tags = posts.select(day.alias("day"), F.explode(body_hashtags("body")).alias("tag"))
        tags.groupBy("day", "tag").agg(F.count("*").alias("count")).write.mode("overwrite").parquet(batch_path(out, batch_id))

    return start_batches(first_lines(feed), each, checkpoint, trigger, "update")


def tag_trends(counts: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """``(day, tag, count, previous)``: each tag's uses in the ``days`` days that end with ``day``, and
    in as many days before those; one row for every day with any uses in the former."""
    daily = counts.groupBy("day", "tag").agg(F.sum("count").alias("n"))
    spread = daily.select("tag", "n", "day", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("later"))
    recent = F.when(F.col("later") < days, F.col("n"))
    before = F.when(F.col("later") >= days, F.col("n"))
    sums = spread.groupBy(F.date_add("day", F.col("later")).alias("day"), "tag").agg(F.sum(recent).alias("count"), F.coalesce(F.sum(before), F.lit(0)).alias("previous"))
    return sums.where("count > 0")
