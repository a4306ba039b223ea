"""The live post feed: stream sources, and publishing posts as feed messages.

Every source yields the feed's columns: ``line`` (message text), ``arrival_ts``,
``source_partition`` and ``source_offset``. A message is seven comma-separated
fields with no quoting: id, post_type_id, parent_id, creation_date, tags,
title, accepted_answer_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.columns import feed_time, feed_time_text, single_line, split_fields
from tagwise.schemas import FEED_SCHEMA


def kafka_post_stream(spark: SparkSession, brokers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to one topic; the message value is the line, the key is ignored.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return feed_from_kafka_records(reader.load())


def feed_from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka records (key, value, topic, partition, offset, timestamp, ...) as feed rows."""
    return records.select(
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").cast("long").alias("source_offset"),
    )


def landed_feed_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed rows landing as Parquet files in ``folder``, picked up as they appear.

    ``folder`` may be a glob pattern that matches files, folders of files, or both.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_post_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Published message lines landing as text files, as a feed stream.

    Text files carry no delivery metadata, so the arrival time is the message's
    own creation time. The position is null; the live job numbers such rows within
    their batch, so equal lines stay apart.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder)
    return lines.select(
        F.col("value").alias("line"),
        feed_time(F.get(split_fields("value"), 3)).alias("arrival_ts"),
        F.lit(0).alias("source_partition"),
        F.lit(None).cast("long").alias("source_offset"),
    )


def publish_post_events(posts: DataFrame) -> DataFrame:
    """Posts as seven-field feed messages: (id, line).

    Questions and answers with a creation time are published, repeats kept.
    In every field each comma, CR and LF becomes a space, so a message always
    splits back into its fields; the tag list is joined by ';'.
    """
    rows = posts.filter(
        F.col("post_type_id").isin("1", "2") & F.col("creation_date").isNotNull()
    )
    fields = [
        single_line(F.col("id")),
        single_line(F.col("post_type_id")),
        single_line(F.col("parent_id")),
        feed_time_text("creation_date"),
        single_line(F.array_join("tag_list", ";")),
        single_line(F.col("title")),
        single_line(F.col("accepted_answer_id")),
    ]
    return rows.select("id", F.concat_ws(",", *fields).alias("line"))


def write_post_events(events: DataFrame, folder: str) -> None:
    """Write published messages as text files, one message per line."""
    events.select("line").write.mode("errorifexists").text(folder)


def send_post_events(events: DataFrame, brokers: str, topic: str) -> None:
    """Send published messages to a topic, keyed by post id. Needs the Kafka connector."""
    (
        events.select(F.col("id").alias("key"), F.col("line").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


# Reference SQL (DuckDB) over tables registered under their own names.
PUBLISH_POST_EVENTS_SQL = r"""
SELECT id, concat_ws(',',
    translate(id, ',' || chr(13) || chr(10), '   '),
    translate(post_type_id, ',' || chr(13) || chr(10), '   '),
    translate(parent_id, ',' || chr(13) || chr(10), '   '),
    strftime(creation_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'),
    translate(array_to_string(tag_list, ';'), ',' || chr(13) || chr(10), '   '),
    translate(title, ',' || chr(13) || chr(10), '   '),
    translate(coalesce(accepted_answer_id, ''), ',' || chr(13) || chr(10), '   ')) AS line
FROM posts WHERE post_type_id IN ('1', '2') AND creation_date IS NOT NULL
"""
