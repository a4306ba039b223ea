"""Trending tags with bounded memory per window, for feeds with very many tags.

Each open window keeps a Misra-Gries summary of at most ``counters`` tags.
On every micro-batch the batch's exact (window, tag) counts are computed in
parallel, added to the stored summaries, and each window is cut back to
``counters`` tags by subtracting its (counters+1)-th largest count and
dropping what falls to zero or below. Summaries merged this way stay within
N / (counters + 1) of the true count from below, N being the questions the
window counted, and every tag above that share survives. The cut is a
per-window top-(counters+1), which Spark limits before and after the
shuffle, so a busy window never has to be held whole by one task.

The state is a small table versioned by batch id: a batch reads the newest
version before its own id and writes its own, so a retried batch recomputes
the same result. Questions older than the greatest creation time of earlier
batches minus the lateness are dropped, and a window is emitted once the
greatest creation time seen passes its end by the lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagwise.operators import live
from tagwise.plans import tables
from tagwise.streaming.live_job import WINDOWS_SCHEMA, batch_label, run_until_caught_up, writer_label

DEFAULT_COUNTERS = 100

STATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("name", T.StringType()), T.StructField("count", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampType())])


def _previous(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    versions = (int(d.split("=", 1)[1]) for d in tables.list_subdirs(spark, path) if d.startswith("version="))
    earlier = sorted((v for v in versions if v < batch_id), reverse=True)
    newest = tables.newest_committed(spark, path, [str(v) for v in earlier])
    if newest is None:
        return tables.empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{path}/version={newest}")


def reduce_summaries(counts: DataFrame, counters: int) -> DataFrame:
    """Cut each window to ``counters`` tags: subtract the next largest count, keep what stays positive."""
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("name"))
    top = counts.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= counters + 1)
    cut = top.filter(F.col("_r") == counters + 1).select(
        "window_start", F.col("count").alias("_cut")
    )
    return (
        top.filter(F.col("_r") <= counters)
        .join(cut, "window_start", "left")
        .select(
            "window_start", "window_end", "name",
            (F.col("count") - F.coalesce("_cut", F.lit(0))).alias("count"),
        )
        .filter(F.col("count") > 0)
    )


def approx_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    writer: str,
    written: tuple[list[str], list[str]],
    counters: int = DEFAULT_COUNTERS,
    window: str = live.WINDOW,
    slide: str = live.SLIDE,
    lateness_seconds: int = 10,
) -> None:
    """Fold one micro-batch of feed rows into the window summaries and emit finished windows.

    Times pass through the driver in microseconds, whatever its time zone.
    ``written`` lists the versions of state and clock that this run has written.
    """
    spark = batch.sparkSession
    state_path, clock_path, out_path = f"{root}/state", f"{root}/clock", f"{root}/windows"
    lateness = lateness_seconds * 1_000_000
    time = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
    events = live.question_events(live.decode_post_events(batch)).persist()
    try:
        before = _previous(spark, clock_path, batch_id, CLOCK_SCHEMA).select(F.unix_micros("max_event_time").alias("m")).first()
        seen = before["m"] if before else None
        counted = events if seen is None else events.filter(F.col("event_time") >= time(seen - lateness))
        newest = events.agg(F.unix_micros(F.max("event_time")).alias("m")).first()["m"]
        clock = max((t for t in (seen, newest) if t is not None), default=None)

        fresh = live.window_counts(counted, window, slide)
        state = _previous(spark, state_path, batch_id, STATE_SCHEMA)
        merged = (
            state.unionByName(fresh)
            .groupBy("window_start", "window_end", "name")
            .agg(F.sum("count").alias("count"))
        )
        summaries = reduce_summaries(merged, counters).persist()
        if clock is not None:
            done = F.col("window_end") <= time(clock - lateness)
            tables.write_batch(summaries.filter(done), out_path, batch_label(writer, batch_id))
            remaining = summaries.filter(~done)
        else:
            remaining = summaries
        tables.replace_again(remaining, state_path, written[0], version=str(batch_id))
        now = spark.range(1).select(time(clock).alias("max_event_time"))
        tables.replace_again(now, clock_path, written[1], version=str(batch_id))
        summaries.unpersist()
    finally:
        events.unpersist()


def run_approx_trending(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    checkpoint: str,
    counters: int = DEFAULT_COUNTERS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start bounded-memory trending on a feed stream; windows land under ``root/windows``."""
    writer, written = writer_label(checkpoint), ([], [])
    return (
        feed.writeStream.queryName(f"approx-trends-{writer}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: approx_batch(df, bid, root, writer, written, counters))
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_approx_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every window emitted so far with its estimated counts."""
    rows = tables.read_partitions(spark, f"{root}/windows", WINDOWS_SCHEMA)
    return rows.dropDuplicates(["window_start", "window_end", "name"])


def approx_trending_tags(spark: SparkSession, feed: DataFrame, root: str, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Run bounded-memory trending over a feed stream until caught up; return the emitted windows."""
    query = run_approx_trending(spark, feed, root, f"{root}/checkpoint", counters, {"availableNow": True})
    run_until_caught_up([query])
    return read_approx_windows(spark, root)
