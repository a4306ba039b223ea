"""Tags asked about far more than usual right now.

The stream counts questions per tag in sliding windows and emits each window once.
What is usual for a tag is its rate over the ten minutes before a window. Windows
that follow each other without a gap tile that time, so it is a sum over windows
emitted before. Only those of the last ten minutes are kept from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.operators import live
from tagwise.plans import tables
from tagwise.streaming import live_job

SLIDE_S, WINDOW_S, PAST_S = 10, 20, 600
TOP = 10
SEEN_SCHEMA = T.StructType([*live_job.WINDOWS_SCHEMA, T.StructField("first_s", T.LongType())])
RISING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("count", T.LongType()), T.StructField("usual", T.DoubleType()), T.StructField("score", T.DoubleType()),
])


def rising_tags(windows: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` tags of each window by how far their count exceeds the usual one.

    ``windows`` has the counts (window_start, window_end, name, count) and
    ``first_s``, the second in which counting began. A window's past lasts from
    ten minutes before it, or the first second if that is later, to its start;
    windows without a past have no rows. The score is the excess over the usual
    count, divided by the square root of that count and one. Ties go to the later name.
    """
    start = F.unix_seconds("window_start")
    # Every second window tiles the past without overlap.
    past = Window.partitionBy("name", start % WINDOW_S).orderBy(start).rangeBetween(-PAST_S, -1)
    length = F.least(F.lit(PAST_S), start - F.col("first_s"))
    counted = windows.withColumn("past", F.coalesce(F.sum("count").over(past), F.lit(0))).where(length > 0)
    usual = counted.withColumn("usual", F.col("past") * WINDOW_S / length)
    scored = usual.withColumn("score", (F.col("count") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).where(F.col("score") > 0)
    order = Window.partitionBy("window_start").orderBy(F.desc("score"), F.desc("name"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(*RISING_SCHEMA.names)


def rising_batch(emitted: DataFrame, batch_id: int, root: str, top: int, written: list[str]) -> None:
    """Rank the windows that a batch emits, and keep what later ones need of the past.

    A retried batch starts from what the batch before it has left.
    """
    spark, label = emitted.sparkSession, f"{batch_id:012d}"
    emitted.write.mode("overwrite").parquet(f"{root}/emitted/version={label}")
    new = spark.read.schema(live_job.WINDOWS_SCHEMA).parquet(f"{root}/emitted/version={label}")
    span = new.agg(F.min(F.unix_seconds("window_start")).alias("least"), F.max(F.unix_seconds("window_start")).alias("greatest")).first()
    if span.least is not None:
        versions = sorted((d.partition("=")[2] for d in tables.list_subdirs(spark, f"{root}/seen")), reverse=True)
        before = tables.newest_committed(spark, f"{root}/seen", [v for v in versions if v < label])
        seen = tables.empty_frame(spark, SEEN_SCHEMA) if before is None else spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/seen/version={before}")
        known = seen.agg(F.min("first_s").alias("first_s")).first().first_s
        # The first question lies in the second half of the first window.
        first = span.least + SLIDE_S if known is None else known
        both = seen.unionByName(new.withColumn("first_s", F.lit(first).cast("long")))
        ranked = rising_tags(both, top).where(F.unix_seconds("window_start") >= span.least)
        tables.write_batch(ranked.join(new.select("window_start").distinct(), "window_start", "left_semi").select(*RISING_SCHEMA.names), f"{root}/rising", label)
        tables.replace_again(both.where(F.unix_seconds("window_start") > span.greatest - PAST_S - WINDOW_S), f"{root}/seen", written, label)
    tables.remove(spark, f"{root}/emitted/version={label}")


def run_rising_tags(feed: DataFrame, root: str, trigger: dict | None = None, top: int = TOP):
    """Start the stream that keeps the rising tags under ``root`` current, by arrival time; returns its query."""
    windows = live_job.trending_stream(live.decode_post_events(feed), f"{WINDOW_S} seconds", f"{SLIDE_S} seconds", time_col="arrival_ts")
    written: list[str] = []
    return (
        windows.writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: rising_batch(df, batch_id, root, top, written))
        .trigger(**(trigger or {"processingTime": "5 seconds"})).start()
    )


def read_rising_tags(spark: SparkSession, root: str) -> DataFrame:
    """The rising tags of every window so far."""
    return tables.read_batches(spark, f"{root}/rising", RISING_SCHEMA)


# Reference SQL (DuckDB): the same from the definition, slice by slice of ten seconds.
RISING_TAGS_SQL = f"""
WITH d AS ({live.DECODE_SQL.replace("post_feed", "busy_feed")}),
q AS (SELECT epoch_us(arrival_ts) AS t, (epoch_us(arrival_ts) // 10000000) * 10 AS s, tags AS name FROM d WHERE is_valid AND post_type_id = '1'),
lim AS (SELECT min(s) AS f, max(t) - 10000000 AS hi FROM q),
c AS (SELECT s, name, count(*) AS n FROM q GROUP BY ALL),
w AS (SELECT s, name, sum(n) AS count FROM (SELECT s, name, n FROM c UNION ALL SELECT s - 10, name, n FROM c) GROUP BY ALL),
k AS (SELECT w.*, least(600, w.s - f) AS d FROM w, lim WHERE w.s > f AND (w.s + 20) * 1000000 <= hi),
p AS (SELECT k.s, k.name, any_value(k.count) AS count, coalesce(sum(c.n), 0) * 20.0::DOUBLE / any_value(k.d) AS usual
      FROM k LEFT JOIN c ON c.name = k.name AND c.s >= k.s - k.d AND c.s < k.s GROUP BY k.s, k.name),
r AS (SELECT *, (count - usual) / sqrt(usual + 1) AS score FROM p),
o AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY score DESC, name DESC) AS rank FROM r WHERE score > 0)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 20) AS window_end, rank::INT AS rank, name, count::BIGINT AS count, usual, score
FROM o WHERE rank <= 10
"""
