"""Rising tags of the busy feed, in several micro-batches, against SQL over the whole feed."""

import uuid

import duckdb
from helpers import data_dir
from pyspark.sql import functions as F

from tagwise.session import shared_root
from tagwise.sources import feed
from tagwise.streaming import live_job, rising


def test_stream_equals_sql(spark):
    path, root = f"{data_dir('sf0.1')}/busy_feed.parquet", f"{shared_root(spark)}/test-rising-{uuid.uuid4().hex}"
    rows = spark.read.parquet(path)
    start = rows.agg(F.min(F.unix_seconds("arrival_ts"))).first()[0]
    for i, (lo, hi) in enumerate([(0, 65), (65, 70), (70, 1 << 30)]):
        since = F.unix_seconds("arrival_ts") - start
        rows.where((since >= lo) & (since < hi)).coalesce(1).write.parquet(f"{root}/landed/part-{i}")
    source = feed.landed_feed_stream(spark, f"{root}/landed/*", max_files_per_trigger=1)
    live_job.run_until_caught_up([rising.run_rising_tags(source, f"{root}/out", {"availableNow": True})])
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW busy_feed AS FROM '{path}'")
    wanted = {(int(r[0].timestamp()), r[2]): r[3:] for r in con.sql(rising.RISING_TAGS_SQL).fetchall()}
    found = {(r.s, r["rank"]): (r.name, r["count"], r.usual, r.score) for r in
             rising.read_rising_tags(spark, f"{root}/out").withColumn("s", F.unix_seconds("window_start")).collect()}
    assert len({s for s, _ in wanted}) > 10 and found.keys() == wanted.keys()
    for key, (name, count, usual, score) in found.items():
        assert (name, count) == wanted[key][:2] and abs(usual - wanted[key][2]) < 1e-9 and abs(score - wanted[key][3]) < 1e-9


def test_burst_of_a_small_tag_comes_before_a_steady_large_one(spark):
    # Made-up counts: a large steady tag, and a small one that is suddenly asked about.
    windows = [(s, "large", 1000 + s % 3) for s in range(0, 800, 10)] + [(s, "small", 1) for s in range(0, 780, 10)] + [(780, "small", 25), (790, "small", 30)]
    frame = spark.createDataFrame(windows, "s long, name string, count long").select(
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + 20).alias("window_end"), "name", "count", F.lit(10).cast("long").alias("first_s"))
    last = rising.rising_tags(frame).where(F.unix_seconds("window_start") == 790).orderBy("rank").collect()
    assert last[0].name == "small" and last[0].score > 15
    assert all(r.score < 0.1 for r in last[1:])
