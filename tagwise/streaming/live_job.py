"""The live job: one feed stream keeping the archive, routing, indexes, rejects and trends current.

Two streaming queries share the source, each with its own checkpoint:

* ``records`` decodes each micro-batch once (persisted) and, in
  ``foreachBatch``, appends rejects, upserts the day archive, upserts routed
  questions by hour and only then the hour index. Every write is a partition
  named after the batch, replaced on retry, so a restart from the checkpoint
  neither loses nor doubles rows.
* ``trends`` counts questions per tag over sliding event-time windows with a
  watermark, in append mode, so each window is emitted once when the
  watermark passes it; each emitting batch records the windows and replaces
  the trending snapshot.

Experts are computed once for each checkpoint and written as a table, so every
batch, also after a restart, joins against the same list. A newer list can be
published while the job runs (``publish_experts``). Routed questions are stored
with the ids of their lists, and readers put in the names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagwise.operators import live
from tagwise.plans import tables
from tagwise.plans.upkeep import Upkeep
from tagwise.schemas import PERIOD_INDEX_SCHEMA
from tagwise.streaming.expert_versions import ExpertVersions, list_id

S, TS = T.StringType(), T.TimestampType()

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("group_day", S), T.StructField("id", S), T.StructField("creation_date", TS),
    T.StructField("post_type_id", S), T.StructField("accepted_answer_id", S),
    T.StructField("parent_id", S), T.StructField("title", S), T.StructField("tags", S),
    T.StructField("arrival_ts", TS), T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
])
ROUTED_SCHEMA = T.StructType([
    T.StructField("group_hour", S), T.StructField("id", S), T.StructField("creation_date", TS),
    T.StructField("title", S), T.StructField("tags", S), T.StructField("list_ids", T.ArrayType(S)),
])
LISTS_SCHEMA = T.StructType([
    T.StructField("tag", S), T.StructField("names", T.ArrayType(S)), T.StructField("writer", S), T.StructField("version", S),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType()),
    T.StructField("arrival_ts", TS), T.StructField("raw", S),
])
WINDOWS_SCHEMA = T.StructType([
    T.StructField("window_start", TS), T.StructField("window_end", TS),
    T.StructField("name", S), T.StructField("count", T.LongType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("rundate", TS), T.StructField("name", S), T.StructField("count", T.LongType()),
])


@dataclass(frozen=True)
class LiveTables:
    """Where the live job keeps its tables, under one root folder."""

    root: str

    @property
    def experts(self) -> str:
        return f"{self.root}/expert_lists"

    @property
    def archive(self) -> str:
        return f"{self.root}/live_posts_by_day"

    @property
    def routed(self) -> str:
        return f"{self.root}/live_posts_experts_by_hour"

    @property
    def period_index(self) -> str:
        return f"{self.root}/posts_data"

    @property
    def rejects(self) -> str:
        return f"{self.root}/live_rejects"

    @property
    def windows(self) -> str:
        return f"{self.root}/trending_windows"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/live_tag_counts"


def writer_label(checkpoint: str) -> str:
    """A label fixed by the checkpoint: batch ids restart with a new checkpoint, so must it."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def batch_label(writer: str, batch_id: int) -> str:
    return f"{writer}-{batch_id:012d}"


def save_expert_lists(spark: SparkSession, experts: DataFrame, out: LiveTables, writer: str = "shared") -> DataFrame:
    """Write each tag's expert names once for ``writer``, and return the written table.

    A list that was only half written when a job stopped is written anew.
    """
    path = f"{out.experts}/writer={writer}"
    lists = ExpertVersions(spark, path)
    if lists.first() is None:
        lists.publish(experts)
    return spark.read.parquet(f"{path}/version={lists.first()}")


def publish_experts(spark: SparkSession, experts: DataFrame, out_root: str, checkpoint_root: str, start: dt.datetime) -> None:
    """Give a live job a newer expert list, for the messages that arrive at ``start`` (with a time zone) or later.

    A running job takes it up with its next micro-batch, one that is yet to start
    with its first. Messages that were routed before keep their experts.
    """
    path = f"{LiveTables(out_root).experts}/writer={writer_label(checkpoint_root)}"
    ExpertVersions(spark, path).publish(experts, start)


def with_offsets(batch: DataFrame, batch_id: int) -> DataFrame:
    """``batch`` with a position for rows whose source gives none: their place in the batch."""
    place = F.xxhash64(F.lit(batch_id), F.monotonically_increasing_id())
    return batch.withColumn("source_offset", F.coalesce("source_offset", place))


def kept_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages as a micro-batch keeps them: only the rejects need the raw text beside the fields."""
    return decoded.withColumn("raw", F.when(~F.col("is_valid"), F.col("raw")))


ALL_OUTPUTS = ("rejects", "archive", "routing", "trends")


def record_batch(
    batch: DataFrame,
    batch_id: int,
    experts: ExpertVersions | None,
    out: LiveTables,
    writer: str,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    upkeep: Upkeep | None = None,
) -> None:
    """Apply one micro-batch of feed rows to the rejects, archive, routing and hour index.

    The batch is decoded once and kept, and valid and invalid messages are
    counted in the same pass; the writes that have rows then run as
    concurrent Spark jobs. The hour index is written only after the routed
    rows it points to.
    """
    label = batch_label(writer, batch_id)
    if upkeep is not None:
        for root in (out.rejects, out.archive, out.routed):
            upkeep.wrote(root, label)
        upkeep.wrote(out.period_index, f"live-{label}")
    decoded = kept_messages(live.decode_post_events(with_offsets(batch, batch_id))).persist()

    def rejects() -> None:
        tables.write_batch(live.live_rejects(decoded), out.rejects, label)

    def archive() -> None:
        tables.write_batch(live.archive_rows(decoded), out.archive, label, ["group_day"])

    def routing() -> None:
        routed = live.listed_questions(decoded, experts.lists(label, first_arrival)).persist()
        try:
            # Files follow the parts of the batch; sorted, they can be skipped by hour.
            tables.write_batch(routed.sortWithinPartitions("group_hour"), out.routed, label)
            tables.write_batch(live.hour_index(routed), out.period_index, f"live-{label}")
        finally:
            routed.unpersist()

    try:
        counted = decoded.groupBy("is_valid").agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("arrival_ts")).alias("first"))
        found = {r.is_valid: r for r in counted.collect()}
        sizes = {valid: r.n for valid, r in found.items()}
        first_arrival = found[True].first if True in found else None
        needed = {"rejects": sizes.get(False, 0) > 0, "archive": sizes.get(True, 0) > 0,
                  "routing": sizes.get(True, 0) > 0}
        steps = [step for name, step in (("rejects", rejects), ("archive", archive), ("routing", routing))
                 if name in outputs and needed[name]]
        with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
            # The writes belong to the stream's job group, so stopping the stream stops them.
            for done in [pool.submit(inheritable_thread_target(batch.sparkSession)(step)) for step in steps]:
                done.result()
    finally:
        decoded.unpersist()


def trend_batch(windows: DataFrame, batch_id: int, out: LiveTables, writer: str, snapshots: list[str], upkeep: Upkeep | None = None) -> None:
    """Record the windows a batch emits, and replace the trending snapshot if any were emitted.

    The windows are written first and the snapshot built from the written
    batch, so the streaming plan runs once and its lineage ends there. The
    snapshot keeps zero rows for tags seen in earlier windows; the plain
    snapshot is its rows with a count above zero. ``snapshots`` lists those that
    this run has written, for removing old ones.
    """
    spark = windows.sparkSession
    label = batch_label(writer, batch_id)
    if upkeep is not None:
        upkeep.wrote(out.windows, label)
    tables.write_batch(windows, out.windows, label)
    written = f"{out.windows}/batch={label}"
    if not tables.path_exists(spark, written):
        return
    emitted = spark.read.schema(WINDOWS_SCHEMA).parquet(written)
    earlier = tables.read_replaced(spark, out.snapshot, SNAPSHOT_SCHEMA).select("name")
    seen = earlier.unionByName(emitted.select("name"))
    tables.replace_again(live.live_tag_counts(emitted, include_zero=True, seen=seen), out.snapshot, snapshots)


def trending_stream(
    decoded: DataFrame,
    window: str = live.WINDOW,
    slide: str = live.SLIDE,
    lateness: str = live.LATENESS,
    time_col: str = "creation_date",
    tag_sep: str | None = None,
) -> DataFrame:
    """Sliding-window question counts per tag on a decoded stream, emitted once per window.

    The watermark follows all questions, those without a tag included.
    """
    questions = live.question_times(decoded, time_col).withWatermark("event_time", lateness)
    return live.window_counts(live.named_events(questions, tag_sep), window, slide)


def run_live_job(
    spark: SparkSession,
    feed: DataFrame,
    experts: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    window: str = live.WINDOW,
    slide: str = live.SLIDE,
    lateness: str = live.LATENESS,
    time_col: str = "creation_date",
    tag_sep: str | None = None,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    upkeep: Upkeep | None = None,
) -> list[StreamingQuery]:
    """Start the live job on a feed stream; returns the started queries.

    ``outputs`` selects what is kept current (rejects, archive, routing,
    trends); a replay of historic posts may keep only the routing.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a
    micro-batch every 5 seconds). Restarting with the same ``checkpoint_root``
    resumes where the last run stopped.

    A job that runs for long is given an ``upkeep``, and ``maintain_while_running``
    keeps its tables small.
    """
    out = LiveTables(out_root)
    writer = writer_label(checkpoint_root)
    versions = None
    if "routing" in outputs:
        save_expert_lists(spark, experts, out, writer)
        versions = ExpertVersions(spark, f"{out.experts}/writer={writer}")
    trig = trigger or {"processingTime": "5 seconds"}

    started = []
    if set(outputs) & {"rejects", "archive", "routing"}:
        started.append(
            feed.writeStream.queryName(f"records-{writer}")
            .option("checkpointLocation", f"{checkpoint_root}/records")
            .foreachBatch(lambda df, bid: record_batch(df, bid, versions, out, writer, outputs, upkeep))
            .trigger(**trig)
            .start()
        )
    if "trends" not in outputs:
        return started
    snapshots: list[str] = []
    windows = trending_stream(live.decode_post_events(feed), window, slide, lateness, time_col, tag_sep)
    trends = (
        windows.writeStream.queryName(f"trends-{writer}")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/trends")
        .foreachBatch(lambda df, bid: trend_batch(df, bid, out, writer, snapshots, upkeep))
        .trigger(**trig)
        .start()
    )
    return started + [trends]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger.

    If one fails, the others are stopped before the failure is raised, so the
    job can be started again from its checkpoints.
    """
    failure = None
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as error:
            failure = failure or error
            for other in queries:
                if other.isActive:
                    other.stop()
    if failure is not None:
        raise failure
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_archive(spark: SparkSession, out_root: str, day: str | None = None) -> DataFrame:
    """The day archive: one row per (group_day, creation_date, id), latest arrival winning.

    With ``day`` only that day's partitions are listed and read; a compacted
    day is read from its copy and any later batches.
    """
    rows = tables.read_partitions(spark, LiveTables(out_root).archive, ARCHIVE_SCHEMA, "group_day", day)
    return live.resolve_archive(rows)


def read_routed(spark: SparkSession, out_root: str, hour: str | None = None) -> DataFrame:
    """The hourly routed questions: one row per (group_hour, creation_date, id).

    With ``hour`` only that hour's stretches of the files are read.
    """
    lists = LiveTables(out_root).experts
    if tables.path_exists(spark, lists):
        known = spark.read.schema(LISTS_SCHEMA).option("basePath", lists).parquet(lists)
    else:
        known = tables.empty_frame(spark, LISTS_SCHEMA)
    return live.name_experts(_read_listed(spark, out_root, hour), known.select("names", list_id(F.col("writer"), F.col("version"))))


def _read_listed(spark: SparkSession, out_root: str, hour: str | None = None) -> DataFrame:
    """The hourly routed questions with the ids of their expert lists."""
    rows = tables.read_partitions(spark, LiveTables(out_root).routed, ROUTED_SCHEMA)
    return live.merge_listed(rows if hour is None else rows.filter(F.col("group_hour") == hour))


def _merged_routed(rows: DataFrame) -> DataFrame:
    return live.merge_listed(rows).hint("rebalance", "group_hour").sortWithinPartitions("group_hour")


def _distinct_rejects(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["source_partition", "source_offset"])


def _distinct_windows(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["window_start", "window_end", "name"])


def _distinct_periods(rows: DataFrame) -> DataFrame:
    return rows.select("table_name", "group_val").distinct()


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantined messages, once per feed row."""
    rows = tables.read_partitions(spark, LiveTables(out_root).rejects, REJECTS_SCHEMA)
    return _distinct_rejects(rows)


def read_period_index(spark: SparkSession, root: str) -> DataFrame:
    """The period index under ``root``: one row per (table_name, group_val)."""
    rows = tables.read_partitions(spark, LiveTables(root).period_index, PERIOD_INDEX_SCHEMA)
    return _distinct_periods(rows)


def read_hour_index(spark: SparkSession, out_root: str) -> DataFrame:
    return read_period_index(spark, out_root).filter(F.col("table_name") == live.HOURLY_TABLE)


def read_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Every trending window emitted so far."""
    rows = tables.read_partitions(spark, LiveTables(out_root).windows, WINDOWS_SCHEMA)
    return _distinct_windows(rows)


def keyed_tables(out: LiveTables) -> dict[str, tuple]:
    """The tables that grow by a folder with every batch: root, schema, partition column and how rows merge."""
    return {
        "archive": (out.archive, ARCHIVE_SCHEMA, "group_day", live.merge_archive),
        "routed": (out.routed, ROUTED_SCHEMA, None, _merged_routed),
        "rejects": (out.rejects, REJECTS_SCHEMA, None, _distinct_rejects),
        "windows": (out.windows, WINDOWS_SCHEMA, None, _distinct_windows),
        "period_index": (out.period_index, PERIOD_INDEX_SCHEMA, None, _distinct_periods),
    }


def compact_log(spark: SparkSession, out_root: str, name: str, version: str | None = None) -> str:
    """Fold all batches of an unpartitioned live table (``routed``, ``rejects``,
    ``windows`` or ``period_index``) into one copy; returns its path."""
    root, schema, _, merge = keyed_tables(LiveTables(out_root))[name]
    return tables.compact_partition(spark, root, schema, None, None, merge, version)


def maintain(spark: SparkSession, out_root: str, upkeep: Upkeep, everything: bool = False) -> None:
    """Merge what is due in all live tables (or ``everything``), and remove what has been covered for long enough.

    Readers get the same rows before, during and after it.
    """
    for root, schema, part_col, merge in keyed_tables(LiveTables(out_root)).values():
        upkeep.merge(spark, root, schema, part_col, merge, everything)
    upkeep.remove_covered(spark)


def maintain_while_running(spark: SparkSession, queries: list[StreamingQuery], out_root: str, upkeep: Upkeep, every_seconds: float = 60.0) -> None:
    """Keep the tables of a running live job small until its ``queries`` end; a failure of one is raised."""
    while any(q.isActive for q in queries):
        maintain(spark, out_root, upkeep)
        for q in queries:
            if q.isActive and q.awaitTermination(every_seconds / len(queries)):
                break
    run_until_caught_up(queries)


def stored_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """(table_name, period, n_rows, n_stored) for each archived day and each hour of routed questions.

    ``n_rows`` is what a reader of the period gets, ``n_stored`` what lies in the
    store for it, repeated and covered rows included.
    """
    out, found = LiveTables(out_root), []
    for root, schema, period, part, rows in (
        (out.archive, ARCHIVE_SCHEMA, "group_day", ["group_day"], read_archive(spark, out_root)),
        (out.routed, ROUTED_SCHEMA, "group_hour", None, _read_listed(spark, out_root)),
    ):
        stored = tables.read_batches(spark, root, schema, part)
        both = rows.select(period, F.lit(1).alias("read")).unionByName(stored.select(period, F.lit(0).alias("read")))
        found.append(both.groupBy(F.lit(root.rpartition("/")[2]).alias("table_name"), F.col(period).alias("period")).agg(
            F.sum("read").alias("n_rows"), F.sum(1 - F.col("read")).alias("n_stored")))
    return found[0].unionByName(found[1])


def read_snapshot(spark: SparkSession, out_root: str, include_zero: bool = False) -> DataFrame:
    """The current trending snapshot (empty before the first window is emitted)."""
    rows = tables.read_replaced(spark, LiveTables(out_root).snapshot, SNAPSHOT_SCHEMA)
    return rows if include_zero else rows.filter(F.col("count") > 0)


def compact_archive_day(spark: SparkSession, out_root: str, day: str, version: str | None = None) -> DataFrame:
    """Rewrite one closed day of the archive as a single merged copy, and return it.

    Readers switch to the copy (plus any later batches of that day) once its
    manifest is committed, and see the same rows before and after.
    """
    path = tables.compact_partition(
        spark, LiveTables(out_root).archive, ARCHIVE_SCHEMA, "group_day", day, live.merge_archive, version
    )
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(
        F.lit(day).alias("group_day"), *live.ARCHIVE_COLUMNS[1:]
    )

