"""The live job over a small feed delivered in several micro-batches."""

import datetime as dt
import uuid

from helpers import normalize

from tagwise.operators import live
from tagwise.operators.experts import expert_lists
from tagwise.session import shared_root
from tagwise.sources import feed
from tagwise.streaming import live_job
from tagwise.streaming.expert_versions import ExpertVersions

# A made-up feed for the test: one message per delivery, in arrival order.
# p6 has an empty title (invalid), "broken" is not a message, p8 arrives late,
# p3 is delivered twice.
LINES = [
    "p1,1,,2024-01-01 23:59:51.000,sql,First?,",
    "p2,2,p1,2024-01-01 23:59:55.000,sql,Reply,1",
    "p3,1,,2024-01-02 00:00:00.000,sql,On the edge,",
    "p4,1,,2024-01-02 00:00:05.000,go,Left, right,",
    "p5,1,,2024-01-02 00:00:06.000,sql;go,Two tags,",
    "p6,1,,2024-01-02 00:00:07.000,sql,,",
    "broken",
    "p3,1,,2024-01-02 00:00:00.000,sql,On the edge,",
    "p7,1,,2024-01-02 00:00:30.000,go,Later,",
    "p8,1,,2024-01-01 23:59:45.000,sql,Late one,",
    "p9,1,,2024-01-02 00:01:10.000,go,Much later,",
]
BASE = dt.datetime(2024, 1, 2, 0, 5, tzinfo=dt.timezone.utc)


def feed_rows(spark, lines):
    rows = [(line, BASE + dt.timedelta(seconds=i), 0, i) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line string, arrival_ts timestamp, source_partition int, source_offset bigint")


def land(spark, folder, lines, start=0):
    for i, line in enumerate(lines, start):
        row = [(line, BASE + dt.timedelta(seconds=i), 0, i)]
        spark.createDataFrame(
            row, "line string, arrival_ts timestamp, source_partition int, source_offset bigint"
        ).coalesce(1).write.parquet(f"{folder}/msg-{i:05d}")


def experts(spark):
    return spark.createDataFrame([("sql", "Sam", 12), ("sql", "Ana", 11)], "tag string, expert_name string, ans_count long")


def run(spark, folder, root):
    source = feed.landed_feed_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    queries = live_job.run_live_job(
        spark, source, experts(spark), f"{root}/tables", f"{root}/checkpoint", trigger={"availableNow": True}
    )
    live_job.run_until_caught_up(queries)
    return f"{root}/tables"


def rows(df):
    return sorted(tuple(normalize(v) for v in r) for r in df.collect())


def brute_force_windows(lines):
    """L and U per (window_start, tag), and the greatest reported window end."""
    seen_max = None
    counts = {}
    for line in lines:
        f = line.rstrip(",").split(",")
        if len(f) < 6 or f[1] != "1":
            continue
        try:
            t = dt.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            continue
        late = seen_max is not None and t < seen_max - dt.timedelta(seconds=10)
        seen_max = t if seen_max is None else max(seen_max, t)
        first = t.replace(second=t.second - t.second % 10, microsecond=0)
        for start in (first, first - dt.timedelta(seconds=10)):
            lo, hi = counts.get((start, f[4]), (0, 0))
            counts[(start, f[4])] = (lo + (0 if late else 1), hi + 1)
    return counts, seen_max - dt.timedelta(seconds=10)


def test_stream_matches_batch_and_bounds(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES)
    out = run(spark, f"{root}/landed", root)
    decoded = live.decode_post_events(feed_rows(spark, LINES))
    lists = live_job.save_expert_lists(spark, experts(spark), live_job.LiveTables(out))

    assert rows(live_job.read_archive(spark, out)) == rows(live.archive_live_posts(decoded))
    assert rows(live_job.read_routed(spark, out)) == rows(live.route_live_questions(decoded, lists))
    assert rows(live_job.read_rejects(spark, out)) == rows(live.live_rejects(decoded))
    routed = {r.id: r.experts for r in live_job.read_routed(spark, out).collect()}
    assert routed == {"p1": "Ana,Sam", "p3": "Ana,Sam", "p8": "Ana,Sam"}
    hours = sorted(r.group_val for r in live_job.read_hour_index(spark, out).collect())
    assert hours == ["2024.01.01 23", "2024.01.02 00"]

    counts, limit = brute_force_windows(LINES)
    got = {(r.window_start, r.name): r["count"] for r in live_job.read_windows(spark, out).collect()}
    for (start, tag), (lo, hi) in counts.items():
        reported = start + dt.timedelta(seconds=20) <= limit
        if reported and lo > 0:
            assert lo <= got[(start, tag)] <= hi, (start, tag)
    for (start, tag), n in got.items():
        assert start + dt.timedelta(seconds=20) <= limit
        assert counts[(start, tag)][1] > 0
    newest = max(start for start, _ in got) + dt.timedelta(seconds=20)
    snap = {r.name: r["count"] for r in live_job.read_snapshot(spark, out).collect()}
    assert snap == {tag: n for (start, tag), n in got.items() if start + dt.timedelta(seconds=20) == newest}


def test_restart_gives_the_same_tables(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/once", LINES)
    once = run(spark, f"{root}/once", f"{root}/a")
    land(spark, f"{root}/twice", LINES[:5])
    run(spark, f"{root}/twice", f"{root}/b")
    land(spark, f"{root}/twice", LINES[5:], start=5)
    twice = run(spark, f"{root}/twice", f"{root}/b")
    for read in (live_job.read_archive, live_job.read_routed, live_job.read_rejects, live_job.read_windows):
        assert rows(read(spark, once)) == rows(read(spark, twice)), read.__name__


def test_golden_decoding(spark):
    decoded = {r.raw: r for r in live.decode_post_events(feed_rows(spark, LINES)).collect()}
    p4 = decoded[LINES[3]]
    assert p4.is_valid and p4.title == "Left" and p4.accepted_answer_id == " right"
    assert not decoded[LINES[5]].is_valid and decoded[LINES[5]].id is None
    assert not decoded["broken"].is_valid
    assert decoded[LINES[0]].accepted_answer_id is None
    assert decoded[LINES[1]].accepted_answer_id == "1"


def test_published_lines_decode_back(spark):
    # Made-up posts whose text holds commas and line breaks.
    posts = spark.createDataFrame(
        [("7", "1", "", None, dt.datetime(2024, 5, 1, 8, 0, 0, 123456, tzinfo=dt.timezone.utc),
          "Why, and how\nnow?", ["a", "b,c"]),
         ("8", "2", "7", None, dt.datetime(2024, 5, 1, 9, 0, tzinfo=dt.timezone.utc), "re", [])],
        "id string, post_type_id string, parent_id string, accepted_answer_id string, "
        "creation_date timestamp, title string, tag_list array<string>",
    )
    events = feed.publish_post_events(posts)
    lines = [r.line for r in events.orderBy("id").collect()]
    assert lines[0] == "7,1,,2024-05-01 08:00:00.123,a;b c,Why  and how now?,"
    back = live.decode_post_events(feed_rows(spark, lines)).orderBy("id").collect()
    assert [r.title for r in back] == ["Why  and how now?", "re"]
    assert normalize(back[0].creation_date) == "2024-05-01T08:00:00.123000"


def test_approx_trending_bounds(spark):
    from tagwise.streaming import approx_trending

    # Made-up burst: many tags in one window, so a two-counter summary must cut.
    burst = [f"q{i},1,,2024-01-02 00:00:0{i % 10}.000,t{i % 7},Burst,"
             for i in range(40)] + ["z1,1,,2024-01-02 00:01:00.000,t0,Tail,"]
    lines = LINES + burst
    counters = 2
    root = f"{shared_root(spark)}/test-approx-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", lines)
    source = feed.landed_feed_stream(spark, f"{root}/landed/*", max_files_per_trigger=7)
    got_df = approx_trending.approx_trending_tags(spark, source, f"{root}/out", counters=counters)
    got = {(r.window_start, r.name): r["count"] for r in got_df.collect()}

    counts, limit = brute_force_windows(lines)
    totals = {}
    for (start, _), (_, hi) in counts.items():
        totals[start] = totals.get(start, 0) + hi
    per_window = {}
    for (start, tag), n in got.items():
        per_window[start] = per_window.get(start, 0) + 1
        lo, hi = counts[(start, tag)]
        assert start + dt.timedelta(seconds=20) <= limit
        assert hi > 0 and lo - totals[start] / (counters + 1) <= n <= hi
    assert max(per_window.values()) <= counters
    for (start, tag), (lo, hi) in counts.items():
        if start + dt.timedelta(seconds=20) <= limit and lo > totals[start] / (counters + 1):
            assert (start, tag) in got


def test_failure_inside_a_batch_then_restart(spark, monkeypatch):
    from tagwise.plans import tables

    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/once", LINES)
    once = run(spark, f"{root}/once", f"{root}/a")

    land(spark, f"{root}/landed", LINES)
    real_write = tables.write_batch
    calls = {"n": 0}

    def failing_write(df, path, batch, partition_by=None):
        # Fail the hour-index write of the fourth batch, after its routed rows landed.
        if path.endswith("posts_data") and batch.endswith("000000000003"):
            calls["n"] += 1
            raise RuntimeError("simulated executor loss")
        return real_write(df, path, batch, partition_by)

    monkeypatch.setattr(tables, "write_batch", failing_write)
    try:
        run(spark, f"{root}/landed", f"{root}/b")
    except Exception:
        pass
    assert calls["n"] == 1
    monkeypatch.setattr(tables, "write_batch", real_write)
    again = run(spark, f"{root}/landed", f"{root}/b")
    for read in (live_job.read_archive, live_job.read_routed, live_job.read_rejects,
                 live_job.read_hour_index, live_job.read_windows):
        assert rows(read(spark, once)) == rows(read(spark, again)), read.__name__


def test_compaction_keeps_rows_and_later_batches(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES[:8])
    out = run(spark, f"{root}/landed", root)
    before = rows(live_job.read_archive(spark, out))
    copy = live_job.compact_archive_day(spark, out, "2024.01.02")
    assert rows(copy) == sorted(r for r in before if r[0] == "2024.01.02")
    assert rows(live_job.read_archive(spark, out)) == before
    from tagwise.plans import tables

    paths = tables.batch_paths(spark, live_job.LiveTables(out).archive, "group_day", "2024.01.02")
    assert len(paths) == 1 and "compacted-" in paths[0]
    land(spark, f"{root}/landed", LINES[8:], start=8)
    out = run(spark, f"{root}/landed", root)
    decoded = live.decode_post_events(feed_rows(spark, LINES))
    assert rows(live_job.read_archive(spark, out)) == rows(live.archive_live_posts(decoded))


def test_kafka_records_become_feed_rows(spark):
    # A made-up record in the shape the Kafka source delivers.
    records = spark.createDataFrame(
        [(b"p1", LINES[0].encode("utf-8"), "posts", 3, 41, BASE, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows_ = feed.feed_from_kafka_records(records).collect()
    assert [tuple(r) for r in rows_] == [(LINES[0], BASE.replace(tzinfo=None), 3, 41)]
    decoded = live.decode_post_events(feed.feed_from_kafka_records(records)).first()
    assert decoded.is_valid and decoded.id == "p1"



def test_log_tables_compact(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES)
    out = run(spark, f"{root}/landed", root)
    readers = {"routed": live_job.read_routed, "rejects": live_job.read_rejects, "windows": live_job.read_windows,
               "period_index": live_job.read_period_index}
    for name, read in readers.items():
        before = rows(read(spark, out))
        live_job.compact_log(spark, out, name)
        assert rows(read(spark, out)) == before, name
        from tagwise.plans import tables

        root_of = {"routed": live_job.LiveTables(out).routed, "rejects": live_job.LiveTables(out).rejects, "windows": live_job.LiveTables(out).windows,
                   "period_index": live_job.LiveTables(out).period_index}[name]
        paths = tables.batch_paths(spark, root_of)
        assert len(paths) == 1 and "compacted-" in paths[0], name


def test_streaming_session_fixes_state_partitions(spark):
    import json

    from tagwise.session import streaming_session

    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES[:4])
    stream = streaming_session(spark, state_partitions=3)
    source = feed.landed_feed_stream(stream, f"{root}/landed/*")
    queries = live_job.run_live_job(stream, source, experts(stream), f"{root}/tables", f"{root}/checkpoint",
                                    trigger={"availableNow": True}, outputs=("trends",))
    live_job.run_until_caught_up(queries)
    offsets = spark.read.text(f"{root}/checkpoint/trends/offsets/0").collect()
    metadata = json.loads(offsets[1].value)
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_feed_as_one_file_and_as_a_folder(spark):
    from helpers import data_dir

    from tagwise.plans import from_tables as ft

    root = f"{shared_root(spark)}/test-layout-{uuid.uuid4().hex}"
    for name in ("posts", "users"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.read.parquet(f"{data_dir('odd')}/post_feed.parquet").repartition(3).write.parquet(f"{root}/post_feed.parquet")
    for fn in (ft.archive_live_posts, ft.run_live_job, ft.live_rejects, ft.trending_tags):
        found = rows(fn(spark, root))
        assert found and found == rows(fn(spark, data_dir("odd"))), fn.__name__


def test_half_written_expert_list_and_new_checkpoint(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES[:3])
    # A made-up leftover of a job that was stopped while it wrote the experts.
    writer = live_job.writer_label(f"{root}/checkpoint")
    spark.createDataFrame([("junk",)], "half string").write.text(f"{root}/tables/expert_lists/writer={writer}/version=0/_temporary/0")
    out = run(spark, f"{root}/landed", root)
    assert {r.experts for r in live_job.read_routed(spark, out).collect()} == {"Ana,Sam"}
    other = spark.createDataFrame([("sql", "Zoe", 99)], "tag string, expert_name string, ans_count long")
    source = feed.landed_feed_stream(spark, f"{root}/landed/*")
    live_job.run_until_caught_up(live_job.run_live_job(
        spark, source, other, f"{root}/tables", f"{root}/second", trigger={"availableNow": True}, outputs=("routing",)))
    assert {r.experts for r in live_job.read_routed(spark, out).collect()} == {"Ana,Sam,Zoe"}


def test_running_job_takes_up_newer_experts(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    newer = spark.createDataFrame([("sql", "Zoe", 99), ("go", "Kim", 12)], "tag string, expert_name string, ans_count long")
    switch = BASE + dt.timedelta(seconds=4)
    land(spark, f"{root}/landed", LINES[:3])
    source = feed.landed_feed_stream(spark, f"{root}/landed/*", max_files_per_trigger=4)
    job = live_job.run_live_job(spark, source, experts(spark), f"{root}/tables", f"{root}/checkpoint", trigger={"processingTime": "1 second"}, outputs=("routing",))
    job[0].processAllAvailable()
    live_job.publish_experts(spark, newer, f"{root}/tables", f"{root}/checkpoint", switch)
    land(spark, f"{root}/landed", LINES[3:], start=3)
    job[0].processAllAvailable()
    job[0].stop()
    decoded = live.decode_post_events(feed_rows(spark, LINES))
    old, new = (expert_lists(e) for e in (experts(spark), newer))
    both = live.routed_rows(decoded.where(decoded.arrival_ts < switch), old).unionByName(live.routed_rows(decoded.where(decoded.arrival_ts >= switch), new))
    found = live_job.read_routed(spark, f"{root}/tables")
    assert rows(found) == rows(live.resolve_routed(both))
    # p3 was delivered on both sides of the switch.
    assert {r.id: r.experts for r in found.collect()} == {"p1": "Ana,Sam", "p3": "Ana,Sam,Zoe", "p7": "Kim", "p8": "Zoe", "p9": "Kim"}


def test_retried_batch_keeps_its_expert_lists(spark):
    lists = ExpertVersions(spark, f"{shared_root(spark)}/test-experts-{uuid.uuid4().hex}")
    lists.publish(experts(spark))
    before = lists.known_to("w-1")
    lists.publish(spark.createDataFrame([("sql", "Zoe", 99)], "tag string, expert_name string, ans_count long"), BASE)
    assert lists.known_to("w-1") == before and len(lists.known_to("w-2")) == 2
    assert {n for r in lists.lists("w-1").collect() for n in r.names} == {"Ana", "Sam"}
    early, late = int(BASE.timestamp() * 10**6) - 1, int(BASE.timestamp() * 10**6)
    assert lists.lists("w-2", early).count() == 2 and lists.lists("w-2", late).count() == 1


def test_untagged_question_advances_the_watermark(spark):
    # Made-up questions; the newest has no tag.
    lines = ["a,1,,2024-01-02 00:00:05.000,sql;go,One,", "b,1,,2024-01-02 00:01:00.000,,Two,"]
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", lines)
    source = feed.landed_feed_stream(spark, f"{root}/landed/*", max_files_per_trigger=1)
    live_job.run_until_caught_up(live_job.run_live_job(
        spark, source, experts(spark), f"{root}/tables", f"{root}/checkpoint", trigger={"availableNow": True}, tag_sep=";", outputs=("trends",)))
    found = [(normalize(r.window_end), r.name, r["count"]) for r in live_job.read_windows(spark, f"{root}/tables").collect()]
    assert sorted(found) == [(f"2024-01-02T00:00:{end}", name, 1) for end in (10, 20) for name in ("go", "sql")]


def test_snapshot_in_the_hour_that_a_local_clock_repeats(spark):
    import os
    import time

    from tagwise.operators import lookups

    # 2024-11-03 06:30 UTC is the second 01:30 of that night in New York.
    windows = spark.sql("""
        SELECT timestamp'2024-11-03 06:29:40Z' AS window_start, timestamp'2024-11-03 06:30:00Z' AS window_end, name, n AS count
        FROM VALUES ('b', 2L), ('a', 2L), ('c', 5L) AS t(name, n)""")
    zone = os.environ["TZ"]
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        snapshot = live.live_tag_counts(windows)
        top = [(r.rank, r.name, r["count"]) for r in lookups.top_live_tags(snapshot, 10).orderBy("rank").collect()]
        ends = {r.end for r in snapshot.selectExpr("unix_seconds(rundate) AS end").collect()}
    finally:
        os.environ["TZ"] = zone
        time.tzset()
    assert top == [(1, "c", 5), (2, "b", 2), (3, "a", 2)]
    assert ends == {1730615400}


def test_replay_writes_few_files(spark):
    import glob

    # Made-up questions of five years, each in an hour of its own.
    lines = [f"h{i},1,,{dt.datetime(2019, 1, 1) + dt.timedelta(hours=97 * i):%Y-%m-%d %H:%M:%S}.000,sql,Q,{i}" for i in range(400)]
    root = f"{shared_root(spark)}/test-replay-{uuid.uuid4().hex}"
    # Equal bad lines are messages of their own.
    spark.createDataFrame([(x,) for x in lines + ["bad"] * 3], "line string").coalesce(2).write.text(f"{root}/messages")
    queries = live_job.run_live_job(
        spark, feed.text_post_stream(spark, f"{root}/messages"), experts(spark), f"{root}/tables", f"{root}/checkpoint",
        trigger={"availableNow": True}, outputs=("routing", "rejects"))
    live_job.run_until_caught_up(queries)
    files = glob.glob(f"{live_job.LiveTables(f'{root}/tables').routed}/**/part-*", recursive=True)
    assert 0 < len(files) <= 8
    assert live_job.read_routed(spark, f"{root}/tables").count() == 400
    assert live_job.read_rejects(spark, f"{root}/tables").count() == 3


def test_routed_table_does_not_repeat_names(spark):
    root = f"{shared_root(spark)}/test-live-{uuid.uuid4().hex}"
    land(spark, f"{root}/landed", LINES[:3])
    out = run(spark, f"{root}/landed", root)
    stored = spark.read.parquet(live_job.LiveTables(out).routed)
    assert stored.count() == 2 and not [r for r in stored.collect() if "Ana" in str(r)]
    assert {r.id: r.experts for r in live_job.read_routed(spark, out).collect()} == {"p1": "Ana,Sam", "p3": "Ana,Sam"}


def test_batches_keep_the_raw_text_of_rejects_only(spark):
    kept = live_job.kept_messages(live.decode_post_events(feed_rows(spark, LINES)))
    assert [r.raw for r in kept.orderBy("source_offset").collect() if r.raw is not None] == [LINES[5], LINES[6]]
    assert kept.where("is_valid").count() == len(LINES) - 2


def test_names_are_joined_after_grouping(spark):
    decoded = live.decode_post_events(feed_rows(spark, LINES))
    # p3 comes again with another tag.
    again = live.decode_post_events(feed_rows(spark, ["p3,1,,2024-01-02 00:00:00.000,go,On the edge,"]))
    known = experts(spark).union(spark.createDataFrame([("go", "Sam", 20), ("go", "Kim", 12)]))
    found = live.route_questions(decoded.union(again), expert_lists(known))
    assert {r.id: r.experts for r in found.collect()} == {
        "p1": "Ana,Sam", "p3": "Ana,Kim,Sam", "p4": "Kim,Sam", "p7": "Kim,Sam", "p8": "Ana,Sam", "p9": "Kim,Sam"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.split("\n") if "Aggregate [id#" in line]
    assert grouped and not [line for line in grouped if "names" in line]
