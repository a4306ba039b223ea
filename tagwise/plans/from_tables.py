"""Ready-made analyses over a folder of tables, each a function of (spark, tables_dir).

The folder holds one Parquet table per name (``posts.parquet``, ``users.parquet``,
``tags.parquet``, ``post_feed.parquet``, the raw dump lines ``posts_xml.parquet``
and so on). Parameters that a dashboard would pick (a tag, a month) are
taken from the data as one-row DataFrames: the most used tag of all time and
the newest month; lists are cut at the dashboard's sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import experts as ex
from tagwise.operators import answers, assignment, backtest, faq, findings, live, lookups, posts, standing, trends
from tagwise.plans import jobs, tables
from tagwise.streaming import approx_trending, latency, live_job, rising
from tagwise.session import new_run_dir, streaming_session, use_utc
from tagwise.sources import dump, feed
from tagwise.sources.lake import write_lake

DASHBOARD_ROWS = 10
DASHBOARD_TAGS = 20
# State partitions of the streams started here; a stream keeps them for good.
STATE_PARTITIONS = 8
# Micro-batches of a few thousand messages take longer to split than to count.
SMALL_BATCH_PARTITIONS = 1

# When the live job goes over to the experts of the newer dump.
SWITCH_TS = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

# Live outputs a single read needs; the whole live job keeps all of them.
ROUTING = ("routing",)
ARCHIVE = ("archive",)
TRENDS = ("trends",)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _open(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [table(spark, tables_dir, n) for n in names]


def _top_tag(tags: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most used tags of all time, as a frame (name)."""
    return lookups.top_tags(trends.tag_counts(tags, trends.DEFAULT_RUN_TS), n).select("name")


def _newest_month(monthly: DataFrame) -> DataFrame:
    """The newest month holding questions, as a one-row frame (year, month)."""
    newest = monthly.agg(F.max(F.struct("year", "month")).alias("m"))
    return newest.select("m.year", "m.month")


def post_tags(spark, tables_dir):
    """Posts at post-and-tag grain."""
    (p,) = _open(spark, tables_dir, "posts")
    return posts.post_tags(p)


def question_tags(spark, tables_dir):
    """Question rows at post-and-tag grain."""
    (p,) = _open(spark, tables_dir, "posts")
    return posts.question_tags(p)


def unanswered_questions(spark, tables_dir):
    """Questions without an accepted answer, at post-and-tag grain."""
    (p,) = _open(spark, tables_dir, "posts")
    return posts.unanswered_questions(p)


def answered_posts(spark, tables_dir):
    """Posts of any type naming an accepted answer, at post-and-tag grain."""
    (p,) = _open(spark, tables_dir, "posts")
    return posts.answered_posts(p)


def stage_counts(spark, tables_dir):
    """Row counts of each stage of the batch analysis."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    return posts.stage_counts(p, u, t)


def tag_counts(spark, tables_dir):
    """All-time tag figures from the dump, stamped with the fixed run time."""
    (t,) = _open(spark, tables_dir, "tags")
    return trends.tag_counts(t, trends.DEFAULT_RUN_TS)


def tag_counts_by_month(spark, tables_dir):
    """Questions per tag and calendar month."""
    (p,) = _open(spark, tables_dir, "posts")
    return trends.tag_counts_by_month(p)


def month_index(spark, tables_dir):
    """Months holding monthly counts, as period index rows."""
    (p,) = _open(spark, tables_dir, "posts")
    return trends.month_index(p)


def year_range(spark, tables_dir):
    """Every year from the newest indexed month to the oldest."""
    (p,) = _open(spark, tables_dir, "posts")
    return trends.year_range(trends.month_index(p))


def faq_answered(spark, tables_dir):
    """Per tag, answered posts holding the five greatest distinct view counts."""
    (p,) = _open(spark, tables_dir, "posts")
    return faq.faq_answered(p)


def faq_unanswered(spark, tables_dir):
    """Per tag, unanswered questions holding the five greatest distinct view counts."""
    (p,) = _open(spark, tables_dir, "posts")
    return faq.faq_unanswered(p)


def accepted_answers(spark, tables_dir):
    """Answered post-and-tag rows paired with the author of the accepted answer."""
    (p,) = _open(spark, tables_dir, "posts")
    return ex.accepted_answers(p)


def accepted_answer_owners(spark, tables_dir):
    """Accepted answers with their authors' display names."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return ex.accepted_answer_owners(p, u)


def tag_experts(spark, tables_dir):
    """Display names with more than ten accepted answers per tag."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return ex.tag_experts(p, u)


def tag_experts_by_id(spark, tables_dir):
    """Experts per tag counted by user id."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return ex.tag_experts_by_id(p, u)


def tag_expert_lists(spark, tables_dir):
    """Each tag's expert names as one comma-joined text."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return ex.tag_expert_lists(ex.tag_experts(p, u))


def top_tags(spark, tables_dir):
    """The ten most used tags of all time."""
    (t,) = _open(spark, tables_dir, "tags")
    return lookups.top_tags(trends.tag_counts(t, trends.DEFAULT_RUN_TS), DASHBOARD_ROWS)


def tag_lookup(spark, tables_dir):
    """The all-time figure of the most used tag, looked up by its exact name."""
    (t,) = _open(spark, tables_dir, "tags")
    counts = trends.tag_counts(t, trends.DEFAULT_RUN_TS)
    return lookups.tag_lookup(counts, _top_tag(t), DASHBOARD_ROWS)


def top_tags_for_month(spark, tables_dir):
    """The ten most asked-about tags of the newest month."""
    (p,) = _open(spark, tables_dir, "posts")
    monthly = trends.tag_counts_by_month(p)
    return lookups.top_tags_for_month(monthly, _newest_month(monthly), n=DASHBOARD_ROWS)


def month_tags_json(spark, tables_dir):
    """The newest month's top tags as the web API's JSON document."""
    (p,) = _open(spark, tables_dir, "posts")
    monthly = trends.tag_counts_by_month(p)
    return lookups.month_tags_json(monthly, _newest_month(monthly), n=DASHBOARD_ROWS)


def top_answered(spark, tables_dir):
    """The most used tag's ten most viewed answered posts."""
    p, t = _open(spark, tables_dir, "posts", "tags")
    top = _top_tag(t)
    return lookups.top_answered(faq.faq_answered(p, tags=top), top, DASHBOARD_ROWS)


def top_unanswered(spark, tables_dir):
    """The most used tag's ten most viewed unanswered questions."""
    p, t = _open(spark, tables_dir, "posts", "tags")
    top = _top_tag(t)
    return lookups.top_unanswered(faq.faq_unanswered(p, tags=top), top, DASHBOARD_ROWS)


def top_experts(spark, tables_dir):
    """The most used tag's top ten experts."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    top = _top_tag(t)
    return lookups.top_experts(ex.tag_experts(p, u, tags=top), top, DASHBOARD_ROWS)


def tag_profiles(spark, tables_dir):
    """The tag dashboard: top 20 tags with their FAQ lists and experts."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    top = _top_tag(t, DASHBOARD_TAGS)
    return lookups.tag_profiles(
        trends.tag_counts(t, trends.DEFAULT_RUN_TS),
        faq.faq_answered(p, tags=top),
        faq.faq_unanswered(p, tags=top),
        ex.tag_experts(p, u, tags=top),
        DASHBOARD_TAGS,
    )


def api_json(spark, tables_dir):
    """The web API's top-tags answer as a JSON document."""
    (t,) = _open(spark, tables_dir, "tags")
    counts = trends.tag_counts(t, trends.DEFAULT_RUN_TS)
    return lookups.api_json("tags", tag_counts=counts, n=DASHBOARD_ROWS)


def api_answered_json(spark, tables_dir):
    """The web API's answer for the most used tag's answered posts."""
    p, t = _open(spark, tables_dir, "posts", "tags")
    top = _top_tag(t)
    return lookups.api_json("answered", faq_answered=faq.faq_answered(p, tags=top), arg=top, n=DASHBOARD_ROWS)


def api_experts_json(spark, tables_dir):
    """The web API's answer for the most used tag's experts."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    top = _top_tag(t)
    return lookups.api_json("experts", experts=ex.tag_experts(p, u, tags=top), arg=top, n=DASHBOARD_ROWS)


def api_live_posts_json(spark, tables_dir):
    """The web API's answer for the newest routed questions."""
    routed, index = _newest_routed(spark, live_run(spark, tables_dir, outputs=ROUTING))
    return lookups.api_json("live_posts", routed=routed, index=index, n=DASHBOARD_ROWS)


def live_tags_json(spark, tables_dir):
    """The web API's answer for the current trending tags."""
    snapshot = live_job.read_snapshot(spark, live_run(spark, tables_dir, outputs=TRENDS))
    return lookups.api_json("live_tags", live_counts=snapshot, n=DASHBOARD_ROWS)


def tag_answer_times(spark, tables_dir):
    """Per tag, how many questions are answered and the median wait for the first answer."""
    (p,) = _open(spark, tables_dir, "posts")
    return answers.tag_answer_times(p)


def expert_digest(spark, tables_dir):
    """For every expert, the ten most viewed open questions in their tags."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return answers.expert_digest(p, ex.tag_experts_by_id(p, u), DASHBOARD_ROWS)


def backtest_routing(spark, tables_dir):
    """Per year, how often routing to the experts of the time would have reached the solver."""
    p, u = _open(spark, tables_dir, "posts", "users")
    return backtest.backtest_routing(p, u)


def expert_rank(spark, tables_dir):
    """Users ranked site-wide by whose questions they answer."""
    (p,) = _open(spark, tables_dir, "posts")
    return standing.expert_rank(p)


def _dump_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored dump: one row per text line, column ``line``."""
    return table(spark, tables_dir, f"{name}_xml").select("line")


def _ingested(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an ingested table as a new lake table and read it back."""
    path = f"{new_run_dir(spark, 'lake')}/{name}"
    write_lake(df, path)
    return spark.read.parquet(path)


def ingest_posts_dump(spark, tables_dir):
    """Ingest the posts dump into a new posts lake table and read it back."""
    use_utc(spark)
    return _ingested(spark, dump.ingest_posts(_dump_lines(spark, tables_dir, "posts")), "posts")


def ingest_posts_drop_bad_numbers(spark, tables_dir):
    """Posts ingestion that drops lines with non-numeric counters."""
    use_utc(spark)
    lines = _dump_lines(spark, tables_dir, "posts")
    return _ingested(spark, dump.ingest_posts(lines, on_bad_number="drop"), "posts")


def ingest_users_dump(spark, tables_dir):
    """Ingest the users dump into a new users lake table and read it back."""
    use_utc(spark)
    return _ingested(spark, dump.ingest_users(_dump_lines(spark, tables_dir, "users")), "users")


def ingest_tags_dump(spark, tables_dir):
    """Ingest the tags dump into a new tags lake table and read it back."""
    use_utc(spark)
    return _ingested(spark, dump.ingest_tags(_dump_lines(spark, tables_dir, "tags")), "tags")


def ingest_dump(spark, tables_dir):
    """Ingest all three dumps into new lake tables; returns their sizes."""
    use_utc(spark)
    lines = [_dump_lines(spark, tables_dir, n) for n in ("tags", "users", "posts")]
    return jobs.ingest_dump(spark, *lines, new_run_dir(spark, "lake"))


def dump_line_rejects(spark, tables_dir):
    """Dump lines that ingestion skips, per dump."""
    use_utc(spark)
    lines = [_dump_lines(spark, tables_dir, n) for n in ("posts", "users", "tags")]
    return dump.dump_line_rejects(*lines)


def analyze_dump(spark, tables_dir):
    """Write every serving table into a new folder; returns the stage counts."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    out = new_run_dir(spark, "serving")
    counts = jobs.analyze_dump(spark, p, u, t, out, trends.DEFAULT_RUN_TS)
    return counts


def dump_to_tag_profiles(spark, tables_dir):
    """From the raw dumps to the tag dashboard in one run."""
    use_utc(spark)
    lines = [_dump_lines(spark, tables_dir, n) for n in ("tags", "users", "posts")]
    return jobs.dump_to_tag_profiles(spark, *lines, new_run_dir(spark, "dump-profiles"))


def merge_new_dump(spark, tables_dir):
    """The posts table after a newer dump of posts, users and tags is merged into the lake."""
    names = ("posts", "users", "tags")
    lake = dict(zip(names, _open(spark, tables_dir, *names)))
    out = new_run_dir(spark, "merged-lake")
    jobs.merge_new_dump(lake, {n: _dump_lines(spark, tables_dir, n) for n in names}, out)
    return jobs.read_serving(spark, out, "posts")


def refresh_after_new_dump(spark, tables_dir):
    """Every monthly tag count and expert that changes when a newer dump is taken in."""
    names = ("posts", "users", "tags")
    lake = dict(zip(names, _open(spark, tables_dir, *names)))
    return jobs.refresh_after_new_dump(spark, lake, {n: _dump_lines(spark, tables_dir, n) for n in names}, new_run_dir(spark, "refreshed"))


def export_serving_tables(spark, tables_dir):
    """Save the analysis as ORC tables in a new folder; returns what arrived."""
    p, u, t = _open(spark, tables_dir, "posts", "users", "tags")
    out = new_run_dir(spark, "exported")
    results = jobs.serving_results(p, u, t, trends.DEFAULT_RUN_TS)
    return jobs.export_serving_tables(spark, results, "orc", lambda name: {"path": f"{out}/{name}"})


def publish_post_events(spark, tables_dir):
    """Posts as feed messages, also written as text files."""
    (p,) = _open(spark, tables_dir, "posts")
    events = feed.publish_post_events(p)
    folder = new_run_dir(spark, "published")
    feed.write_post_events(events, folder)
    return events


def decode_post_events(spark, tables_dir):
    """Feed messages decoded into live posts, malformed ones marked."""
    (f,) = _open(spark, tables_dir, "post_feed")
    return live.decode_post_events(f)


def match_experts(spark, tables_dir):
    """Each live question paired with every expert of its tag."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    return live.match_experts(live.decode_post_events(f), ex.tag_experts(p, u))


def route_questions(spark, tables_dir):
    """Each live question id with the union of its experts."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    lists = ex.expert_lists(ex.tag_experts(p, u))
    return live.route_questions(live.decode_post_events(f), lists)


def route_questions_top_experts(spark, tables_dir):
    """Each live question with the three best experts of its tag."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    return live.route_questions_top_experts(live.decode_post_events(f), ex.tag_experts(p, u), 3)


def _feed(stream: SparkSession, tables_dir: str, name: str = "post_feed") -> DataFrame:
    """The folder's feed as a stream, be the table one file or a folder of files."""
    return feed.landed_feed_stream(stream, f"{tables_dir.rstrip('/')}/{name}.parquet*")


def live_run(spark: SparkSession, tables_dir: str, **options) -> str:
    """Run the live job over the folder's feed until it has caught up; returns its output root.

    The job runs in its own session, whose shuffle setting fixes the number of
    state partitions of its streams. The experts are computed in the caller's.
    """
    p, u = _open(spark, tables_dir, "posts", "users")
    stream = streaming_session(spark, STATE_PARTITIONS)
    run = new_run_dir(spark, "live")
    queries = live_job.run_live_job(
        stream, _feed(stream, tables_dir), ex.tag_experts(p, u), f"{run}/tables", f"{run}/checkpoint",
        trigger={"availableNow": True}, **options,
    )
    live_job.run_until_caught_up(queries)
    return f"{run}/tables"


def run_live_job(spark, tables_dir):
    """The whole live job over the feed; returns the hourly routed table."""
    return live_job.read_routed(spark, live_run(spark, tables_dir))


def route_live_questions(spark, tables_dir):
    """The hourly routed table kept by the live job."""
    return live_job.read_routed(spark, live_run(spark, tables_dir, outputs=ROUTING))


def switch_live_experts(spark, tables_dir, switch_ts=SWITCH_TS):
    """The hourly routed table where messages arriving from ``switch_ts`` on meet the experts of a newer dump."""
    names = ("posts", "users", "tags")
    lake = dict(zip(names, _open(spark, tables_dir, *names)))
    run = new_run_dir(spark, "switched")
    jobs.merge_new_dump(lake, {n: _dump_lines(spark, tables_dir, n) for n in names}, f"{run}/lake")
    merged = tables.snapshot(spark, f"{run}/lake")
    stream = streaming_session(spark, STATE_PARTITIONS)
    where = f"{run}/tables", f"{run}/checkpoint"
    live_job.publish_experts(spark, ex.tag_experts(merged.read("posts"), merged.read("users")), *where, switch_ts)
    live_job.run_until_caught_up(live_job.run_live_job(
        stream, _feed(stream, tables_dir), ex.tag_experts(lake["posts"], lake["users"]), *where, trigger={"availableNow": True}, outputs=ROUTING))
    return live_job.read_routed(spark, where[0])


def archive_live_posts(spark, tables_dir):
    """The day archive kept by the live job."""
    return live_job.read_archive(spark, live_run(spark, tables_dir, outputs=ARCHIVE))


def live_rejects(spark, tables_dir):
    """The quarantine of undecodable feed messages kept by the live job."""
    return live_job.read_rejects(spark, live_run(spark, tables_dir, outputs=("rejects",))).select(*live.REJECT_COLUMNS)


def hour_index(spark, tables_dir):
    """Hours holding routed questions, from the live job's period index."""
    return live_job.read_hour_index(spark, live_run(spark, tables_dir, outputs=ROUTING))


def trending_tags(spark, tables_dir):
    """Trending windows by event time, as the live job emits them."""
    return live_job.read_windows(spark, live_run(spark, tables_dir, outputs=TRENDS))


def trending_tags_arrival_time(spark, tables_dir):
    """Trending windows by arrival time."""
    return live_job.read_windows(spark, live_run(spark, tables_dir, time_col="arrival_ts", outputs=TRENDS))


def trending_tags_split_tags(spark, tables_dir):
    """Trending windows counting each tag of a 'a;b' field."""
    return live_job.read_windows(spark, live_run(spark, tables_dir, tag_sep=";", outputs=TRENDS))


def live_tag_counts(spark, tables_dir):
    """The trending snapshot of the newest emitted window."""
    return live_job.read_snapshot(spark, live_run(spark, tables_dir, outputs=TRENDS))


def live_tag_counts_with_zero(spark, tables_dir):
    """The trending snapshot with earlier tags at zero."""
    return live_job.read_snapshot(spark, live_run(spark, tables_dir, outputs=TRENDS), include_zero=True)


def top_live_tags(spark, tables_dir):
    """The ten top tags of the trending snapshot."""
    snapshot = live_job.read_snapshot(spark, live_run(spark, tables_dir, outputs=TRENDS))
    return lookups.top_live_tags(snapshot, DASHBOARD_ROWS)


def _newest_routed(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The routed questions of the newest indexed hour, and the index."""
    index = live_job.read_hour_index(spark, out)
    hour = index.agg(F.max("group_val")).first()[0]
    return live_job.read_routed(spark, out, hour), index


def latest_routed(spark, tables_dir):
    """The ten newest routed questions of the newest indexed hour."""
    routed, index = _newest_routed(spark, live_run(spark, tables_dir, outputs=ROUTING))
    return lookups.latest_routed(routed, index, DASHBOARD_ROWS)


def add_live_to_history(spark, tables_dir):
    """Monthly tag counts with the archived live questions added."""
    (p,) = _open(spark, tables_dir, "posts")
    out = live_run(spark, tables_dir, outputs=ARCHIVE)
    jobs.add_live_to_history(spark, p, live_job.read_archive(spark, out), out)
    return jobs.read_serving(spark, out, "tag_counts_by_month")


def _newest_day(archive: DataFrame) -> DataFrame:
    return archive.agg(F.max("group_day").alias("group_day"))


def latest_archived(spark, tables_dir):
    """The ten newest archived posts of the newest day."""
    archive = live_job.read_archive(spark, live_run(spark, tables_dir, outputs=ARCHIVE))
    return lookups.latest_archived(archive, _newest_day(archive), DASHBOARD_ROWS)


def compact_live_archive(spark, tables_dir):
    """Compact the newest day of the archive and return the compacted copy; an empty archive has none."""
    out = live_run(spark, tables_dir, outputs=ARCHIVE)
    archive = live_job.read_archive(spark, out)
    day = _newest_day(archive).first()["group_day"]
    return archive if day is None else live_job.compact_archive_day(spark, out, day)


def _shared_period_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let the live routing and the monthly counts write the period index that they
    share, and read the merged index back."""
    (p,) = _open(spark, tables_dir, "posts")
    out = live_run(spark, tables_dir, outputs=ROUTING)
    jobs.add_months(trends.tag_counts_by_month(p), out)
    return jobs.read_period_index(spark, out)


def period_index(spark, tables_dir):
    """The shared period index: months written by the analysis, hours by the live job."""
    return _shared_period_index(spark, tables_dir)


def list_periods(spark, tables_dir):
    """The ten newest months of the shared period index."""
    return lookups.list_periods(_shared_period_index(spark, tables_dir), trends.MONTHLY_TABLE, DASHBOARD_ROWS)


def replay_dump_as_stream(spark, tables_dir):
    """Replay the dump's posts through the live routing as a stream."""
    p, u = _open(spark, tables_dir, "posts", "users")
    stream = streaming_session(spark, STATE_PARTITIONS)
    run = new_run_dir(spark, "replay")
    feed.write_post_events(feed.publish_post_events(p), f"{run}/messages")
    source = feed.text_post_stream(stream, f"{run}/messages")
    queries = live_job.run_live_job(
        stream, source, ex.tag_experts(p, u), f"{run}/tables", f"{run}/checkpoint",
        trigger={"availableNow": True}, outputs=("routing",),
    )
    live_job.run_until_caught_up(queries)
    return live_job.read_routed(spark, f"{run}/tables")


def _approx_windows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    stream = streaming_session(spark, STATE_PARTITIONS)
    root = new_run_dir(spark, "approx-trends")
    approx_trending.approx_trending_tags(stream, _feed(stream, tables_dir, name), root)
    return approx_trending.read_approx_windows(spark, root)


def approx_trending_tags(spark, tables_dir):
    """Trending windows with bounded memory per window."""
    return _approx_windows(spark, tables_dir, "post_feed")


def approx_trending_tags_many_tags(spark, tables_dir):
    """Trending windows with bounded memory on a feed with over a thousand tags per window."""
    return _approx_windows(spark, tables_dir, "busy_feed")


def rising_tags(spark, tables_dir):
    """The tags of the busy feed that are asked about far more than usual, window by window."""
    use_utc(spark)
    stream, root = streaming_session(spark, STATE_PARTITIONS), new_run_dir(spark, "rising")
    live_job.run_until_caught_up([rising.run_rising_tags(_feed(stream, tables_dir, "busy_feed"), root, {"availableNow": True})])
    return rising.read_rising_tags(spark, root)


def assign_questions(spark, tables_dir):
    """Each new question with the one expert who should answer it, none of them flooded."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    return assignment.assign_questions(live.archive_live_posts(live.decode_post_events(f)), ex.tag_experts_by_id(p, u))


def live_micro_batch_latency(spark, tables_dir):
    """How long each micro-batch of 5,000 messages takes to reach every live output."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    stream = streaming_session(spark, SMALL_BATCH_PARTITIONS)
    return latency.time_micro_batches(spark, stream, f, ex.tag_experts(p, u), new_run_dir(spark, "latency"))


def erase_users(spark, tables_dir, user_ids=("3",)):
    """What is removed and changed when people are forgotten."""
    f, p, u = _open(spark, tables_dir, "post_feed", "posts", "users")
    return jobs.erase_users(spark, {"posts": p, "users": u}, live.decode_post_events(f), new_run_dir(spark, "erased"), list(user_ids))


def labelled_secret_findings(spark, tables_dir):
    """Pieces of pasted code that reviewers judged to be secrets or false alarms."""
    return findings.labelled_findings(*_open(spark, tables_dir, "snippets", "secret_reviews"))
