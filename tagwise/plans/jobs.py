"""The batch jobs: dump ingestion, the analysis that writes every serving table,
and the two chained together up to the tag dashboard.

Each step is a lazy DataFrame plan; the job only decides what to write and
where. No debug actions run between steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwise.functions.columns import month_key
from tagwise.operators import experts as ex
from tagwise.operators import erasure, faq, live, lookups, posts, refresh, trends
from tagwise.plans import tables
from tagwise.schemas import PERIOD_INDEX_SCHEMA
from tagwise.session import new_run_dir
from tagwise.sources import dump
from tagwise.sources.dump import INGEST_POSTS_SQL, INGEST_TAGS_SQL, INGEST_USERS_SQL
from tagwise.sources.lake import write_lake

SERVING_TABLES = [
    "tag_counts", "tag_counts_by_month", "faq_unanswered", "faq_answered", "tag_experts",
]
PERIOD_INDEX = "posts_data"
FILE_FORMATS = {"csv", "json", "orc", "parquet", "xml"}
# What CSV needs to keep padding, quotes and line breaks, unless the caller's options say otherwise.
EXACT_CSV = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Read with another mark for null than the empty text, a field without quotes is null and one with quotes is ''.
EXACT_CSV_READ = EXACT_CSV | {"nullValue": "\0"}


def ingest_dump(
    spark: SparkSession,
    tags_lines: DataFrame,
    users_lines: DataFrame,
    posts_lines: DataFrame,
    lake_root: str,
    on_bad_number: str = "fail",
) -> DataFrame:
    """Load the tags, users and posts dumps into lake tables under ``lake_root``.

    Tables are written in that order, each refusing to overwrite an existing
    table. Returns (table_name, n_rows) read back from the written tables.
    """
    built = [
        ("tags", dump.ingest_tags(tags_lines)),
        ("users", dump.ingest_users(users_lines)),
        ("posts", dump.ingest_posts(posts_lines, on_bad_number)),
    ]
    sizes = None
    for name, df in built:
        path = f"{lake_root}/{name}"
        write_lake(df, path)
        size = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def serving_results(posts_df: DataFrame, users: DataFrame, tags: DataFrame, run_ts: dt.datetime | None) -> dict[str, DataFrame]:
    """The serving tables of the analysis, as lazy plans keyed by table name."""
    lean = posts_df.drop("body")
    return {
        "tag_counts": trends.tag_counts(tags, run_ts),
        "tag_counts_by_month": trends.tag_counts_by_month(lean),
        "faq_unanswered": faq.faq_unanswered(lean),
        "faq_answered": faq.faq_answered(lean),
        "tag_experts": ex.tag_experts(lean, users),
    }


def analyze_dump(
    spark: SparkSession,
    posts_df: DataFrame,
    users: DataFrame,
    tags: DataFrame,
    out_root: str,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Write every serving table under ``out_root`` and return the stage counts.

    The serving tables are replaced whole and all at once; the months are merged
    into the period index, so months of earlier runs stay.
    """
    stamp = run_ts or dt.datetime.now(dt.timezone.utc)
    index = with_months(spark, trends.month_index(posts_df), out_root)
    tables.replace_together(spark, out_root, serving_results(posts_df, users, tags, stamp) | {PERIOD_INDEX: index})
    return posts.stage_counts(posts_df.drop("body"), users, tags)


def add_months(monthly: DataFrame, out_root: str) -> None:
    """Add the months of ``monthly`` counts to the period index; every run has a label of its own."""
    tables.write_batch(trends.months_of(monthly), f"{out_root}/{PERIOD_INDEX}", f"analysis-{tables.new_version()}")


def with_months(spark: SparkSession, months: DataFrame, out_root: str) -> DataFrame:
    """The period index that analyses have left under ``out_root``, with ``months`` added."""
    return tables.snapshot(spark, out_root).read(PERIOD_INDEX, PERIOD_INDEX_SCHEMA).unionByName(months).distinct()


def read_serving(spark: SparkSession, out_root: str, name: str, cache: bool = False) -> DataFrame:
    """The current contents of one serving table; ``cache`` keeps it in memory for repeated reads.

    Tables that must fit together are read from one ``tables.snapshot``.
    """
    df = tables.snapshot(spark, out_root).read(name)
    return df.cache() if cache else df


def read_period_index(spark: SparkSession, out_root: str) -> DataFrame:
    """The merged period index of analyses and live jobs: one row per (table_name, group_val)."""
    rows = tables.read_partitions(spark, f"{out_root}/{PERIOD_INDEX}", PERIOD_INDEX_SCHEMA)
    rows = rows.unionByName(tables.snapshot(spark, out_root).read(PERIOD_INDEX, PERIOD_INDEX_SCHEMA))
    return rows.select("table_name", "group_val").distinct()


def repeated_ids(lake: DataFrame) -> DataFrame:
    """The ids that several rows of ``lake`` share, found without reading anything else."""
    return lake.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")


def merge_newer(lake: DataFrame, newer: DataFrame) -> DataFrame:
    """``lake`` brought up to date: one row per id, that of ``newer`` where it has the id.

    Rows of ``lake`` that stay as they are only pass a check of their id.
    """
    repeated, known = repeated_ids(lake), newer.select("id")
    kept = lake.join(known.unionByName(repeated), "id", "left_anti")
    once = lake.join(repeated, "id", "left_semi").join(known, "id", "left_anti").dropDuplicates(["id"])
    return kept.select(*newer.columns).unionByName(once.select(*newer.columns)).unionByName(newer)


def _read_dump(lines: dict[str, DataFrame]) -> dict[str, DataFrame]:
    ingest = {"posts": dump.ingest_posts, "users": dump.ingest_users, "tags": dump.ingest_tags}
    return {name: read(dump.latest_lines(lines[name])) for name, read in ingest.items()}


def merge_new_dump(lake: dict[str, DataFrame], lines: dict[str, DataFrame], out_root: str) -> None:
    """Merge a newer dump into the tables ``posts``, ``users`` and ``tags``, written under ``out_root``.

    Readers see all three tables before or all after the merge. Rows are never
    mixed: an empty value of the dump replaces a filled one.
    """
    merged = {name: merge_newer(lake[name], newer) for name, newer in _read_dump(lines).items()}
    tables.replace_together(lake["posts"].sparkSession, out_root, merged)


def refresh_after_new_dump(
    spark: SparkSession, lake: dict[str, DataFrame], lines: dict[str, DataFrame], out_root: str, threshold: int = ex.DEFAULT_THRESHOLD
) -> DataFrame:
    """Merge a newer dump into the lake and bring the monthly tag counts and the experts up to date.

    Returns (table_name, name, item, old_count, new_count) for every figure that
    changed: a month's count of a tag, or a tag's expert. ``lake`` has the tables as
    they stand. The figures under ``out_root`` are those of that lake; without any, they
    are counted first. After that only changed rows are counted. Lake, figures and
    period index are committed together.

    ``expert_counts``, kept beside ``tag_experts``, has everybody's accepted answers, as
    later dumps may lift them above the threshold.
    """
    lean = lake["posts"].select(*refresh.POST_COLUMNS)
    if not tables.snapshot(spark, out_root).holds("expert_counts"):
        first = {"tag_counts_by_month": trends.tag_counts_by_month(lake["posts"]), "expert_counts": ex.tag_experts(lake["posts"], lake["users"], 0)}
        tables.replace_together(spark, out_root, first | {PERIOD_INDEX: with_months(spark, trends.month_index(lean), out_root)})
    before, scratch = tables.snapshot(spark, out_root), new_run_dir(spark, "refresh")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    newer = {name: kept(df, f"newer_{name}") for name, df in _read_dump(lines).items()}
    versions = {name: tables.replace_table(merge_newer(lake[name], newer[name]), f"{out_root}/{name}") for name in newer}
    merged = {name: spark.read.parquet(f"{out_root}/{name}/version={version}") for name, version in versions.items()}
    columns = {"posts": refresh.POST_COLUMNS, "users": refresh.USER_COLUMNS}
    changes = {name: kept(refresh.row_changes(lake[name], merged[name], wanted, newer[name].select("id").unionByName(repeated_ids(lake[name]))), f"changed_{name}")
               for name, wanted in columns.items()}

    monthly, counts = before.read("tag_counts_by_month"), before.read("expert_counts")
    months = kept(refresh.changed_figures(monthly, refresh.month_changes(changes["posts"]), refresh.MONTH_KEYS, "count"), "months")
    answers = kept(refresh.changed_figures(
        counts, refresh.expert_changes(lean, merged["posts"], changes["posts"], lake["users"], merged["users"], changes["users"]),
        refresh.EXPERT_KEYS, "ans_count"), "experts")
    new_counts = refresh.with_figures(counts, answers, refresh.EXPERT_KEYS, "ans_count")
    results = {
        "tag_counts_by_month": refresh.with_figures(monthly, months, refresh.MONTH_KEYS, "count"),
        "expert_counts": new_counts,
        "tag_experts": new_counts.where(F.col("ans_count") > threshold),
        PERIOD_INDEX: with_months(spark, trends.months_of(months.where(F.col("new_count") > 0)), out_root),
    }
    tables.commit_together(spark, out_root, versions | {name: tables.replace_table(df, f"{out_root}/{name}") for name, df in results.items()})

    def shown(count: str) -> Column:
        return F.when(F.col(count) > threshold, F.col(count)).otherwise(0).alias(count)

    experts = answers.select("tag", "expert_name", shown("old_count"), shown("new_count")).where(F.col("old_count") != F.col("new_count"))
    return months.select(F.lit("tag_counts_by_month").alias("table_name"), "name", month_key("year", "month").alias("item"), "old_count", "new_count").unionByName(
        experts.select(F.lit("tag_experts").alias("table_name"), F.col("tag").alias("name"), F.col("expert_name").alias("item"), "old_count", "new_count"))


def erase_users(spark: SparkSession, lake: dict[str, DataFrame], decoded: DataFrame, out_root: str, user_ids: list[str]) -> DataFrame:
    """Write the lake without the given users, and the experts and routed questions that follow from it.

    Returns (table_name, n_removed, n_changed) for the users, posts, experts and
    routed questions. ``decoded`` is the decoded feed. Routed questions are stored
    with the ids of their expert lists, which are a table of their own. The results
    as they were are written first, to compare with, and are removed once the new
    ones are in use.
    ``lake`` itself, and versions that other runs have written, still name these
    people and are for their owner to remove.
    """
    keys = {"tag_experts": ["tag", "expert_name"], live.HOURLY_TABLE: ["group_hour", "creation_date", "id"]}

    def results(tables_now: dict[str, DataFrame]) -> tuple[dict[str, str], dict[str, DataFrame]]:
        experts = ex.tag_experts(tables_now["posts"], tables_now["users"])
        found = stored({"tag_experts": experts})
        lists = stored({"expert_lists": ex.expert_lists(found[1]["tag_experts"])})
        routed = stored({live.HOURLY_TABLE: live.merge_listed(live.listed_questions(decoded, lists[1]["expert_lists"]))})
        return found[0] | lists[0] | routed[0], found[1] | lists[1] | routed[1]

    def comparable(found: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # A digest stands for the names, which may be long.
        texts = live.list_texts(found[live.HOURLY_TABLE], found["expert_lists"]).select("list_ids", F.sha2("experts", 256).alias("experts"))
        return found | {live.HOURLY_TABLE: found[live.HOURLY_TABLE].join(texts, "list_ids").drop("list_ids")}

    def stored(found: dict[str, DataFrame]) -> tuple[dict[str, str], dict[str, DataFrame]]:
        versions = {name: tables.replace_table(df, f"{out_root}/{name}") for name, df in found.items()}
        return versions, {name: spark.read.schema(df.schema).parquet(f"{out_root}/{name}/version={versions[name]}") for name, df in found.items()}

    outdated, before = results(lake)
    cleaned, clean = stored({"users": erasure.without_users(lake["users"], user_ids), "posts": erasure.without_authors(lake["posts"], user_ids)})
    renewed, after = results(clean)
    before, after = comparable(before), comparable(after)
    counts = erasure.erased_rows(lake["users"], lake["posts"], user_ids) | {name: erasure.touched(before[name], after[name], key) for name, key in keys.items()}
    tables.replace_table(erasure.report(counts), f"{out_root}/erasures")
    tables.commit_together(spark, out_root, cleaned | renewed)
    for name, version in outdated.items():
        tables.remove(spark, f"{out_root}/{name}/version={version}")
    return tables.read_replaced(spark, f"{out_root}/erasures")


def add_live_to_history(spark: SparkSession, posts_df: DataFrame, archive: DataFrame, out_root: str) -> None:
    """Write the monthly tag counts of posts and archived live questions together, and index their months.

    Live questions that the posts already hold are left out, so a later dump
    that contains them changes no count.
    """
    new = archive.filter(F.col("post_type_id") == "1").join(posts_df.select("id"), "id", "left_anti")
    pieces = F.filter(F.split("tags", ";"), lambda t: t != "")
    named = F.explode(F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("")))).alias("name")
    live = new.select(F.year("creation_date").alias("year"), F.month("creation_date").alias("month"), named)
    live = live.groupBy("year", "month", "name").agg(F.count(F.lit(1)).alias("count"))
    both = trends.tag_counts_by_month(posts_df).unionByName(live)
    tables.replace_together(spark, out_root, {"tag_counts_by_month": both.groupBy("year", "month", "name").agg(F.sum("count").alias("count"))})
    add_months(read_serving(spark, out_root, "tag_counts_by_month"), out_root)


def export_serving_tables(
    spark: SparkSession,
    results: dict[str, DataFrame],
    table_format: str,
    options: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Save the serving tables to another store and return (table_name, n_rows) as read back from it.

    ``table_format`` is any format that the session knows; ``options(name)``
    gives the options that lead to one table, such as its path. Tables are
    replaced whole, but ``period_index`` gains the months that it lacks.
    """
    csv = table_format == "csv"

    def stored(name: str, schema: T.StructType) -> DataFrame:
        # Text formats keep no types, so the known ones are given where the format takes them.
        reader = spark.read.schema(schema) if table_format in FILE_FORMATS else spark.read
        return reader.format(table_format).options(**(EXACT_CSV_READ if csv else {}) | options(name)).load()

    def save(df: DataFrame, name: str, mode: str) -> None:
        df.write.format(table_format).options(**(EXACT_CSV if csv else {}) | options(name)).mode(mode).save()

    for name, df in results.items():
        save(df, name, "overwrite")
    months = trends.months_of(results["tag_counts_by_month"])
    # An empty append makes the index where the store has none yet, so that a failing read is never taken for that.
    save(tables.empty_frame(spark, PERIOD_INDEX_SCHEMA), "period_index", "append")
    save(months.join(stored("period_index", PERIOD_INDEX_SCHEMA), ["table_name", "group_val"], "left_anti"), "period_index", "append")
    schemas = {name: df.schema for name, df in results.items()} | {"period_index": PERIOD_INDEX_SCHEMA}
    sizes = [stored(name, schema).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, schema in schemas.items()]
    return reduce(DataFrame.unionByName, sizes)


def dump_to_tag_profiles(
    spark: SparkSession,
    tags_lines: DataFrame,
    users_lines: DataFrame,
    posts_lines: DataFrame,
    work_root: str,
    tags: int = 20,
    n: int = 10,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """From raw dumps to the tag dashboard: ingest, analyse, then profile the top tags."""
    lake = f"{work_root}/lake"
    serving = f"{work_root}/serving"
    ingest_dump(spark, tags_lines, users_lines, posts_lines, lake)
    p, u, t = (spark.read.parquet(f"{lake}/{name}") for name in ("posts", "users", "tags"))
    analyze_dump(spark, p, u, t, serving, run_ts or trends.DEFAULT_RUN_TS)
    return lookups.tag_profiles(
        read_serving(spark, serving, "tag_counts"),
        read_serving(spark, serving, "faq_answered"),
        read_serving(spark, serving, "faq_unanswered"),
        read_serving(spark, serving, "tag_experts"),
        tags,
        n,
    )


def _over_ingested_sql(query_sql: str) -> str:
    """``query_sql`` evaluated over tables ingested from the dumps instead of the lake."""
    body = query_sql.strip().removeprefix("WITH ")
    return f"""
WITH posts AS ({INGEST_POSTS_SQL}),
users AS ({INGEST_USERS_SQL}),
tags AS ({INGEST_TAGS_SQL}),
{body}"""


# Reference SQL (DuckDB): the tag dashboard over tables ingested from the dumps.
DUMP_TO_TAG_PROFILES_SQL = _over_ingested_sql(lookups.TAG_PROFILES_SQL)
