"""Result tables: versioned replacement and idempotent keyed batches."""

import uuid

from helpers import data_dir
from pyspark.sql import types as T

from tagwise.plans import tables
from tagwise.session import shared_root

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_rewriting_a_batch_replaces_only_that_batch(spark):
    path = f"{shared_root(spark)}/test-tables-{uuid.uuid4().hex}"
    one = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    two = spark.createDataFrame([("c", 3)], SCHEMA)
    tables.write_batch(one, path, "w-000000000001")
    tables.write_batch(two, path, "w-000000000002")
    tables.write_batch(one, path, "w-000000000001")
    rows = sorted(tuple(r) for r in tables.read_batches(spark, path, SCHEMA).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 3)]


def test_replace_reads_newest_committed_version(spark):
    path = f"{shared_root(spark)}/test-tables-{uuid.uuid4().hex}"
    assert tables.read_replaced(spark, path, SCHEMA).count() == 0
    tables.replace_table(spark.createDataFrame([("a", 1)], SCHEMA), path, version="0001")
    tables.replace_table(spark.createDataFrame([("b", 2)], SCHEMA), path, version="0002")
    assert [tuple(r) for r in tables.read_replaced(spark, path, SCHEMA).collect()] == [("b", 2)]


def test_newest_version_is_found_without_asking_for_all(spark, monkeypatch):
    path = f"{shared_root(spark)}/test-tables-{uuid.uuid4().hex}"
    written, asked = [], []
    for i in range(6):
        tables.replace_again(spark.createDataFrame([("a", i)], SCHEMA), path, written, version=f"{i:04d}")
    assert tables.list_subdirs(spark, path) == ["version=0003", "version=0004", "version=0005"]
    # Hundreds of versions from elsewhere, all older.
    folder, fs = tables._path(spark, path)
    for i in range(300):
        fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"version=0000-{i:04d}"))
    real = tables.path_exists
    monkeypatch.setattr(tables, "path_exists", lambda s, p: asked.append(p) or real(s, p))
    assert [r.v for r in tables.read_replaced(spark, path, SCHEMA).collect()] == [5]
    assert len(asked) == 1


def test_months_of_earlier_analyses_stay(spark):
    from tagwise.operators import trends
    from tagwise.plans import jobs

    out = f"{shared_root(spark)}/test-index-{uuid.uuid4().hex}"
    posts, users, tags = (spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in ("posts", "users", "tags"))
    for years in ("year(creation_date) < 2018", "year(creation_date) >= 2018"):
        jobs.analyze_dump(spark, posts.where(years), users, tags, out, trends.DEFAULT_RUN_TS)
    tables.write_batch(spark.createDataFrame([("live_posts_experts_by_hour", "2024.05.01 00")], "table_name string, group_val string"),
                       f"{out}/{jobs.PERIOD_INDEX}", "live-x")
    found = sorted(r.group_val for r in jobs.read_period_index(spark, out).collect())
    months = {years: {r.group_val for r in trends.month_index(posts.where(years)).collect()} for years in ("year(creation_date) < 2018", "year(creation_date) >= 2018")}
    assert all(months.values())
    assert found == sorted(set.union(*months.values()) | {"2024.05.01 00"})
