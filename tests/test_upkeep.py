"""Tables that a job writes for long: few folders, the same rows, and room for slow readers."""

import uuid

from pyspark.sql import functions as F

from tagwise.plans import tables
from tagwise.plans.upkeep import Upkeep
from tagwise.session import shared_root


def newest(rows):
    return rows.groupBy("part", "k").agg(F.max("v").alias("v"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


class Clock:
    now = 0.0

    def __call__(self):
        return self.now


def test_folders_stay_few_and_rows_the_same(spark):
    root, clock = f"{shared_root(spark)}/test-upkeep-{uuid.uuid4().hex}", Clock()
    schema = spark.createDataFrame([], "part string, k long, v long").schema
    upkeep, most, expected = Upkeep(fan_in=3, keep_seconds=2, clock=clock), 0, {}
    tables.write_batch(spark.createDataFrame([("a", -1, 0)], schema), root, "writer-000000000004", ["part"])
    expected["a", -1] = 0
    for i in range(5, 32):
        rows = [("a", i % 7, i), ("b" if i % 5 else "a", 100, i)]
        expected.update({(p, k): v for p, k, v in rows})
        label = f"writer-{i:012d}"
        upkeep.wrote(root, label)
        tables.write_batch(spark.createDataFrame(rows, schema), root, label, ["part"])
        began = tables.read_partitions(spark, root, schema, "part") if i % 9 == 0 else None
        upkeep.merge(spark, root, schema, "part", newest)
        upkeep.remove_covered(spark)
        if began is not None:
            # This reader listed its folders before the merge.
            assert {(p, k): v for p, k, v in rows_of(newest(began))} == expected
        clock.now += 1
        most = max(most, len(tables.list_subdirs(spark, f"{root}/part=a")))
    assert most <= 13
    assert {(p, k): v for p, k, v in rows_of(newest(tables.read_partitions(spark, root, schema, "part")))} == expected
    upkeep.merge(spark, root, schema, "part", newest, everything=True)
    clock.now += 2
    upkeep.remove_covered(spark)
    # The batch of an earlier run is covered, too, but not this run's to remove.
    left = tables.list_subdirs(spark, f"{root}/part=a")
    assert left[0].startswith(tables.COPY) and left[1:] == ["batch=writer-000000000004"]
    assert {(p, k): v for p, k, v in rows_of(tables.read_partitions(spark, root, schema, "part").select("part", "k", "v"))} == expected
    before = tables.list_subdirs(spark, f"{root}/part=b")
    upkeep.merge(spark, root, schema, "part", newest, everything=True)
    assert tables.list_subdirs(spark, f"{root}/part=b") == before


def test_copy_without_a_manifest_is_not_read(spark):
    root = f"{shared_root(spark)}/test-upkeep-{uuid.uuid4().hex}"
    schema = spark.createDataFrame([], "k long").schema
    tables.write_batch(spark.createDataFrame([(1,)], schema), root, "w-000000000001")
    spark.createDataFrame([(1,)], schema).write.parquet(f"{root}/{tables.COPY}stopped")
    assert rows_of(tables.read_partitions(spark, root, schema)) == [(1,)]
