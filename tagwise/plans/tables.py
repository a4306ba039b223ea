"""Result tables on plain Parquet: whole-table replacement and keyed upserts.

Replaced tables are written as numbered versions side by side
(``<path>/version=<v>/``); a reader takes the newest version whose commit
marker (``_SUCCESS``) exists, so it never sees a half-written table and the
switch to a new version is a single file appearing.

Keyed tables receive one partition per writer batch (``<path>/[<part>=<p>/]batch=<b>/``),
written with dynamic partition overwrite: a retried batch replaces its own
files and nothing else, so every write is idempotent. Readers merge rows
sharing a key with a rule that does not depend on write order (see the
``resolve_*`` operators), so redelivery and batching change nothing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_SUCCESS"
TOGETHER = "_together"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly under ``path``."""
    p, fs = _path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "._")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder that the calling job has written another name, in one step."""
    (old, fs), (new, _) = _path(spark, source), _path(spark, target)
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which appears complete or not at all."""
    p, fs = _path(spark, path)
    half, _ = _path(spark, f"{path.rpartition('/')[0]}/.{p.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(half)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    fs.rename(half, p)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None if there is no such file."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, built without any Python-side rows."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_version() -> str:
    """A version label that sorts by write time and is unique across writers."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str, version: str | None = None) -> str:
    """Replace a result table's whole contents with ``df``; returns the version written."""
    version = version or new_version()
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version of a replaced table, if any."""
    versions = (d.split("=", 1)[1] for d in list_subdirs(spark, path) if d.startswith("version="))
    return newest_committed(spark, path, sorted(versions, reverse=True))


def newest_committed(spark: SparkSession, path: str, versions: list[str]) -> str | None:
    """The first of ``versions``, given newest first, that was written in full."""
    return next((v for v in versions if path_exists(spark, f"{path}/version={v}/{COMMIT_MARKER}")), None)


def replace_again(df: DataFrame, path: str, written: list[str], version: str | None = None, keep: int = 3) -> None:
    """``replace_table`` for a job that replaces a table over and over.

    ``written`` lists the versions that this run of the job has written. All of
    them but the newest ``keep`` are removed, so the table stays small; the
    ones that stay serve readers that have just begun, and retried batches.
    """
    label = replace_table(df, path, version)
    written.append(label)
    while len(written) > keep:
        old, fs = _path(df.sparkSession, f"{path}/version={written.pop(0)}")
        if old.getName() != f"version={label}":
            fs.delete(old, True)


def read_replaced(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current contents of a replaced table (empty with ``schema`` if none yet)."""
    version = current_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/version={version}")


@dataclass(frozen=True)
class Snapshot:
    """The versions of several tables under one root that belong together."""

    spark: SparkSession
    root: str
    versions: dict[str, str] | None

    def holds(self, name: str) -> bool:
        return name in (self.versions or {})

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """One table of the snapshot; if it has none, empty with ``schema``.

        Under a root where no tables were ever committed together, each has its newest version.
        """
        if self.versions is None:
            return read_replaced(self.spark, f"{self.root}/{name}", schema)
        if name in self.versions:
            return self.spark.read.parquet(f"{self.root}/{name}/version={self.versions[name]}")
        if schema is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return empty_frame(self.spark, schema)


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The tables under ``root`` as they are now. Reads from one snapshot fit together, whatever is committed meanwhile."""
    version = current_version(spark, f"{root}/{TOGETHER}")
    if version is None:
        return Snapshot(spark, root, None)
    rows = spark.read.parquet(f"{root}/{TOGETHER}/version={version}").collect()
    return Snapshot(spark, root, {r["name"]: r["version"] for r in rows})


def commit_together(spark: SparkSession, root: str, versions: dict[str, str]) -> None:
    """Switch readers of ``root`` to new ``versions`` of several tables in one step; other tables stay as they are.

    A root has one writer at a time.
    """
    named = (snapshot(spark, root).versions or {}) | versions
    replace_table(spark.createDataFrame(sorted(named.items()), "name string, version string").coalesce(1), f"{root}/{TOGETHER}")


def replace_together(spark: SparkSession, root: str, results: dict[str, DataFrame]) -> None:
    """Replace several tables so that a reader sees all of them before or all after it."""
    commit_together(spark, root, {name: replace_table(df, f"{root}/{name}") for name, df in results.items()})


def write_batch(df: DataFrame, path: str, batch: str, partition_by: list[str] | None = None) -> None:
    """Add one batch of rows to a keyed table; writing the same batch again replaces it."""
    (
        df.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """All rows of a keyed table, unresolved, without the batch column.

    ``schema`` names the data columns and the partition columns, so partition
    values are read as text exactly as written.
    """
    full = T.StructType(
        list(schema.fields)
        + [T.StructField(c, T.StringType()) for c in (partition_by or []) if c not in schema.names]
        + [T.StructField("batch", T.StringType())]
    )
    if not path_exists(spark, path):
        return empty_frame(spark, full).drop("batch")
    return (
        spark.read.schema(full)
        .option("basePath", path)
        .option("ignoreMissingFiles", "true")
        .parquet(path)
        .drop("batch")
    )


def _part_dirs(spark: SparkSession, root: str, part_col: str | None, value: str | None) -> list[str]:
    """Relative folders holding batches: one per partition value, or the table root."""
    if part_col is None:
        return [""]
    parts = [d for d in list_subdirs(spark, root) if d.startswith(f"{part_col}=")]
    return [d for d in parts if value is None or d == f"{part_col}={value}"]


COPY = "batch=compacted-"


def _manifests(root: str, part: str) -> str:
    return f"{root}/_compactions/{part or 'all'}"


def _compacted(spark: SparkSession, root: str, part: str) -> tuple[set[str], set[str]]:
    """The batches that merged copies cover, and the copies in use, as the newest manifest says."""
    version = current_version(spark, _manifests(root, part))
    if version is None:
        return set(), set()
    rows = spark.read.schema("batch string, is_copy boolean").parquet(f"{_manifests(root, part)}/version={version}").collect()
    return {r.batch for r in rows if not r.is_copy}, {r.batch for r in rows if r.is_copy}


def live_batches(spark: SparkSession, root: str, part: str = "") -> list[str]:
    """The folders of one partition that together hold its rows: copies in use, and batches that none covers.

    The manifest is read before the folders are listed. A compaction that ends in
    between then changes nothing, as its copy is not in use yet for this reader
    and what it covers stays for a while.
    """
    covered, copies = _compacted(spark, root, part)
    found = [b for b in list_subdirs(spark, f"{root}/{part}".rstrip("/")) if b.startswith("batch=")]
    return [b for b in found if b in copies or not (b in covered or b.startswith(COPY))]


def batch_paths(spark: SparkSession, root: str, part_col: str | None = None, value: str | None = None) -> list[str]:
    """The batch partitions a reader of a keyed table needs.

    These are the live ones for each value of ``part_col``, or for just
    ``value``; the whole table is one partition when ``part_col`` is None.
    """
    return [f"{root}/{part}/{b}" if part else f"{root}/{b}"
            for part in _part_dirs(spark, root, part_col, value) for b in live_batches(spark, root, part)]


def read_partitions(
    spark: SparkSession, root: str, schema: T.StructType, part_col: str | None = None, value: str | None = None
) -> DataFrame:
    """The rows of a keyed table, skipping batches a compacted copy covers."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    paths = batch_paths(spark, root, part_col, value)
    if not paths:
        return empty_frame(spark, full).drop("batch")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("batch")


def compact_partition(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    part_col: str | None,
    value: str | None,
    merge,
    version: str | None = None,
    batches: list[str] | None = None,
    manifests: list[str] | None = None,
) -> str:
    """Rewrite one partition of a keyed table (the whole table when ``part_col``
    is None), or only its live ``batches`` given, as a single merged copy; returns the copy's path.

    ``merge`` turns the rows into one row per key in the stored form
    (``schema``). The copy is written first, then a manifest naming the batches
    it covers is committed, so readers switch from the batches to the copy in one
    step and see the same merged rows either way. Covered batches stay; a job
    that runs for long removes its own (``plans.upkeep``), and hands in the list
    of ``manifests`` that it has written, of which old ones go.
    """
    version = version or new_version()
    part = f"{part_col}={value}" if part_col else ""
    folder = f"{root}/{part}" if part else root
    covered, copies = _compacted(spark, root, part)
    folded = live_batches(spark, root, part) if batches is None else batches
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    rows = spark.read.schema(full).option("basePath", root).parquet(*[f"{folder}/{b}" for b in folded]) if folded else empty_frame(spark, full)
    copy = f"{COPY}{version}"
    merge(rows.drop("batch")).select(*[c for c in schema.names if c != part_col]).write.mode("overwrite").parquet(f"{folder}/{copy}")
    there = set(list_subdirs(spark, folder))
    named = [(b, False) for b in sorted((covered & there) | set(folded))] + [(b, True) for b in sorted((copies - set(folded)) | {copy})]
    manifest = spark.createDataFrame(named, "batch string, is_copy boolean").coalesce(1)
    replace_again(manifest, _manifests(root, part), [] if manifests is None else manifests, version)
    return f"{folder}/{copy}"
