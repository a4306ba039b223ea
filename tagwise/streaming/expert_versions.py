"""The expert lists of a running live job: each holds for the messages that arrive from a given time on.

A list is published beside the earlier ones and taken up by the next micro-batch,
without a restart. What a message is matched with depends on its arrival time only,
not on how the feed is cut into micro-batches. Each micro-batch notes which lists
it knew, and goes by that note when it is retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators.experts import expert_lists
from tagwise.operators.live import LAST
from tagwise.plans import tables

ALWAYS = -LAST
KEPT_NOTES = 100
MICROSECOND = dt.timedelta(microseconds=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def since(version: str) -> int:
    """From which arrival time on a version holds, in microseconds; the first list has always held."""
    return int(version.rpartition("-since")[2]) if "-since" in version else ALWAYS


def list_id(writer: Column, version: Column) -> Column:
    """What names the expert list of a tag in one version of a job's lists."""
    return F.concat_ws("/", writer, version, "tag").alias("list_id")


class ExpertVersions:
    """The lists under ``path``, which belong to one live job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.notes: list[str] = []
        self.held: tuple[tuple, DataFrame] | None = None

    def publish(self, experts: DataFrame, start: dt.datetime | None = None) -> None:
        """Add a list that holds for messages arriving at ``start`` (with a time zone) or later; without it, for all.

        A list published later wins over earlier ones that hold from the same time on.
        """
        version = tables.new_version()
        tables.replace_table(expert_lists(experts), self.path, version if start is None else f"{version}-since{(start - EPOCH) // MICROSECOND}")

    def known(self) -> list[str]:
        """All lists written in full, by the time from which they hold."""
        found = [d.partition("=")[2] for d in tables.list_subdirs(self.spark, self.path) if d.startswith("version=")]
        found = [v for v in found if tables.path_exists(self.spark, f"{self.path}/version={v}/{tables.COMMIT_MARKER}")]
        return sorted(found, key=lambda v: (since(v), v))

    def first(self) -> str | None:
        """The list that the job started with, if it has been written."""
        return next((v for v in self.known() if since(v) == ALWAYS), None)

    def known_to(self, batch: str) -> list[str]:
        """The lists that a micro-batch goes by: those it noted at its first try, or all that are known now."""
        note = f"{self.path}/_used/{batch}"
        earlier = tables.read_note(self.spark, note)
        if earlier is not None:
            return earlier.split("\n")
        found = self.known()
        tables.write_note(self.spark, note, "\n".join(found))
        self.notes.append(note)
        if len(self.notes) > KEPT_NOTES:
            tables.remove(self.spark, self.notes.pop(0))
        return found

    def lists(self, batch: str, first_arrival: int | None = None) -> DataFrame:
        """(tag, names, list_id, since, until) of the lists that a micro-batch needs; its messages arrive from ``first_arrival`` on."""
        known = self.known_to(batch)
        ends = [since(v) for v in known[1:]] + [LAST]
        first = ALWAYS if first_arrival is None else first_arrival
        needed = tuple((v, end) for v, end in zip(known, ends) if since(v) < end and end > first)
        if self.held is None or self.held[0] != needed:
            if self.held is not None:
                self.held[1].unpersist()
            held = None
            for version, end in needed:
                rows = self.spark.read.parquet(f"{self.path}/version={version}").select(
                    "tag", "names", list_id(F.lit(self.path.rpartition("=")[2]), F.lit(version)), F.lit(since(version)).alias("since"), F.lit(end).alias("until"))
                held = rows if held is None else held.unionByName(rows)
            self.held = needed, held.cache()
        return self.held[1]
