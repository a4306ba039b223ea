"""Keeping keyed tables small while a job writes them for weeks.

Every batch of a live job adds a folder to each of its tables. ``Upkeep`` merges
them in levels: as soon as ``fan_in`` folders of one level are there, they become
one of the next. So a table has a few folders for each level, and each row is
rewritten once a level, not once for each merge.

What a merged copy covers stays readable for ``keep_seconds``, so that readers who
listed the folders before can finish, and is then removed. Only folders written by
this run of the job are removed.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagwise.plans import tables

FAN_IN = 16
KEEP_SECONDS = 900.0


def level(folder: str) -> int:
    """How often the rows of a folder were merged; copies of unknown origin count as merged for good."""
    if not folder.startswith(tables.COPY):
        return 0
    found = re.search(r"-L(\d+)$", folder)
    return int(found[1]) if found else 99


class Upkeep:
    """Merges and removes the folders that one run of a job writes. A table must have only one of these at a time."""

    def __init__(self, fan_in: int = FAN_IN, keep_seconds: float = KEEP_SECONDS, clock: Callable[[], float] = time.monotonic):
        self.fan_in, self.keep_seconds, self.clock = fan_in, keep_seconds, clock
        self.first: dict[tuple[str, str], str] = {}
        self.copies: set[str] = set()
        self.covered: list[tuple[float, str]] = []
        self.manifests: defaultdict[str, list[str]] = defaultdict(list)

    def wrote(self, root: str, label: str) -> None:
        """Note a batch written to the table at ``root``; labels end in a number that grows from batch to batch."""
        self.first.setdefault((root, label.rpartition("-")[0]), label)

    def made_here(self, root: str, folder: str) -> bool:
        """Whether this run wrote a folder: it is a copy made here, or its number is at least that of this run's first batch."""
        label = folder.rpartition("batch=")[2]
        first = self.first.get((root, label.rpartition("-")[0]))
        return folder in self.copies or (first is not None and label >= first)

    def merge(self, spark: SparkSession, root: str, schema: T.StructType, part_col: str | None, merge: Callable[[DataFrame], DataFrame], everything: bool = False) -> None:
        """Merge the folders of each partition that are due, or all of them into one with ``everything``."""
        parts = [d for d in tables.list_subdirs(spark, root) if d.startswith(f"{part_col}=")] if part_col else [""]
        for part in parts:
            levels = defaultdict(list)
            for batch in tables.live_batches(spark, root, part):
                levels[level(batch)].append(batch)
            if everything:
                found = sum(levels.values(), [])
                due = [(max(levels), found)] if len(found) > 1 or 0 in levels else []
            else:
                due = [(depth, found) for depth, found in levels.items() if len(found) >= self.fan_in and depth < 99]
            for depth, found in due:
                folder = f"{root}/{part}" if part else root
                version = f"{tables.new_version()}-L{min(depth, 97) + 1}"
                value = part.partition("=")[2] if part else None
                self.copies.add(tables.compact_partition(spark, root, schema, part_col, value, merge, version, found, self.manifests[folder]))
                now = self.clock()
                self.covered += [(now, f"{folder}/{b}") for b in found if self.made_here(root, f"{folder}/{b}")]

    def remove_covered(self, spark: SparkSession) -> int:
        """Remove the folders that copies have covered for ``keep_seconds``; returns how many."""
        due = [path for since, path in self.covered if self.clock() - since >= self.keep_seconds]
        for path in due:
            tables.remove(spark, path)
            self.copies.discard(path)
        self.covered = [entry for entry in self.covered if entry[1] not in set(due)]
        return len(due)
