"""Directory layout of a stored table: one directory per write, named after its job and batch.

A replayed batch finds its existing directory and skips the write. It also reads the
table snapshot from before that write, so it produces the same result as the first attempt.
Directories are grouped so that a write only has to list the latest group.
"""

from __future__ import annotations

import re
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from retailflow import folders

WRITES_PER_GROUP = 256
LOAD_DIR_GLOB = "writes=*/load=*"

_GROUP_DIR_PATTERN = re.compile(r"writes=(\d+)")
_LOAD_DIR_PATTERN = re.compile(r"load=(\d+)-(\d+)\.(\w+)\.(\d+)")


class Load(NamedTuple):
    """A streaming micro-batch or a batch job run. A load without a number is never treated as a replay."""

    job: str
    number: int | None


class LoadDirectory(NamedTuple):
    """A directory holding the rows of writes ``first`` through ``last``, where ``load`` made the last write."""

    first: int
    last: int
    load: Load

    @property
    def name(self) -> str:
        """The directory path relative to the table root."""
        job, batch_id = self.load
        return f"writes={self.last // WRITES_PER_GROUP}/load={self.first}-{self.last}.{job}.{batch_id}"


class PublishedLoads:
    """The published load directories of the table at ``path``. Groups are listed lazily and cached."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._groups: dict[int, dict[int, LoadDirectory]] = {}

    @cached_property
    def recent(self) -> list[LoadDirectory]:
        """The directories in the latest non-empty group, oldest write first."""
        matches = map(
            _GROUP_DIR_PATTERN.fullmatch, folders.entry_names(self._spark, self._path)
        )
        groups = map(
            self._group,
            sorted((int(match[1]) for match in matches if match), reverse=True),
        )
        return sorted(
            next(filter(None, groups), {}).values(), key=lambda load_dir: load_dir.last
        )

    @property
    def writes(self) -> int:
        """The number of writes so far, which is also the sequence number of the next write."""
        return self.recent[-1].last + 1 if self.recent else 0

    def last_of(self, job: str) -> LoadDirectory | None:
        """Return the latest directory written by ``job``. Older groups are listed only if newer ones have no match."""
        for group_number in range((self.writes - 1) // WRITES_PER_GROUP, -1, -1):
            if job_writes := [
                last_write
                for last_write, load_dir in self._group(group_number).items()
                if load_dir.load.job == job
            ]:
                return self._group(group_number)[max(job_writes)]
        return None

    def covering(self, num_writes: int) -> list[LoadDirectory]:
        """Return the directories that cover each of the first ``num_writes`` writes exactly once, oldest first."""
        selected_dirs = []
        while num_writes > 0:
            selected_dirs.append(
                self._group((num_writes - 1) // WRITES_PER_GROUP).get(num_writes - 1)
            )
            # The oldest writes of an append-only table may have expired.
            num_writes = selected_dirs[-1].first if selected_dirs[-1] else 0
        return [load_dir for load_dir in reversed(selected_dirs) if load_dir]

    def superseded(self) -> list[LoadDirectory]:
        """Return the directories no longer needed by new readers or by a replay of the last write."""
        required_dirs = {*self.covering(self.writes), *self.covering(self.writes - 1)}
        groups = map(self._group, range(self.writes // WRITES_PER_GROUP + 1))
        return sorted(
            load_dir
            for group in groups
            for load_dir in group.values()
            if load_dir not in required_dirs
        )

    def _group(self, number: int) -> dict[int, LoadDirectory]:
        """Return a group's directories, keyed by the sequence number of their last write."""
        if number not in self._groups:
            matches = map(
                _LOAD_DIR_PATTERN.fullmatch,
                folders.entry_names(self._spark, f"{self._path}/writes={number}"),
            )
            load_dirs = (
                LoadDirectory(
                    int(match[1]), int(match[2]), Load(match[3], int(match[4]))
                )
                for match in matches
                if match
            )
            self._groups[number] = {load_dir.last: load_dir for load_dir in load_dirs}
        return self._groups[number]
