"""A commit log for atomically updating small state, such as a table manifest."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from martwork.sources.files import join_path, exists, read_file, write_file


@dataclass(frozen=True)
class Journal:
    """A folder of sequentially numbered JSON files, the latest of which is the current state.

    The latest version is found by exponential search, so the folder is never listed.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's version and content, or ``(0, {})`` if the journal is empty."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return version, (
            json.loads(read_file(self.spark, self._path(version))) if version else {}
        )

    def add(self, after: int, entry: dict[str, Any]) -> None:
        """Commit ``entry`` as version ``after + 1``; fail if another writer committed it first."""
        write_file(self.spark, self._path(after + 1), json.dumps(entry).encode())

    def _lacks(self, version: int) -> bool:
        return not exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return join_path(self.folder, f"{version:08d}.json")
