"""Versions of a stored table, switched in one step.

Every write goes to a folder of its own. A small numbered file, written last, names the folders
that make up the table from then on. So a write that breaks off leaves the table as it was, and
readers see either all of a new version or nothing of it. Folders of earlier versions stay, for
readers that still use them; ``unused_folders`` lists those that their owner may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Versions:
    """The versions of one table below ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def new_folder(self) -> str:
        """A path below the table for the files of one write."""
        return f"{self.root}/data-{uuid.uuid4().hex[:16]}"

    def numbers(self) -> list[int]:
        """The numbers of all committed versions, oldest first."""
        folder = self._path(f"{self.root}/_versions")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n[0].isdigit())

    def read(self, number: int | None = None) -> dict:
        """What ``commit`` stored as the given version or the latest; empty before the first."""
        if number is None:
            number = max(self.numbers(), default=None)
        if number is None:
            return {}
        file = self._fs.open(self._path(self._file(number)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def commit(self, change: Callable[[dict], dict]) -> dict:
        """Makes ``change`` of the latest version the next one, and returns it.

        If another writer commits first, ``change`` is applied again to that version.
        """
        while True:
            number = max(self.numbers(), default=0)
            state = change(self.read(number) if number else {})
            draft = self._path(f"{self.root}/_versions/.draft-{uuid.uuid4().hex[:16]}")
            out = self._fs.create(draft)
            out.write(json.dumps(state).encode())
            out.close()
            target = self._path(self._file(number + 1))
            if not self._fs.exists(target) and self._fs.rename(draft, target):
                return state
            self._fs.delete(draft, False)

    def unused_folders(self, named: Callable[[dict], set[str]], keep: int = 2) -> list[str]:
        """Data folders that none of the last ``keep`` versions names, broken writes included."""
        used = set().union(*(named(self.read(n)) for n in self.numbers()[-keep:]))
        found = self._fs.listStatus(self._path(self.root)) if self.numbers() else []
        names = [s.getPath().getName() for s in found]
        return sorted(f"{self.root}/{n}" for n in names
                      if n.startswith("data-") and f"{self.root}/{n}" not in used)

    def _file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"
