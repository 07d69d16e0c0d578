"""Parquet tables that go from one complete version to the next in a single step.

The table's folder holds data folders, each written once and never changed, and ``_versions`` with one small
numbered file per version that names the data folders in use.  The highest number is current.  Such a file
appears by one rename after its data is complete, so a write stopped anywhere leaves the former version
current and readable, and repeating it gives the same table.  A table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """The table at ``path``; ``folders`` of a version map a part's name to its data folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()

    def _located(self, path: str):
        located = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return located, located.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _listed(self, folder: str) -> list[str]:
        """Names in a folder of the table; none if it is absent."""
        path, fs = self._located(f"{self.path}/{folder}")
        return [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []

    def _current(self) -> tuple[int, dict]:
        numbers = [int(name) for name in self._listed("_versions") if name.isdigit()]
        if not numbers:
            return 0, {"folders": {}}
        path, fs = self._located(f"{self.path}/_versions/{max(numbers):012d}")
        stream = fs.open(path)
        try:
            return max(numbers), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        return self._current()[0] > 0

    def folders(self) -> dict[str, str]:
        return self._current()[1]["folders"]

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The current version, or only the named parts of it."""
        number, version = self._current()
        if not number:
            raise FileNotFoundError(f"{self.path} has no version yet")
        schema = T.StructType.fromJson(version["schema"])
        found = [f"{self.path}/{folder}" for part, folder in sorted(version["folders"].items())
                 if parts is None or part in parts]
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*found)

    def commit(self, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Make ``df`` the whole table.  ``check`` sees the stored rows first and may raise to keep the old ones."""
        folder = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        if check:
            check(self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}"))
        self._switch({"all": folder}, df.schema)
        return self.read()

    def _switch(self, folders: dict[str, str], schema: T.StructType) -> None:
        number, former = self._current()
        draft, fs = self._located(f"{self.path}/_versions/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}), "utf-8"))
        stream.close()
        if not fs.rename(draft, self._located(f"{self.path}/_versions/{number + 1:012d}")[0]):
            raise OSError(f"version {number + 1} of {self.path} could not be made current")
        # The former version stays for its readers; older folders go if this object wrote them.
        self._written |= set(folders.values()) - set(former["folders"].values())
        for folder in self._written - set(folders.values()) - set(former["folders"].values()):
            fs.delete(self._located(f"{self.path}/{folder}")[0], True)
            self._written.discard(folder)
