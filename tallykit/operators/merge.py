"""A keyed table maintained by merging loads, as a change log on Parquet.

Each merged load has a change folder of its own: the load's rows, reduced to the
latest version per key. The folder counts once it is marked complete, so that
mark is the commit. The current table is the latest version per key over
all complete folders. Merging a load therefore costs what the load holds, not what
the table holds, and:

- merging a load again replaces its folder with the same rows;
- a load that was stopped half-way is merged again on restart;
- loads may come in any order, late ones included, as the latest version wins.

``compact`` writes the current table as a snapshot together with the loads it
covers; reads then combine the newest snapshot with the changes of all others.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tallykit.operators.records import latest_versions


class VersionedTable:
    """A table keyed by ``key`` (one column or several) whose rows are replaced by later ``version`` values."""

    def __init__(self, spark: SparkSession, path: str, key, version: str, schema: StructType | None = None):
        self.spark, self.path, self.version, self.schema = spark, path, version, schema
        self.keys = [key] if isinstance(key, str) else list(key)

    def _complete(self, folders: str) -> dict[str, int]:
        """Paths and times of the folders matching a pattern that are marked complete."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.path}/{folders}/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        return {status.getPath().getParent().toString(): status.getModificationTime() for status in found}

    def committed_loads(self) -> list[int]:
        """Loads merged so far, ascending."""
        return sorted(int(path.rpartition("=")[2]) for path in self._complete("changes/load=*"))

    def _write_changes(self, load: int, rows: DataFrame) -> None:
        (latest_versions(rows, self.keys, self.version).write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.path}/changes/load={load}"))

    def _commit(self, load: int) -> None:
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/changes/load={load}/_SUCCESS")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(mark).close()

    def merge(self, load: int, rows: DataFrame) -> None:
        """Merge the rows of one load, and commit it once all of it is written."""
        self._write_changes(load, rows)
        self._commit(load)

    def merge_landed_loads(self, landing: str, load_col: str, schema: StructType) -> list[int]:
        """Merge every landed load that is not committed yet, in ascending order.

        ``landing`` holds a folder per load, partitioned by ``load_col``, with
        rows of ``schema``. Each load is a job of its own. Some are prepared side
        by side, but a load is committed only after all before it. Returns the
        loads merged by this call.
        """
        whole = StructType([*schema, StructField(load_col, LongType())])
        landed = self.spark.read.schema(whole).parquet(landing).select(load_col).distinct().collect()
        pending = sorted({row[0] for row in landed} - set(self.committed_loads()))

        def prepare(load: int) -> int:
            self._write_changes(load, self.spark.read.schema(schema).parquet(f"{landing}/{load_col}={load}"))
            return load

        with ThreadPoolExecutor(max_workers=8) as pool:
            for load in pool.map(prepare, pending):
                self._commit(load)
        return pending

    def _snapshot(self) -> tuple[str | None, set[int]]:
        """The newest complete snapshot and the loads it covers."""
        complete = self._complete("snapshots/*/loads")
        if not complete:
            return None, set()
        newest = max(complete, key=lambda path: (complete[path], path))
        return f"{newest.rpartition('/')[0]}/rows", {row["load"] for row in self.spark.read.parquet(newest).collect()}

    def current(self) -> DataFrame:
        """The latest version of every key over the committed loads."""
        snapshot, covered = self._snapshot()
        folders = [f"{self.path}/changes/load={load}" for load in self.committed_loads() if load not in covered]
        folders += [snapshot] if snapshot else []
        if not folders:
            return self.spark.createDataFrame([], self.schema or StructType())
        schema = self.schema or self.spark.read.parquet(folders[-1]).schema
        return latest_versions(self.spark.read.schema(schema).parquet(*folders), self.keys, self.version)

    def compact(self) -> None:
        """Write the current table as a snapshot, so that reads need not go through the whole history.

        Every attempt writes to a fresh folder, and the list of covered loads
        completes it. Change folders stay in place and are skipped by reads.
        """
        loads = self.committed_loads()
        if set(loads) <= self._snapshot()[1]:
            return
        folder = f"{self.path}/snapshots/{uuid.uuid4().hex}"
        self.current().write.parquet(f"{folder}/rows")
        self.spark.createDataFrame([(load,) for load in loads], "load long").coalesce(1).write.parquet(f"{folder}/loads")
