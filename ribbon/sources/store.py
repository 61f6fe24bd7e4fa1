"""Versioned Parquet tables: replace a table whole, never half-written.

A table lives under ``<root>/<table>/``; every write goes to a new version
folder ``<stamp>_<run_id>_<attempt>`` and is visible only once Spark's
commit has finished and an empty marker named after the version has been
created in ``<root>/<table>/_complete/``.  One listing of that folder finds
every complete version, however many there are.  Readers take the newest
complete version, so a reader sees either the old table or the new one,
never a mix, and a job stopped part-way leaves the published table as it
was.  Nothing is ever deleted: old versions stay until an operator's
retention policy removes them.

Folder listing goes through Hadoop's FileSystem API so the store works on
any file system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ribbon.session import scratch_path

COMPLETE_DIR = "_complete"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop file system helpers
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _names(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _mark_complete(self, table: str, version: str) -> None:
        fs, p = self._fs_path(f"{self.table_path(table)}/{COMPLETE_DIR}/{version}")
        fs.create(p, True).close()

    # versions
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        return self._names(f"{self.table_path(table)}/{COMPLETE_DIR}")

    def current_path(self, table: str) -> str | None:
        done = self.versions(table)
        return f"{self.table_path(table)}/{done[-1]}" if done else None

    def completed_in_run(self, table: str, run_id: str) -> str | None:
        """The complete version written by ``run_id``, if any."""
        run_id = _clean(run_id)
        done = [v for v in self.versions(table) if v.split("_")[1:2] == [run_id]]
        return f"{self.table_path(table)}/{done[-1]}" if done else None

    def write(self, df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``table``; returns its path.

        If this run already completed the table (a restarted run), the
        finished version is kept and nothing is rewritten.  ``partition_by``
        lays the version out in folders by those columns so readers can
        prune them.
        """
        finished = self.completed_in_run(table, run_id)
        if finished:
            return finished
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        version = f"{stamp}_{_clean(run_id)}_{uuid.uuid4().hex[:8]}"
        path = f"{self.table_path(table)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._mark_complete(table, version)
        return path

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"no complete version of {table} under {self.root}")
        return self.spark.read.parquet(path)


def _clean(run_id: str) -> str:
    """Run ids are part of folder names, split on '_'."""
    return "".join(ch if ch.isalnum() or ch in "-." else "-" for ch in str(run_id))


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and read it from there."""
    path = scratch_path(frame.sparkSession, f"{name}-{new_run_id()}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
