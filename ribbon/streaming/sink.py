"""Exactly-once micro-batch output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ribbon.sources.store import TableStore


class BatchFolders:
    """Output of a stream as one complete folder per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.store = TableStore(spark, root)
        self.name = name
        self.spark = spark

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        # batch ids are zero-padded so version names sort in batch order
        self.store.write(df, self.name, f"b{batch_id:012d}", partition_by)

    def path(self, batch_id: int) -> str | None:
        """The folder of a batch, once it is complete."""
        return self.store.completed_in_run(self.name, f"b{batch_id:012d}")

    def versions(self, before: int | None = None) -> list[str]:
        """Complete batch folders, all or those of batches before the given one."""
        return [v for v in self.store.versions(self.name) if before is None or v.split("_")[1] < f"b{before:012d}"]

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        base = self.store.table_path(self.name)
        paths = [f"{base}/{v}" for v in self.versions(before)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_partitions(self, schema: str, column: str, values: list[str], before: int) -> DataFrame:
        """Rows of the ``column=value`` folders of all complete batches before the given one.

        One glob covers every (batch, value) pair, so the cost follows the
        folders read, not the number of batches listed.
        """
        versions = self.versions(before)
        if not versions or not values:
            return self.spark.createDataFrame([], schema)
        base = self.store.table_path(self.name)
        pattern = f"{base}/{{{','.join(versions)}}}/{column}={{{','.join(values)}}}"
        fs, path = self.store._fs_path(pattern)
        matches = fs.globStatus(path)
        if not matches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[str(m.getPath().toString()) for m in matches])
