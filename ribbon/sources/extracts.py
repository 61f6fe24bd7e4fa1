"""Loading raw CSV extracts into raw tables.

Extracts are read by header name (never by position): a column missing from
an extract is NULL, an extra one is dropped.  Keys and references become
64-bit integers when their trimmed text is an integer, ``gifts.loaded_at``
becomes a timestamp, and every other value is kept exactly as text, an empty
field read as NULL.  A row whose own key is unreadable is set aside with
its table name and reason; repeated rows are all loaded.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.functions.parsing import text_long, text_time
from ribbon.session import tune
from ribbon.sources.raw import RAW_COLUMNS, RAW_TABLE_NAMES
from ribbon.sources.store import TableStore, new_run_id


def _is_reference(name: str) -> bool:
    return name.endswith("_id")


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line, of a compressed file too."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    content = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(content) if codec else content, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return tuple(next(csv.reader([line]), ())) if line else ()


def read_extract(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """One CSV extract, of one or more files, as typed columns plus ``_key_ok``.

    Every file is read by its own header, so files of one extract may differ
    in the order and choice of their columns; those with equal headers are read
    together.  ``multiline`` allows quoted fields with line breaks, for which a
    file must be read in one task.  Without such fields set it off, so that
    Spark splits large files.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        files.setdefault(header_of(spark, file), []).append(file)
    files.pop((), None)
    parts = [_typed(spark, same, table, multiline) for same in files.values()]
    if not parts:
        schema = ", ".join(f"{name} {kind}" for name, kind in RAW_COLUMNS[table])
        return spark.createDataFrame([], f"{schema}, _key_ok boolean")
    return reduce(DataFrame.unionByName, parts)


def _typed(spark: SparkSession, files: list[str], table: str, multiline: bool) -> DataFrame:
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
        .option("escape", '"')  # a quote in a quoted field is doubled; a backslash is a plain character
        .csv(files)
    )
    # header names are matched ignoring case, surrounding spaces and a
    # leading byte-order mark
    present = {c.lstrip("\ufeff").strip().lower(): c for c in text.columns}
    cols = []
    for name, kind in RAW_COLUMNS[table]:
        source = present.get(name)
        raw = F.col(f"`{source}`") if source is not None else F.lit(None).cast("string")
        raw = F.when(raw != F.lit(""), raw)
        if _is_reference(name):
            value = text_long(raw)
        elif kind.startswith("timestamp"):
            value = text_time(raw)
        else:
            value = raw
        cols.append(value.cast(kind).alias(name))
    key = RAW_COLUMNS[table][0][0]
    return text.select(*cols).withColumn("_key_ok", F.col(key).isNotNull())


def ingest_raw_extracts(
    spark: SparkSession, extracts: dict[str, str], out_root: str, run_id: str | None = None, multiline: bool = True
) -> DataFrame:
    """Load each extract into ``<out_root>/<table>`` (replacing it) and the
    rejected rows into ``<out_root>/rejected_rows``; returns per table
    rows_read, rows_loaded and rows_rejected.

    Loading the same extracts again publishes a new version with the same
    rows, so a table is replaced, never doubled.
    """
    tune(spark)
    run_id = run_id or new_run_id()
    store = TableStore(spark, out_root)
    rejected_parts = []
    loaded_paths = {}
    for table in RAW_TABLE_NAMES:
        if table not in extracts:
            continue
        rows = read_extract(spark, extracts[table], table, multiline)
        loaded_paths[table] = store.write(rows.where("_key_ok").drop("_key_ok"), table, run_id)
        rejected_parts.append(
            rows.where(~F.col("_key_ok")).select(
                F.lit(table).alias("table_name"),
                F.lit("unreadable_key").alias("reason"),
                F.to_json(F.struct(*[name for name, _ in RAW_COLUMNS[table]])).alias("row_json"),
            )
        )
    rejected = rejected_parts[0]
    for part in rejected_parts[1:]:
        rejected = rejected.unionByName(part)
    rejected_path = store.write(rejected, "rejected_rows", run_id)
    rejected_counts = dict(
        spark.read.parquet(rejected_path).groupBy("table_name").count().collect()
    )
    report = []
    for table, path in loaded_paths.items():
        loaded = spark.read.parquet(path).count()
        bad = int(rejected_counts.get(table, 0))
        report.append((table, loaded + bad, loaded, bad))
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_loaded long, rows_rejected long")
