"""Reading the landed tables of a catalogue workspace."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["catalogue", "catalogue_prev", "harvest_pages", "harvest_manifests", "ppvfra_feed",
          "wiews_feed", "feed_entries", "source_docs", "doc_pages", "doc_rows", "probe_log",
          "fingerprint_state", "register_sources"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file or folder of any file system Spark knows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder.

    New files landing in the folder become new micro-batches.  A path naming
    a single landed file streams its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def register_tables(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each landed table as a temporary view of the same name, for
    ad-hoc SQL over the workspace (``spark.sql("SELECT ... FROM catalogue")``).
    Tables that are absent are skipped; the registered names are returned."""
    done = []
    for name in names or TABLES:
        path = table_path(base_dir, name)
        if exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            done.append(name)
    return done
