"""Catalog tables and dated snapshots of the catalogue."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schema import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA, COLUMN_COMMENTS, TABLE_COMMENT


# What identifies a record across builds.
RECORD_KEY = ["source", "source_record_id"]


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_catalogue_table(spark: SparkSession, name: str, location: str | None = None,
                           fmt: str = "parquet") -> None:
    """Create the 22-column catalogue table with column and table comments,
    doing nothing if it already exists."""
    cols = ",\n  ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()} COMMENT {_sql_string(COLUMN_COMMENTS[f.name])}"
        for f in CATALOGUE_SCHEMA.fields)
    loc = f"LOCATION {_sql_string(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} (\n  {cols}\n) USING {fmt} "
              f"COMMENT {_sql_string(TABLE_COMMENT)} {loc}")


def apply_comments(spark: SparkSession, name: str) -> None:
    """(Re)attach the column comments, e.g. after the schema was replaced."""
    spark.sql(f"COMMENT ON TABLE {_ident(name)} IS {_sql_string(TABLE_COMMENT)}")
    for c in CATALOGUE_COLUMNS:
        spark.sql(f"ALTER TABLE {_ident(name)} ALTER COLUMN `{c}` COMMENT {_sql_string(COLUMN_COMMENTS[c])}")


def load_table(df: DataFrame, name: str, location: str | None = None) -> int:
    """Create the table if absent, then replace its data and schema with ``df``.

    Returns the number of rows written, counted while writing (an observed
    metric) rather than by a second pass over the data.
    """
    spark = df.sparkSession
    create_catalogue_table(spark, name, location)
    observed, counter = _counted(df)
    w = observed.write.mode("overwrite").option("overwriteSchema", "true")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    apply_comments(spark, name)
    return counter()


def store_record_keys(build: DataFrame, name: str, location: str, n_buckets: int | None = None) -> DataFrame:
    """Keep the record keys of a build as a table in buckets, and return it.

    A later build that looks for its records there is dealt to the same buckets, and the
    stored keys are read where they lie.  Each key is stored once and rows without a record
    id are left out, so no bucket grows with repeated or missing ids.  Take no fewer
    buckets than later joins have shuffle partitions (the default is that number).
    """
    spark = build.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = build.select(*RECORD_KEY).where(" and ".join(f"{c} is not null" for c in RECORD_KEY)).distinct()
    (keys.repartition(n_buckets, *RECORD_KEY).write.bucketBy(n_buckets, *RECORD_KEY).sortBy(*RECORD_KEY)
     .option("path", location).saveAsTable(name))
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").collect()
    return next(r[1] for r in rows if r[0] == "Location")


def overwrite_table(df: DataFrame, name: str, staging_root: str | None = None) -> int:
    """Replace all rows of an existing table, matching columns by name.

    The build is written, by column name, to a new folder beside the table's
    current data; only when that write has finished is the table pointed at
    it (``ALTER TABLE ... SET LOCATION``, a metadata change).  A failed
    publish therefore leaves the earlier table intact, the path being read
    is never the one written, and the table keeps its schema and comments.
    The earlier data folder is left in place.  Returns the written row count.
    """
    spark = df.sparkSession
    target = spark.table(name)
    cols = target.columns
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"build lacks table columns: {missing}")
    types = {f.name: f.dataType for f in target.schema.fields}
    observed, counter = _counted(df.select(*[F.col(c).cast(types[c]).alias(c) for c in cols]))
    current = table_location(spark, name).rstrip("/")
    root = staging_root or current.rsplit("/", 1)[0]
    fresh = f"{root.rstrip('/')}/{current.rsplit('/', 1)[-1]}__{uuid.uuid4().hex}"
    observed.write.mode("errorifexists").parquet(fresh)
    spark.sql(f"ALTER TABLE {_ident(name)} SET LOCATION {_sql_string(fresh)}")
    spark.catalog.refreshTable(name)
    return counter()


def _counted(df: DataFrame):
    """``df`` with a row-count metric observed while it is written."""
    from pyspark.sql import Observation
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def rows() -> int:
        return int(obs.get.get("rows", 0))
    return observed, rows


def write_snapshot(df: DataFrame, path: str, snapshot_date: str) -> None:
    """Write ``df`` as the ``snapshot_date`` partition of a snapshot store,
    replacing only that date (dynamic partition overwrite)."""
    (df.withColumn("snapshot_date", F.lit(snapshot_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))


def read_snapshot(spark: SparkSession, path: str, snapshot_date: str) -> DataFrame:
    """One dated snapshot (partition pruning reads only that folder)."""
    schema = StructType(CATALOGUE_SCHEMA.fields + [StructField("snapshot_date", StringType())])
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .filter(F.col("snapshot_date") == F.lit(snapshot_date)))


def snapshot_before(spark: SparkSession, path: str, snapshot_date: str) -> str | None:
    """The latest date in the store before ``snapshot_date``, read from its partitions."""
    dates = spark.read.schema("snapshot_date string").parquet(path)
    return dates.filter(F.col("snapshot_date") < snapshot_date).agg(F.max("snapshot_date")).first()[0]
