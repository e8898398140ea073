"""Publishing a build register by register.

A register that came back empty, or whose records lost their variety names, keeps its
published rows: a broken harvest or a renamed field never wipes good data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import analytics as G
from ..sinks import tables as TB
from .cycle import replace_sources

log = logging.getLogger("seedledger")


def register_report(published: DataFrame, build: DataFrame, name_floor: float) -> DataFrame:
    """One row per register of either table: its rows in both, whether they ``dropped``, the
    ``share`` of named rows in the build, and why it is ``held_back`` (null: it passes)."""
    gate = G.completeness_gate(build, name_floor).select("source", "share", "passes")
    reason = (F.when(F.col("source").isNull(), "rows without a source")
              .when(F.col("curr_rows") == 0, "no rows in the new build")
              .when(~F.col("passes"), "too few variety names"))
    return (G.count_drop(published, build).join(gate, "source", "left")
            .select("source", "prev_rows", "curr_rows", "dropped", "share", reason.alias("held_back")))


def publish_registers(build: DataFrame, table: str, report: str, name_floor: float = 0.95) -> list[str]:
    """Replace the rows of every register that passes, and return the names of those registers.

    ``report`` is a new folder for the register report.  The table switches to the new rows
    in one step after they are written, so a run that breaks off changes nothing.  Rows
    without a source belong to no register: published ones stay, new ones are left out.
    """
    spark = build.sparkSession
    published = spark.table(table)
    register_report(published, build, name_floor).write.parquet(report)
    registers = spark.read.parquet(report).collect()  # one row per register
    for r in registers:
        if r["held_back"] or r["dropped"]:
            log.warning("register %s: %s, %d rows published, %d in the build", r["source"],
                        r["held_back"] or "fewer rows", r["prev_rows"], r["curr_rows"])
    passing = sorted(r["source"] for r in registers if not r["held_back"])
    if passing:
        TB.overwrite_table(replace_sources(published, build.where(F.col("source").isin(passing)), passing), table)
    return passing
