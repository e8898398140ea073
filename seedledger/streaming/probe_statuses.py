"""The status of every source probe, from a stream that remembers each source's fingerprint.

The memory is Spark's keyed state store: a batch reads and writes only the sources that it
holds probes of, whatever the number of watched sources.  Statuses are appended to a
folder that counts only finished batches, so each is written once, also across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.changes import probe_fingerprint
from ..sources.tables import read_stream

STATUS_SCHEMA = "probe_id long, source string, checked_at timestamp, status string, prev_fp string, new_fp string"
# Times are whole microseconds inside the processor.
_FOUND = STATUS_SCHEMA.replace("checked_at timestamp", "checked_at long")
_STATUS = Row(*[field.split()[0] for field in _FOUND.split(", ")])
_LATEST = "fingerprint string, checked_at long, probe_id long"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ProbeStatuses(StatefulProcessor):
    """Classifies the probes of one source against its last good fingerprint.

    ``latest`` is that fingerprint with the probe it came from.  Probes that are not newer
    are late or repeated and give no status.  ``failures`` holds the failed probes since
    then, so that none of them counts twice either.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", _LATEST)
        self.failures = handle.getMapState("failures", "probe_id long", "seen boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.latest.update((initialState.fingerprint, None, None))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        fingerprint, checked_at, probe_id = self.latest.get() if self.latest.exists() else (None, None, None)
        before = probe_id
        for p in sorted(rows, key=lambda r: (r.checked_at, r.probe_id)):
            if probe_id is not None and (p.checked_at, p.probe_id) <= (checked_at, probe_id):
                continue
            if p.ok:
                status = "new" if not fingerprint else "unchanged" if p.fingerprint == fingerprint else "changed"
                yield _STATUS(p.probe_id, key[0], p.checked_at, status, fingerprint, p.fingerprint)
                fingerprint, checked_at, probe_id = p.fingerprint, p.checked_at, p.probe_id
                self.failures.clear()
            elif not self.failures.containsKey((p.probe_id,)):
                self.failures.updateValue((p.probe_id,), (True,))
                yield _STATUS(p.probe_id, key[0], p.checked_at, "error", fingerprint, None)
        if probe_id != before:
            self.latest.update((fingerprint, checked_at, probe_id))


def run(spark: SparkSession, probe_path: str, schema, stored: DataFrame, out: str, checkpoint_path: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify the probes landed since the last run and return all statuses so far.

    ``stored`` has the fingerprints (``source``, ``fingerprint``) that the first run starts from.
    Probes without a time or an id have no place in the order and are left out.
    """
    found = probe_fingerprint()
    probes = read_stream(spark, probe_path, schema, max_files_per_trigger).select(
        "source", F.unix_micros("checked_at").alias("checked_at"), "probe_id", found["ok"].alias("ok"), found["fingerprint"].alias("fingerprint")).where("checked_at is not null and probe_id is not null")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, _ROCKSDB)  # the only store with state of several kinds per key
    try:
        statuses = probes.groupBy("source").transformWithState(
            ProbeStatuses(), _FOUND, "Append", "None", stored.select("source", "fingerprint").groupBy("source"))
        statuses = statuses.withColumn("checked_at", F.timestamp_micros("checked_at"))
        (statuses.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint_path)
         .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(provider, before)
    return spark.read.schema(STATUS_SCHEMA).parquet(out)
