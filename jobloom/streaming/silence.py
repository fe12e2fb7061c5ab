"""Alerts about silent hosts that stay right as telemetry streams in.

Every micro-batch first updates the stored life spans of hosts, then the table of alerts. Both are
versioned tables that record which batch made a version, so a batch that is run again after a
stop changes nothing twice. An alert appears once the readings of any host show that an hour has
passed, and is corrected or withdrawn when late readings fill the silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.operators.silence import merge_life_spans, silent_hosts
from jobloom.sources import lake


def _schema(names: list[str], times: list[str]) -> T.StructType:
    return T.StructType([*[T.StructField(c, T.StringType()) for c in names],
                         *[T.StructField(c, T.TimestampNTZType()) for c in times]])


SPANS = _schema(["host"], ["first", "last"])
ALERTS = _schema(["jid", "host"], ["silent_from", "silent_until"])


def start_silent_host_alerts(telemetry: DataFrame, jobs: DataFrame, store_dir: str, checkpoint: str,
                             **trigger):
    """Start the alerts. ``store_dir`` belongs to this ``checkpoint``: keep or drop both.

    ``trigger`` is passed to the stream writer; by default it ends with the available data.
    """
    spark = telemetry.sparkSession
    spans_root, alerts_root = f"{store_dir}/spans", f"{store_dir}/alerts"
    lake.publish(spark, spans_root, [], after=0)

    def process(batch: DataFrame, batch_id: int) -> None:
        run = f"batch {batch_id}"
        lake.apply_delivery(spark, spans_root, run, merge_life_spans, batch, SPANS)
        if lake.made_by(spark, alerts_root, run) is None:
            spans = lake.read_current(spark, spans_root, SPANS)
            lake.publish_version(spark, alerts_root, silent_hosts(spans, jobs), run=run)

    return (telemetry.select("host", "time").writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def current_silences(spark: SparkSession, store_dir: str) -> DataFrame:
    """The alerts as of the last batch; none before the first."""
    root = f"{store_dir}/alerts"
    newest = lake.current(spark, root)
    return lake.read_version(spark, root, newest, ALERTS) if newest else spark.createDataFrame([], ALERTS)


def alert_changes(spark: SparkSession, store_dir: str, version: int) -> DataFrame:
    """What a version of the alerts ``raised`` and ``withdrew``, for those who notify users.

    A silence that goes on or is corrected is withdrawn and raised anew with its new times.
    """
    root = f"{store_dir}/alerts"
    after, before = [next((lake.read_version(spark, root, v, ALERTS) for v in lake.versions(spark, root)
                           if v.number == n), spark.createDataFrame([], ALERTS)) for n in (version, version - 1)]
    return (after.exceptAll(before).withColumn("change", F.lit("raised"))
            .unionByName(before.exceptAll(after).withColumn("change", F.lit("withdrawn"))))
