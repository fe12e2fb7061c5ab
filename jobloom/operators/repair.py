"""Repairing telemetry, so that the restructure keeps samples it would lose.

Collectors misspell metric and host names, send placeholder values, and stamp
some readings of a sample slightly off its time. The restructure matches
names and times exactly, so each of these costs a whole wide row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import micros_between, micros_of
from jobloom.operators.prepare import dedup_telemetry, events_by_sample
from jobloom.schema import RESHAPED_EVENTS, SAMPLE_KEY, TELEMETRY_COLUMNS
from jobloom.session import stored

# How far from its sample's time a reading may be, in microseconds.
REACH_US = 1_000_000


def _folded(event: str) -> Column:
    return F.lower(F.regexp_replace(event, r"[\s_]", ""))


def _with_repaired_fields(host: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog spelling of events with its unit, plain host names, and no invalid values."""
    known = (catalog.where(F.col("event").isNotNull()).groupBy(_folded("event").alias("folded"))
             .agg(F.min(F.struct("event", "unit")).alias("known")))
    return (host.withColumn("folded", _folded("event")).join(known, "folded", "left").select(
        "time", F.lower(F.regexp_replace("host", r"^\s+|\s+$", "")).alias("host"), "jid",
        F.coalesce("known.event", "event").alias("event"),
        F.when(F.col("known").isNotNull(), F.col("known.unit")).otherwise(F.col("unit"))
        .alias("unit"),
        F.when(~F.isnan("value") & (F.col("value") >= 0), F.col("value")).alias("value")))


def repair_telemetry(host: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct readings with repaired event, unit, host, value and time.

    A reading of a reshaped metric whose job and host have no ``block`` reading
    at exactly its time takes the time of their nearest one, at most a second
    away (of two equally near, the earlier). Repairing the result again
    changes nothing.

    Only the few sample keys without a ``block`` reading are matched by
    time. They look in the seconds around them, so a long series is spread.
    Their new times are stored, so the planner knows how few they are.
    """
    rows = _with_repaired_fields(host, catalog)
    others = [e for e in RESHAPED_EVENTS if e != "block"]
    samples = events_by_sample(rows, ["block", *others])
    blocks = samples.where(F.col("events").bitwiseAND(1) == 1).select(*SAMPLE_KEY)
    loose = samples.where(F.col("events").bitwiseAND(1) == 0).select(*SAMPLE_KEY)
    second = F.floor(micros_of("time") / F.lit(REACH_US))
    near = (loose.withColumn("second", F.explode(F.array(second - 1, second, second + 1)))
            .join(blocks.select("jid", "host", F.col("time").alias("block_time"),
                                second.alias("second")), ["jid", "host", "second"])
            .withColumn("apart", F.abs(micros_between("time", "block_time")))
            .where(F.col("apart") <= REACH_US).groupBy(*SAMPLE_KEY)
            .agg(F.min(F.struct("apart", "block_time")).alias("nearest")))
    time = F.when(F.col("event").isin(others), F.col("nearest.block_time"))
    return dedup_telemetry(rows.join(stored(near, "nearest-blocks"), SAMPLE_KEY, "left")
                           .withColumn("time", F.coalesce(time, "time")).select(*TELEMETRY_COLUMNS))


def write_repaired_telemetry(host: DataFrame, catalog: DataFrame, path: str) -> None:
    """Store the repaired readings as a new table that any job reads like ``host_data``."""
    repair_telemetry(host, catalog).write.parquet(path)


# Reference SQL (DuckDB) for the repaired readings.
REPAIR_TELEMETRY_SQL = r"""
WITH r AS (
  SELECT h.time, lower(regexp_replace(h.host, '^\s+|\s+$', '', 'g')) AS host, h.jid,
         coalesce(c.event, h.event) AS event,
         CASE WHEN c.event IS NULL THEN h.unit ELSE c.unit END AS unit,
         CASE WHEN h.value >= 0 AND NOT isnan(h.value) THEN h.value END AS value
  FROM host_data h LEFT JOIN metric_catalog c
    ON lower(regexp_replace(h.event, '[\s_]', '', 'g'))
     = lower(regexp_replace(c.event, '[\s_]', '', 'g'))),
b AS (SELECT DISTINCT time, jid, host FROM r WHERE event = 'block'),
near AS (
  SELECT r.time, r.jid, r.host,
         arg_min(b.time, abs(epoch_us(b.time) - epoch_us(r.time)) * 2 + (b.time > r.time)::INT) AS t
  FROM (SELECT DISTINCT time, jid, host FROM r) r JOIN b ON r.jid = b.jid AND r.host = b.host
   AND b.time BETWEEN r.time - INTERVAL 1 SECOND AND r.time + INTERVAL 1 SECOND
  GROUP BY r.time, r.jid, r.host)
SELECT DISTINCT
  CASE WHEN r.event IN ('cpuuser', 'gpu_usage', 'memused', 'memused_minus_diskcache', 'nfs')
       THEN coalesce(near.t, r.time) ELSE r.time END AS time,
  r.host, r.jid, r.event, r.unit, r.value
FROM r LEFT JOIN near ON r.time = near.time AND r.jid = near.jid AND r.host = near.host
"""
