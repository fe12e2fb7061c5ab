"""Telemetry statistics for any span of months, from small summaries of single months.

A month's summary holds, for each metric, sketches of its hosts and jobs (HyperLogLog) and of its values
(KLL). Sketches of months merge into those of longer spans within the same bounds of error,
so the telemetry is read once, when its month is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.prepare import dedup_telemetry
from jobloom.schema import RESHAPED_EVENTS

# 2^14 registers: distinct counts are off by 0.8% typically.
REGISTERS = 14
# Ranks are off by under 0.5% in nearly all cases.
KLL_SIZE = 1000


def summarise_months(host: DataFrame) -> DataFrame:
    """One row for each month (its first day) and metric: number of values, and three sketches.

    Counts distinct readings of the reshaped metrics that have a time and a value.
    """
    rows = dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
                                      & F.col("event").isin(RESHAPED_EVENTS)))
    return rows.groupBy("event", F.trunc(F.to_date("time"), "month").alias("month")).agg(
        F.count("*").alias("n_values"), F.hll_sketch_agg("host", REGISTERS).alias("hosts"),
        F.hll_sketch_agg("jid", REGISTERS).alias("jobs"), F.kll_sketch_agg_double("value", KLL_SIZE).alias("levels"))


def span_statistics(summaries: DataFrame) -> DataFrame:
    """Every span from one summarised month to the same or a later one, by metric."""
    first = summaries.select(F.col("month").alias("from_month")).distinct()
    last = summaries.select(F.col("month").alias("to_month")).distinct()
    # A few months a year, so their pairs are few too.
    spans = first.join(last, F.col("from_month") <= F.col("to_month"))
    merged = summaries.join(F.broadcast(spans), F.col("month").between(F.col("from_month"), F.col("to_month"))).groupBy(
        "event", "from_month", "to_month").agg(
        F.sum("n_values").alias("n_values"), F.hll_union_agg("hosts").alias("hosts"),
        F.hll_union_agg("jobs").alias("jobs"), F.kll_merge_agg_double("levels", KLL_SIZE).alias("levels"))
    return merged.select(
        "event", "from_month", "to_month", "n_values", F.hll_sketch_estimate("hosts").alias("approx_hosts"),
        F.hll_sketch_estimate("jobs").alias("approx_jobs"),
        *[F.kll_sketch_get_quantile_double("levels", F.lit(q)).alias(n)
          for n, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
