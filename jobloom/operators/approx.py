"""Cheap approximate summaries and sampling of telemetry.

* distinct hosts per month: HyperLogLog++ (``approx_count_distinct``);
* heavy-hitter jobs: an exact per-job count with map-side combine, kept
  only above a support threshold; the shuffle carries one partial count
  per job and task, so it stays small even when one job owns a third of
  all rows;
* metric quantiles: Greenwald-Khanna sketches (``percentile_approx``);
* stratified sampling: an independent draw per row, hashed from the row's
  place in its file, so reruns keep exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import month_of, year_of
from jobloom.operators.prepare import dedup_telemetry
from jobloom.schema import RESHAPED_EVENTS


def approx_distinct_hosts_per_month(host: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts reporting per month (relative error about ``rsd``)."""
    return (host.where(F.col("time").isNotNull())
            .groupBy(year_of("time").alias("year"), month_of("time").alias("month"))
            .agg(F.approx_count_distinct("host", rsd).alias("approx_hosts")))


def approx_heavy_hitter_jobs(host: DataFrame, support: float = 0.01) -> DataFrame:
    """Jobs holding at least ``support`` of all telemetry rows, with their row counts.

    The per-job counts are exact; the threshold is applied against the total
    row count, a single number computed first.
    """
    total = host.count()
    per_job = host.where(F.col("jid").isNotNull()).groupBy("jid").agg(
        F.count(F.lit(1)).alias("approx_rows"))
    return per_job.where(F.col("approx_rows") >= F.lit(support * total))


def approx_metric_quantiles(host: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each reshaped metric per month."""
    rows = dedup_telemetry(host.where(F.col("time").isNotNull()
                                      & F.col("event").isin(RESHAPED_EVENTS)
                                      & F.col("value").isNotNull() & ~F.isnan("value")))
    return (rows.groupBy("event", year_of("time").alias("year"), month_of("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("event", "year", "month", "n_values", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def sample_telemetry_stratified(host: DataFrame, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, repeatably.

    ``host`` must be read from files. The draw is a hash of the seed, the file's
    name and the row's place in it. So it doesn't depend on how Spark splits
    the files, every metric keeps the same expected fraction, and copies of a
    row are drawn independently.
    """
    draw = F.pmod(F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"),
                             F.lit(seed)), F.lit(1 << 32))
    return host.where(draw < int(fraction * (1 << 32)))
