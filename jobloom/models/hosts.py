"""Host-level models: anomaly scores for samples and short-term load forecasts.

Both are fitted with grouped aggregates, so they train in one distributed
pass and their parameters are ordinary tables that can be stored and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import valid_value
from jobloom.operators.prepare import dedup_telemetry, distinct_by_chunk

ANOMALY_EVENTS = ["block", "cpuuser", "memused", "memused_minus_diskcache", "nfs"]


def sample_matrix(host: DataFrame, events=ANOMALY_EVENTS) -> DataFrame:
    """One row per (time, jid, host) sample with the mean valid value of each metric.

    ``_c`` numbers its day. All samples of a host and day are in one task.
    """
    rows = distinct_by_chunk(host.where(F.col("time").isNotNull() & F.col("host").isNotNull()
                                        & F.col("event").isin(events)),
                             ["host"], ["time", "jid", "event", "unit", "value"]).where("_c IS NOT NULL")
    v = valid_value("value")
    return rows.groupBy("host", "_c", "time", "jid").agg(
        *[F.avg(F.when(F.col("event") == e, v)).alias(e) for e in events])


def telemetry_anomaly_model(host: DataFrame, min_samples: int = 10) -> DataFrame:
    """Score each sample by how far it sits from its host's normal behaviour.

    The model is, per host and metric, a robust centre and spread: the
    median and the median absolute deviation scaled to a standard deviation
    (both approximate, from quantile sketches). A sample's score is the
    largest absolute robust z-score over its metrics. Hosts with fewer than
    ``min_samples`` values of a metric give no score for it; a sample without
    any score keeps its row with a NULL.
    """
    samples = sample_matrix(host)
    days = samples.select("host", "_c").distinct()

    def attach(of_metrics: DataFrame, *names: str) -> DataFrame:
        """Give every sample its host's ``names``, as maps by metric, joined by host and day."""
        by_host = of_metrics.groupBy("host").agg(*[
            F.map_from_entries(F.collect_list(F.struct("event", c))).alias(c) for c in names])
        return samples.join(days.join(by_host, "host"), ["host", "_c"], "left")

    def by_metric(rows: DataFrame, value: Callable[[str], Column]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(e).alias("event"), value(e).alias("v")) for e in ANOMALY_EVENTS])
        return rows.select("host", F.inline(pairs)).where(F.col("v").isNotNull()).groupBy("host", "event").agg(
            F.percentile_approx("v", 0.5, 1000).alias("mid"), F.count(F.lit(1)).alias("n"))

    centre = by_metric(samples, F.col).where(F.col("n") >= min_samples).select("host", "event", F.col("mid").alias("med"))
    spread = by_metric(attach(centre, "med"), lambda e: F.abs(F.col(e) - F.col("med")[e]))
    params = centre.join(spread, ["host", "event"]).withColumn(
        "scale", F.greatest(F.col("mid") * 1.4826, F.lit(1e-9)))
    scores = F.array(*[F.struct((F.abs(F.col(e) - F.col("med")[e]) / F.col("scale")[e]).alias("z"),
                                F.lit(e).alias("event")) for e in ANOMALY_EVENTS])
    worst = F.array_max(F.filter(scores, lambda s: s["z"].isNotNull()))
    n_metrics = sum((F.col(e).isNotNull().cast("long") for e in ANOMALY_EVENTS), F.lit(0).cast("long"))
    per_sample = attach(params, "med", "scale").select("time", "jid", "host", worst.alias("_worst"),
                                                       n_metrics.alias("n_metrics"))
    return per_sample.select(
        "time", "jid", "host", F.col("_worst.z").alias("anomaly_score"), F.col("_worst.event").alias("worst_metric"),
        "n_metrics", F.coalesce(F.col("_worst.z") > 6.0, F.lit(False)).alias("is_anomaly"))


def host_load_forecast(host: DataFrame, horizon_days: int = 7,
                       half_life_days: float = 14.0) -> DataFrame:
    """Daily CPU and memory load per host for the ``horizon_days`` after its last day.

    Per host and metric, all daily means are fitted with a least-squares line
    (closed form from grouped sums). A day's weight halves with every
    ``half_life_days`` before the last one. The forecast extends the line and is
    clipped at zero. ``fitted_days`` and
    ``slope_per_day`` let a reader judge the fit.
    """
    rows = dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("host").isNotNull()
                                      & F.col("event").isin("cpuuser", "memused")))
    daily = (rows.groupBy("host", "event", F.to_date("time").alias("day"))
             .agg(F.avg(valid_value("value")).alias("load")).where(F.col("load").isNotNull()))
    last = daily.groupBy("host", "event").agg(F.max("day").alias("last_day"))
    recent = (daily.join(last, ["host", "event"])
              .withColumn("x", F.datediff("day", "last_day").cast("double"))
              .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life_days)))

    def mean(value: Column) -> Column:
        return F.sum(F.col("w") * value) / F.sum("w")

    fit = recent.groupBy("host", "event", "last_day").agg(
        F.count(F.lit(1)).alias("fitted_days"), mean(F.col("x")).alias("mx"),
        mean(F.col("load")).alias("my"), mean(F.col("x") * F.col("load")).alias("mxy"),
        mean(F.col("x") * F.col("x")).alias("mxx"))
    fit = fit.withColumn("cxy", F.col("mxy") - F.col("mx") * F.col("my")).withColumn(
        "vx", F.col("mxx") - F.col("mx") * F.col("mx"))
    fit = fit.withColumn("slope_per_day",
                         F.when((F.col("fitted_days") > 1) & (F.col("vx") > 0), F.col("cxy") / F.col("vx")).otherwise(0.0))
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope_per_day") * F.col("mx"))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    return ahead.select(
        "host", F.col("event").alias("metric"), F.date_add("last_day", F.col("h")).alias("day"),
        F.greatest(F.col("intercept") + F.col("slope_per_day") * F.col("h"), F.lit(0.0))
        .alias("forecast_load"), "fitted_days", "slope_per_day")
