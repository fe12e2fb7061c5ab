"""Annotating readings with jobs and lining metrics up into wide rows.

Readings are grouped by sample key first (one shuffle, with map-side set
aggregation that also removes duplicate rows), incomplete keys are dropped, and
only then are job records attached, once per key instead of once per reading. The
combinations of readings and job records that the wide table requires are
generated per key with array functions and ``explode``, in the same stage.

Row multiplication is part of the definition: a key with ``n`` readings of a
metric, or ``J`` job records for its job and month, yields the product of
all those choices (an absent optional metric counts as one choice).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double, month_of, year_of
from jobloom.operators.joins import group_apart, hashed_if_large, possible_matches
from jobloom.operators.prepare import dedup_jobs, dedup_telemetry, single_host_jobs
from jobloom.schema import (
    DEFAULT_METRICS,
    ENRICHED_COLUMNS,
    JOB_PAYLOAD_COLUMNS,
    SAMPLE_KEY,
    WIDE_PER_METRIC_ORDER,
    MetricSpec,
    wide_columns,
)

MONTH_KEY = ["jid", "year", "month"]


def _jobs_by_month(jobs: DataFrame) -> DataFrame:
    """Distinct single-host records keyed by (jid, submit year, submit month)."""
    return (single_host_jobs(jobs.where(F.col("jid").isNotNull()
                                        & F.col("submit_time").isNotNull()))
            .withColumn("year", year_of("submit_time"))
            .withColumn("month", month_of("submit_time")))


def enrich_with_jobs(host: DataFrame, jobs: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Distinct readings joined to single-host records of their job and month.

    A reading meets only records of the same ``jid`` submitted in the
    reading's own calendar month; NULL ``jid`` never matches. One row per
    (reading, record) pair, in the 19-column enriched order.
    """
    readings = dedup_telemetry(host) if dedup else host
    readings = (readings.where(F.col("jid").isNotNull() & F.col("time").isNotNull())
                .withColumn("year", year_of("time")).withColumn("month", month_of("time")))
    job_rows = dedup_jobs(_jobs_by_month(jobs)).select(*MONTH_KEY, *JOB_PAYLOAD_COLUMNS)
    joined = readings.join(job_rows, MONTH_KEY, "inner")
    return joined.select(*ENRICHED_COLUMNS)


def split_by_metric(enriched: DataFrame) -> DataFrame:
    """Tag each annotated reading with its metric name as data (``metric``)."""
    return enriched.withColumn("metric", F.col("event"))


def _pairs_with_jobs(readings: Column, jobs: Column) -> Column:
    """Every (reading, job record) combination of two arrays, as one array."""
    return F.flatten(F.transform(readings, lambda r: F.transform(jobs, lambda j: F.struct(
        r.alias("r"), j.alias("j")))))


def _values_per_job(readings: Column, jobs: Column) -> Column:
    """Each reading's value repeated once per job record."""
    return F.flatten(F.transform(readings, lambda r: F.array_repeat(r["value"], F.size(jobs))))


def _readings_of(event: str) -> Column:
    return F.filter("readings", lambda r: r["event"] == F.lit(event))


def sample_readings(host: DataFrame, metrics: Sequence[MetricSpec] = DEFAULT_METRICS,
                    *, with_month: bool = True) -> DataFrame:
    """Distinct readings of the reshaped metrics, one row per complete sample key.

    ``collect_set`` removes whole-row duplicates (the sample key is part of
    the grouping) and is aggregated partially on the map side, so copies are
    dropped before the shuffle. Keys that lack a required metric are removed
    here, before any job data is attached.
    """
    events = [m.event for m in metrics]
    base = host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                      & F.col("host").isNotNull() & F.col("event").isin(events))
    grouped = base.groupBy(*SAMPLE_KEY).agg(
        F.collect_set(F.struct("event", "unit", canonical_double("value").alias("value")))
        .alias("readings"))
    cols = [F.col(c) for c in SAMPLE_KEY]
    for m in metrics:
        cols.append(_readings_of(m.event).alias(m.event))
    out = grouped.select(*cols)
    for m in metrics:
        if m.required:
            out = out.where(F.size(m.event) > 0)
    if with_month:
        out = out.withColumn("year", year_of("time")).withColumn("month", month_of("time"))
    return out


def job_records_by_month(jobs: DataFrame) -> DataFrame:
    """Distinct single-host records, collected per (jid, submit year, month)."""
    payload = F.struct(*[canonical_double(c).alias(c) if c == "timelimit" else F.col(c)
                         for c in JOB_PAYLOAD_COLUMNS])
    return group_apart(_jobs_by_month(jobs), MONTH_KEY, F.collect_set(payload).alias("jobs"))


def expand_wide(samples: DataFrame, metrics: Sequence[MetricSpec] = DEFAULT_METRICS,
                extra: Sequence[str] = ()) -> DataFrame:
    """Generate one wide row per combination of readings and job records."""
    rows = samples
    for m in metrics:
        if m.full_columns:
            rows = rows.withColumn(m.event, _pairs_with_jobs(F.col(m.event), F.col("jobs")))
        else:
            rows = rows.withColumn(m.event, _values_per_job(F.col(m.event), F.col("jobs")))
    for m in metrics:
        gen = F.explode(m.event) if m.required else F.explode_outer(m.event)
        rows = rows.withColumn(m.event, gen)
    out = []
    for m in metrics:
        if m.full_columns:
            for c in WIDE_PER_METRIC_ORDER:
                if c in SAMPLE_KEY:
                    src = F.col(c)
                elif c in ("event", "unit", "value"):
                    src = F.col(m.event)["r"][c]
                else:
                    src = F.col(m.event)["j"][c]
                out.append(src.alias(f"{c}_{m.event}"))
        else:
            out.append(F.col(m.event).alias(m.out_column))
    return rows.select(*out, *extra)


def align_block_cpu(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every annotated block reading with every annotated cpuuser reading of its sample key."""
    return reshape_long_to_wide(host, jobs, [m for m in DEFAULT_METRICS if m.full_columns])


def reshape_long_to_wide(host: DataFrame, jobs: DataFrame,
                         metrics: Sequence[MetricSpec] = DEFAULT_METRICS,
                         *, keep_month: bool = False) -> DataFrame:
    """Wide, job-annotated rows from raw telemetry and raw accounting.

    Readings meet only single-host records of their job submitted in the
    reading's calendar month. Duplicate rows of either input count once.
    With ``keep_month`` the result carries integer ``year`` and ``month``.
    Readings of other jobs and months are left out before any is shuffled.
    """
    readings = possible_matches(host, [F.col("jid"), year_of("time"), month_of("time")],
                                _jobs_by_month(jobs), [F.col(c) for c in MONTH_KEY])
    samples = sample_readings(readings, metrics)
    joined = samples.join(hashed_if_large(job_records_by_month(jobs), jobs.count()), MONTH_KEY, "inner")
    return expand_wide(joined, metrics, extra=("year", "month") if keep_month else ())
