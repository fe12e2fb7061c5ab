"""Time-series operators over telemetry series (jid, host, event).

A *point* is one series at one distinct time; its value is the mean of the
valid (non-NULL, non-NaN) values of the distinct rows at that time.

Ordered operators (moving averages, gaps, runs) use windows partitioned by
series, which Spark evaluates with a spilling sort per partition. Range
matching between series (as-of alignment, near misses, attribution to a
running job) is expressed as an equi-join on a time bucket plus a range
filter, so the join key includes time and a hot series is spread over many
tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import (micros_between, micros_of, seconds_between, series_key_not_null,
                                       valid_value)
from jobloom.operators.prepare import chunk_of, dedup_jobs, dedup_telemetry, distinct_by_chunk, events_by_sample

SERIES = ["jid", "host", "event"]


def series_points(host: DataFrame) -> DataFrame:
    """One row per (jid, host, event, time): the mean valid value of its distinct rows."""
    rows = dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                                      & F.col("host").isNotNull() & F.col("event").isNotNull()))
    return rows.groupBy(*SERIES, "time").agg(F.avg(valid_value("value")).alias("value"))


CHUNK_HOURS = 24


def chunk_positions(points: DataFrame, key: list[str], hours: int = CHUNK_HOURS):
    """Split each series into time chunks and give every point its global position.

    Returns the points with chunk id ``_c``, position within the chunk
    ``_r`` (1-based) and position in the series ``_pos`` (0-based). Only the
    small chunk table is ordered per series; the points are ordered per
    (series, chunk), so a very long series is spread over many tasks.
    """
    rows = points.withColumn("_c", chunk_of("time", hours))
    rows = rows.withColumn("_r", F.row_number().over(
        Window.partitionBy(*key, "_c").orderBy("time")))
    chunks = _chunk_table(rows, key).select(*key, "_c", "_cum")
    return (rows.join(chunks, [*key, "_c"])
            .withColumn("_pos", F.col("_cum") + F.col("_r") - 1))


def _chunk_table(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per (series, chunk): ordinal ``_i``, size ``_n``, earlier points ``_cum``,
    and last time ``_last``; ordered per series, but only chunks, not points."""
    chunks = rows.groupBy(*key, "_c").agg(F.count(F.lit(1)).alias("_n"),
                                          F.max("time").alias("_last"))
    w = Window.partitionBy(*key).orderBy("_c")
    return (chunks.withColumn("_i", F.row_number().over(w))
            .withColumn("_cum", F.coalesce(F.sum("_n").over(
                w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_prev_last", F.lag("_last").over(w)))


def chunked_series_points(host: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Series points with their time chunk ``_c``, hash-partitioned by (series, chunk).

    The telemetry is shuffled once: whole-row copies collapse before that (so
    even a flood of copies of one row never reaches a single task). The point
    aggregate, the per-chunk table and the per-chunk windows that follow all
    reuse that partitioning.
    """
    rows = distinct_by_chunk(host.where(F.col("time").isNotNull() & series_key_not_null()), SERIES,
                             ["time", "unit", "value"], chunk_hours).where("_c IS NOT NULL")
    return rows.groupBy(*SERIES, "_c", "time").agg(F.avg(valid_value("value")).alias("value"))


def rolling_mean_per_series(host: DataFrame, n: int = 6,
                            chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Trailing mean over each point and the ``n - 1`` points before it.

    Points are windowed per (series, chunk). A small chunk table carries, for
    every chunk, the last ``n - 1`` points of the series before it (its
    halo), built from each chunk's own tail with a window over chunks only.
    Every point joins its chunk's row once; the first ``n - 1`` points of a
    chunk add the halo values their window reaches.
    """
    k = n - 1
    pts = chunked_series_points(host, chunk_hours)
    chunks = pts.groupBy(*SERIES, "_c").agg(
        F.array_sort(F.collect_list(F.struct("time", "value"))).alias("_all"))
    # The last k points (slice with a negative start yields nothing on shorter arrays).
    chunks = chunks.select(*SERIES, "_c", F.slice(
        "_all", F.greatest(F.size("_all") - k + 1, F.lit(1)), k).alias("_tail"))
    over_chunks = Window.partitionBy(*SERIES).orderBy("_c").rowsBetween(-k, -1)
    prev_tails = F.flatten(F.collect_list("_tail").over(over_chunks))
    chunks = chunks.select(*SERIES, "_c", F.slice(
        F.concat(F.array_repeat(F.struct(F.lit(None).cast("timestamp_ntz").alias("time"),
                                         F.lit(None).cast("double").alias("value")), k),
                 prev_tails), -k, k).alias("_halo"))
    part = Window.partitionBy(*SERIES, "_c")
    frame = part.orderBy("time").rowsBetween(-k, Window.currentRow)
    rows = (pts.withColumn("_r", F.row_number().over(part.orderBy("time")))
            .withColumn("_s", F.sum("value").over(frame))
            .withColumn("_k", F.count("value").over(frame)))
    joined = rows.join(chunks, [*SERIES, "_c"])
    # A point at position r (1-based) in its chunk reaches n - r halo points.
    reach = F.slice("_halo", F.greatest(F.col("_r"), F.lit(1)), k)
    need = F.when(F.col("_r") <= k, F.filter(reach, lambda p: p["value"].isNotNull()))
    extra_s = F.aggregate(F.coalesce(need, F.array()), F.lit(0.0),
                          lambda acc, p: acc + p["value"])
    extra_k = F.coalesce(F.size(need), F.lit(0))
    total_k = F.col("_k") + extra_k
    total_s = F.coalesce(F.col("_s"), F.lit(0.0)) + extra_s
    return joined.select(*SERIES, "time", "value",
                         F.when(total_k > 0, total_s / total_k).alias("rolling_mean"),
                         total_k.cast("int").alias("n_in_window"))


def value_anomalies_zscore(host: DataFrame, z: float = 4.0) -> DataFrame:
    """Points more than ``z`` population standard deviations from their series mean.

    Each day of a series has its own mean and variance, from which those of the whole
    series follow. They are joined to the points on (series, day), so no series is ever
    held in one task.
    """
    points = chunked_series_points(host)
    whole = Window.partitionBy(*SERIES)
    days = (points.groupBy(*SERIES, "_c").agg(F.count("value").alias("_k"), F.avg("value").alias("_m"),
                                              F.var_pop("value").alias("_v")).where(F.col("_k") > 0)
            .withColumn("_n", F.sum("_k").over(whole))
            .withColumn("_mean", F.sum(F.col("_k") * F.col("_m")).over(whole) / F.col("_n")))
    apart = F.col("_m") - F.col("_mean")
    stats = (days.withColumn("_sd", F.sqrt(F.sum(F.col("_k") * (F.col("_v") + apart * apart)).over(whole) / F.col("_n")))
             .where((F.col("_n") >= 3) & (F.col("_sd") > 0)).select(*SERIES, "_c", "_mean", "_sd"))
    joined = points.join(stats, [*SERIES, "_c"])
    scored = joined.withColumn("z", (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > z).select(*SERIES, "time", "value", "z")


def _consecutive_times(host: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Distinct times of every series with the previous distinct time (``prev``).

    ``lag`` runs per (series, chunk); the first time of a chunk takes the last
    time of the series' previous chunk from the small chunk table.
    """
    times = distinct_by_chunk(host.where(F.col("time").isNotNull() & series_key_not_null()), SERIES, ["time"],
                              chunk_hours).where("_c IS NOT NULL")
    rows = times.withColumn("prev", F.lag("time").over(
        Window.partitionBy(*SERIES, "_c").orderBy("time")))
    chunks = _chunk_table(times, SERIES).select(*SERIES, "_c", "_prev_last")
    return (rows.join(chunks, [*SERIES, "_c"])
            .select(*SERIES, "time", F.coalesce("prev", "_prev_last").alias("prev")))


def sample_gaps(host: DataFrame, gap_s: float = 1800.0) -> DataFrame:
    """Holes longer than ``gap_s`` seconds between consecutive times of a series."""
    t = _consecutive_times(host).withColumn("gap_s", seconds_between("time", "prev"))
    return (t.where(F.col("gap_s") > gap_s)
            .select(*SERIES, F.col("prev").alias("gap_start"), F.col("time").alias("gap_end"),
                    "gap_s"))


def sampling_interval_per_series(host: DataFrame) -> DataFrame:
    """Per series: distinct times, median and maximum interval between them.

    The exact median aggregates counts per distinct interval, and sampling
    intervals take few distinct values, so its state stays small even for a
    very long series.
    """
    t = _consecutive_times(host).withColumn("d", seconds_between("time", "prev"))
    return (t.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("n_times"),
                 F.median("d").alias("median_interval_s"), F.max("d").alias("max_interval_s")))


def metric_pair_correlation_per_job(host: DataFrame, x: str = "cpuuser",
                                    y: str = "memused") -> DataFrame:
    """Per job: Pearson correlation of ``x`` and ``y`` point values at shared (host, time)."""
    rows = dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                                      & F.col("host").isNotNull() & F.col("event").isin(x, y)))
    v = valid_value("value")
    pairs = (rows.groupBy("jid", "host", "time")
             .agg(F.avg(F.when(F.col("event") == x, v)).alias("x"),
                  F.avg(F.when(F.col("event") == y, v)).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    agg = pairs.groupBy("jid").agg(F.count(F.lit(1)).alias("n_pairs"),
                                   F.covar_pop("x", "y").alias("_cxy"),
                                   F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    # Pearson r = cov / sqrt(var_x var_y), computed only where both variances
    # are positive (the built-in corr divides by zero on constant series).
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select("jid", "n_pairs", F.when(ok, F.least(F.greatest(r, F.lit(-1.0)),
                                                        F.lit(1.0))).alias("corr"))


def high_level_runs(levels: DataFrame, threshold: float = 95.0, min_len: int = 3,
                    chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Maximal runs of consecutive times with ``level >= threshold`` per (jid, host).

    ``levels`` holds one row per (jid, host, time). Runs are found with the
    gaps-and-islands rule: along a run, a row's position in its series minus
    its position among the series' high rows is constant. Both positions are
    computed per time chunk plus a per-series prefix over the chunk table, so
    no series is ordered as a whole in one task.
    """
    key = ["jid", "host"]
    rows = chunk_positions(levels, key, chunk_hours)
    high = rows.where(F.coalesce(F.col("level") >= threshold, F.lit(False)))
    hchunks = high.groupBy(*key, "_c").agg(F.count(F.lit(1)).alias("_hn"))
    hchunks = hchunks.withColumn("_hcum", F.coalesce(F.sum("_hn").over(
        Window.partitionBy(*key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    ranked = (high.join(hchunks, [*key, "_c"])
              .withColumn("_hpos", F.col("_hcum") + F.row_number().over(
                  Window.partitionBy(*key, "_c").orderBy("time")) - 1))
    runs = (ranked.groupBy(*key, (F.col("_pos") - F.col("_hpos")).alias("_grp"))
            .agg(F.min("time").alias("run_start"), F.max("time").alias("run_end"),
                 F.count(F.lit(1)).alias("n_samples")))
    return runs.where(F.col("n_samples") >= min_len).drop("_grp")


def cpu_levels(host: DataFrame) -> DataFrame:
    """Per (jid, host, distinct time): the maximum valid cpuuser value (NULL if none)."""
    rows = host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                      & F.col("host").isNotNull() & (F.col("event") == "cpuuser"))
    return rows.groupBy("jid", "host", "time").agg(F.max(valid_value("value")).alias("level"))


def high_cpu_runs(host: DataFrame, threshold: float = 95.0, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive cpuuser samples at or above ``threshold``."""
    return high_level_runs(cpu_levels(host), threshold, min_len)


# --- range matching -------------------------------------------------------------

def _bucket(c: Column, width_us: int) -> Column:
    return F.floor(micros_of(c) / F.lit(width_us)).cast("long")


ASOF_METRICS = [("cpuuser", "value_cpuuser"), ("gpu_usage", "value_gpu"),
                ("memused", "value_memused"),
                ("memused_minus_diskcache", "value_memused_minus_diskcache"), ("nfs", "nfs")]


def align_metrics_asof(host: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Per distinct block reading, each metric's latest reading within ``tolerance_s`` before it.

    Candidates are pre-aggregated per (jid, host, event, time) to their
    largest value; a base reading at time t probes the buckets of t and
    t - tolerance, so the equi-join key carries the time bucket and the
    range test is part of the join condition.
    """
    width = int(tolerance_s * 1_000_000)
    keyed = host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                       & F.col("host").isNotNull())
    base = (dedup_telemetry(keyed.where(F.col("event") == "block"))
            .select("time", "jid", "host", "unit", F.col("value").alias("value_block")))
    cand = (keyed.where(F.col("event").isin([m for m, _ in ASOF_METRICS]))
            .groupBy(F.col("jid").alias("c_jid"), F.col("host").alias("c_host"), "event",
                     F.col("time").alias("c_time"))
            .agg(F.max("value").alias("c_value"))
            .withColumn("c_b", _bucket(F.col("c_time"), width)))
    b0 = _bucket(F.col("time"), width)
    probes = base.withColumn("_b", F.explode(F.array(b0, b0 - 1)))
    lo = F.col("time") - F.make_dt_interval(secs=F.lit(tolerance_s))
    cond = ((F.col("jid") == F.col("c_jid")) & (F.col("host") == F.col("c_host"))
            & (F.col("_b") == F.col("c_b")) & (F.col("c_time") >= lo)
            & (F.col("c_time") <= F.col("time")))
    matched = probes.join(cand, cond, "left")
    aggs = [F.max(F.when(F.col("event") == m, F.struct("c_time", "c_value")))["c_value"].alias(out)
            for m, out in ASOF_METRICS]
    return (matched.groupBy("time", "jid", "host", "unit", "value_block").agg(*aggs)
            .select("time", "jid", "host", "value_block", *[out for _, out in ASOF_METRICS]))


def near_miss_alignments(host: DataFrame, window_s: float = 1.0) -> DataFrame:
    """Readings with no block at their exact time but a block within ``window_s``."""
    width = int(window_s * 1_000_000)
    metrics = [m for m, _ in ASOF_METRICS]
    samples = events_by_sample(host, ["block", *metrics])
    blocks = (samples.where(F.col("events").bitwiseAND(1) == 1).select("jid", "host", F.col("time").alias("b_time"))
              .withColumn("_b", _bucket(F.col("b_time"), width)))
    loose = samples.where(F.col("events").bitwiseAND(1) == 0)
    b0 = _bucket(F.col("time"), width)
    probes = loose.withColumn("_b", F.explode(F.array(b0 - 1, b0, b0 + 1)))
    near = (probes.join(blocks, ["jid", "host", "_b"])
            .withColumn("_d", micros_between("time", "b_time"))
            .where(F.abs("_d") <= width))
    best = near.groupBy("time", "jid", "host", "events").agg(
        F.min(F.struct(F.abs("_d").alias("a"), "b_time", "_d")).alias("_n"))
    found = F.array_compact(F.array(*[F.when(F.col("events").bitwiseAND(2 << n) != 0, F.lit(m))
                                      for n, m in enumerate(metrics)]))
    return best.select("time", "jid", "host", F.explode(found).alias("event"),
                       F.col("_n._d").cast("long").alias("offset_us"))


def attribute_samples_by_host_time(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Readings without a job id, attributed to every job running on their host then.

    Job intervals are cut into calendar days so that the interval join is an
    equi-join on (host, day) plus a range filter.
    """
    readings = dedup_telemetry(host.where(F.col("jid").isNull() & F.col("time").isNotNull()
                                          & F.col("host").isNotNull()))
    iv = (dedup_jobs(jobs).where(F.col("jid").isNotNull() & F.col("start_time").isNotNull()
                                 & F.col("end_time").isNotNull())
          .select("jid", F.explode(F.array_distinct("host_list")).alias("host"),
                  "start_time", "end_time")
          .where(F.col("host").isNotNull()).distinct())
    last_day = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    by_day = (iv.where(F.col("end_time") > F.col("start_time"))
              .withColumn("day", F.explode(F.sequence(F.to_date("start_time"), last_day))))
    probes = readings.withColumn("day", F.to_date("time"))
    iv_day = by_day.select(F.col("jid").alias("attributed_jid"), F.col("host").alias("i_host"),
                           F.col("day").alias("i_day"), "start_time", "end_time")
    cond = ((F.col("host") == F.col("i_host")) & (F.col("day") == F.col("i_day"))
            & (F.col("start_time") <= F.col("time")) & (F.col("time") < F.col("end_time")))
    return (probes.join(iv_day, cond, "left")
            .select("time", "host", "event", "unit", "value", "attributed_jid").distinct())


# Reference SQL (DuckDB) for the series operators.
_POINTS_SQL = """
SELECT jid, host, event, time, avg(CASE WHEN NOT isnan(value) THEN value END) AS value
FROM (SELECT DISTINCT * FROM host_data)
WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL
GROUP BY jid, host, event, time
"""

ROLLING_MEAN_PER_SERIES_SQL = f"""
SELECT *, avg(value) OVER w AS rolling_mean, CAST(count(value) OVER w AS INTEGER) AS n_in_window
FROM ({_POINTS_SQL})
WINDOW w AS (PARTITION BY jid, host, event ORDER BY time ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

VALUE_ANOMALIES_ZSCORE_SQL = f"""
WITH p AS ({_POINTS_SQL}),
s AS (SELECT jid, host, event, avg(value) AS mu, stddev_pop(value) AS sd, count(value) AS n
      FROM p GROUP BY ALL)
SELECT p.jid, p.host, p.event, p.time, p.value, (p.value - s.mu) / s.sd AS z
FROM p JOIN s USING (jid, host, event)
WHERE p.value IS NOT NULL AND s.n >= 3 AND s.sd > 0 AND abs((p.value - s.mu) / s.sd) > 4
"""

_TIMES_SQL = """
SELECT DISTINCT jid, host, event, time FROM host_data
WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL
"""

SAMPLE_GAPS_SQL = f"""
SELECT jid, host, event, prev AS gap_start, time AS gap_end,
       epoch_us(time - prev) / 1e6 AS gap_s FROM (
  SELECT *, lag(time) OVER (PARTITION BY jid, host, event ORDER BY time) AS prev
  FROM ({_TIMES_SQL}))
WHERE epoch_us(time - prev) / 1e6 > 1800
"""

SAMPLING_INTERVAL_PER_SERIES_SQL = f"""
SELECT jid, host, event, count(*) AS n_times, median(d) AS median_interval_s,
       max(d) AS max_interval_s FROM (
  SELECT *, epoch_us(time - lag(time) OVER (PARTITION BY jid, host, event ORDER BY time))
            / 1e6 AS d
  FROM ({_TIMES_SQL}))
GROUP BY ALL
"""

METRIC_PAIR_CORRELATION_PER_JOB_SQL = f"""
WITH p AS ({_POINTS_SQL}),
pr AS (SELECT c.jid, c.value AS x, m.value AS y FROM p c JOIN p m
       ON c.jid = m.jid AND c.host = m.host AND c.time = m.time
       WHERE c.event = 'cpuuser' AND m.event = 'memused'
         AND c.value IS NOT NULL AND m.value IS NOT NULL)
SELECT jid, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM pr GROUP BY jid
"""

ALIGN_METRICS_ASOF_SQL = """
WITH k AS (SELECT * FROM host_data WHERE time IS NOT NULL AND jid IS NOT NULL
           AND host IS NOT NULL),
b AS (SELECT DISTINCT time, jid, host, unit, value FROM k WHERE event = 'block'),
c AS (SELECT jid, host, event, time AS ct, max(value) AS cv FROM k
      WHERE event IN ('cpuuser', 'gpu_usage', 'memused', 'memused_minus_diskcache', 'nfs')
      GROUP BY ALL),
m AS (SELECT b.time, b.jid, b.host, b.unit, b.value, c.event,
             first(c.cv ORDER BY c.ct DESC) AS v
      FROM b JOIN c ON b.jid = c.jid AND b.host = c.host
       AND c.ct BETWEEN b.time - INTERVAL 60 SECOND AND b.time
      GROUP BY ALL)
SELECT b.time, b.jid, b.host, b.value AS value_block,
  max(m.v) FILTER (WHERE m.event = 'cpuuser') AS value_cpuuser,
  max(m.v) FILTER (WHERE m.event = 'gpu_usage') AS value_gpu,
  max(m.v) FILTER (WHERE m.event = 'memused') AS value_memused,
  max(m.v) FILTER (WHERE m.event = 'memused_minus_diskcache') AS value_memused_minus_diskcache,
  max(m.v) FILTER (WHERE m.event = 'nfs') AS nfs
FROM b LEFT JOIN m ON b.time = m.time AND b.jid = m.jid AND b.host = m.host
  AND b.unit IS NOT DISTINCT FROM m.unit AND b.value IS NOT DISTINCT FROM m.value
GROUP BY b.time, b.jid, b.host, b.unit, b.value
"""

NEAR_MISS_ALIGNMENTS_SQL = """
WITH k AS (SELECT DISTINCT * FROM host_data WHERE time IS NOT NULL AND jid IS NOT NULL
           AND host IS NOT NULL),
b AS (SELECT DISTINCT jid, host, time AS bt FROM k WHERE event = 'block'),
r AS (SELECT DISTINCT time, jid, host, event FROM k
      WHERE event IN ('cpuuser', 'gpu_usage', 'memused', 'memused_minus_diskcache', 'nfs')),
j AS (SELECT r.*, b.bt, epoch_us(r.time - b.bt) AS d FROM r JOIN b
      ON r.jid = b.jid AND r.host = b.host AND abs(epoch_us(r.time - b.bt)) <= 1000000)
SELECT time, jid, host, event, arg_min(d, (abs(d), bt)) AS offset_us
FROM j GROUP BY ALL HAVING min(abs(d)) > 0
"""

ATTRIBUTE_SAMPLES_BY_HOST_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM host_data WHERE jid IS NULL AND time IS NOT NULL
           AND host IS NOT NULL),
c AS (SELECT DISTINCT jid, u.host AS host, start_time, end_time
      FROM job_data j, unnest(j.host_list) AS u(host)
      WHERE jid IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
        AND u.host IS NOT NULL)
SELECT DISTINCT r.time, r.host, r.event, r.unit, r.value, c.jid AS attributed_jid
FROM r LEFT JOIN c ON r.host = c.host AND c.start_time <= r.time AND r.time < c.end_time
"""
