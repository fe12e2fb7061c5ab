"""Chunked series windows equal whole-series windows, whatever the chunk size."""

import datetime as dt

from conftest import assert_same_frames
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobloom.operators.series import (
    SERIES,
    cpu_levels,
    high_level_runs,
    rolling_mean_per_series,
    series_points,
)
from jobloom.sources.tables import read_host_data


def _whole_series_rolling(host, n=6):
    w = Window.partitionBy(*SERIES).orderBy("time").rowsBetween(-(n - 1), 0)
    return (series_points(host).withColumn("rolling_mean", F.avg("value").over(w))
            .withColumn("n_in_window", F.count("value").over(w).cast("int")))


def _whole_series_runs(levels, threshold=95.0, min_len=3):
    w = Window.partitionBy("jid", "host").orderBy("time")
    high = F.coalesce(F.col("level") >= threshold, F.lit(False))
    rows = levels.withColumn("_p", F.row_number().over(w)).where(high)
    rows = rows.withColumn("_g", F.col("_p") - F.row_number().over(w))
    runs = rows.groupBy("jid", "host", "_g").agg(F.min("time").alias("run_start"),
                                                 F.max("time").alias("run_end"),
                                                 F.count(F.lit(1)).alias("n_samples"))
    return runs.where(F.col("n_samples") >= min_len).drop("_g")


def test_hourly_chunks_match_whole_series(spark, odd_dir):
    host = read_host_data(spark, odd_dir)
    assert_same_frames(rolling_mean_per_series(host, chunk_hours=1), _whole_series_rolling(host))


def test_sparse_made_up_series_crosses_many_chunks(spark):
    # Made-up readings: one series with 1, 0, 2, 1 and 7 points in consecutive
    # hours, so halos must reach back over several chunks.
    base = dt.datetime(2022, 3, 1)
    offsets = [0, 130, 140, 200] + [240 + i for i in range(7)]
    rows = [(base + dt.timedelta(minutes=m), "n1", "j1", "cpuuser", "%", float(96 + i % 3))
            for i, m in enumerate(offsets)]
    rows.append((base + dt.timedelta(minutes=245, seconds=30), "n1", "j1", "cpuuser", "%", 10.0))
    host = spark.createDataFrame(rows, "time timestamp_ntz, host string, jid string, "
                                       "event string, unit string, value double")
    assert_same_frames(rolling_mean_per_series(host, chunk_hours=1), _whole_series_rolling(host))
    levels = cpu_levels(host)
    assert_same_frames(high_level_runs(levels, chunk_hours=1), _whole_series_runs(levels))
