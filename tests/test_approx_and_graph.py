"""Approximate queries stay within their error bounds; host islands match union-find."""

import math

from pyspark.sql import functions as F

from jobloom import runs
from jobloom.functions.columns import month_of, year_of
from jobloom.operators.approx import sample_telemetry_stratified
from jobloom.operators.graph import host_components
from jobloom.sources.tables import read_host_data, read_job_data


def test_distinct_hosts_within_five_percent(spark, sf_mid):
    host = read_host_data(spark, sf_mid).where(F.col("time").isNotNull())
    exact = {(r["y"], r["m"]): r["n"] for r in host.groupBy(
        year_of("time").alias("y"), month_of("time").alias("m"))
        .agg(F.countDistinct("host").alias("n")).collect()}
    got = {(r["year"], r["month"]): r["approx_hosts"]
           for r in runs.approx_distinct_hosts_per_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_hitters_meet_support_bounds(spark, odd_dir):
    host = read_host_data(spark, odd_dir)
    n = host.count()
    exact = {r["jid"]: r["count"] for r in host.where(F.col("jid").isNotNull())
             .groupBy("jid").count().collect()}
    got = {r["jid"]: r["approx_rows"] for r in runs.approx_heavy_hitter_jobs(spark, odd_dir).collect()}
    for jid, c in exact.items():
        if c >= 0.01 * n:
            assert jid in got
        if c < 0.009 * n:
            assert jid not in got
    for jid, c in got.items():
        assert abs(c - exact[jid]) <= 0.001 * n


def _rank_ok(values, estimate, q, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_metric_quantiles_within_rank_error(spark, sf_small):
    host = read_host_data(spark, sf_small).distinct()
    est = runs.approx_metric_quantiles(spark, sf_small).collect()
    assert est
    for r in est:
        vals = [x["value"] for x in host.where(
            (F.col("event") == r["event"]) & (year_of("time") == r["year"])
            & (month_of("time") == r["month"]) & F.col("value").isNotNull()
            & ~F.isnan("value")).select("value").collect()]
        assert len(vals) == r["n_values"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q, 0.01)


def test_queue_wait_percentiles_within_rank_error(spark, sf_mid):
    jobs = read_job_data(spark, sf_mid).distinct().where(
        F.col("submit_time").isNotNull() & F.col("start_time").isNotNull())
    waits = {}
    for r in jobs.select("queue", ((F.unix_micros(F.col("start_time").cast("timestamp"))
                                    - F.unix_micros(F.col("submit_time").cast("timestamp")))
                                   / 1e6).alias("w")).collect():
        waits.setdefault(r["queue"], []).append(r["w"])
    for r in runs.queue_wait_percentiles_approx(spark, sf_mid).collect():
        vals = waits[r["queue"]]
        assert r["n_jobs"] == len(vals)
        assert _rank_ok(vals, r["p50_wait_s"], 0.5, 0.01)
        assert _rank_ok(vals, r["p95_wait_s"], 0.95, 0.01)


def test_stratified_sample_is_repeatable_and_bounded(spark, sf_mid):
    host = read_host_data(spark, sf_mid)
    a = runs.sample_telemetry_stratified(spark, sf_mid)
    b = runs.sample_telemetry_stratified(spark, sf_mid)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    f = 0.01
    totals = {r["event"]: r["count"] for r in host.groupBy("event").count().collect()}
    kept = {r["event"]: r["count"] for r in a.groupBy("event").count().collect()}
    for ev, n in totals.items():
        k = kept.get(ev, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert a.exceptAll(host).count() == 0


def test_host_components_match_union_find(spark, sf_mid):
    lists = [r["host_list"] for r in read_job_data(spark, sf_mid).select("host_list").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for hl in lists:
        hosts = [h for h in (hl or []) if h is not None]
        for h in hosts:
            parent.setdefault(h, h)
        for h in hosts[1:]:
            ra, rb = find(hosts[0]), find(h)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for h in parent:
        members.setdefault(find(h), []).append(h)
    want = {h: (min(m), len(m)) for m in members.values() for h in m}
    got = {r["host"]: (r["component"], r["size"]) for r in runs.host_components(spark, sf_mid).collect()}
    assert got == want


def test_long_chain_of_hosts_is_one_island(spark):
    jobs = spark.createDataFrame([([f"h{i:03}", f"h{i + 1:03}"],) for i in range(300)]
                                 + [(["alone"],), ([None],), (None,)], "host_list array<string>")
    found = {(r["component"], r["size"]) for r in host_components(jobs).collect()}
    assert found == {("h000", 301), ("alone", 1)}


def test_sample_does_not_depend_on_file_splits(spark, sf_small):
    def sample():
        return sorted(map(str, sample_telemetry_stratified(read_host_data(spark, sf_small), 0.05)
                          .collect()))

    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert whole and sample() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
