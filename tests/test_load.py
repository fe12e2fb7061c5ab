"""Load changes, similar jobs and month summaries against exhaustive versions."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from conftest import duck
from pyspark.sql import functions as F

from jobloom import runs

TELEMETRY = "time timestamp_ntz, host string, jid string, event string, unit string, value double"


def _cheapest_cuts(levels, penalty):
    """The best of all ways to cut a short series."""
    def cost(cuts):
        runs_ = [levels[a:b] for a, b in itertools.pairwise([0, *cuts, len(levels)])]
        return sum(((np.array(r) - np.mean(r)) ** 2).sum() for r in runs_) + penalty * len(cuts)
    ways = [c for n in range(len(levels)) for c in itertools.combinations(range(1, len(levels)), n)]
    least = min(map(cost, ways))
    return list(min((c for c in ways if cost(c) <= least + 1e-6), key=lambda c: (len(c), c)))


def _distance(a, b):
    table = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        table[i, j] = abs(a[i] - b[j]) + min(table.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return table[len(a) - 1, len(b) - 1]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_span_statistics_stay_within_their_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    con.execute("""CREATE TABLE d AS SELECT *, CAST(date_trunc('month', time) AS DATE) AS m FROM (
        SELECT DISTINCT * FROM host_data) WHERE time IS NOT NULL AND NOT isnan(value) AND event IN (
        'block', 'cpuuser', 'gpu_usage', 'memused', 'memused_minus_diskcache', 'nfs')""")
    found = runs.telemetry_span_statistics(spark, data_dir).orderBy("event", "from_month", "to_month").collect()
    spans = con.sql("""SELECT event, a.m, b.m, count(*), count(DISTINCT host), count(DISTINCT jid), list(value)
        FROM d, (SELECT DISTINCT m FROM d) a, (SELECT DISTINCT m FROM d) b
        WHERE a.m <= b.m AND d.m BETWEEN a.m AND b.m AND (month(a.m) % 5 = 0 OR a.m = b.m) GROUP BY ALL""").fetchall()
    by_key = {tuple(r[:3]): r for r in found}
    assert len(found) == con.sql("""SELECT count(*) FROM (SELECT DISTINCT event, a.m, b.m FROM d,
        (SELECT DISTINCT m FROM d) a, (SELECT DISTINCT m FROM d) b WHERE d.m BETWEEN a.m AND b.m)""").fetchall()[0][0]
    for event, first, last, n, hosts, jobs, values in spans:
        row = by_key[event, first, last]
        assert row["n_values"] == n
        assert abs(row["approx_hosts"] - hosts) <= 0.05 * hosts and abs(row["approx_jobs"] - jobs) <= 0.05 * jobs
        values = np.sort(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = (np.searchsorted(values, row[name], side) for side in ("left", "right"))
            assert low + 1 <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1
