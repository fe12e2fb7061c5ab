"""Failure and billing reports on a made-up cluster where much fails, against their SQL."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duck

from jobloom import runs
from jobloom.operators import billing, failures
from jobloom.schema import JOB_DATA_SCHEMA


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(6)
    begin = datetime(2022, 1, 1)
    states = ["COMPLETED", "FAILED", "TIMEOUT", "OUT_OF_MEMORY", "NODE_FAIL", "NODE_FAIL", "CANCELLED", None]

    def record(jid):
        submit = begin + timedelta(hours=rng.randrange(1500))
        start = rng.choice([None, submit, submit + timedelta(minutes=rng.randrange(90))])
        end = rng.choice([None, submit - timedelta(hours=1), *[submit + timedelta(hours=rng.randrange(1, 60))] * 6])
        return (jid, rng.choice([None, *[submit] * 9]), start, end, rng.choice([None, 60.0, 120.0]),
                rng.choice([None, 1, 1, 2]), rng.choice([None, 1, 2, 8]), rng.choice([None, 0, 1]),
                rng.choice([None, "x", "y"]), rng.choice([None, "ann", "bob"]), "q",
                rng.choice([None, "run17", "run8", "sim", "7"]), rng.choice(states),
                rng.choice([None, [], [None], *[[f"cn{rng.randrange(6)}"]] * 8, ["cn1", "cn2"]]))

    rows = [record(rng.choice([None, *[str(n)] * 30])) for n in range(900)]
    rows += [record(str(rng.randrange(900))) for _ in range(150)] + rows[:60]
    later = [record(str(rng.randrange(1000))) for _ in range(120)] + [record(None)] + rows[100:130]
    folder = str(tmp_path_factory.mktemp("cluster"))
    for name, table in (("job_data", rows), ("job_data_delta", later + later[:9])):
        pq.write_table(spark.createDataFrame(table, JOB_DATA_SCHEMA).toArrow(), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, sql, least", [
    (runs.node_failure_survival, failures.NODE_FAILURE_SURVIVAL_SQL, 50),
    (runs.hosts_failing_together, failures.HOSTS_FAILING_TOGETHER_SQL, 10),
    (runs.retries_after_failure, failures.RETRIES_AFTER_FAILURE_SQL, 20),
    (runs.account_usage_corrections, billing.ACCOUNT_USAGE_CORRECTIONS_SQL, 6)])
def test_reports_equal_their_sql(spark, data_dir, job, sql, least):
    found = job(spark, data_dir)
    assert found.count() >= least
    assert_same_rows(found, duck(data_dir), sql)
