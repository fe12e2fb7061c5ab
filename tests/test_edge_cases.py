"""Edge cases of the restructure on small made-up jobs, one job per case.

Every case is a made-up job with one sample per metric at 2022-09-15 12:00 on
host N1, differing from the defaults only as the case says.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobloom.functions.columns import host_list_length
from jobloom.plans.restructure import restructure_all_months
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA

SUBMIT = dt.datetime(2022, 9, 15, 8, 0)
SAMPLE = dt.datetime(2022, 9, 15, 12, 0)
METRICS = ["block", "cpuuser", "gpu_usage", "memused", "memused_minus_diskcache", "nfs"]


def job(jid, host_list=("N1",), exitcode="COMPLETED", submit=SUBMIT):
    return (jid, submit, submit + dt.timedelta(hours=1), submit + dt.timedelta(hours=9),
            28800.0, 1, 8, 1, "G1", "U1", "normal", "demo", exitcode,
            None if host_list is None else list(host_list))


def samples(jid, skip=(), extra=(), host="N1", time=SAMPLE, override=None):
    rows = []
    for i, m in enumerate(METRICS):
        if m in skip:
            continue
        value = (override or {}).get(m, float(i + 1))
        rows.append((time, host, jid, m, "u", value))
    rows.extend(extra)
    return rows


def case_rows():
    jobs, readings = [], []
    jobs.append(job("C01")); readings += samples("C01")
    jobs.append(job("C02")); readings += samples("C02", skip=["gpu_usage"])
    jobs.append(job("C03")); readings += samples("C03", skip=["nfs"])
    jobs.append(job("C04", ("N1", "N2"))); readings += samples("C04")
    jobs.append(job("C05", ())); readings += samples("C05")
    jobs.append(job("C06", None)); readings += samples("C06")
    jobs += [job("C07"), job("C07")]; readings += samples("C07") * 2
    jobs.append(job("C08"))
    readings += samples("C08", extra=[(SAMPLE, "N1", "C08", "cpuuser", "u", 20.0),
                                       (SAMPLE, "N1", "C08", "memused", "u", 40.0)])
    jobs += [job("C09"), job("C09", exitcode="FAILED")]; readings += samples("C09")
    jobs.append(job("C10")); readings += samples("C10", override={"memused": None})
    jobs.append(job("C11", submit=dt.datetime(2022, 8, 31, 23, 0)))
    readings += samples("C11", time=dt.datetime(2022, 9, 1, 1, 0))
    jobs.append(job("C12")); readings += samples("C12", host=None)
    jobs.append(job("C14", (None,))); readings += samples("C14")
    jobs.append(job("C15"))
    readings += samples("C15", extra=[(SAMPLE, "N1", "C15", "ib_rx", "u", 7.0)])
    jobs.append(job("C16", ("N1",)))
    readings += samples("C16b")
    jobs.append(job("C17"))
    late = SAMPLE + dt.timedelta(microseconds=1)
    readings += samples("C17", skip=["nfs"], extra=[(late, "N1", "C17", "nfs", "u", 6.0)])
    jobs.append(job("C18", ("N1", "N1"))); readings += samples("C18")
    return jobs, readings


EXPECTED = {"C01": 1, "C02": 1, "C07": 1, "C08": 4, "C09": 64, "C10": 1, "C14": 1, "C15": 1}


@pytest.fixture(scope="module")
def wide(spark):
    jobs, readings = case_rows()
    j = spark.createDataFrame(jobs, JOB_DATA_SCHEMA)
    h = spark.createDataFrame(readings, HOST_DATA_SCHEMA)
    return restructure_all_months(h, j).cache()


def test_rows_per_case(wide):
    got = {r["jid_block"]: r["count"] for r in wide.groupBy("jid_block").count().collect()}
    assert got == EXPECTED


def test_optional_gpu_and_null_values(wide):
    c02 = wide.where("jid_block = 'C02'").first()
    assert c02["value_gpu"] is None and c02["nfs"] == 6.0
    c10 = wide.where("jid_block = 'C10'").first()
    assert c10["value_memused"] is None


def test_conflicting_job_records_carry_their_own_columns(wide):
    c09 = wide.where("jid_block = 'C09'")
    pairs = {(r["exitcode_block"], r["exitcode_cpuuser"]) for r in c09.collect()}
    assert pairs == {("COMPLETED", "COMPLETED"), ("COMPLETED", "FAILED"),
                     ("FAILED", "COMPLETED"), ("FAILED", "FAILED")}


def test_host_list_length_rule(spark):
    df = spark.createDataFrame([(None,), ([],), ([None],), (["a", "a"],), (["a"],)],
                               "hl array<string>")
    got = [r["n"] for r in df.select(host_list_length("hl").alias("n")).collect()]
    assert got == [None, None, 1, 2, 1]


def test_all_cases_land_in_september(wide):
    months = {(r["year"], r["month"]) for r in wide.select("year", "month").distinct().collect()}
    assert months == {(2022, 9)}
    assert wide.where(F.col("time_block") != F.col("time_cpuuser")).count() == 0
