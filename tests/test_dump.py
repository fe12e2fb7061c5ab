"""Tables come back from text dumps value by value, however many slices read them."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import functions as F

from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA
from jobloom.sources import lake
from jobloom.sources.dump import read_dump, restore_dumps
from jobloom.sources.jdbc import copy_tables

TIME = datetime(2022, 9, 1, 1, 2, 3, 120001)


def _dump(value):
    """A value as the database spells it in a dump, character by character."""
    if value is None:
        return "\\N"
    if isinstance(value, list):
        def element(e):
            if e is None:
                return "NULL"
            quoted = "".join("\\" + c if c in '"\\' else c for c in e)
            return e if e.isalnum() and e.upper() != "NULL" else f'"{quoted}"'
        value = "{" + ",".join(map(element, value)) + "}"
    names = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
    return "".join(names.get(c, c) for c in str(value))


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    # Made-up texts with every character that a dump escapes.
    texts = [None, "", "\\N", "NULL", "\\", "\\\\", "a\tb", "\\t", "\\\t", "x\ny\r\nz", "\\\\n", " é\u2028 ",
             "\\.", '"', "\x0b"]
    hosts = [None, [], [None], ["NULL", None, "null"], ["a b", "", "x,y", 'q"r', "b\\s", "{c}", "\t\n"],
             ["cn1", "cn2", "cn1"], ["\\"], ['\\"']]
    jobs = [(t, TIME, None, datetime(1999, 12, 31), 1.5, i, None, -i, t, texts[i - 1], "q", t, None,
             hosts[i % len(hosts)]) for i, t in enumerate(texts)] * 40
    host = [(TIME if i % 3 else None, t, str(i), "nfs", t, v) for i, t in enumerate(texts)
            for v in (None, 0.1, float("inf"), -1e300)]
    folder = tmp_path_factory.mktemp("dumps")
    for name, rows in (("host_data", host), ("job_data", jobs)):
        lines = "".join("\t".join(map(_dump, row)) + "\n" for row in rows)
        with open(folder / name, "w", newline="", encoding="utf-8") as file:
            file.write(lines + "\\.\n\n\n")
    return str(folder), host, jobs


@pytest.mark.parametrize("slice_bytes", ["97", "5000", "128m"])
def test_dump_round_trip(spark, dumps, slice_bytes):
    folder, host, jobs = dumps
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, (slice_bytes, "0")):
        spark.conf.set(name, value)
    try:
        for name, schema, rows in (("host_data", HOST_DATA_SCHEMA, host), ("job_data", JOB_DATA_SCHEMA, jobs)):
            found = read_dump(spark, f"{folder}/{name}", schema)
            assert slice_bytes != "97" or found.rdd.getNumPartitions() > 20
            assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_dumps_become_tables(spark, dumps, tmp_path):
    folder, host, jobs = dumps
    assert restore_dumps(spark, folder, str(tmp_path)) == {"host_data": 1, "job_data": 1}
    stored = lake.read_current(spark, f"{tmp_path}/job_data", JOB_DATA_SCHEMA)
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, jobs))


def test_damaged_lines_are_no_rows(spark, tmp_path):
    (tmp_path / "d").write_text("1\tx\n2\n")
    with pytest.raises(Exception, match="must have 2 fields"):
        read_dump(spark, f"{tmp_path}/d", spark.range(0).withColumn("t", F.lit("")).schema).collect()


def test_slices_of_a_database_table_lose_and_repeat_nothing(spark, dumps, tmp_path):
    _, host, jobs = dumps
    stands_in = {"host_data": spark.createDataFrame(host, HOST_DATA_SCHEMA).withColumn(
        "time", F.timestamp_add("SECOND", F.crc32(F.coalesce("host", F.lit(""))) % 90000, F.col("time"))),
                 "job_data": spark.createDataFrame(jobs, JOB_DATA_SCHEMA)}
    conditions = {}

    def read_slices(table, slices):
        conditions[table] = slices
        return reduce(lambda a, b: a.unionAll(b), [stands_in[table].where(s) for s in slices])

    assert copy_tables(spark, read_slices, str(tmp_path), 7) == {"host_data": 1, "job_data": 1}
    assert len(conditions["host_data"]) == 7 and conditions["job_data"] == ["1 = 1"]
    for table, schema in (("host_data", HOST_DATA_SCHEMA), ("job_data", JOB_DATA_SCHEMA)):
        stored = lake.read_current(spark, f"{tmp_path}/{table}", schema)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, stands_in[table].collect()))
