"""Invariants of the restructure: copies and unknown metrics change nothing, and the
all-months result is the union of the single-month results."""

from functools import reduce

from conftest import assert_same_frames
from pyspark.sql import functions as F

from jobloom.plans.restructure import restructure_all_months, restructure_month
from jobloom.sources.tables import read_host_data, read_job_data


def test_copies_of_rows_change_nothing(spark, sf_small):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    base = restructure_all_months(h, j)
    doubled = restructure_all_months(h.unionByName(h).repartition(3), j.unionByName(j))
    assert_same_frames(doubled, base)


def test_unknown_metric_changes_nothing(spark, sf_small):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    extra = h.where(F.col("event") == "block").withColumn("event", F.lit("made_up_metric"))
    assert_same_frames(restructure_all_months(h.unionByName(extra), j),
                       restructure_all_months(h, j))


def test_all_months_is_union_of_months(spark, sf_small):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    wide = restructure_all_months(h, j)
    months = [(r["year"], r["month"]) for r in wide.select("year", "month").distinct().collect()]
    parts = [restructure_month(h, j, y, m) for y, m in months]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    assert_same_frames(union, wide.drop("year", "month"))
