from conftest import assert_same_rows, duck

from jobloom.plans.restructure import (
    RESTRUCTURE_ALL_MONTHS_SQL,
    restructure_all_months,
    restructure_month,
    restructure_month_sql,
)
from jobloom.schema import WIDE_COLUMNS
from jobloom.sources.tables import read_host_data, read_job_data


def test_all_months_matches_join_form(spark, sf_mid):
    h, j = read_host_data(spark, sf_mid), read_job_data(spark, sf_mid)
    wide = restructure_all_months(h, j)
    assert wide.columns == WIDE_COLUMNS + ["year", "month"]
    assert_same_rows(wide, duck(sf_mid), RESTRUCTURE_ALL_MONTHS_SQL)


def test_one_month_matches_join_form(spark, sf_mid):
    h, j = read_host_data(spark, sf_mid), read_job_data(spark, sf_mid)
    wide = restructure_month(h, j, 2022, 9)
    assert wide.columns == WIDE_COLUMNS
    assert_same_rows(wide, duck(sf_mid), restructure_month_sql(2022, 9))


def test_all_months_on_odd_rows(spark, odd_dir):
    h, j = read_host_data(spark, odd_dir), read_job_data(spark, odd_dir)
    assert_same_rows(restructure_all_months(h, j), duck(odd_dir), RESTRUCTURE_ALL_MONTHS_SQL)


def test_month_runner_takes_any_month(spark, sf_mid):
    from jobloom import runs
    wide = runs.restructure_month(spark, sf_mid, 2023, 3)
    assert_same_rows(wide, duck(sf_mid), restructure_month_sql(2023, 3))
    text = runs.csv_export(spark, sf_mid, 2023, 3)
    assert text.count() == wide.count()
    assert all(t == "string" for _, t in text.dtypes)


def test_month_bounds_ignore_time_zones(spark, sf_mid, monkeypatch):
    import time

    h, j = read_host_data(spark, sf_mid), read_job_data(spark, sf_mid)
    old = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", "America/Denver")
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        wide = restructure_month(h, j, 2022, 9)
        assert_same_rows(wide, duck(sf_mid), restructure_month_sql(2022, 9))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
        monkeypatch.undo()
        time.tzset()
