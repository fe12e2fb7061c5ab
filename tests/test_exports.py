"""Sinks and table updates: CSV spelling, month outputs, resume, deliveries, layouts."""

import glob
import os
import tempfile
from datetime import datetime

import pytest
from conftest import assert_same_frames
from pyspark.sql import functions as F

from jobloom.functions.render import render_text
from jobloom.operators.delta import merge_telemetry_delta
from jobloom.operators.quality import validate_jobs, validate_telemetry, write_validated
from jobloom.plans.exports import (
    export_all_months,
    export_all_months_resumable,
    export_month,
    finished_months,
    month_paths,
    read_months,
    write_months,
)
from jobloom.plans.incremental import (apply_delivery_and_restructure, merge_telemetry_delivery, merged_inputs,
                                       store_inputs)
from jobloom.plans.restructure import month_filter, restructure_all_months, restructure_month
from jobloom.schema import HOST_DATA_SCHEMA, WIDE_COLUMNS
from jobloom.session import stored as stored_table
from jobloom.session import temporary_tables
from jobloom.sources import fs, lake
from jobloom.sources.csv_export import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, write_csv
from jobloom.sources.layout import (
    layout_telemetry_by_month,
    read_month_partitioned,
    read_split_by_metric,
    write_split_by_metric,
)
from jobloom.operators.align import enrich_with_jobs
from jobloom.operators.quality import write_validated
from jobloom.sources.tables import (
    read_host_data,
    read_host_data_delta,
    read_job_data,
    read_job_data_delta,
    read_metric_catalog,
)


def _tmp():
    return tempfile.mkdtemp(prefix="jobloom-out-")


def _as_text(wide):
    """What a CSV export of wide rows reads back as."""
    return render_text(wide).withColumns({c: F.col(c).cast("int") for c in ("year", "month")})


def test_array_and_timestamp_spelling(spark):
    # Made-up host names that exercise every quoting rule of array literals.
    df = spark.createDataFrame(
        [(["a b", "NULL", "", "x,y", 'q"r', "b\\s", None, "plain", "null", "{c}"],
          datetime(2022, 9, 1, 1, 2, 3, 120000), datetime(2022, 9, 1, 1, 2, 3), 5, 2.5)],
        "hl array<string>, t1 timestamp_ntz, t2 timestamp_ntz, n bigint, v double")
    row = render_text(df).first()
    assert row["hl"] == '{"a b","NULL","","x,y","q\\"r","b\\\\s",NULL,plain,"null","{c}"}'
    assert row["t1"] == "2022-09-01 01:02:03.12"
    assert row["t2"] == "2022-09-01 01:02:03"
    assert row["n"] == "5"
    assert float(row["v"]) == 2.5
    assert render_text(spark.createDataFrame([(None,)], "hl array<string>")).first()["hl"] is None


def test_csv_keeps_quotes_spaces_and_null_versus_empty(spark):
    # Made-up job names with quotes, commas, padding, a newline and a backslash.
    names = [None, "", 'a"b', "x,y", "  padded  ", "line\nbreak", "back\\slash"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, jobname string")
    out = _tmp() + "/o"
    write_csv(df.coalesce(1), out)
    text = open(glob.glob(out + "/part-*")[0]).read()
    assert text.splitlines()[0] == "id,jobname"
    assert "\n0,\n" in text and '\n1,""\n' in text and '"a""b"' in text
    back = (spark.read.options(**CSV_READ_OPTIONS).option("nullValue", "\u0001")
            .schema("id string, jobname string").csv(out))
    got = {int(r["id"]): r["jobname"] for r in back.collect()}
    for i, n in enumerate(names[1:], start=1):
        assert got[i] == n


def test_month_export_replaces_and_skips_empty_months(spark, sf_small):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    out = _tmp()
    assert export_month(spark, h, j, 1999, 1, out) is None
    assert os.listdir(out) == []
    first = export_month(spark, h, j, 2022, 9, out)
    path = export_month(spark, h, j, 2022, 9, out)
    assert os.listdir(out) == ["9_2022_full_merged.csv"] and first != path
    back = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    assert back.columns == WIDE_COLUMNS
    assert_same_frames(back, render_text(restructure_month(h, j, 2022, 9)))
    assert_same_frames(read_months(spark, out).select(*WIDE_COLUMNS), back)


def test_all_months_export_one_output_per_month(spark, sf_small):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    out = _tmp()
    months = export_all_months(spark, h, j, out)
    wide = restructure_all_months(h, j)
    assert set(months) == {(r["year"], r["month"]) for r in wide.select("year", "month").distinct().collect()}
    assert sorted(os.listdir(out)) == sorted(f"{m}_{y}_full_merged.csv" for y, m in months)
    assert_same_frames(read_months(spark, out), _as_text(wide))


def test_resume_after_a_stop_at_any_step(spark, sf_small, monkeypatch):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    wide = restructure_all_months(h, j)
    months = {(r["year"], r["month"]) for r in wide.select("year", "month").distinct().collect()}
    out = _tmp()
    publish, write_batch = lake.publish, lake.write_batch
    calls = []

    def stop(action, at):
        def run(*args):
            calls.append(at)
            if len(calls) == at:
                raise KeyboardInterrupt
            return action(*args)
        return run

    def export():
        calls.clear()
        return export_all_months_resumable(spark, h, j, out, form="parquet")

    # Stopped before the first month is written, then between writing a month and publishing it.
    for name, action, at in [("write_batch", write_batch, 1), ("publish", publish, 3)]:
        monkeypatch.setattr(lake, name, stop(action, at))
        with pytest.raises(KeyboardInterrupt):
            export()
        monkeypatch.setattr(lake, name, action)
    done = finished_months(spark, out, "first", "parquet")
    assert len(done) >= 2
    partial = read_months(spark, out, "parquet", wide.schema)
    seen = {(r["year"], r["month"]) for r in partial.select("year", "month").distinct().collect()}
    assert_same_frames(partial, wide.where(month_filter("time_block", seen)))
    rest = export()
    assert rest and not done & set(rest) and done | set(rest) >= months
    assert_same_frames(read_months(spark, out, "parquet", wide.schema), wide)
    # Months without rows are finished too, so nothing is left to do.
    assert export() == []
    assert set(month_paths(spark, out, "parquet")) >= months


def test_incremental_apply_touches_affected_months_only(spark, sf_small, monkeypatch):
    h, j = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    # One month's delivery.
    hd = read_host_data_delta(spark, sf_small).where(month_filter("time", [(2023, 3)]))
    jd = read_job_data_delta(spark, sf_small).where(month_filter("submit_time", [(2023, 3)]))
    store, out = _tmp(), _tmp()
    store_inputs(spark, store, h, j)
    export_all_months(spark, h, j, out)

    def files(folder):
        return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/**", recursive=True)
                if os.path.isfile(p)}

    before = files(store) | files(out)
    publish = lake.publish
    for step in (1, 2, 3):  # stopped while publishing telemetry, then accounting, then a month
        def stop(spark, root, *args, **kwargs):
            if step == {"host_data": 1, "job_data": 2}.get(os.path.basename(root), 3):
                raise KeyboardInterrupt
            return publish(spark, root, *args, **kwargs)
        monkeypatch.setattr(lake, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_delivery_and_restructure(spark, store, out, "delivery-1", hd, jd)
    monkeypatch.setattr(lake, "publish", publish)
    months = apply_delivery_and_restructure(spark, store, out, "delivery-1", hd, jd)
    assert (2023, 3) in months
    after = files(store) | files(out)
    assert before.items() <= after.items()
    added = {os.path.relpath(p, out).split("/")[0] for p in set(files(out)) - set(before)}
    assert added == {f"{m}_{y}_full_merged.csv" for y, m in months}
    new_h, new_j = merged_inputs(h, j, hd, jd)
    stored = lake.read_current(spark, f"{store}/host_data", HOST_DATA_SCHEMA)
    assert_same_frames(stored.select(*h.columns), new_h)
    assert_same_frames(read_months(spark, out), _as_text(restructure_all_months(new_h, new_j)))
    assert apply_delivery_and_restructure(spark, store, out, "delivery-1", hd, jd) == []
    assert files(store) | files(out) == after


def test_lake_delivery_is_applied_once(spark, sf_small):
    h, hd = read_host_data(spark, sf_small), read_host_data_delta(spark, sf_small)
    root = _tmp() + "/host_data"
    lake.publish_version(spark, root, h)
    v = lake.apply_delivery(spark, root, "d1", merge_telemetry_delta, hd, HOST_DATA_SCHEMA)
    assert v == 2
    assert lake.apply_delivery(spark, root, "d1", merge_telemetry_delta, hd,
                               HOST_DATA_SCHEMA) is None
    merged = lake.read_current(spark, root, HOST_DATA_SCHEMA)
    assert_same_frames(merged, merge_telemetry_delta(h, hd))
    assert merge_telemetry_delta(merged, hd).count() == merged.count()


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_merged_delivery_adds_files_with_new_readings_only(spark, request, tables):
    folder = request.getfixturevalue(tables)
    h, hd = read_host_data(spark, folder), read_host_data_delta(spark, folder)
    store = _tmp()
    store_inputs(spark, store, h, read_job_data(spark, folder))

    def stored():
        return lake.read_current(spark, f"{store}/host_data", HOST_DATA_SCHEMA).select(*h.columns)

    first = lake.current(spark, f"{store}/host_data")
    merged = merge_telemetry_delivery(spark, store, "delivery-1", hd)
    assert merged.batches[:-1] == first.batches
    assert_same_frames(stored(), merge_telemetry_delta(h, hd))
    assert merge_telemetry_delivery(spark, store, "delivery-1", hd) == merged
    # The same readings under another name add nothing either.
    merge_telemetry_delivery(spark, store, "delivery-2", hd)
    assert_same_frames(stored(), merge_telemetry_delta(h, hd))


def test_temporary_tables_go_and_others_stay(spark):
    kept = stored_table(spark.range(3), "kept")
    with pytest.raises(ValueError), temporary_tables(spark):
        files = [p.removeprefix("file://") for p in stored_table(spark.range(5), "inner").inputFiles()]
        assert files and all(map(os.path.exists, files))
        raise ValueError
    assert not any(map(os.path.exists, files))
    assert kept.count() == 3


def test_writers_that_meet_lose_nothing(spark):
    root = _tmp() + "/t"
    rows = spark.range(3)
    lake.publish_version(spark, root, rows)

    def merge(stored, delivery):
        # Another writer gets in between the first time.
        if lake.made_by(spark, root, "other") is None:
            lake.append_delivery(spark, root, "other", spark.range(10, 12))
        return stored.unionByName(delivery)

    assert lake.apply_delivery(spark, root, "own", merge, spark.range(20, 21), rows.schema) == 3
    found = lake.read_current(spark, root, rows.schema)
    assert sorted(r["id"] for r in found.collect()) == [0, 1, 2, 10, 11, 20]
    assert not fs.create_text(spark, f"{root}/_versions/000001", "taken")
    assert len(lake.versions(spark, root)) == 3 and len(lake.unused_batches(spark, root)) == 3


def test_validation_tables_partition_the_input(spark, odd_dir):
    h, cat = read_host_data(spark, odd_dir), read_metric_catalog(spark, odd_dir)
    out = _tmp() + "/t"
    checked = validate_telemetry(h, cat)
    write_validated(checked, out)
    back = spark.read.parquet(out)
    assert back.count() == h.count()
    assert back.where("status = 'quarantined'").count() == checked.where("reason IS NOT NULL").count()
    jobs = read_job_data(spark, odd_dir)
    out2 = _tmp() + "/j"
    write_validated(validate_jobs(jobs), out2)
    assert spark.read.parquet(out2).count() == jobs.count()


def test_month_layout_round_trip(spark, odd_dir):
    h = read_host_data(spark, odd_dir)
    out = _tmp() + "/layout"
    layout_telemetry_by_month(h, out)
    back = read_month_partitioned(spark, out)
    assert_same_frames(back.select(*h.columns), h)
    assert back.where(F.col("time").isNull()).count() == h.where(F.col("time").isNull()).count()


def test_split_by_metric_keeps_odd_names_apart(spark, odd_dir):
    enriched = enrich_with_jobs(read_host_data(spark, odd_dir), read_job_data(spark, odd_dir))
    first = enriched.limit(1)
    # Made-up names that a folder name could confuse.
    for name in ["", None, "007", "nfs ", '"nfs"', '""']:
        enriched = enriched.unionByName(first.withColumn("event", F.lit(name).cast("string")))
    out = _tmp() + "/split"
    write_split_by_metric(enriched, out)
    back = read_split_by_metric(spark, out, enriched.schema)
    assert back.count() == enriched.count()
    assert back.where(~F.col("metric").eqNullSafe(F.col("event"))).isEmpty()
    names = {r["metric"] for r in back.select("metric").distinct().collect()}
    assert names == {r["event"] for r in enriched.select("event").distinct().collect()}
    assert len([n for n in os.listdir(out) if n.startswith("metric=")]) == len(names)


def test_clean_rerun_leaves_no_earlier_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, "null_key")], "id long, reason string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = _tmp() + "/checked"
        write_validated(rows, out)
        write_validated(rows.where("id = 1"), out)
        assert [r["id"] for r in spark.read.parquet(out).collect()] == [1]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_empty_texts_and_nulls_of_an_export_differ(spark, sf_small):
    wide = restructure_all_months(read_host_data(spark, sf_small), read_job_data(spark, sf_small)).limit(40)
    # Made-up job names: an empty one and a missing one.
    named = wide.withColumn("jobname_block", F.lit("")).withColumn("jobname_cpuuser", F.lit(None).cast("string"))
    out = _tmp()
    write_months(spark, named, out)
    assert {(r["jobname_block"], r["jobname_cpuuser"]) for r in read_months(spark, out).collect()} == {("", None)}


def test_csv_write_options_are_database_like():
    assert CSV_WRITE_OPTIONS["escape"] == '"'
    assert CSV_WRITE_OPTIONS["ignoreTrailingWhiteSpace"] == "false"
