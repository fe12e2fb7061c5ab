"""Published releases, compared exports and repaired telemetry, as users store them."""

import pytest
from conftest import assert_same_frames
from pyspark.sql import functions as F

from jobloom.operators.repair import repair_telemetry, write_repaired_telemetry
from jobloom.plans.compare import export_diff, write_changed_rows
from jobloom.plans.exports import export_all_months, read_months
from jobloom.plans.release import publish_release, with_pseudonyms
from jobloom.plans.restructure import restructure_all_months
from jobloom.sources.tables import read_host_data, read_job_data, read_metric_catalog, read_table

# Made up for the test.
SECRET = b"a secret that only this test uses"
NAMES = ("jid", "host", "account", "username", "jobname", "exitcode")


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return read_host_data(spark, odd_dir), read_job_data(spark, odd_dir)


@pytest.fixture(scope="module")
def wide(tables):
    return restructure_all_months(*tables).cache()


def test_release_replaces_months_and_keeps_all_other_values(spark, tables, wide, tmp_path):
    for _ in range(2):
        publish_release(*tables, SECRET, str(tmp_path))
    plain = [c for c in wide.columns if not c.startswith(NAMES)]
    assert wide.count() > 0
    assert_same_frames(spark.read.parquet(str(tmp_path)).select(plain), wide.select(plain))


def test_equal_names_share_a_pseudonym_and_others_do_not(spark):
    # Made-up names; a user id in the exit code.
    rows = [("1", "cn1", ["cn1", None, "cn2"], "1", "CANCELLED by 4711"),
            ("2", "cn2", [], None, "CANCELLED"), ("2", " CN2", None, "2", "FAILED")]
    df = spark.createDataFrame(rows, "jid_block string, host_block string, "
                                     "host_list_cpuuser array<string>, account_block string, "
                                     "exitcode_block string").coalesce(1)
    one, two, three = with_pseudonyms(df, SECRET).collect()
    assert one.host_list_cpuuser == [one.host_block, None, two.host_block]
    assert two.host_list_cpuuser == [] and three.host_list_cpuuser is None
    assert two.jid_block == three.jid_block != one.jid_block
    assert len({one.host_block, two.host_block, three.host_block}) == 3
    assert two.account_block is None and one.account_block != one.jid_block
    assert [r.exitcode_block for r in (one, two, three)] == ["CANCELLED", "CANCELLED", "FAILED"]
    again = with_pseudonyms(df.limit(1), SECRET).first()
    other = with_pseudonyms(df.limit(1), b"another made-up secret").first()
    assert again == one and other.host_block != one.host_block
    with pytest.raises(ValueError):
        with_pseudonyms(df, b"")


def test_stored_exports_are_compared_with_copies(spark, tables, wide, tmp_path):
    export_all_months(spark, *tables, str(tmp_path / "csv"))
    before = read_months(spark, str(tmp_path / "csv"))
    assert before.count() == wide.count()
    assert export_diff(before, before).where("n_added + n_removed > 0").isEmpty()
    one = before.orderBy(*before.columns).limit(1)
    after = before.unionByName(one).unionByName(one)
    diff = export_diff(before, after).where("n_added > 0").collect()
    assert [(r.n_added, r.n_removed, r.n_after - r.n_before) for r in diff] == [(2, 0, 2)]
    write_changed_rows(after, before, str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert [r.change for r in changes.collect()] == ["removed", "removed"]


def test_repaired_telemetry_is_stable_and_keeps_more_samples(spark, odd_dir, tables, wide, tmp_path):
    catalog = read_metric_catalog(spark, odd_dir)
    write_repaired_telemetry(tables[0], catalog, str(tmp_path / "host_data.parquet"))
    repaired = read_table(spark, str(tmp_path), "host_data")
    assert_same_frames(repair_telemetry(repaired, catalog), repaired)

    def samples(rows):
        return rows.select("time_block", "jid_block", F.lower("host_block")).distinct().count()

    assert samples(restructure_all_months(repaired, tables[1])) > samples(wide)
