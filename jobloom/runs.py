"""Ready-to-run jobs over a data folder.

Each function takes a session and the folder holding the stored tables
(``host_data.parquet``, ``job_data.parquet``, the two deliveries and the
metric catalog), reads what it needs with the declared schemas and returns
the result as a DataFrame; nothing is collected. Jobs that also write
(exports, lake updates) have writer functions next to their operators.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.render import render_text
from jobloom.models import hosts as host_models
from jobloom.models import jobs as job_models
from jobloom.operators import (accounting, approx, billing, capacity, delta, failures, load, prepare,
                               quality, repair, rollups, series, summaries)
from jobloom.operators.align import align_block_cpu as _align_block_cpu
from jobloom.operators.align import enrich_with_jobs as _enrich
from jobloom.operators.align import split_by_metric as _split
from jobloom.operators.graph import host_components as _host_components
from jobloom.plans import compare, exports, release, reports, restructure
from jobloom.plans.incremental import incremental_rows, merged_inputs
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA, WIDE_COLUMNS
from jobloom.session import new_scratch_dir, stored
from jobloom.sources.fs import make_dirs
from jobloom.sources.layout import with_month_columns
from jobloom.streaming import jobs as sj
from jobloom.streaming import silence
from jobloom.sources.tables import (
    read_host_data,
    read_host_data_delta,
    read_host_inventory,
    read_job_data,
    read_job_data_delta,
    read_metric_catalog,
)


def _hj(spark, data_dir):
    return read_host_data(spark, data_dir), read_job_data(spark, data_dir)


# --- inputs ------------------------------------------------------------------

def scan_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_host_data(spark, data_dir)


def scan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_job_data(spark, data_dir)


def dedup_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dedup_telemetry(read_host_data(spark, data_dir))


def dedup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dedup_jobs(read_job_data(spark, data_dir))


def single_host_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.single_host_jobs(prepare.dedup_jobs(read_job_data(spark, data_dir)))


def month_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.month_input_counts(*_hj(spark, data_dir))


def discover_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.discover_months(read_host_data(spark, data_dir))


def host_list_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.host_list_shape_report(read_job_data(spark, data_dir))


# --- restructure ---------------------------------------------------------------

def enrich_with_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(*_hj(spark, data_dir))


def split_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(_enrich(*_hj(spark, data_dir)))


def align_block_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return _align_block_cpu(*_hj(spark, data_dir))


def discover_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discover_metrics(*_hj(spark, data_dir))


def restructure_month(spark: SparkSession, data_dir: str, year: int = restructure.DEFAULT_YEAR,
                      month: int = restructure.DEFAULT_MONTH) -> DataFrame:
    """Wide rows of one calendar month (September 2022 unless given)."""
    h, j = _hj(spark, data_dir)
    return restructure.restructure_month(h, j, year, month)


def restructure_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return restructure.restructure_all_months(*_hj(spark, data_dir))


def restructure_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all months so that the run could be stopped anywhere, and read what it stored."""
    h, j = _hj(spark, data_dir)
    out = new_scratch_dir(spark, "months")
    exports.export_all_months_resumable(spark, h, j, out, form="parquet")
    return exports.read_months(spark, out, "parquet", restructure.restructure_all_months(h, j).schema)


def csv_export(spark: SparkSession, data_dir: str, year: int = restructure.DEFAULT_YEAR,
               month: int = restructure.DEFAULT_MONTH) -> DataFrame:
    """One month's wide rows rendered as the text the CSV export writes."""
    return render_text(restructure_month(spark, data_dir, year, month))


def restructure_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return restructure.restructure_month_summary(restructure_all_months(spark, data_dir))


def wide_back_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return restructure.wide_back_to_long(restructure_all_months(spark, data_dir))


def wide_row_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wide_row_multiplicity(*_hj(spark, data_dir))


def incomplete_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incomplete_sample_keys(*_hj(spark, data_dir))


def gpu_utilization_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gpu_utilization_by_account(*_hj(spark, data_dir))


def host_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.host_metric_coverage(read_host_data(spark, data_dir))


def layout_telemetry_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_month_columns(read_host_data(spark, data_dir))


def publish_anonymized_release(spark: SparkSession, data_dir: str,
                               secret: bytes | None = None) -> DataFrame:
    """All wide rows under pseudonyms. Without a secret, no other release shares them."""
    return release.with_pseudonyms(restructure_all_months(spark, data_dir),
                                   secrets.token_bytes(32) if secret is None else secret)


def restructure_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows that the later deliveries add to and remove from each month."""
    h, j = _hj(spark, data_dir)
    later = merged_inputs(h, j, read_host_data_delta(spark, data_dir),
                          read_job_data_delta(spark, data_dir))
    return compare.export_diff(restructure.restructure_all_months(h, j),
                               restructure.restructure_all_months(*later))


def repair_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_telemetry(read_host_data(spark, data_dir),
                                   read_metric_catalog(spark, data_dir))


# --- quality ---------------------------------------------------------------------

def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_samples(read_host_data(spark, data_dir))


def conflicting_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_job_records(read_job_data(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_report(*_hj(spark, data_dir))


def orphan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_samples(*_hj(spark, data_dir))


def unknown_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_metric_report(read_host_data(spark, data_dir))


def samples_outside_job_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.samples_outside_job_window(*_hj(spark, data_dir))


def cross_month_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_month_samples(*_hj(spark, data_dir))


def null_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_value_report(read_host_data(spark, data_dir))


def unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_consistency(read_host_data(spark, data_dir),
                                    read_metric_catalog(spark, data_dir))


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_telemetry(read_host_data(spark, data_dir),
                                      read_metric_catalog(spark, data_dir))


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_jobs(read_job_data(spark, data_dir))


# --- deliveries --------------------------------------------------------------------

def merge_telemetry_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return delta.merge_telemetry_delta(read_host_data(spark, data_dir),
                                       read_host_data_delta(spark, data_dir))


def upsert_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return delta.upsert_job_records(read_job_data(spark, data_dir),
                                    read_job_data_delta(spark, data_dir))


def months_affected_by_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return delta.months_affected_by_delta(read_job_data(spark, data_dir),
                                          read_host_data_delta(spark, data_dir),
                                          read_job_data_delta(spark, data_dir))


def late_telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delta.late_telemetry_report(read_host_data(spark, data_dir),
                                       read_host_data_delta(spark, data_dir))


def restructure_incremental_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_rows(read_host_data(spark, data_dir), read_job_data(spark, data_dir),
                            read_host_data_delta(spark, data_dir),
                            read_job_data_delta(spark, data_dir))


# --- accounting ------------------------------------------------------------------------

def account_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.account_monthly_usage(read_job_data(spark, data_dir))


def top_users_by_core_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.top_users_by_core_hours(read_job_data(spark, data_dir))


def exitcode_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.exitcode_breakdown(read_job_data(spark, data_dir))


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.queue_wait_times(read_job_data(spark, data_dir))


def queue_wait_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.queue_wait_percentiles_approx(read_job_data(spark, data_dir))


def timelimit_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.timelimit_overruns(read_job_data(spark, data_dir))


def job_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.job_host_pairs(read_job_data(spark, data_dir))


def host_max_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.host_max_concurrency(read_job_data(spark, data_dir))


def host_busy_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.host_busy_time_daily(read_job_data(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _host_components(read_job_data(spark, data_dir))


def host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.host_failure_rates(read_job_data(spark, data_dir))


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.queue_backlog_hourly(read_job_data(spark, data_dir))


def job_cpu_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.job_cpu_efficiency(*_hj(spark, data_dir), read_host_inventory(spark, data_dir))


def multi_host_job_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.multi_host_job_balance(*_hj(spark, data_dir))


# --- telemetry rollups and series ---------------------------------------------------------

def job_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.job_metric_summary(read_host_data(spark, data_dir))


def gpu_idle_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.gpu_idle_jobs(*_hj(spark, data_dir))


def job_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.job_peak_memory(read_host_data(spark, data_dir))


def host_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.host_daily_rollup(read_host_data(spark, data_dir))


def metric_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.metric_hourly_rollup(read_host_data(spark, data_dir))


def top_hosts_by_nfs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.top_hosts_by_nfs_monthly(read_host_data(spark, data_dir))


def downsample_series_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.downsample_series_5min(read_host_data(spark, data_dir))


def rolling_mean_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_mean_per_series(read_host_data(spark, data_dir))


def value_anomalies_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.value_anomalies_zscore(read_host_data(spark, data_dir))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sample_gaps(read_host_data(spark, data_dir))


def sampling_interval_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sampling_interval_per_series(read_host_data(spark, data_dir))


def metric_pair_correlation_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.metric_pair_correlation_per_job(read_host_data(spark, data_dir))


def align_metrics_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.align_metrics_asof(read_host_data(spark, data_dir))


def near_miss_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.near_miss_alignments(read_host_data(spark, data_dir))


def attribute_samples_by_host_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.attribute_samples_by_host_time(*_hj(spark, data_dir))


# --- approximate ------------------------------------------------------------------------------

def approx_distinct_hosts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_hosts_per_month(read_host_data(spark, data_dir))


def approx_heavy_hitter_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_jobs(read_host_data(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_metric_quantiles(read_host_data(spark, data_dir))


def sample_telemetry_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_telemetry_stratified(read_host_data(spark, data_dir))


# --- streaming ----------------------------------------------------------------------------
# File stream sources take a folder or a glob; a one-file glob such as
# ``job_data.parque[t]`` streams a single stored table.

def _one_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _telemetry_deliveries(data_dir: str) -> str:
    """The stored telemetry and its later delivery, as one file stream."""
    return f"{data_dir.rstrip('/')}/host_data*.parquet"


def stream_dedup_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-dedup")
    src = sj.read_stream(spark, _telemetry_deliveries(data_dir), HOST_DATA_SCHEMA)
    sj.run_to_end(sj.start_dedup(src, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(HOST_DATA_SCHEMA).parquet(f"{work}/out").select(*HOST_DATA_SCHEMA.names)


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-windows")
    src = sj.read_stream(spark, _telemetry_deliveries(data_dir), HOST_DATA_SCHEMA)
    sj.run_to_end(sj.start_metric_windows(src, f"{work}/windows", f"{work}/checkpoint"))
    return sj.current_windows(spark, f"{work}/windows")


def stream_job_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-jobs")
    base = sj.read_stream(spark, _one_file(data_dir, "job_data"), JOB_DATA_SCHEMA)
    later = sj.read_stream(spark, _one_file(data_dir, "job_data_delta"), JOB_DATA_SCHEMA)
    records = base.withColumn("seq", F.lit(0).cast("long")).unionByName(
        later.withColumn("seq", F.lit(1).cast("long")))
    sj.run_to_end(sj.start_job_state(records, f"{work}/log", f"{work}/checkpoint"))
    return sj.current_job_table(spark, f"{work}/log")


def stream_high_cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-alerts")
    src = sj.read_stream(spark, _telemetry_deliveries(data_dir), HOST_DATA_SCHEMA)
    sj.run_to_end(sj.start_high_cpu_alerts(src, f"{work}/store", f"{work}/checkpoint"))
    return sj.current_alerts(spark, f"{work}/store")


def stream_silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-silence")
    src = sj.read_stream(spark, _telemetry_deliveries(data_dir), HOST_DATA_SCHEMA)
    sj.run_to_end(silence.start_silent_host_alerts(src, read_job_data(spark, data_dir), f"{work}/store",
                                                   f"{work}/checkpoint"))
    return silence.current_silences(spark, f"{work}/store")


def stream_restructure(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-restructure")
    src = sj.read_stream(spark, _telemetry_deliveries(data_dir), HOST_DATA_SCHEMA)
    sj.run_to_end(sj.start_restructure(src, read_job_data(spark, data_dir), f"{work}/store",
                                       f"{work}/checkpoint"))
    wide = restructure.restructure_all_months(*_hj(spark, data_dir)).schema
    make_dirs(spark, f"{work}/store/wide")  # absent while no sample is complete
    return spark.read.schema(wide).parquet(f"{work}/store/wide").select(
        *WIDE_COLUMNS, "year", "month")


# --- failures, bills and load ---------------------------------------------------------------

def node_failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.node_failure_survival(read_job_data(spark, data_dir))


def hosts_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.hosts_failing_together(read_job_data(spark, data_dir))


def retries_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.retries_after_failure(read_job_data(spark, data_dir))


def account_usage_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.account_usage_corrections(read_job_data(spark, data_dir), read_job_data_delta(spark, data_dir))


def cluster_core_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.cluster_core_hours_monthly(*_hj(spark, data_dir), read_host_inventory(spark, data_dir))


def telemetry_span_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per month and metric, and answer every span of months from them."""
    return summaries.span_statistics(stored(summaries.summarise_months(read_host_data(spark, data_dir)), "summaries"))


def host_load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.host_load_cycles(read_host_data(spark, data_dir))


def host_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.host_load_changes(read_host_data(spark, data_dir))


def similar_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.similar_load_curves(*_hj(spark, data_dir))


# --- models ------------------------------------------------------------------------------

def job_clustering_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_models.job_clustering_kmeans(*_hj(spark, data_dir))


def job_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_models.job_failure_classifier(*_hj(spark, data_dir))


def job_runtime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_models.job_runtime_regression(read_job_data(spark, data_dir))


def telemetry_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_models.telemetry_anomaly_model(read_host_data(spark, data_dir))


def host_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_models.host_load_forecast(read_host_data(spark, data_dir))
