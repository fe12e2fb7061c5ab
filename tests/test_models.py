"""Held-out quality of the job models and shape checks of the host models."""

from pyspark.sql import functions as F

from jobloom import runs
from jobloom.models.evaluate import roc_auc, runtime_errors
from jobloom.sources.tables import read_job_data


def test_failure_classifier_ranks_later_jobs(spark, sf_mid):
    scored = runs.job_failure_classifier(spark, sf_mid).cache()
    assert scored.count() > 0
    assert scored.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    assert scored.select("jid").distinct().count() == scored.count()
    assert roc_auc(scored) >= 0.70


def test_runtime_regression_beats_queue_median(spark, sf_mid):
    predicted = runs.job_runtime_regression(spark, sf_mid).cache()
    errs = runtime_errors(predicted, read_job_data(spark, sf_mid))
    assert errs["n"] > 0
    assert errs["model_mae"] <= 0.9 * errs["baseline_mae"]


def test_kmeans_assigns_every_profiled_job_once(spark, sf_mid):
    clusters = runs.job_clustering_kmeans(spark, sf_mid)
    assert clusters.count() == clusters.select("jid").distinct().count() > 0
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= 6)).count() == 0


def test_anomaly_scores_one_row_per_sample(spark, odd_dir):
    scores = runs.telemetry_anomaly_model(spark, odd_dir)
    keys = ["time", "jid", "host"]
    assert scores.count() == scores.select(*keys).distinct().count() > 0
    assert scores.where(F.col("anomaly_score") < 0).count() == 0


def test_forecast_covers_horizon(spark, odd_dir):
    fc = runs.host_load_forecast(spark, odd_dir)
    per = fc.groupBy("host", "metric").count()
    assert per.where(F.col("count") != 7).count() == 0
    assert fc.where(F.col("forecast_load") < 0).count() == 0
