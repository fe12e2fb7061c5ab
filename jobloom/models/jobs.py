"""Learned models over jobs and hosts, trained and scored with Spark ML.

Features are built with DataFrame aggregates (one partial aggregate per job
over its telemetry), models are Spark ML pipelines (indexers, encoders,
assemblers and tree ensembles or k-means), and training and scoring run
distributed. Time-based splits follow the submit time of each job's chosen
accounting record, so the models are always scored on later months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    Imputer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import ntz_literal, seconds_between, valid_value
from jobloom.operators.accounting import chosen_job_records
from jobloom.operators.prepare import dedup_jobs, distinct_by_chunk
from jobloom.session import stored

SPLIT_AT = dt.datetime(2023, 7, 1)
PROFILE_EVENTS = ["block", "cpuuser", "gpu_usage", "memused", "memused_minus_diskcache", "nfs"]
FAILED = ["FAILED", "OUT_OF_MEMORY", "NODE_FAIL", "TIMEOUT"]
# Jobs that one task holds while trees are trained.
JOBS_PER_TASK = 50_000


def job_telemetry_profile(host: DataFrame) -> DataFrame:
    """Per job: count, mean and maximum valid value of each reshaped metric.

    The readings are first summed up by series and day, in narrow rows. The profiles are stored,
    because models pass over them many times.
    """
    series = ["jid", "host", "event"]
    rows = distinct_by_chunk(host.where(F.col("jid").isNotNull() & F.col("event").isin(PROFILE_EVENTS)), series,
                             ["time", "unit", "value"])
    v = valid_value("value")
    days = rows.groupBy(*series, "_c").agg(F.count(F.lit(1)).alias("n"), F.count(v).alias("k"), F.sum(v).alias("s"),
                                           F.max(v).alias("top"))
    sums = days.groupBy(*series).agg(*[F.sum(c).alias(c) for c in ("n", "k", "s")], F.max("top").alias("top"))
    aggs = [F.sum("n").alias("n_readings"), F.countDistinct("host").alias("n_hosts_seen")]
    for e in PROFILE_EVENTS:
        def of(c, e=e):
            return F.when(F.col("event") == e, F.col(c))
        aggs += [F.try_divide(F.sum(of("s")), F.sum(of("k"))).alias(f"mean_{e}"), F.max(of("top")).alias(f"max_{e}")]
    return stored(sums.groupBy("jid").agg(*aggs), "job-profiles")


def _profile_columns() -> list[str]:
    return [f"{s}_{e}" for e in PROFILE_EVENTS for s in ("mean", "max")]


def job_clustering_kmeans(host: DataFrame, jobs: DataFrame, k: int = 6,
                          seed: int = 7) -> DataFrame:
    """Cluster jobs by telemetry profile; returns each job's cluster and profile.

    Missing metrics (no GPU readings, say) are imputed with 0 before scaling,
    since an absent metric means no use of that resource.
    """
    known = jobs.where(F.col("jid").isNotNull()).select("jid").distinct()
    prof = job_telemetry_profile(host).join(known, ["jid"], "left_semi")
    cols = _profile_columns()
    prof = prof.fillna(0.0, subset=cols)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    return model.transform(prof).select("jid", F.col("cluster").cast("int"), "n_readings", *cols)


def _job_features(jobs: DataFrame, host: DataFrame | None) -> DataFrame:
    base = chosen_job_records(jobs).select(
        "jid", "submit_time", "queue", "account", "username", "jobname", "ncores", "ngpus",
        "nhosts", "timelimit", "start_time", "end_time",
        F.size("host_list").alias("n_listed_hosts"))
    base = (base.withColumn("submit_hour", F.hour("submit_time"))
            .withColumn("submit_dow", F.dayofweek("submit_time"))
            .withColumn("job_family", F.regexp_extract(F.coalesce("jobname", F.lit("")),
                                                       r"^([A-Za-z]+)", 1)))
    if host is not None:
        base = base.join(job_telemetry_profile(host), ["jid"], "left")
    return base


def _for_training(feats: DataFrame) -> DataFrame:
    """``feats``, stored once and read by few tasks.

    Each level of each tree shuffles statistics of one size from every task, however few jobs it holds.
    """
    rows = stored(feats, "job-features")
    return rows.coalesce(-(-rows.count() // JOBS_PER_TASK) or 1)


def job_failure_classifier(host: DataFrame, jobs: DataFrame, seed: int = 11) -> DataFrame:
    """Probability that a job failed, for jobs submitted from the split date on.

    Jobs with exactly one distinct non-null exit code are labelled 1 when it
    is a failure state and 0 when COMPLETED; others are left out. Features
    are accounting columns (except the exit code), the run time relative to
    the limit, and the job's telemetry profile.
    """
    codes = (dedup_jobs(jobs).where(F.col("jid").isNotNull() & F.col("exitcode").isNotNull())
             .groupBy("jid").agg(F.collect_set("exitcode").alias("codes"))
             .where(F.size("codes") == 1).select("jid", F.col("codes")[0].alias("code")))
    labelled = codes.where(F.col("code").isin(FAILED + ["COMPLETED"])).select(
        "jid", F.when(F.col("code") == "COMPLETED", 0).otherwise(1).alias("label"))
    feats = _job_features(jobs, host).join(labelled, ["jid"])
    feats = (feats.withColumn("runtime_s", seconds_between("end_time", "start_time"))
             .withColumn("wait_s", seconds_between("start_time", "submit_time"))
             .withColumn("runtime_ratio", F.try_divide(F.col("runtime_s"), F.col("timelimit"))))
    numeric = ["ncores", "ngpus", "nhosts", "timelimit", "n_listed_hosts", "submit_hour",
               "submit_dow", "runtime_s", "wait_s", "runtime_ratio", "n_readings",
               *_profile_columns()]
    feats = feats.select("jid", "label", "submit_time", "queue", "account", "job_family",
                         *[F.col(c).cast("double").alias(c) for c in numeric])
    imputed = [f"{c}_i" for c in numeric]
    pipe = Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        FeatureHasher(inputCols=["queue", "account", "job_family"], outputCol="cat",
                      numFeatures=256),
        VectorAssembler(inputCols=imputed + ["cat"], outputCol="features",
                        handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5,
                      seed=seed),
    ])
    feats = _for_training(feats)
    train = feats.where(F.col("submit_time") < ntz_literal(SPLIT_AT))
    test = feats.where(F.col("submit_time") >= ntz_literal(SPLIT_AT))
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select("jid", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("p_fail"))


def job_runtime_regression(jobs: DataFrame, seed: int = 13) -> DataFrame:
    """Predicted run time for jobs submitted from the split date on.

    Uses only what is known at submission: queue, account, user, requested
    cores, GPUs, hosts and time limit, the job name's family and the submit
    time. The model learns log run time, which keeps long jobs from
    dominating the loss.
    """
    feats = _job_features(jobs, None).where(F.col("start_time").isNotNull()
                                            & F.col("end_time").isNotNull())
    feats = feats.withColumn("runtime_s", seconds_between("end_time", "start_time"))
    numeric = ["ncores", "ngpus", "nhosts", "timelimit", "submit_hour", "submit_dow"]
    feats = feats.select("jid", "runtime_s", "submit_time", "queue", "account", "username",
                         "job_family", *[F.col(c).cast("double").alias(c) for c in numeric])
    feats = feats.withColumn("log_runtime", F.log1p(F.greatest("runtime_s", F.lit(0.0))))
    imputed = [f"{c}_i" for c in numeric]
    pipe = Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        FeatureHasher(inputCols=["queue", "job_family", "account", "username"],
                      outputCol="names", numFeatures=64),
        VectorAssembler(inputCols=imputed + ["names"], outputCol="features",
                        handleInvalid="keep"),
        GBTRegressor(labelCol="log_runtime", featuresCol="features", maxIter=80, maxDepth=6,
                     seed=seed),
    ])
    feats = _for_training(feats)
    train = feats.where(F.col("submit_time") < ntz_literal(SPLIT_AT))
    test = feats.where(F.col("submit_time") >= ntz_literal(SPLIT_AT))
    model = pipe.fit(train)
    return model.transform(test).select(
        "jid", "runtime_s", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_s"))
