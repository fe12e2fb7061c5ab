"""Held-out quality measures for the job models."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import ntz_literal, seconds_between
from jobloom.models.jobs import SPLIT_AT, _job_features


def roc_auc(scored: DataFrame, label: str = "label", score: str = "p_fail") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(label).cast("double").alias(label),
                                     F.col(score).cast("double").alias(score)))


def runtime_errors(predicted: DataFrame, jobs: DataFrame) -> dict[str, float]:
    """Mean absolute error of the predictions and of the per-queue training median."""
    feats = _job_features(jobs, None).where(F.col("start_time").isNotNull()
                                            & F.col("end_time").isNotNull())
    feats = feats.withColumn("runtime_s", seconds_between("end_time", "start_time"))
    medians = (feats.where(F.col("submit_time") < ntz_literal(SPLIT_AT)).groupBy("queue")
               .agg(F.median("runtime_s").alias("queue_median")))
    overall = feats.where(F.col("submit_time") < ntz_literal(SPLIT_AT)).agg(
        F.median("runtime_s")).first()[0]
    test = (predicted.join(feats.select("jid", "queue"), ["jid"])
            .join(medians, ["queue"], "left")
            .withColumn("queue_median", F.coalesce("queue_median", F.lit(overall))))
    row = test.agg(F.avg(F.abs(F.col("predicted_s") - F.col("runtime_s"))).alias("model"),
                   F.avg(F.abs(F.col("queue_median") - F.col("runtime_s"))).alias("baseline"),
                   F.count(F.lit(1)).alias("n")).first()
    return {"model_mae": row["model"], "baseline_mae": row["baseline"], "n": row["n"]}
