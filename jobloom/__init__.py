"""jobloom: cluster telemetry and job accounting, restructured on Spark.

The library turns long-format host telemetry (one metric reading per row)
into a wide, job-annotated table, one calendar month at a time or all months
at once, and ships the reports a monitoring team runs around that job:
data-quality checks, late-delivery merges, per-job and per-host rollups,
approximate summaries, streaming variants and a few learned models.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst can prune, push down and plan it.
Readers and writers live in :mod:`jobloom.sources`.
"""

__all__ = ["schema"]
