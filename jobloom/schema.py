"""Declared schemas, metric specifications and output column orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

HOST_DATA_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("jid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

JOB_DATA_SCHEMA = T.StructType(
    [
        T.StructField("jid", T.StringType()),
        T.StructField("submit_time", T.TimestampNTZType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("timelimit", T.DoubleType()),
        T.StructField("nhosts", T.LongType()),
        T.StructField("ncores", T.LongType()),
        T.StructField("ngpus", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("jobname", T.StringType()),
        T.StructField("exitcode", T.StringType()),
        T.StructField("host_list", T.ArrayType(T.StringType())),
    ]
)

METRIC_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("out_column", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

HOST_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("cores", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "host_data": HOST_DATA_SCHEMA,
    "host_data_delta": HOST_DATA_SCHEMA,
    "job_data": JOB_DATA_SCHEMA,
    "job_data_delta": JOB_DATA_SCHEMA,
    "metric_catalog": METRIC_CATALOG_SCHEMA,
    "host_inventory": HOST_INVENTORY_SCHEMA,
}

TELEMETRY_COLUMNS = [f.name for f in HOST_DATA_SCHEMA.fields]
JOB_COLUMNS = [f.name for f in JOB_DATA_SCHEMA.fields]

# The key that lines metric readings up into one wide row.
SAMPLE_KEY = ["time", "jid", "host"]

# Column order of a telemetry reading annotated with its job record.
ENRICHED_COLUMNS = [
    "time", "host", "jid", "event", "unit", "value",
    "exitcode", "timelimit", "ngpus", "account", "username", "start_time",
    "nhosts", "end_time", "host_list", "queue", "submit_time", "ncores", "jobname",
]

# Job columns carried next to a reading (every job column except jid).
JOB_PAYLOAD_COLUMNS = [c for c in ENRICHED_COLUMNS[6:]]

# Order of the 19 columns that the block and cpuuser readings contribute,
# each suffixed with the metric name in the wide table.
WIDE_PER_METRIC_ORDER = [
    "time", "value", "ngpus", "submit_time", "start_time", "end_time",
    "timelimit", "nhosts", "ncores", "account", "queue", "host", "jid",
    "event", "unit", "jobname", "exitcode", "host_list", "username",
]


@dataclass(frozen=True)
class MetricSpec:
    """One metric of the wide reshape.

    ``event`` is matched exactly (case and spaces count). A required metric
    must have a reading for a sample key to produce rows; an optional one
    yields NULL when absent. ``full_columns`` metrics contribute all 19
    sample and job columns suffixed ``_<event>``; the others contribute only
    their value, under ``out_column``.
    """

    event: str
    required: bool
    out_column: str
    full_columns: bool = False


# The six reshaped metrics, in output order.
DEFAULT_METRICS = (
    MetricSpec("block", True, "block", full_columns=True),
    MetricSpec("cpuuser", True, "cpuuser", full_columns=True),
    MetricSpec("gpu_usage", False, "value_gpu"),
    MetricSpec("memused", True, "value_memused"),
    MetricSpec("memused_minus_diskcache", True, "value_memused_minus_diskcache"),
    MetricSpec("nfs", True, "nfs"),
)

RESHAPED_EVENTS = [m.event for m in DEFAULT_METRICS]
REQUIRED_EVENTS = [m.event for m in DEFAULT_METRICS if m.required]


def wide_columns(metrics=DEFAULT_METRICS) -> list[str]:
    """Output column names of the wide table, in order."""
    cols: list[str] = []
    for m in metrics:
        if m.full_columns:
            cols.extend(f"{c}_{m.event}" for c in WIDE_PER_METRIC_ORDER)
        else:
            cols.append(m.out_column)
    return cols


WIDE_COLUMNS = wide_columns()
