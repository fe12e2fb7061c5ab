"""Session construction and the shared scratch location.

Jobs that must cut lineage, stage output or keep streaming checkpoints use
the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent and the master is local (a laptop or a test run) does the
library pick a temporary folder, the same one for the whole application.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Temporary scratch folder of each local application that names none.
_LOCAL_SCRATCH: dict[str, str] = {}
# Tables that the innermost open `temporary_tables` block has written.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)
# Applications whose executors already have this package.
_SHIPPED: set[str] = set()


def build_session(app_name: str = "jobloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library's plans assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging and stream state.

    A session without ``spark.checkpoint.dir`` gets a temporary folder, which
    is remembered per application. Only a local master may use one: the
    executors of a cluster would not see it, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share")
        root = _LOCAL_SCRATCH.get(context.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="jobloom-scratch-")
            _LOCAL_SCRATCH[context.applicationId] = root
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the scratch root for this run."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` to the scratch folder and return it read back.

    This cuts the lineage: later steps reread the files instead of computing
    ``df`` again, also after executors are lost, and the planner knows the
    table's real size. The files stay, unless a :func:`temporary_tables` block is open.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    made = _TEMPORARY.get()
    if made is not None:
        made.append(path)
    df.write.option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that :func:`stored` wrote inside it.

    For jobs that write their result before the block ends: DataFrames that read
    such a table can't be used afterwards. Tables that other threads store are kept.
    """
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Needed by the jobs that run Python code on executors (grouped pandas
    state, pandas UDFs). The package is zipped once per application and handed
    to Spark, which distributes it to every executor.
    """
    application = spark.sparkContext.applicationId
    if application in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="jobloom-pkg-"), "jobloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(application)
