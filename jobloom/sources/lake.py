"""Versioned tables: what readers see changes all at once, and nothing is changed in place.

A table's folder holds batches of data, ``batch=<id>``, and a numbered list of
versions, ``_versions/000001``. A version is a small text file that names the
batches it consists of. It is created last and only if its number is free, so
readers see the old version or the new one, whatever step a writer is stopped at,
and of two writers that start from one version only one gets through.

A version also names the run or delivery that made it. That way a rerun can tell what is
already done, without a marker that could be missing.

Batches that no version names are left over from stopped writers; readers ignore
them. They and old versions stay until whoever runs the store deletes them:
:func:`unused_batches` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.sources import fs


@dataclass(frozen=True)
class Version:
    number: int
    batches: tuple[str, ...]
    run: str | None


# Versions read so far, by path; their files never change.
_READ: dict[str, Version] = {}


def _read_entry(spark: SparkSession, path: str) -> Version:
    if path not in _READ:
        entry = json.loads(fs.read_text(spark, path))
        _READ[path] = Version(int(path.rpartition("/")[2]), tuple(entry["batches"]), entry["run"])
    return _READ[path]


def versions(spark: SparkSession, table_root: str) -> list[Version]:
    """All versions of a table, oldest first."""
    folder = f"{table_root.rstrip('/')}/_versions"
    found = [_read_entry(spark, f"{folder}/{name}") for name in fs.list_names(spark, folder) if name.isdigit()]
    return sorted(found, key=lambda v: v.number)


def current(spark: SparkSession, table_root: str) -> Version | None:
    found = versions(spark, table_root)
    return found[-1] if found else None


def made_by(spark: SparkSession, table_root: str, run: str) -> Version | None:
    """The version that a run or delivery made."""
    return next((v for v in versions(spark, table_root) if v.run == run), None)


def batch_paths(table_root: str, version: Version) -> list[str]:
    return [f"{table_root.rstrip('/')}/{batch}" for batch in version.batches]


def unused_batches(spark: SparkSession, table_root: str) -> list[str]:
    """Paths of batches that the current version doesn't name.

    They belong to earlier versions, to stopped writers, or to writers still at work.
    """
    newest = current(spark, table_root)
    used = newest.batches if newest else ()
    return [f"{table_root.rstrip('/')}/{name}" for name in fs.list_names(spark, table_root)
            if name.startswith("batch=") and name not in used]


def write_batch(table_root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of a new batch, which no version names yet."""
    batch = f"batch={uuid.uuid4().hex}"
    write(f"{table_root.rstrip('/')}/{batch}")
    return batch


def publish(spark: SparkSession, table_root: str, batches: Iterable[str], run: str | None = None,
            after: int | None = None) -> int | None:
    """Make ``batches`` the table's new version and return its number.

    With ``after``, that must still be the newest version (0: none); otherwise nothing
    happens and None is returned.
    """
    text = json.dumps({"batches": list(batches), "run": run})
    while True:
        newest = current(spark, table_root)
        number = newest.number if newest else 0
        if after is not None and number != after:
            return None
        if fs.create_text(spark, f"{table_root.rstrip('/')}/_versions/{number + 1:06d}", text):
            return number + 1


def read_version(spark: SparkSession, table_root: str, version: Version,
                 schema: StructType | None = None) -> DataFrame:
    """The rows of one version. Folder columns such as ``year`` and ``month`` come last.

    Without a ``schema``, the files tell it; a version without batches needs one.
    """
    if not version.batches:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return (reader.option("basePath", table_root)
            .parquet(*batch_paths(table_root, version)).drop("batch"))


def read_current(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame:
    newest = current(spark, table_root)
    if newest is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return read_version(spark, table_root, newest, schema)


def _write(df: DataFrame, partition_by: Iterable[str]) -> Callable[[str], None]:
    keys = list(partition_by)
    rows = df.hint("rebalance", *keys) if keys else df
    return lambda path: rows.write.partitionBy(*keys).parquet(path)


def publish_version(spark: SparkSession, table_root: str, df: DataFrame,
                    partition_by: Iterable[str] = (), run: str | None = None) -> int:
    """Write ``df`` as the next version of the table, replacing all rows."""
    return publish(spark, table_root, [write_batch(table_root, _write(df, partition_by))], run)


def append_delivery(spark: SparkSession, table_root: str, delivery_id: str, delivery: DataFrame,
                    partition_by: Iterable[str] = ()) -> Version:
    """Add the rows of a delivery once; stored files stay as they are. Returns its version."""
    done = made_by(spark, table_root, delivery_id)
    batch = None if done else write_batch(table_root, _write(delivery, partition_by))
    while done is None:
        newest = current(spark, table_root)
        publish(spark, table_root, [*(newest.batches if newest else ()), batch], delivery_id,
                after=newest.number if newest else 0)
        done = made_by(spark, table_root, delivery_id)
    return done


def append_new_rows(spark: SparkSession, table_root: str, delivery_id: str,
                    missing: Callable[[Version], DataFrame], partition_by: Iterable[str] = ()) -> Version:
    """Add the rows that ``missing`` finds absent from the newest version, once per delivery id.

    Stored files stay as they are. If another writer publishes a version in the meantime, the
    missing rows are found anew for that one.
    """
    while (done := made_by(spark, table_root, delivery_id)) is None:
        newest = current(spark, table_root)
        if newest is None:
            raise FileNotFoundError(f"no published version under {table_root}")
        batch = write_batch(table_root, _write(missing(newest), partition_by))
        publish(spark, table_root, [*newest.batches, batch], delivery_id, after=newest.number)
    return done


def apply_delivery(spark: SparkSession, table_root: str, delivery_id: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame], delivery: DataFrame,
                   schema: StructType) -> int | None:
    """Replace the stored table by ``merge(stored, delivery)`` once per delivery id.

    Returns the new version, or None when the delivery was applied before. If another writer
    publishes a version in the meantime, the delivery is merged anew into that one.
    """
    while made_by(spark, table_root, delivery_id) is None:
        stored = current(spark, table_root)
        if stored is None:
            raise FileNotFoundError(f"no published version under {table_root}")
        merged = merge(read_version(spark, table_root, stored, schema), delivery)
        number = publish(spark, table_root, [write_batch(table_root, _write(merged, ()))], delivery_id,
                         after=stored.number)
        if number is not None:
            return number
    return None
