"""Publishing the wide table for outside researchers, under pseudonyms.

Jobs, hosts, accounts, users and job names are replaced by keyed hashes
(HMAC-SHA-256). Equal names get equal pseudonyms in all columns, months and
later releases that use the same secret. Without it, nobody can find out which
pseudonym a known name has.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.plans.restructure import restructure_all_months
from jobloom.session import ship_package

# Columns of each sample that name something, with the kind of name.
NAMES = {"jid": "job", "host": "host", "host_list": "host", "account": "account",
         "username": "user", "jobname": "jobname"}


def _pseudonyms(kind: str, secret: bytes) -> Callable[[pa.Array], pa.Array]:
    """Replaces each name of an array, or of an array of lists; NULL stays NULL."""
    def renamed(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()
        new = [None if n is None else f"{kind}-" + hmac.new(
            secret, f"{kind}:{n}".encode(), hashlib.sha256).hexdigest()[:32]
            for n in coded.dictionary.to_pylist()]
        return pa.array(new, pa.string()).take(coded.indices)

    def replace(column: pa.Array) -> pa.Array:
        if not pa.types.is_list(column.type):
            return renamed(column)
        ends = pa.compute.cumulative_sum(pa.compute.fill_null(pa.compute.list_value_length(column), 0))
        starts = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
        return pa.ListArray.from_arrays(starts, renamed(column.flatten()), mask=column.is_null())

    return replace


def with_pseudonyms(wide: DataFrame, secret: bytes) -> DataFrame:
    """Wide rows with all names replaced, and no user in the exit codes.

    The secret travels inside the functions sent to the executors. It is no
    literal of the query, so plans and event logs don't show it.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    ship_package(wide.sparkSession)
    changed = {}
    for field in wide.schema.fields:
        name = field.name.removesuffix("_block").removesuffix("_cpuuser")
        if name in NAMES:
            replace = F.arrow_udf(_pseudonyms(NAMES[name], secret), field.dataType)
            changed[field.name] = replace(F.col(field.name))
        elif name == "exitcode":
            changed[field.name] = F.regexp_replace(field.name, r" by [0-9]+\z", "")
    return wide.withColumns(changed)


def publish_release(host: DataFrame, jobs: DataFrame, secret: bytes, out_dir: str) -> None:
    """Write the release of every month with rows, replacing that month's earlier one."""
    (with_pseudonyms(restructure_all_months(host, jobs), secret).hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(out_dir))
