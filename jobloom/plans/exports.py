"""Month outputs of the restructure that appear all at once.

Every month has a folder named ``{M}_{Y}_full_merged.csv`` (month not zero-padded) or
``.parquet``. It is a versioned table (see :mod:`jobloom.sources.lake`): a month's
rows are written beside the earlier ones, and a small file then makes them the current ones.
Readers go through :func:`read_months`, or take a month's folder from :func:`month_paths`.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.functions.columns import month_of, year_of
from jobloom.plans.restructure import (month_filter, month_is_runnable, restructure_all_months,
                                       restructure_month)
from jobloom.schema import WIDE_COLUMNS
from jobloom.session import stored, temporary_tables
from jobloom.sources import fs, lake
from jobloom.sources.csv_export import CSV_READ_OPTIONS, write_csv

# Months that are written at the same time, each by a Spark job of its own.
WRITERS = 8


def month_folder(out_dir: str, year: int, month: int, form: str = "csv") -> str:
    return f"{out_dir.rstrip('/')}/{int(month)}_{int(year)}_full_merged.{form}"


def _months(spark: SparkSession, out_dir: str, form: str) -> list[tuple[int, int]]:
    ending = f"_full_merged.{form}"
    names = [name.removesuffix(ending).split("_") for name in fs.list_names(spark, out_dir)
             if name.endswith(ending)]
    return sorted((int(year), int(month)) for month, year in names)


def month_paths(spark: SparkSession, out_dir: str, form: str = "csv") -> dict[tuple[int, int], str]:
    """The folder with the current output of every month that has one."""
    found = {}
    for year, month in _months(spark, out_dir, form):
        root = month_folder(out_dir, year, month, form)
        newest = lake.current(spark, root)
        if newest and newest.batches:
            found[year, month] = lake.batch_paths(root, newest)[0]
    return found


def finished_months(spark: SparkSession, out_dir: str, run: str, form: str = "csv") -> set[tuple[int, int]]:
    """Months that ``run`` has finished, those without rows included."""
    return {(y, m) for y, m in _months(spark, out_dir, form)
            if lake.made_by(spark, month_folder(out_dir, y, m, form), run)}


def read_months(spark: SparkSession, out_dir: str, form: str = "csv",
                schema: T.StructType | None = None) -> DataFrame:
    """The current rows of all months, with integer ``year`` and ``month``.

    Values of a CSV export stay text. A Parquet export needs the ``schema`` of the wide rows.
    """
    paths = list(month_paths(spark, out_dir, form).values())
    if form == "csv":
        schema = T.StructType([T.StructField(c, T.StringType()) for c in WIDE_COLUMNS])
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if not paths:
        rows = spark.createDataFrame([], schema)
    elif form == "csv":
        rows = reader.options(**CSV_READ_OPTIONS).csv(paths)
    else:
        return reader.parquet(*paths)
    time = F.col("time_block").cast("timestamp_ntz")
    return rows.withColumn("year", year_of(time)).withColumn("month", month_of(time))


def _publish_month(spark: SparkSession, rows: DataFrame, root: str, form: str, run: str | None) -> None:
    if form == "csv":
        batch = lake.write_batch(root, lambda path: write_csv(rows.select(*WIDE_COLUMNS), path))
    else:
        batch = lake.write_batch(root, rows.write.parquet)
    lake.publish(spark, root, [batch], run)


def export_month(spark: SparkSession, host: DataFrame, jobs: DataFrame, year: int, month: int,
                 out_dir: str) -> str | None:
    """Restructure one month and make it the month's current CSV output.

    Returns the folder with the rows, or None when either month input is empty; in
    that case nothing is written and earlier output stays.
    """
    if not month_is_runnable(host, jobs, year, month):
        return None
    _publish_month(spark, restructure_month(host, jobs, year, month),
                   month_folder(out_dir, year, month), "csv", None)
    return month_paths(spark, out_dir)[year, month]


def write_months(spark: SparkSession, wide: DataFrame, out_dir: str,
                 months: Iterable[tuple[int, int]] | None = None, run: str | None = None,
                 form: str = "csv") -> list[tuple[int, int]]:
    """Replace the output of each month of ``wide`` (which carries year and month).

    The rows are computed once and staged under the scratch folder, where a file holds few
    months; each month is then written from its own files. Staging needs no sort. With ``months`` given, exactly those are replaced, a
    month without rows by an empty output; otherwise the months that have rows.
    Returns the months written.
    """
    with temporary_tables(spark):
        rows = stored(wide.hint("rebalance", "year", "month"), "wide-by-month")
        present = {(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()}
        targets = sorted(set(months) if months is not None else present)

        def write(target: tuple[int, int]) -> None:
            year, month = target
            part = rows.where((F.col("year") == year) & (F.col("month") == month))
            _publish_month(spark, part if target in present else rows.limit(0),
                           month_folder(out_dir, year, month, form), form, run)

        with ThreadPoolExecutor(WRITERS) as pool:
            writes = [pool.submit(write, target) for target in targets]
            wait(writes, return_when=FIRST_EXCEPTION)
            pool.shutdown(cancel_futures=True)
    for written in writes:
        if not written.cancelled():
            written.result()
    return targets


def export_all_months(spark: SparkSession, host: DataFrame, jobs: DataFrame,
                      out_dir: str) -> list[tuple[int, int]]:
    """Restructure every month in one job and replace the output of each month with rows.

    Months without rows are not touched, so earlier output for a month whose
    inputs became empty stays in place. Returns the months written.
    """
    return write_months(spark, restructure_all_months(host, jobs), out_dir)


def export_all_months_resumable(spark: SparkSession, host: DataFrame, jobs: DataFrame, out_dir: str,
                                run: str = "first", form: str = "csv") -> list[tuple[int, int]]:
    """All-months export that can be stopped at any moment and started again.

    Months that the same ``run`` has finished are skipped, those without rows too. A new
    name starts over, for changed inputs. Returns the months written by this call.
    """
    present = {(r["year"], r["month"]) for r in
               host.where(F.col("time").isNotNull())
               .select(year_of("time").alias("year"), month_of("time").alias("month"))
               .distinct().collect()}
    pending = sorted(present - finished_months(spark, out_dir, run, form))
    if not pending:
        return []
    wide = restructure_all_months(host.where(month_filter("time", pending)),
                                  jobs.where(month_filter("submit_time", pending)))
    return write_months(spark, wide, out_dir, pending, run, form)
