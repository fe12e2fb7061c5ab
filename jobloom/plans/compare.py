"""Comparing two exports of the wide table, to audit a rerun after a delivery.

Rows are compared as a whole and copies count, so a row found three times
before and five times after was added twice. Both exports are grouped
together in one pass, which combines copies before the shuffle. Where only the
numbers of rows are asked for, 128 bits of hashes stand for each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double
from jobloom.schema import WIDE_COLUMNS


def row_digests(rows: DataFrame) -> DataFrame:
    """Year, month and two 64-bit hashes of every wide row.

    Hashes pass over nulls, so where a row or its host lists have nulls is hashed too.
    """
    kinds = dict(rows.dtypes)
    parts = [canonical_double(c) if kinds[c] == "double" else F.col(c) for c in WIDE_COLUMNS]
    parts.append(F.array(*[F.col(c).isNull() for c in WIDE_COLUMNS]))
    parts += [F.transform(c, lambda x: x.isNull()) for c in WIDE_COLUMNS if kinds[c].startswith("array")]
    return rows.select("year", "month", F.xxhash64(*parts).alias("hash"),
                       F.xxhash64(*reversed(parts)).alias("other_hash"))


def compared_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row with its number of copies in both tables, which have the same columns."""
    columns = before.columns
    both = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    return both.groupBy(*columns).agg(F.sum("old").alias("n_before"), F.sum("new").alias("n_after"))


def export_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of either export: wide rows before, after, added and removed."""
    more = F.col("n_after") - F.col("n_before")
    return compared_rows(row_digests(before), row_digests(after)).groupBy("year", "month").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("n_removed"))


def write_changed_rows(before: DataFrame, after: DataFrame, out_dir: str) -> None:
    """Store the added and removed wide rows by month, marked in ``change``; copies are kept."""
    more = F.col("n_after") - F.col("n_before")
    columns = [*WIDE_COLUMNS, "year", "month"]
    rows = compared_rows(before.select(*columns), after.select(*columns)).where(more != 0).select(
        *WIDE_COLUMNS, "year", "month", F.when(more > 0, "added").otherwise("removed").alias("change"),
        F.explode(F.sequence(F.lit(1), F.abs(more))).alias("copy")).drop("copy")
    rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(out_dir)


def restructure_month_diff_sql(all_months_sql: str) -> str:
    """Reference SQL (DuckDB): the all-months SQL over stored and over merged inputs, compared."""
    merged = all_months_sql.replace(
        "FROM host_data WHERE",
        "FROM (SELECT * FROM host_data UNION ALL SELECT * FROM host_data_delta) WHERE").replace(
        "FROM job_data WHERE",
        "FROM (SELECT * FROM job_data WHERE jid IS NULL OR jid NOT IN "
        "(SELECT jid FROM job_data_delta WHERE jid IS NOT NULL) "
        "UNION ALL SELECT * FROM job_data_delta) WHERE")
    return f"""
WITH old AS ({all_months_sql}), new AS ({merged}),
months AS (SELECT year, month FROM old UNION SELECT year, month FROM new),
added AS (SELECT * FROM new EXCEPT ALL SELECT * FROM old),
removed AS (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
SELECT year, month,
  (SELECT count(*) FROM old o WHERE o.year = m.year AND o.month = m.month) AS n_before,
  (SELECT count(*) FROM new n WHERE n.year = m.year AND n.month = m.month) AS n_after,
  (SELECT count(*) FROM added a WHERE a.year = m.year AND a.month = m.month) AS n_added,
  (SELECT count(*) FROM removed r WHERE r.year = m.year AND r.month = m.month) AS n_removed
FROM months m
"""
