"""Removing lines that many sites share.

How widely a line is spread is the number of distinct sites it occurs on. A
HyperLogLog sketch per line hash estimates it; sketches merge as the lines are
aggregated, so a line on every page of the corpus costs one sketch per task.
Lines near the threshold, where the estimate could err, get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.common import free_name, row_key
from jobloom.operators.joins import group_apart
from jobloom.session import stored

LEAST_SITES = 10
# Relative standard deviation of the sketches.
DEVIATION = 0.1
# Deviations around the threshold within which lines are counted exactly.
DOUBT = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines on at least ``least_sites`` distinct sites, with that number.

    ``lines`` has ``line`` (a hash) and ``site``; NULL is no site. The number is
    exact near the threshold and estimated above.
    """
    doubt = DOUBT * DEVIATION
    spread = stored(lines.groupBy("line").agg(
        F.approx_count_distinct("site", DEVIATION).alias("sites"))
        .where(F.col("sites") >= (1 - doubt) * least_sites), "spread-lines")
    unsure = F.col("sites") <= (1 + doubt) * least_sites
    pairs = lines.join(spread.where(unsure).select("line"), "line", "left_semi").where(
        F.col("site").isNotNull()).distinct()
    exact = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return spread.where(~unsure).unionByName(exact.where(F.col("sites") >= least_sites))


def remove_boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source",
                             least_sites: int = LEAST_SITES) -> DataFrame:
    """Remove the lines that occur on ``least_sites`` or more distinct sites.

    Returns ``docs`` with the text that is left and the new column
    ``n_removed``, the number of lines removed (an existing one is replaced).
    Lines must agree exactly; blank lines always stay. NULL and empty texts
    stay as they are. Copies on one site don't count again. Documents without a
    site lose widespread lines too, but don't make a line widespread.
    """
    key, dropped = free_name(docs, "row"), free_name(docs, "dropped")
    rows = docs.select(row_key(text).alias("row"), F.col(site).alias("site"),
                       F.posexplode(_lines(F.col(text))).alias("at", "content"))
    lines = stored(rows.where(F.trim("content") != "").select(
        "row", "site", F.col("at"), F.xxhash64("content").alias("line")).distinct(), "lines")
    wide = widespread_lines(lines.select("line", "site"), least_sites).select("line")
    found = group_apart(lines.join(wide, "line", "left_semi").withColumnRenamed("row", key), [key],
                        F.collect_set("at").alias(dropped))
    kept = F.array_join(F.filter(_lines(F.col(text)), lambda _, i: ~F.array_contains(dropped, i)),
                        "\n")
    others = [c for c in docs.columns if c.lower() != "n_removed"]
    return (docs.withColumn(key, row_key(text)).join(found, key, "left")
            .select(*[F.when(F.col(dropped).isNull(), F.col(c)).otherwise(kept).alias(c)
                      if c == text else F.col(c) for c in others],
                    F.coalesce(F.size(dropped), F.lit(0)).alias("n_removed")))
