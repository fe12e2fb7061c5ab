"""Connected components, and the islands of hosts linked by shared jobs.

Components are found by alternating two steps on the edge table until it no
longer changes (the large-star and small-star method of Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014):

* large star: every node links its larger neighbours to its smallest one;
* small star: every node links itself and its smaller neighbours to the
  smallest of them.

Both keep the components and shorten all paths at once, so the number of
rounds grows with the logarithm of the longest path. There is no limit on
rounds. Each round is stored in the shared scratch folder, so a lost
executor never costs more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("v")).select(
        "u", F.least("u", "v").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(smallest, "a").where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest member.

    ``edges`` has two columns of one orderable type; direction, copies, loops
    and NULL ends don't matter. Returns ``node`` and ``component``, one row
    per node that has a link to another node.
    """
    a, b = edges.columns
    links = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                     .distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        current = stored(_small_star(_large_star(current)), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def host_edges(jobs: DataFrame) -> DataFrame:
    """Links between each record's smallest host and its other hosts (a star).

    A star connects the same hosts as all pairs would, with one link per host.
    A record with a single host gives a loop, which names the host.
    """
    hosts = jobs.select(F.filter("host_list", lambda e: e.isNotNull()).alias("hl")).where(
        F.size("hl") > 0)
    return hosts.select(F.array_min("hl").alias("src"), F.explode("hl").alias("dst")).distinct()


def host_components(jobs: DataFrame) -> DataFrame:
    """One row per host: its component (smallest host name in it) and component size."""
    edges = host_edges(jobs)
    linked = connected_components(edges).withColumnRenamed("node", "host")
    labels = (edges.select(F.col("dst").alias("host")).distinct().join(linked, "host", "left")
              .select("host", F.coalesce("component", "host").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("host", "component", "size")
