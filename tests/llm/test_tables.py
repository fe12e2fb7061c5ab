"""Mixing, sharding, archives and neighbour search on small made-up tables."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from jobloom.llm import mixing, neighbours, shards, warc


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(3000)] + [(None, None, "a"), (5, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs.withColumn("size", F.lit("clash"))).collect()
    assert len(found) == len(rows)
    sizes = {s: sum((t or "").count("w") for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weights, total = dict(zip(sizes, (3, 1, 2, 3))), 1.5 * sum(sizes.values())
    targets, free = {}, set(sizes)
    while free:  # share by weight; sources above their limit drop out and the rest share again
        level = (total - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: level * weights[s] for s in free}
        free = free - full if full else set()
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 * target for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 80
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in found)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_mix_keeps_rows_that_differ_in_one_column(spark):
    rows = [(1, "a b c", "x", lang, {"n": n}) for lang in ("en", "de", None) for n in range(4)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, notes map<string, int>")
    taken = [(r["lang"], r["notes"]["n"]) for r in mixing.take_mix(docs).collect()]
    # One source gets one and a half times its words, so each row comes once or twice.
    assert len(taken) == 18 and {taken.count((r[3], r[4]["n"])) for r in rows} == {1, 2}


def test_mix_keeps_rows_apart_by_which_column_is_null(spark):
    rows = [(i, "a b c", "x", *v) for i in range(4) for v in (("n", None), (None, "n"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, note string")
    taken = [tuple(r) for r in mixing.take_mix(docs).collect()]
    assert len(taken) == 12 and set(taken) == set(rows) and max(map(taken.count, rows)) == 2


def test_no_shard_exceeds_the_limit(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(60)) for i in range(500)]
    rows += [(7, "x" * 50)] * 9 + [(8, "y" * 900), (None, None), (None, "z"), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit(1))
    for limit in (300, 10**6):
        found = shards.shard_documents(docs, limit=limit)
        assert sorted(map(str, found.select(docs.columns).collect())) == sorted(
            map(str, docs.collect()))
        sizes = found.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"),
                                           F.count("*").alias("n")).collect()
        assert all((s["bytes"] or 0) <= limit or s["n"] == 1 for s in sizes)
    assert len(sizes) == 1
    assert shards.shard_documents(docs.limit(0)).isEmpty()


def test_archive_round_trip(spark, tmp_path):
    mark = "WARC/1.1\r\n"
    rows = [(1, "a\r\n\r\n" + mark * 3, "u"), (2, mark * 9000, "u v\r\n"), (3, None, None),
            (9, "é" * 50000, "w"), (None, "q", None), (4, "q", "x"), (6, "q", "x"),
            (None, "z", "x"), (5, "0\r\n\r\n", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    warc.write_archive(pages.withColumn("digest", F.lit(1)), f"{tmp_path}/a")
    records = warc.read_archive(spark, f"{tmp_path}/a")
    contents = [bytes(r["payload"]) for r in records.where("type = 'response'").collect()]
    assert sorted(contents) == sorted({(h or "").encode() for _, h, _ in rows})
    want = []
    for page, html, _ in rows:
        data = (html or "").encode()
        first = min((p for p, h, _ in rows if h == html and p is not None), default=page)
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     *(("response", None) if page == first else ("revisit", first)), True))
    got = [tuple(r) for r in warc.list_captures(records).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_lost_segment_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "x" * 500, "u")], "page_id long, html string, url string")
    warc.write_archive(pages, f"{tmp_path}/a", segment_bytes=200)
    lines = spark.read.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(f"{tmp_path}/a")
    # The third of the continuation records is left out on purpose.
    rest = lines.where(~F.col("value").contains("WARC-Segment-Number: 3")).coalesce(1)
    rest.select(F.regexp_replace("value", "^WARC/1.1\r\n", "").alias("value")).write.option(
        "lineSep", "\r\n\r\nWARC/1.1\r\n").text(f"{tmp_path}/b")
    assert [r["intact"] for r in warc.read_archive(spark, f"{tmp_path}/b").collect()] == [False]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_BLOCK", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=1500)] + 0.3 * rng.normal(size=(1500, 8))
    vectors[100:160] = vectors[100]  # a group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (None, [1.0] * 8),
           (2060, [None] * 8), (2080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
    assert set(got) == set(range(0, 1500, 20))
    right = 0
    for query, ids in got.items():
        scores = np.round(vectors @ vectors[query], 9)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        right += len(set(ids) & set(order))
    assert right >= 0.9 * 10 * len(got)
    few = neighbours.find_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3]
    assert neighbours.find_neighbours(table.limit(0), F.col("vec_id") == 0).isEmpty()


def test_queries_of_a_block_are_dealt_over_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_QUERIES", 50)
    columns = "curve int, block long, vec_id long, is_query boolean, vector array<double>"
    asks = [(0, 0, i, True, [float(i)]) for i in range(1000)] + [(0, 1, 5, True, [5.0])]
    rows = [(0, b, i, False, [float(i)]) for b in (0, 1, 2) for i in range(30)]
    groups = neighbours._groups(spark.createDataFrame(asks, columns),
                                spark.createDataFrame(rows, columns)).groupBy("block", "part").agg(
        F.count_if("is_query").alias("asks"), F.count_if(~F.col("is_query")).alias("rows")).collect()
    assert sum(g["asks"] for g in groups) == len(asks)
    assert max(g["asks"] for g in groups) <= 100 and {g["rows"] for g in groups} == {30}
