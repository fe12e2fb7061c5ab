"""Quality rules, clustering and hard negatives against plain Python versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobloom.llm import centroids, negatives, quality

VECTORS = "vec_id long, embedding array<double>, label int"
ODD = [None, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0], []]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [quality.load_vocabulary(name, open(os.path.join(folder, name), "rb").read())
            for name in quality.VOCABULARIES]


def _counts(text):
    """The counts of a text, word by word and line by line."""
    words, word = [], ""
    for c in text + " ":
        if c in " \t\n\r\v\f":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + s for i, w in enumerate(windows) if times[w] > 1 for s in range(3)}
    lines = text.split("\n")
    copies = [i for i, line in enumerate(lines)
              if set(line) - set(" \t\r\v\f") and line in lines[:i]]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(copies), len(inside))


def test_counts_of_texts(vocabularies):
    rng = random.Random(4)
    texts = ["", " ", "a", "a a a a", "é è x", "     x", "日本語 テキスト",
             "x\n\n x\nx\n \n x", "#a *b\u0085c", "ab " * 70000]
    texts += ["".join(rng.choice("ab#|\n\t é日") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text, row in zip(texts, quality.measure_texts(texts, vocabularies), strict=True):
        if len(text) < 1000:
            assert row[1:6] == _counts(text), text
    assert row is not None and quality.script_of("日本語 x") == "han and kana"
    assert quality.script_of("12 !") == "" and quality.script_of("où ça") == "latin"


def test_measures_of_words(vocabularies):
    for encode, parts in vocabularies:
        words = ["hello", "日本", "x ", " ", "naïve," * 3]
        tokens, sizes = encode(words)
        single = [encode([w])[0].tolist() for w in words]
        assert tokens.tolist() == sum(single, []) and sizes.tolist() == list(map(len, single))
        # A rare character is spelled in bytes.
        assert parts[encode(["\U00012345"])[0]].sum() >= 3 and not parts[encode(["the"])[0]].any()


def test_texts_unlike_their_language_go(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(quality, "CHUNK", 5000)
    rng = random.Random(5)
    usual = ["the", "house", "water", "people", "and", "morning", "garden", "with", "under", "light",
             "paper", "river", "children", "story", "answer", "number", "of", "in", "to", "a"]
    rows = [(i, " ".join(rng.choices(usual, k=rng.randrange(60, 400))), "en", 1) for i in range(400)]
    # Junk that is made up for the test: symbols, and letters at random.
    rows += [(1000 + i, " ".join(w + "$$%%" for w in rng.choices(usual, k=200)), "en", 1) for i in range(8)]
    rows += [(1100 + i, " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(200)), "en", 1)
             for i in range(8)]
    rows += [(2000, None, None, 1), (None, "", "en", 1), (2001, "a few words", "en", 1),
             (2002, "the same thing " * 40, "en", 1), (2003, rows[0][1], None, 1), rows[1],
             (2004, "\U00012345 \U00012346x " * 60 + " ".join(map(str, range(200))), "rare", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    found = quality.rate_documents(docs).collect()
    assert len(found) == len(rows)
    kept = Counter(r["doc_id"] for r in found if r["kept"])
    assert sum(kept[i] for i in range(400)) >= 400 and kept[2003] == 1 and kept[2004] == 1
    assert not any(kept[i] for i in range(1000, 2000))
    assert {r["doc_id"] for r in found if r["base_failed"]} == {2000, None, 2001, 2002}
    assert quality.rate_documents(docs.limit(0)).isEmpty()


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for bits in (1, 4, 27):
        left, right = rng.integers(-(1 << bits), 1 << bits, size=(2, 9, 64))
        planes = [centroids.bit_planes(m, bits + 1) for m in (left, right)]
        assert (centroids.inner_products(*planes) == left @ right.T).all()
        back = (centroids.plane_bits(planes[0]) * centroids.plane_weights(bits + 1)[:, None]).sum(axis=1)
        assert (back == left).all()


def _clusters(ids, values, start, rounds):
    centres = values[start].copy()
    for step in range(rounds + 1):
        apart = ((values[:, None, :] - centres[None]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if step < rounds:
            for c in set(own.tolist()):
                centres[c] = values[own == c].sum(axis=0) // (own == c).sum()
    return own, apart.min(axis=1), centres


def test_clusters_against_plain_version(spark):
    from hashlib import sha256
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 64)) + 3 * rng.integers(0, 2, size=(600, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000 + i, v, 1) for i, v in enumerate(ODD)] + [(2000, [1e300] * 64, 1)]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("cluster", F.lit("clash"))
    values = np.floor(64 * vectors).astype(np.int64)
    start = sorted(range(600), key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:16]
    own, apart, centres = _clusters(range(600), values, start, 3)
    found = sorted(centroids.cluster_vectors(table).collect(), key=lambda r: r["vec_id"])
    assert [r["vec_id"] for r in found] == list(range(600))
    assert [r["cluster"] for r in found] == own.tolist()
    assert [r["distance"] for r in found] == apart.tolist()
    for r in found:
        assert r["inertia"] == apart.sum() and r["cluster_inertia"] == apart[own == r["cluster"]].sum()
        assert r["centroid"] == centres[r["cluster"]].tolist()
    few = centroids.cluster_vectors(table.where("vec_id < 3 OR vec_id > 999")).collect()
    assert sorted(r["distance"] for r in few) == [0, 0, 0]
    nameless = table.where("vec_id < 40").withColumn("vec_id", F.when(F.col("vec_id") > 9, F.col("vec_id")))
    assert centroids.cluster_vectors(nameless.unionAll(nameless)).count() == 80
    assert centroids.cluster_vectors(table.limit(0)).isEmpty()


def test_hard_negatives_against_plain_version(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    monkeypatch.setattr(negatives, "ROWS", 200)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    labels = rng.choice(4, size=900, p=[.4, .3, .28, .02])
    vectors = (centres[labels] + rng.normal(size=(900, 8))) / 4
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    odd = [(1000 + 20 * i, v, 1) for i, v in enumerate(ODD)]
    odd += [(None, [1.0] * 8, 1), (2000, [1.0] * 8, None), (2020, [1e300] * 8, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("rank", F.lit("clash"))
    values = np.floor(256 * vectors).astype(np.int64)
    want = []
    for anchor in range(0, 900, 20):
        scores = values @ values[anchor]
        order = np.lexsort((np.arange(900), -scores))
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for p in same:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            want += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits, 1)]
    found = negatives.mine_hard_negatives(table, every=20).collect()
    assert len(want) > 1000 and sorted(map(tuple, found)) == sorted(want)
    assert negatives.mine_hard_negatives(table.where("vec_id = 0"), every=20).isEmpty()
    assert negatives.mine_hard_negatives(table.limit(0)).isEmpty()
