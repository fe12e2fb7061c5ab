"""The pipeline as a chain, its restart, and page languages, on small tables made up for the test."""

import random

import pytest

import corpus_pipeline
from jobloom.llm import queries

WORDS = {"en": "the house water people and morning garden with under light paper river children".split(),
         "de": "der haus wasser leute und morgen garten mit unter licht papier fluss kinder".split(),
         "fr": "le maison eau gens et matin jardin avec sous lumière papier rivière enfants".split()}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    item = "a benchmark question that no training document may ever contain in any form at all"

    def text(lang):
        return " ".join(rng.choices(WORDS[lang], k=80))

    docs = [(i, text(lang), lang, f"src{i % 3}") for i in range(240) for lang in [("en", "de", "fr")[i % 3]]]
    docs += [(1000 + i, docs[0][1], "en", "src0") for i in range(20)]
    docs += [(2000, f"{text('en')} {item} {text('en')}", "en", "src1"), (2001, None, None, None), (2002, "", "en", "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"https://www{i % 4}.{lang}.example/{i}", f"<html lang='{lang}'><p>{text(lang)}</p></html>")
             for i in range(60) for lang in [("en", "de", "fr")[i % 3]]]
    pages += [(100, None, None), (101, "no address", ""), (102, "http://x.example", "<p>12 34</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_pipeline_goes_on_after_its_last_finished_stage(spark, data_dir, tmp_path, monkeypatch):
    ran = []

    def watched(name, stage):
        def run(*args):
            ran.append(name)
            if name == "mix" and ran.count("mix") == 1:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    rows = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    assert ran == ["languages", "near-duplicates", "benchmarks", "mix", "mix", "shards"]
    kept = {r["doc_id"] for r in rows}
    assert not kept & {2000, 2001, 2002} and len(kept & {0, *range(1000, 1020)}) <= 1
    # Sources are mixed by weight, so some documents are left out and some repeated.
    assert len(kept) > 150 and all(r["shard"] is not None for r in rows)


def test_page_languages(spark, data_dir):
    found = {r["page_id"]: r["language"] for r in queries.page_languages(spark, data_dir).collect()}
    assert len(found) == 63 and found[100] is None and found[102] is None
    assert sum(found[i] == ("en", "de", "fr")[i % 3] for i in range(60)) >= 57
