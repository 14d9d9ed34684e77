"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "id string, copies int, Repeat int, n_dropped int, places string, count int, kept string, size string")
CLASHING = ("i", 9, 9, 9, "p", 9, "k", "s")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Clean texts 0-39, junk 40-59, a copy (60), a contaminated text (61), a missing and an empty one, a repeated row."""
    rng = random.Random(8)
    clean = [f"{prose(rng, 60)}\nPage {i} of our printed catalogue\n{prose(rng, 60)}" for i in range(40)]
    junk = [" ".join(w + "$$#" for w in prose(rng, 80).split()) for _ in range(20)]
    passage = prose(rng, 30)
    texts = [*clean, *junk, clean[3], f"{prose(rng, 50)} {passage} {prose(rng, 50)}", None, ""]
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or ""), *CLASHING) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(rng, 90), None, None, None, *CLASHING)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_keeps_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        seen.append(sorted(r[0] for r in docs.where("doc_id < 62").select("doc_id").collect()))
        assert docs.columns == before.columns or name == "source mixing"
        if name == "line dedup":
            assert docs.where(F.col("text").contains("catalogue")).isEmpty()
    good = [*range(40), 60, 61]
    assert seen[:4] == [sorted([*good, 5]), sorted([*good, 5]), [*range(40), 61], list(range(40))]
    assert docs.select("doc_id", "repeat").distinct().count() == docs.count() > 40
    assert set(seen[4]) <= set(range(40)) and docs.where("doc_id is null or text = ''").isEmpty()


def test_pipeline_of_empty_tables_is_empty(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    out = corpus_pipeline.run(spark, f"{tmp_path}/none")
    assert out.count() == 0 and "repeat" in out.columns
