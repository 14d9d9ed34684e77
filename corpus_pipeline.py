"""From raw documents to a training mix, one written table per stage.

``run(spark, folder)`` takes the folder's documents through all stages.  Each stage reads
what the one before has written, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.llm.decontaminate import benchmark_passages
from copyproof.llm.line_templates import without_recurring_lines
from copyproof.llm.mixing import balanced_mix
from copyproof.llm.near_duplicates import near_duplicates
from copyproof.llm.quality import fit_quality, quality_score
from copyproof.session import work_dir
from copyproof.sources.tables import parquet_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject (score of 0.3 or more)."""
    model = fit_quality(docs, parquet_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= 0.3)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return without_recurring_lines(docs, count_column=None).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and none of its rows twice."""
    often = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not often.isEmpty():
        docs = docs.join(often, "doc_id", "left_anti").unionByName(docs.join(often, "doc_id", "left_semi").distinct())
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_passages(docs, parquet_table(spark, sf_dir, "benchmark")).where(F.size("hit_words") > 0)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered from 0 in ``repeat`` (a column of that name is replaced)."""
    copies = balanced_mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return (docs.alias("d").join(copies.alias("c"), F.col("d.doc_id") == F.col("c.doc_id"))
            .select(*[F.col(f"d.`{c}`") for c in docs.columns if c.lower() != "repeat"],
                    F.explode(F.sequence(F.lit(0), F.col("c.copies") - 1)).alias("repeat")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clear_of_benchmarks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``.

    Documents without an id, or without words, never reach the mix.
    """
    docs, folder = parquet_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{n}")
        docs = spark.read.parquet(path)
    return docs
