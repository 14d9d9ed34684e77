"""Jobs over the documents, pages and embeddings tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.llm.decontaminate import benchmark_passages
from copyproof.llm.line_templates import without_recurring_lines
from copyproof.llm.mixing import balanced_mix
from copyproof.llm.near_duplicates import near_duplicates
from copyproof.llm.pages import extract_main_text
from copyproof.llm.pii import KINDS, personal_data
from copyproof.llm.quality import fit_quality, quality_score
from copyproof.llm.repeats import without_repeats
from copyproof.llm.tokens import tokenized
from copyproof.llm.vector_search import top_inner_products
from copyproof.sources.tables import parquet_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of ten words of a benchmark item, and of which items."""
    found = benchmark_passages(parquet_table(spark, folder, "documents"), parquet_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids, by checksum, is held out from learning."""
    docs = parquet_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, parquet_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    def digest(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data(parquet_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(digest("base"), 256).alias("base_sha256"),
                        digest("spans").alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mix = balanced_mix(parquet_table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and other surroundings."""
    pages = extract_main_text(parquet_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding."""
    vectors = parquet_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 % or more; one of each group is kept."""
    return near_duplicates(parquet_table(spark, folder, "documents"), width=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a passage of twenty words or more appeared before."""
    cut = without_repeats(parquet_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines whose template recurs across the corpus, and how many lines went."""
    docs = parquet_table(spark, folder, "documents").select("doc_id", "text")
    return without_recurring_lines(docs)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text that they stand for."""
    docs = tokenized(parquet_table(spark, folder, "documents").select("doc_id", "text"), decoded_column="decoded")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
