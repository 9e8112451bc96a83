"""Corpus queries over an input folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import (
    contamination, exact, infilling, licences, mixing, near, pages, ranking, scoring, sharding, substrings, toxicity, urls,
)
from snapmart.sources.tables import table_path

# Hosts and paths that the crawl may use: the longest rule that fits decides.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


# Where this library lies: Python workers of a local session look for it there too.
LIBRARY = str(Path(__file__).resolve().parents[2])


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus; workers started from now on can import this library."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)
    return spark.read.parquet(table_path(root, name))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")
    return urls.judge_urls(corpus_table(spark, root, "pages"), rules)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words found in each document, with a digest of the items they come from."""
    found = contamination.find_contamination(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.text_groups(corpus_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mixing.mix_counts(corpus_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents and which of each group stays."""
    return near.near_groups(corpus_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    found = corpus_table(spark, root, "pages")
    return pages.extract_main_text(found, pages.learn_tag_costs(found), ["page_id", "url"])


def not_in_fold(folds: int, held_out: int):
    """Condition on an id column: its checksum does not fall in the held-out fold."""
    return lambda doc_id: F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) != held_out


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a model of the others' language."""
    return scoring.score_documents(corpus_table(spark, root, "documents"), not_in_fold(5, 1))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document and whether it is rejected."""
    docs, learns = corpus_table(spark, root, "documents"), not_in_fold(4, 2)
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, corpus_table(spark, root, "labels"), learns), ["doc_id"])
    return scored.select("doc_id", F.coalesce(~learns(F.col("doc_id")), F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, and how well its first notice is covered."""
    found = licences.scan_licences(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", F.size("found").cast("long").alias("n_found"),
                        F.array_join(F.array_sort(F.array_distinct("found.licence")), ",").alias("licences"),
                        F.get("found.coverage", F.lit(0)).alias("coverage"), F.get("found.first", F.lit(0)).alias("first_word"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier ones already have, and a digest of the rest."""
    cut = substrings.cut_repeated_passages(corpus_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and rearranged for infilling, with digests of the result and of the text it gives back."""
    cut = infilling.fill_in_middle(corpus_table(spark, root, "documents"))
    back = infilling.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(back, 256).alias("restored_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents whose words fit each benchmark item best."""
    return ranking.rank_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, with equally many documents in every shard."""
    dealt = sharding.assign_shards(corpus_table(spark, root, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
