"""From raw documents to a training mix, in stages that each read what the one before kept.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the
input tables. ``run`` writes each stage's result as Parquet under the shared
checkpoint folder and reads it again for the next, so a lost executor costs at
most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm import contamination, exact, mixing, near, toxicity
from snapmart.llm.queries import corpus_table, not_in_fold
from snapmart.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, fitted to the labelled ones, does not reject."""
    network = toxicity.learn(docs, corpus_table(spark, sf_dir, "labels"), not_in_fold(4, 2))
    return toxicity.drop_toxic(docs, network)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without noticeable passages of the benchmark."""
    return contamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made of the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
