"""Turns raw documents into token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the landed tables. All but the last return documents with the columns they came with. Every
stage's result is stored as Parquet before the next one reads it, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.decontaminate import remove_leaks
from carstar.llm.quality import fit_cutoffs, keep_good_documents
from carstar.llm.similar import keep_one_of_each
from carstar.llm.tokens import default_model, digest_documents
from carstar.llm.toxicity import drop_toxic_documents, fit_toxicity
from carstar.session import scratch_root
from carstar.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good_documents(docs, fit_cutoffs(docs, read_table(spark, sf_dir, "labels")))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return drop_toxic_documents(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of benchmark items, and drops documents that mostly consist of them."""
    clean = remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return digest_documents(docs, default_model(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the landed documents."""
    root = scratch_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
