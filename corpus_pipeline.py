"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of
the tables, and returns a table. It is written as Parquet and read again for the next stage.

Documents need ``doc_id`` and ``text``. Their other columns stay as they are, whatever their
names; only ``n_chars`` follows the text. A document without a text, or with an empty one, does
not pass the quality rules. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import near_copies, quality_rules, queries, repeated_passages
from textpulse.session import run_dir


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with other names for all columns but ``doc_id`` and ``text``, and how to get each back.

    No result of an operator can so replace a column of its name.
    """
    names = {name: name if name in ("doc_id", "text") else f"own_{at}" for at, name in enumerate(docs.columns)}
    renamed = docs.select(*(docs[name].alias(other) for name, other in names.items()))
    return renamed, {name: F.col(other).alias(name) for name, other in names.items()}


def keep_rule_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good_texts(docs)


def keep_model_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the rated ones, finds poor or toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    renamed, columns = set_aside(docs)
    return queries.rated_quality(renamed, labels).where("best_probability >= 0.5").select(*columns.values())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too, and count the characters anew."""
    renamed, columns = set_aside(docs)
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long").alias("n_chars")
    return repeated_passages.cut_repeated_passages(renamed).select(*columns.values())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into token pieces and pack these into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_rule_quality),
    ("quality_model", keep_model_quality),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
