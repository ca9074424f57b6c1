"""Named training-data queries over the tables of one folder, each over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import (
    bpe,
    encoding,
    licenses,
    near_copies,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_passages,
    sharding,
    source_divergence,
    token_files,
    vector_search,
)
from textpulse.session import run_dir

SEQUENCE_TOKENS = 2048
SHARDS = 16
SHUFFLE_SEED = 20250303


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Texts as token pieces, each with the sequence of at most 2048 tokens that takes it."""
    pieces = encoding.cut_into_pieces(
        docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack_pieces(digests, SEQUENCE_TOKENS, order=["doc_id", "piece", "ids_crc32"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible global shuffle over 16 shards."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed, _ = sharding.shuffle_into_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"], SHUFFLE_SEED)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each document's ids lie."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", token_files.tokens_crc32("tokens").alias("ids_crc32")
    )


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document: their places, labels and share of the text."""
    found = licenses.find_licenses(
        documents(spark, tables_dir).select("doc_id", "text"), licenses.PHRASES | licenses.NOTICES | licenses.WHOLE_TEXTS
    )
    phrases = F.filter("licenses", lambda place: place["template"].isin(list(licenses.PHRASES)))
    covered = F.array_distinct(
        F.flatten(
            F.transform(
                "licenses",
                lambda place: F.sequence(place["first_word"], place["first_word"] + place["n_words"] - 1),
            )
        )
    )

    def joined_labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["first_word"]).alias("first_word"),
        F.array_max(F.col("phrases")["first_word"]).alias("last_word"),
        joined_labels("phrases").alias("base_labels"),
        joined_labels("licenses").alias("labels"),
        (F.size(covered) / F.greatest("n_words", F.lit(1))).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", vector_search.integer_vector(F.col("embedding")).alias("vector")
    )
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    return quality_rules.score_quality(documents(spark, tables_dir).select("doc_id", "text", "lang")).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def rated_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the grade that the ordinal model expects, fitted on their labels.

    Toxic texts have grade 0, other poor texts 1, good texts 2.
    """
    ratings = labels.select(
        "doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade")
    )
    return quality_model.grade_documents(docs, quality_model.fit_quality_model(docs, ratings, n_grades=3))


def model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is more likely good than not."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return rated_quality(docs, labels).select(
        "doc_id", "expected_grade", "best_probability", (F.col("best_probability") >= 0.5).alias("kept")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, by shingles of four words."""
    return near_copies.near_copies(documents(spark, tables_dir), shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def passage_free_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and what was removed."""
    return repeated_passages.cut_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of every source lies from each other source of its language, and its typical terms."""
    return source_divergence.compare_sources(documents(spark, tables_dir))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return ranked_search.search(documents(spark, tables_dir), items, k=10)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data, and the words that reveal it, stand in every document."""
    found = personal_data.hide_personal_data(documents(spark, tables_dir).select("doc_id", "text"))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(of(*personal_data.KINDS)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
