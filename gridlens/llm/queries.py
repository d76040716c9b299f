"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes (spark, base_dir), reads the whole tables it needs and
returns one row per document.
"""

from __future__ import annotations

import hashlib
import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    decontamination,
    language_id,
    near_duplicates,
    periodic_runs,
    quality_rules,
    repeated_passages,
    secrets,
    segmentation,
    sharding,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
)
from gridlens.llm.folds import held_out
from gridlens.session import scratch_path

SHARDS = 24
TOXIC_FROM = 0.7
CONTEXT_TOKENS = 4096
END_ID = 1


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a tokenizer file in TOKENIZER_DIR; it travels to the executors with the task."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def vocabulary(model: bytes) -> list[str]:
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [library.id_to_piece(i) for i in range(library.vocab_size())]


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 shards of equal row counts that keep equal texts together where they fit."""
    placed = sharding.shard_documents(read(spark, base_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ids."""
    docs = read(spark, base_dir, "documents")
    model = toxicity.learn(docs, read(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return secrets.scan_secrets(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the ids."""
    docs = read(spark, base_dir, "documents")
    model = language_id.fit(docs, vocabulary(tokenizer_file()))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it stays."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    judged = quality_rules.judge(docs, labels)
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "anomaly")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts, and which documents exceed a context of 4,096 tokens."""
    counted = token_counts.count_tokens(read(spark, base_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return segmentation.encode_documents(read(spark, base_dir, "documents"), tokenizer_file())


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs, items = read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")
    return decontamination.find_contamination(docs, items).drop("key")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and the one of each class that stays."""
    classes = near_duplicates.near_duplicate_classes(read(spark, base_dir, "documents"))
    return classes.select("doc_id", "class_id", "kept")


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return repeated_passages.remove_repeats(read(spark, base_dir, "documents"))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of every document in files of token ids, read back from them."""
    path = scratch_path(spark, "token-ids")
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    token_files.write_token_files(read(spark, base_dir, "documents"), path, tokenizer, END_ID)
    return token_files.describe_token_files(spark, path)


def vector_part_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    coded = vector_codes.encode_vectors(vectors)
    entries = ",".join(map(str, coded.entries.reshape(-1).tolist()))
    rows = coded.rows.withColumn("of_label", F.struct("label"))
    labels = rows.groupBy("of_label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return rows.join(labels, "of_label").select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of repeated stretches of every document, the longest one, and digests of all results.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = periodic_runs.periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("n")))
    best = found.withColumn("best", F.array_min(ranked))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("best.n"), F.col("best.period")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_stretches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated stretches of the documents as they are."""
    return describe_runs(read(spark, base_dir, "documents"))
