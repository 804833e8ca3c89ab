"""Corpus jobs over a folder of Parquet tables, each returning one comparable row per document, conversation or match.

Tokenizer files are read from ``tokenizers``, by default the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, chat, licenses, near_duplicates, nearest, packing, phrases, quality, repeats, secrets, token_automaton, token_counts, whitening


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are repeats of an earlier document's passages, and a digest of the rest."""
    found = phrases.remove_repeated_passages(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's BPE ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = bpe.decode_documents(bpe.encode_documents(_read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return licenses.scan_licenses(_read(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(_read(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_read(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go when all are packed into training sequences."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = _read(spark, folder, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings["vec_id"] % 20 == 0)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in documents: counts per kind, and their places."""
    return secrets.secret_digests(secrets.scan_secrets(_read(spark, folder, "documents")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back, and digest its turns and the text under the loss mask."""
    return chat.conversation_digests(chat.format_conversations(turns))


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without their repeats."""
    return repeats.run_digests(repeats.find_periodic_runs(docs))


def encode_by_automaton(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's BPE ids, found by an automaton, and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    decoded = token_automaton.decode_documents(token_automaton.encode_documents(_read(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the first four principal components, one row for each component."""
    found = whitening.whiten(_read(spark, folder, "embeddings"))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), F.expr("explained[at]").alias("explained"), "identity_error"
    )
