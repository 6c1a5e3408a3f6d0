"""Every job of this subpackage as ``fn(spark, data_dir) -> DataFrame`` with its standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopsense.llm import decontamination, exact_duplicates, filter_audit, mixing, near_duplicates, near_vectors, quality, surrogates, token_blocks, token_counts, toxicity
from loopsense.llm.work import WorkFolder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_block_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks in id order, read them back and give each document's place, length and CRC-32."""
    folder = f"{WorkFolder(spark, 'token-blocks').path}/documents"
    token_blocks.write_token_blocks(_table(spark, data_dir, "documents"), folder, word_tokenizer())
    return token_blocks.read_token_blocks(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all benchmark windows of ten words in all documents."""
    return decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def _held_out(folds: int, fold: int):
    """Rows whose labels a model never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= quality.THRESHOLD).cast("int").alias("predicted"))


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, for budgets before any text is tokenised."""
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.fit_scores(docs, pieces))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in a mix where large sources weigh less than their size."""
    return mixing.schedule_documents(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of one label whose cosine is 0.93 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in all documents; a real run passes a secret key of its own."""
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key="documents")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose texts are the same but for the case of A-Z."""
    return exact_duplicates.exact_duplicate_groups(_table(spark, data_dir, "documents"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five text filters in all their orders, for each language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
