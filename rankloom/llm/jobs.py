"""Corpus jobs over a folder of Parquet tables; each is ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankloom.llm import (
    decontamination,
    exact_dedup,
    language,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality,
    shingle_dedup,
    token_alignment,
    token_files,
    warc,
)
from rankloom.runtime import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every set of equal texts, one row per document."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents")).drop("document_key")


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents, the group of similar lines it is in, and whether it stays."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents")).drop("component", "document_key")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of shingles found."""
    return decontamination.contained_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    ).drop("document_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    return language.identify_languages(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's text quality and say which are kept; no labels are used."""
    return quality.score_quality(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    return packing.pack_documents(
        _table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=False
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to binary files and list the documents read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(
        _table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    read = token_files.read_token_files(spark, path, with_ids=False)
    return token_files.with_global_starts(read).withColumnRenamed("id", "doc_id").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    path = scratch_path(spark, "warc")
    warc.write_warc(_table(spark, tables_dir, "pages"), path)
    return warc.read_warc(spark, path).drop("url", "html")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the linked ids are."""
    return token_alignment.align_tokenizers(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return shingle_dedup.similar_documents(_table(spark, tables_dir, "documents"))
