"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.llm import (
    contamination,
    disclosure,
    infilling,
    main_text,
    near_copies,
    packing,
    passages,
    pieces,
    quality,
    shards,
    transcripts,
    vector_codes,
    vector_search,
)

SHARDS = 40
NEIGHBOURS = 5
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies.near_copy_report(_table(spark, tables_dir, "documents"))


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return shards.shard_manifest(_table(spark, tables_dir, "documents"), SHARDS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    return vector_search.top_k(_table(spark, tables_dir, "embeddings"), NEIGHBOURS, F.col("vec_id") % 50 == 0)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    return contamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def disclosure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return disclosure.disclosure_report(_table(spark, tables_dir, "documents"))


def canonical_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turns of every conversation, with recovered speakers, in one format."""
    return transcripts.canonical_turns(_table(spark, tables_dir, "conversations"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check; the model lies in ``tokenizer_dir``, or else TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = pieces.PieceModel.load(os.path.join(folder, PIECE_MODEL))
    return pieces.with_piece_ids(_table(spark, tables_dir, "documents"), model)


def packed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of byte-level token ids."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four one-byte codes, with its error."""
    return vector_codes.compress(_table(spark, tables_dir, "embeddings"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rewritten for infilling, with digests of the output and of the text restored from it."""
    rewritten = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    return rewritten.select(
        "doc_id", F.col("n_units").alias("n"), "form",
        F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
