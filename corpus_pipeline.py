"""Cleans a document corpus for training: five stages, each applied to what the last one kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.llm import contamination, disclosure, near_copies, pieces, quality
from ledger_recon.llm.jobs import PIECE_MODEL
from ledger_recon.llm.staging import staged


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_copies.keep_first_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data, and words that reveal it, are replaced by tags."""
    return disclosure.remove_personal_data(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document becomes its SentencePiece ids; the model lies in the folder TOKENIZER_DIR."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.with_piece_ids(docs, model, checked=False)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_first_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("sentencepiece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written to the shared folder and reread."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
