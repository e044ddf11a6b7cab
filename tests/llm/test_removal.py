"""Removing copies and contaminated documents from tables that aren't plain file scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledger_recon.llm import contamination, near_copies


def made_up_table(spark):
    # An aggregated table: its rows come in an order of their own each time it is computed.
    return (spark.range(1200).select((F.col("id") % 400).alias("n")).groupBy("n").agg(F.count("*").alias("row_number"))
            .select(F.col("n").alias("doc_id"), F.concat_ws(" ", *[F.sha2(F.concat((F.col("n") % 200).cast("string"), F.lit(f"-{i}")), 224) for i in range(12)]).alias("text"),
                    "row_number", F.lit("kept").alias("place")))


def test_one_row_of_every_distinct_text_stays(spark):
    table = made_up_table(spark)
    kept = near_copies.keep_first_copies(table)
    assert kept.columns == table.columns
    rows = kept.collect()
    assert len(rows) == 200 and {r.text for r in rows} == {r.text for r in table.select("text").distinct().collect()}
    assert {(r.row_number, r.place) for r in rows} == {(3, "kept")}


def test_only_documents_with_benchmark_passages_go(spark):
    table = made_up_table(spark)
    leaked = table.where("doc_id = 7").select(F.lit("item").alias("item_id"), "text")
    kept = contamination.drop_contaminated(table, leaked)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(400)) - {7, 207}
