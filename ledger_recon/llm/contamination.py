"""Finds passages of a benchmark in training documents with a positional index.

Every run of ten benchmark words is a phrase.  The corpus is counted for the
benchmark's terms, and each phrase is looked up by its rarest one: only that
term's postings (document, position) are read, shifted by the term's offset in
the phrase to give places where the phrase could start.  There the document's
words must match the phrase in every position (an exact match), or hold all of
its words close by in any order (a near match).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.llm.shards import number_rows, with_fixed_rows
from ledger_recon.llm.staging import small_blocks, staged

PHRASE_WORDS = 10
# A near match holds the phrase's words within this many words on each side of its rarest one.
NEAR_WORDS = 15
# Words hold digits, a to z and everything outside ASCII; A to Z are lower-cased first.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def benchmark_phrases(benchmark: DataFrame) -> DataFrame:
    """Distinct phrases of the benchmark: ``phrase`` (words) and ``items`` (ids, as text).

    An item of fewer than ten words is one phrase; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - PHRASE_WORDS + 1))
    return (words.where(F.size("words") > 0).withColumn("start", F.explode(starts))
            .groupBy(F.slice("words", F.col("start"), F.lit(PHRASE_WORDS)).alias("phrase"))
            .agg(F.collect_set("item").alias("items")))


def count_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each row of ``terms`` (term) occurs in ``words`` (words array); absent terms have no row."""
    found = [words.select(F.explode("words").alias("term")).join(F.broadcast(part), "term").groupBy("term").count()
             for part in small_blocks(terms, "term")]
    return reduce(DataFrame.unionByName, found)


def rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with their rarest term in the corpus and its first ``offset``.

    Phrases with a term that the corpus lacks can't occur and are left out.
    """
    rarest = Window.partitionBy("phrase").orderBy("count", "offset")
    return (phrases.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
            .join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
            .withColumn("rank", F.row_number().over(rarest)).where("rank = 1 and count > 0")
            .select("term", "offset", "phrase", "items"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Columns: doc_id, n_words, n_hit (words inside an exact match), items (sorted
    ids with an exact match), near_items (sorted ids with a near match), and
    row_number, the document's number from ``number_rows``.  Documents are told
    apart by row, so null and repeated ids are fine; null and empty texts have
    no words.  Benchmark items without an id mark words but are not listed.
    """
    numbered, _ = number_rows(documents.select("doc_id", "text"))
    words = staged(numbered.select("row_number", "doc_id", words_of(F.col("text")).alias("words")), "words")
    phrases = staged(benchmark_phrases(benchmark), "phrases")
    terms = staged(phrases.select(F.explode("phrase").alias("term")).distinct(), "phrase-terms")
    lookup = staged(rarest_terms(phrases, count_terms(words, terms)), "phrase-lookup")

    start = F.col("position") - F.col("offset")
    exact = (start >= 1) & (F.slice("words", F.greatest(start, F.lit(1)), F.size("phrase")) == F.col("phrase"))
    first = F.greatest(F.lit(1), F.col("position") - NEAR_WORDS)
    around = F.slice("words", first, F.col("position") + NEAR_WORDS - first + 1)
    near = F.size(F.array_except("phrase", around)) == 0
    postings = words.select("row_number", "doc_id", "words", F.posexplode("words").alias("place", "term")).withColumn(
        "position", F.col("place") + 1)
    matches = [postings.join(F.broadcast(part), "term").withColumn("exact", exact).where(F.col("exact") | near).select(
        "row_number", F.when(F.col("exact"), F.struct(start.alias("from"), (start + F.size("phrase")).alias("to"))).alias("span"),
        F.when(F.col("exact"), F.col("items")).alias("items"), F.col("items").alias("near_items"))
        for part in small_blocks(lookup, "term")]
    by_row = reduce(DataFrame.unionByName, matches).groupBy("row_number").agg(
        _covered(F.array_sort(F.collect_set("span"))).alias("n_hit"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("items", "near_items")))
    none = F.array().cast("array<string>")
    return words.select("row_number", "doc_id", F.size("words").cast("long").alias("n_words")).join(
        by_row, "row_number", "left").select(
        "row_number", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans (from, to)."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, s: F.struct(F.greatest(a.end, s["to"]).alias("end"),
                              (a.words + F.greatest(F.lit(0), s["to"] - F.greatest(s["from"], a.end))).alias("words")),
        lambda a: a.words)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    return benchmark_matches(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    documents, name = with_fixed_rows(documents, "decontaminated-documents"), "__row"
    found = staged(benchmark_matches(documents, benchmark).where("n_hit > 0").select(F.col("row_number").alias(name)), "contaminated")
    return number_rows(documents, name)[0].join(found, name, "left_anti").drop(name)
