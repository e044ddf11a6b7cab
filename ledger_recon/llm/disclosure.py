"""Finds personal data in text, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The words around each find are then weighed over the whole corpus: normalised
pointwise mutual information says how strongly a word reveals the value it
stands beside (1: the two never occur apart).  Words above a threshold, a name
beside its owner's address for instance, count as personal data wherever they
occur.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.shards import number_rows
from ledger_recon.llm.staging import BROADCAST_BYTES, small_blocks, staged

DISCLOSURE = 0.9
# Words are weighed in this many characters before and after a value.
NEAR_CHARACTERS = 48
CONTEXT_WORD = r"[\p{L}\p{M}]{3,}+"
NAME = r"^\p{Lu}.*\p{Ll}"
SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what it looks like, and what makes a look-alike real.

    Patterns start at the first character of a run or where the last match
    ended.  That finds the same leftmost matches as trying every character, in
    time linear in the text's length.
    """

    name: str
    hint: str
    pattern: str

    def accepts(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
            return value.rlike(rf"^{part}(\.{part}){{3}}\z")
        if self.name == "card":
            return F.length(digits).between(13, 19) & (_luhn(digits) % 10 == 0)
        return F.length(digits).between(9, 15) if self.name == "phone" else F.lit(True)


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", "[0-9][.][0-9]", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    Kind("phone", "[+][0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)


def _luhn(digits: Column) -> Column:
    """The Luhn sum: every second digit from the right counts double, less 9 if over 9."""
    def weight(d: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: weight(F.try_to_number(d, F.lit("9")).cast("int"), i)),
                       F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches in order, as structs (start, end, kind, value); code points, end exclusive.

    A match starts after all earlier matches and the text between them.
    """
    pattern = F.lit(pattern)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(
        F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap")), begin,
        lambda a, m: F.struct(
            (a.at + m.gap + F.length(m.value)).alias("at"),
            F.concat(a.spans, F.array(F.struct(
                (a.at + m.gap).alias("start"), (a.at + m.gap + F.length(m.value)).alias("end"),
                F.lit(kind).alias("kind"), m.value.alias("value")))).cast(SPAN).alias("spans")),
        lambda a: a.spans)


def personal_data(text: Column) -> Column:
    """All pattern finds of a text, by kind and then by place; none for a null text."""
    def of_kind(kind: Kind) -> Column:
        found = F.filter(matches(text, kind.pattern, kind.name), lambda s: kind.accepts(s.value))
        return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(SPAN))

    return F.concat(*map(of_kind, KINDS))


def _words_near(text: Column, span: Column) -> Column:
    """Whole words close to ``span``, as written."""
    first, last = F.greatest(F.lit(0), span.start - NEAR_CHARACTERS), span.end + NEAR_CHARACTERS
    # A word that the window may cut is left out; the text's own start and end are borders like any other.
    before = F.concat(F.when(first == 0, " ").otherwise(""), F.substr(text, first + 1, span.start - first))
    after = F.concat(F.substr(text, span.end + 1, F.lit(NEAR_CHARACTERS)), F.when(last >= F.length(text), " ").otherwise(""))
    return F.array_distinct(F.concat(
        F.regexp_extract_all(before, F.lit(rf"(?<=[^\p{{L}}\p{{M}}]){CONTEXT_WORD}"), F.lit(0)),
        F.regexp_extract_all(after, F.lit(rf"{CONTEXT_WORD}(?=[^\p{{L}}\p{{M}}])"), F.lit(0))))


def _entities(span: Column) -> Column:
    """What a find stands for: the value however it is written and, for an address, its owner at any host."""
    value = F.lower(span.value)
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(span.kind == "email", F.array(value, F.concat(F.substring_index(value, "@", 1), F.lit("@")))).otherwise(
        F.array(F.when(span.kind == "ip", value).otherwise(digits)))


def disclosed(with_term: Column, total: int) -> Column:
    """Normalised pointwise mutual information of a word and an entity, from the documents that hold one or both.

    Reads the columns together and with_entity; 1 means that the two never occur
    apart.  One more document that holds both is assumed, which steadies the
    estimate where there are few.
    """
    together = F.col("together") + 1
    chance = together / F.lit(float(max(total, 1)))
    shared = F.log(together * F.lit(float(total)) / ((with_term + 1) * (F.col("with_entity") + 1)))
    return F.when(chance >= 1, 0.0).otherwise(shared / -F.log(chance))


def revealing_terms(numbered: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """The words (term) that reveal a value which they stand beside somewhere.

    Counts cover all documents.  Rare words stand beside a value by chance, so a
    word must do so in more than one wording, be written like a name, or be part
    of the owner's address.
    """
    found = numbered.withColumn("spans", personal_data(F.col("text"))).where(F.size("spans") > 0)
    near = staged(found.select("row_number", F.explode("spans").alias("span"), "text").select(
        "row_number", F.explode(_entities(F.col("span"))).alias("entity"), _words_near(F.col("text"), F.col("span")).alias("words"),
        F.xxhash64(F.substr("text", F.greatest(F.lit(1), F.col("span.start") + 1 - NEAR_CHARACTERS), F.least(F.lit(NEAR_CHARACTERS), "span.start")),
                   F.substr("text", F.col("span.end") + 1, F.lit(NEAR_CHARACTERS))).alias("wording")), "near-personal-data")
    pairs = near.select("row_number", "entity", "wording", F.explode("words").alias("word")).withColumn("term", F.lower("word"))
    named = F.col("word").rlike(NAME) | (F.col("entity").contains("@") & F.substring_index("entity", "@", 1).contains(F.col("term")))
    together = (pairs.groupBy("term", "entity", "row_number").agg(
        F.min("wording").alias("low"), F.max("wording").alias("high"), F.max(named).alias("named"))
        .groupBy("term", "entity").agg(F.count("*").alias("together"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("named").alias("named"))
        .where(F.col("named") | (F.col("low") != F.col("high"))))
    entities = near.select("entity", "row_number").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    candidates = staged(together.join(entities, "entity").select("term", "together", "with_entity"), "revealing-candidates")
    counts = numbered.select(F.explode(_distinct_words(F.col("text"))).alias("term")).groupBy("term").count()
    return candidates.join(counts, "term").where(disclosed(F.col("count"), numbered.count()) >= threshold).select("term").distinct()


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))


def _rows_with(numbered: DataFrame, terms: DataFrame) -> DataFrame:
    """(row_number, found): which of ``terms`` each document holds, for those that hold any."""
    words = numbered.select("row_number", F.explode(_distinct_words(F.col("text"))).alias("term"))
    return reduce(DataFrame.unionByName, (words.join(F.broadcast(part), "term") for part in small_blocks(terms, "term"))).groupBy(
        "row_number").agg(F.array_sort(F.collect_set("term")).alias("found"))


def with_personal_data(documents: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """``documents`` with ``spans``: pattern finds by kind and place, then revealing words by place.

    A revealing word is marked wherever it occurs, in documents without the
    value too.  Null and empty texts have no spans.  Documents are told apart by
    row, so null and repeated ids are fine.  An input column named spans is
    replaced.
    """
    numbered, _ = number_rows(documents.drop("spans"), "__row")
    texts = numbered.select(F.col("__row").alias("row_number"), "text")
    terms = staged(revealing_terms(texts, threshold), "revealing-terms")
    found = staged(_rows_with(texts, terms).select(F.col("row_number").alias("__row"), F.col("found").alias("__found")), "revealed-rows")
    size = found.agg(F.sum(F.octet_length(F.concat_ws(" ", "__found")) + 64)).first()[0] or 0
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), F.concat_ws("|", "__found"), F.lit(r")(?![\p{L}\p{M}])"))
    apart = lambda word: ~F.exists("spans", lambda s: (s.start < word.end) & (word.start < s.end))
    words = F.when(F.col("__found").isNotNull(), F.filter(matches(F.col("text"), pattern, "term"), apart))
    return (numbered.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, "__row", "left")
            .withColumn("spans", personal_data(F.coalesce("text", F.lit(""))))
            .withColumn("spans", F.concat("spans", F.coalesce(words, F.array().cast(SPAN)))).drop("__row", "__found"))


def disclosure_report(documents: DataFrame) -> DataFrame:
    """Per document: finds of each kind, a digest of their places, and all places as text."""
    found = with_personal_data(documents.select("doc_id", "text")).select("doc_id", "spans")
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k.name).alias(f"n_{k.name}") for k in KINDS),
        F.sha2(F.concat_ws(",", F.transform(F.filter("spans", lambda s: s.kind != "term"), place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", place)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with a tag such as <EMAIL> in place of each span; of overlapping spans the first one's."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        ordered, start,
        lambda a, s: F.when(s.start < a.at, F.struct(F.greatest(a.at, s.end).alias("at"), a.parts.alias("parts"))).otherwise(
            F.struct(s.end.alias("at"), F.concat(a.parts, F.array(
                F.substr(text, a.at + 1, s.start - a.at), F.concat(F.lit("<"), F.upper(s.kind), F.lit(">")))).alias("parts"))),
        lambda a: F.concat(F.concat_ws("", a.parts), F.substr(text, a.at + 1, F.greatest(F.lit(0), F.length(text) - a.at))))


def remove_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and the words that reveal it replaced by tags."""
    text = F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return with_personal_data(documents).withColumn("text", text).select(documents.columns)
