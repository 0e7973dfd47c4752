"""Fingerprints of documents: every shingle hash below a fixed fraction of the hash range.

The fraction is the same for all texts, so a long text has a long fingerprint.
Fingerprints merge by union (``merged``), and their overlap estimates how much of a text
another one holds, however different in length the two are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import read_table, written

#: Words in a shingle, and one over the fraction of hashes that are kept.
SHINGLE_WORDS = 5
SCALE = 16

#: Ids that share a range; a range is one unit of work when neighbours are looked up.
RANGE_BITS = 10

#: Up to so many ranges (24 bytes each) are broadcast; with more, texts are shuffled once more to find those that begin one.
BROADCAST_RANGES = 1_000_000


def named(value: Column, body) -> Column:
    """body(value), with value computed once for a row."""
    return F.get(F.transform(F.array(value), body), 0)


def below_limit(hashes: Column, scale: int = SCALE) -> Column:
    """The distinct hashes below the limit, in order; if there are none, the smallest stands in for them."""
    low = F.filter(hashes, lambda x: x < -(1 << 63) + (1 << 64) // scale)
    return F.when((F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.array_sort(F.array_distinct(low)))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of all shingles that the texts of fingerprints a and b have: the same as if made from them at once."""
    return named(F.concat(a, b), lambda both: below_limit(both, scale))


def fingerprint(text: Column, scale: int = SCALE) -> Column:
    """The kept hashes of a text's distinct shingles, in order, as an array of longs.

    A text of fewer words counts as one shingle. If none of its hashes is below
    the limit, the smallest is kept, so any text with a word has a fingerprint;
    one without is empty.
    """
    hashes = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))
        return F.when(F.size(h) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE_WORDS))))).otherwise(F.array().cast("array<bigint>"))

    return named(hashes, lambda h: named(shingles(h), lambda every: below_limit(every, scale)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' union: an estimate of the texts' Jaccard similarity. Two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def containment(a: Column, b: Column) -> Column:
    """Part of fingerprint a that b has: an estimate of how much of text a is in text b."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda x: F.hex(x)), ",")


def earlier_ranges(ids: DataFrame) -> DataFrame:
    """The smallest id (column _id) of each range that has any, with _to, the range before it; the first has the last.

    Ranges are ordered within ranges of ranges, and only these all together.
    """
    heads = ids.groupBy(F.shiftright("_id", RANGE_BITS).alias("_range")).agg(F.min("_id").alias("_id"))
    heads = heads.withColumn("_wide", F.shiftright("_range", RANGE_BITS))
    wide = heads.groupBy("_wide").agg(F.max("_range").alias("_last"))
    earlier = F.lag("_last").over(Window.orderBy("_wide"))
    wide = wide.select("_wide", F.coalesce(earlier, F.max("_last").over(Window.partitionBy())).alias("_earlier"))
    before = F.lag("_range").over(Window.partitionBy("_wide").orderBy("_range"))
    return heads.join(wide, "_wide").select("_id", F.coalesce(before, F.col("_earlier")).alias("_to"))


def with_next(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, marks) with next_text and next_marks of the next larger doc_id; after the last comes the first.

    Documents are ordered within ranges of ids. The first document of a range
    is also sent to the range before it, where it follows all others.
    """
    own = docs.select("*", F.shiftright("doc_id", RANGE_BITS).alias("_to"), F.lit(0).alias("_guest"))
    heads = written(earlier_ranges(docs.select(F.col("doc_id").alias("_id"))))
    heads = F.broadcast(heads) if heads.count() <= BROADCAST_RANGES else heads
    guests = docs.join(heads, F.col("doc_id") == F.col("_id")).select(*docs.columns, "_to", F.lit(1).alias("_guest"))
    order = Window.partitionBy("_to").orderBy("_guest", "doc_id", "text")
    both = own.unionByName(guests).withColumn("next_text", F.lead("text").over(order)).withColumn("next_marks", F.lead("marks").over(order))
    return both.where("_guest = 0").drop("_to", "_guest")


def edited_text(text: Column, other: Column) -> Column:
    """text with its second half, rounded down, replaced by as much of the start of other."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of docs (doc_id, text) and an edited text that half belongs to the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and to the next text), and
    kept_in_edited (containment in the edited text). A null text is empty. Rows
    without a doc_id have no next document and are left out.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text.alias("text"), fingerprint(text).alias("marks"))
    edited = with_next(marked).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    compared = edited.withColumn("edited_marks", fingerprint(F.col("edited")))
    own, other = F.col("marks"), F.col("edited_marks")
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"),
        likeness(own, other).alias("near_edited"),
        likeness(own, F.col("next_marks")).alias("near_next"),
        containment(own, other).alias("kept_in_edited"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
