"""Mix sources of documents to target weights, counted in words.

Every source gets a share of all words by its weight, up to a few times its
own size. Whole copies of a source come first; the rest of its target is a
Pareto order sample: documents ranked by random odds divided by their
inclusion odds, taken from the front until the words reach the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import WORD, read_table, written

#: Steps of the ranking that are summed before single documents are looked at.
STEPS = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Add column target to a table with one row for each source (source, source_size).

    Sources in code-point order, null last, have the weights in turn and share
    the sum of all sizes. A target stops at most_copies times its source's
    size; what is above goes to the others by weight. In order of size for
    weight, the sources that stop come first, so running sums give the level
    at which the others settle.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("_w", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("_most") / F.col("_w"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    found = weighed.withColumn("_most", F.col("source_size") * float(most_copies)).withColumn("_level", level)
    settled = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_most"), F.struct(F.col("_most") / F.col("_w"), F.col("_level")))).over(everything)
    target = F.least(F.col("_most"), F.coalesce(settled["_level"] * F.col("_w"), F.col("_most")))
    return found.withColumn("target", target).drop("_w", "_most", "_level")


def random_share(*key: Column) -> Column:
    """A number above 0 and below 1 that is fixed by the key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12).cast("double") + 0.5) / float(1 << 52)


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_copies: int = 3, seed: int = 29) -> DataFrame:
    """How often a mix takes each document (doc_id, source, text).

    Inclusion odds fall with the root of a document's length, within a factor
    of 4, so a target is met with more and shorter documents. Returns doc_id,
    size (words), source_size, target and copies, 0 to most_copies. Words
    taken of a source differ from its target by less than half a document. A null text has size 0; a
    null source is one of its own; other columns are ignored.

    Ranks are first summed in STEPS steps for each source. Only documents of
    the step in which a source's target is reached are put in order one by
    one, so a source may hold any share of all rows.
    """
    size = F.coalesce(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(size).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    sources = source_targets(totals, weights, most_copies)
    sources = sources.withColumn("_copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    sources = written(sources.withColumn("_rest", F.col("target") - F.col("_copies") * F.col("source_size")).withColumnRenamed("source", "_source"))

    share = random_share(F.lit(seed), "doc_id")
    shorter = F.greatest(F.lit(0.25), F.least(F.lit(4.0), F.sqrt(F.col("source_size") / F.col("_n") / F.greatest("size", F.lit(1)))))
    odds = share / (1 - share) / shorter
    ranked = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rank", odds / (1 + odds))
    ranked = ranked.withColumn("_step", F.floor(F.col("_rank") * STEPS))

    steps = ranked.groupBy("_source", "_rest", "_step").agg(F.sum("size").alias("_words"))
    upto = Window.partitionBy("_source").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
    last = steps.where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest")))
    last = last.select(F.col("_source").alias("_of"), F.col("_step").alias("_last"), "_before")

    cut = ranked.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left")
    front = cut.where(F.col("_last").isNull() | (F.col("_step") != F.col("_last"))).withColumn("_more", F.coalesce(F.col("_step") < F.col("_last"), F.col("_rest") > 0))
    order = Window.partitionBy("_source").orderBy("_rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(order) - F.col("size") / 2
    edge = cut.where(F.col("_step") == F.col("_last")).withColumn("_more", middle < F.col("_rest"))
    copies = (F.col("_copies") + F.col("_more").cast("long")).alias("copies")
    return front.unionByName(edge).select("doc_id", "size", "source_size", "target", copies)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """docs as a mix takes them: each row as often as mix_copies says. Texts without words and rows without doc_id go."""
    taken = mix_copies(docs, **options).where("copies > 0 and size > 0 and doc_id is not null").select(F.col("doc_id").alias("_taken"), "copies").dropDuplicates(["_taken"])
    rows = docs.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id") == F.col("_taken"))
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes of every document, with sources weighed 5, 2, 1 in turn."""
    mix = mix_copies(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
