"""Find near-duplicate texts: banded MinHash candidates, Bayesian pruning, exact confirmation.

Texts with equal shingle sets are joined first, so a set is compared once.
Signatures of the others are cut into bands. In every bucket of a band, each
text is paired with the one that is first in an order of that band's own, so
pairs grow with the rows and never with the square of a bucket. A pair's
signatures are then compared in batches; it is dropped as soon as its
posterior chance of being similar enough falls below a chosen miss
probability. What is left is confirmed on the full shingle sets.

Those few links hold most groups together. Where a bucket still holds texts of
different groups, those that share one of their rarest shingles are compared.
Similar texts always do, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import map_texts, read_table, scramble, shingle_set, written
from seatflow.llm.components import connected_components

#: Signature: BANDS bands of ROWS hashes. At a similarity of 0.8 all bands miss a pair once in 10**7 pairs.
BANDS, ROWS = 32, 4
BATCH = 16

#: Numbers of bands that make narrower buckets within crowded ones.
DEPTHS = (2, 3, 4, 6)

#: Up to so many ids (8 bytes each) are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_FACTORS, _TERMS = np.random.default_rng(11).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = [int(x) for x in np.random.default_rng(13).integers(0, 2**62, BANDS)]


def least_matches(similarity: float, miss: float) -> list[int]:
    """How many hashes must agree after each batch for a pair to stay.

    With an even prior, the similarity after m of n matches follows a beta
    distribution, whose upper tail is a binomial sum.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def signatures(texts: list[str], words: int) -> list[list]:
    """n_shingles, set_a and set_b (a 128-bit digest of the set), signature and band keys of each text."""
    rows = []
    for text in texts:
        found = shingle_set(text, words)
        low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
        for at in range(0, len(found), 2048):
            part = found[at : at + 2048, None] * _FACTORS + _TERMS
            np.minimum(low, part.min(0), out=low)
        bands = scramble((scramble(low).reshape(BANDS, ROWS) * _FACTORS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        digest = [scramble(found ^ _TERMS[k]).sum(dtype=np.uint64).astype(np.int64) for k in (0, 1)]
        rows.append((len(found), *digest, scramble(low).astype("<u2").tobytes(), bands.astype(np.int64)))
    return list(zip(*rows, strict=True)) if rows else [[]] * 5


def bucket_pairs(sets: DataFrame, depths: tuple[int, ...]) -> DataFrame:
    """Pairs a < b of doc_id that share a bucket where one of them stands first or last; and the bucket's size n.

    A bucket holds the texts that agree on so many successive bands, for each
    number in depths. Each band has an order of its own. Where one band is
    enough, the last of a bucket of more than three is left out, as narrower
    buckets follow.
    """
    follow = [F.element_at("bands", (F.col("band") + k) % BANDS + 1) for k in range(max(depths))]
    buckets = F.array(*(F.struct(F.xxhash64("band", *follow[:depth]).alias("key"), F.lit(depth > 1).alias("narrow")) for depth in depths))
    mask = F.element_at(F.array(*map(F.lit, _MASKS)), F.col("band") + 1)
    rows = sets.select("doc_id", "bands", F.posexplode("bands").alias("band", "_first"))
    rows = rows.select(F.col("doc_id").bitwiseXOR(mask).alias("x"), mask.alias("mask"), F.inline(buckets))
    ends = rows.groupBy("key", "mask").agg(F.min("x").alias("_low"), F.max("x").alias("_high"), F.count("*").alias("n")).where("_low <> _high")
    met = rows.join(ends, ["key", "mask"]).select("x", F.explode(F.array("_low", F.when((F.col("n") <= 3) | F.col("narrow"), F.col("_high")))).alias("y"), "mask", "n").where("x <> y")
    x, y = (F.col(c).bitwiseXOR(F.col("mask")) for c in "xy")
    return met.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), "n").groupBy("a", "b").agg(F.max("n").alias("n"))


def centre_pairs(sets: DataFrame) -> DataFrame:
    """Pairs a < b of doc_id in which one is the centre of a bucket of more than three that holds both.

    The centre is the text with the most company over all its buckets. An
    original has more of it than its edited copies, which may each resemble
    the original but not one another.
    """
    rows = sets.select("doc_id", F.posexplode("bands").alias("band", "key"))
    sizes = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 3")
    company = written(rows.join(sizes, ["band", "key"]).groupBy("doc_id").agg(F.sum("n").alias("company")))
    centres = rows.join(company, "doc_id").groupBy("band", "key").agg(F.max_by("doc_id", F.struct("company", "doc_id")).alias("centre"), F.count("*").alias("n"))
    met = rows.join(centres.where("n > 3"), ["band", "key"]).where("doc_id <> centre")
    return met.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def members_of(pairs: DataFrame) -> DataFrame:
    """Every doc_id that is in a pair."""
    return pairs.select(F.col("a").alias("doc_id")).distinct().unionByName(pairs.select(F.col("b").alias("doc_id")).distinct()).distinct()


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs a < b of doc_id that may be similar, and doc_id and bands of all texts in buckets of more than three.

    In a bucket of up to three, everyone meets. Texts from larger ones are also
    sorted into narrower buckets, where the first is the more similar the more
    bands agree, so a text on the fringe of a large group still meets
    those few that it resembles. Besides, everyone there meets the centre.
    """
    wide = written(bucket_pairs(sets, (1,)))
    crowded = members_of(wide.where("n > 3"))
    inner = written(sets.select("doc_id", "bands").join(crowded, "doc_id", "left_semi"))
    narrow = bucket_pairs(inner, DEPTHS).select("a", "b")
    return wide.select("a", "b").unionByName(narrow).unionByName(centre_pairs(inner)).distinct(), inner


def least_bands(similarity: float, miss: float) -> int:
    """In how many bands a pair must agree, if similar ones may fail to with a chance of miss."""
    agree, k = similarity**ROWS, 0
    chance = (1 - agree) ** BANDS
    while chance <= miss:
        k += 1
        chance += comb(BANDS, k) * agree**k * (1 - agree) ** (BANDS - k)
    return k


def mixed_texts(crowded: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """doc_id and group (own) of texts that share at least so many buckets of more than three with other groups.

    crowded (doc_id, bands) holds all texts of such buckets; groups has node
    and component. A group that is whole costs nothing.
    """
    of = groups.select(F.col("node").alias("doc_id"), "component")
    rows = crowded.join(of, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("own"), F.posexplode("bands").alias("band", "key"))
    mixed = rows.groupBy("band", "key").agg(F.min("own").alias("_low"), F.max("own").alias("_high"), F.count("*").alias("n")).where("n > 3 and _low <> _high")
    return rows.join(mixed.select("band", "key"), ["band", "key"]).groupBy("doc_id", "own").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("doc_id", "own")


def rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest shingles of texts (doc_id, own, text), one of which any two similar texts of different groups share.

    Shingles have one order for all texts, from rare to frequent. Two texts
    that share so many shingles as percent asks for must share one that has
    at least as many from there on (rest) in both. How many these are depends
    on both sizes, so a text has rows for every size class of a smaller
    partner (larger is true), and for its own class to meet larger ones.
    """

    def shingles(texts: list[str]) -> list[list]:
        sets = [shingle_set(text, words).astype(np.int64) for text in texts]
        return [[len(x) for x in sets], sets]

    def size_class(size: Column) -> Column:
        return F.floor(F.log2(size) * 10)

    sets = written(map_texts(texts.withColumn("version", F.xxhash64("text")), shingles, "size bigint, shingles array<bigint>").where("size > 0"))
    rows = sets.select("doc_id", "own", "version", "size", F.explode("shingles").alias("shingle"))
    # Those of a single group come first in the order; no pair needs them.
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("own").alias("_low"), F.max("own").alias("_high")).where("_low <> _high")
    order = Window.partitionBy("doc_id", "version").orderBy(F.desc("n"), F.desc("shingle"))
    rows = rows.join(shared.select("shingle", "n"), "shingle").withColumn("rest", F.dense_rank().over(order))
    smallest = F.greatest(F.floor(F.col("size") * percent / 100), F.lit(1))
    rows = rows.where((100 + percent) * F.col("rest") >= percent * (F.col("size") + smallest))
    classes = F.transform(F.sequence(size_class(smallest), size_class(F.col("size"))), lambda c: F.struct(c.alias("class"), F.lit(True).alias("larger"), F.greatest(F.floor(F.pow(F.lit(2.0), c / 10)), smallest).alias("partner")))
    own_class = F.array(F.struct(size_class(F.col("size")).alias("class"), F.lit(False).alias("larger"), F.col("size").alias("partner")))
    rows = rows.select("doc_id", "own", "size", "rest", "shingle", F.inline(F.concat(classes, own_class)))
    return rows.where((100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("partner"))).drop("partner")


def pairs_between_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs a < b of texts (doc_id, own, text) from different groups (own) that may be similar; none that is gets lost.

    For each shingle, those outside its largest group meet everyone of another group.
    """
    key = ["shingle", "class"]
    rows = written(rare_shingles(texts, words, percent))
    parts = rows.groupBy(*key, "own").agg(F.count("*").alias("n"))
    mixed = parts.groupBy(*key).agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    rows = written(rows.join(mixed.drop("groups"), key))
    outside = rows.where("own <> main").select(*key, F.col("doc_id").alias("x"), *(F.col(c).alias(f"_{c}") for c in ("own", "size", "rest", "larger")))
    enough = (100 + percent) * F.least("rest", "_rest") >= percent * (F.col("size") + F.col("_size"))
    met = rows.join(outside, key).where("own <> _own and larger <> _larger and (own = main or x < doc_id)").where(enough)
    return met.select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct()


def prune_pairs(pairs: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs (a, b, matches) whose signatures leave them a fair chance of being similar enough."""
    least = least_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("_one", "_two"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, enough in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[alive] += (one[alive, part] == two[alive, part]).sum(1)
                alive = alive[matches[alive] >= enough]
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(matches[alive])], names=["a", "b", "matches"])

    one = sets.select(F.col("doc_id").alias("a"), F.col("signature").alias("_one"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("signature").alias("_two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "_one", "_two").mapInArrow(compare, "a bigint, b bigint, matches bigint")


def confirm_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets share at least percent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint64))
        for batch in batches:
            same = []
            for a, one, two in zip(*(batch.column(c).to_pylist() for c in ("a", "_one", "_two")), strict=True):
                if a != last[0]:
                    last = (a, shingle_set(one, words))
                other = shingle_set(two, words)
                both = len(np.intersect1d(last[1], other, assume_unique=True))
                same.append(100 * both >= percent * (len(last[1]) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_one"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_two"))
    return pairs.select("a", "b").join(two, "b").join(one, "a").select("a", "b", "_one", "_two").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group texts (doc_id, text) whose sets of word shingles overlap by at least percent of their union.

    Returns for every row doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, its own included) and kept (it is that one). Words are
    compared with A-Z as a-z. A text with fewer words is one shingle; one
    without words, or null, is alone. Rows with one doc_id form one document
    as far as links go. A row without doc_id is alone, with component_id null.

    Confirming is done in rounds: first each text with its most similar
    partner, then only those pairs that lie between different groups, and last
    those between the groups that still meet in a bucket.
    """
    source = docs.select("doc_id", "text")
    sets = written(map_texts(source, lambda texts: signatures(texts, words), "n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>"))
    key = ["n_shingles", "set_a", "set_b"]
    firsts = sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("_first"), F.count("*").alias("_copies"))
    # Written first, so that the join below can split a large group of copies over tasks.
    firsts = written(firsts.where("_copies > 1"))
    members = sets.select("doc_id", *key).join(firsts, key, "left").select("doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("_first"))
    members = written(members)
    lone = members.where("n_shingles > 0 and doc_id = _first").select("doc_id").distinct()
    distinct_sets = sets.where("n_shingles > 0").join(lone, "doc_id", "left_semi")

    candidates, crowded = candidate_pairs(distinct_sets)
    likely = written(prune_pairs(written(candidates), distinct_sets, percent / 100, miss))
    involved = members_of(likely)
    involved = F.broadcast(involved) if likely.count() <= BROADCAST_IDS // 2 else involved
    texts = written(source.join(involved, "doc_id", "left_semi"))

    best = likely.groupBy("b").agg(F.max(F.col("matches") * 2**48 + F.pmod(F.xxhash64("a"), F.lit(2**48))).alias("_best"))
    nearest = likely.join(best, "b").where(F.col("matches") * 2**48 + F.pmod(F.xxhash64("a"), F.lit(2**48)) == F.col("_best")).select("a", "b")
    sure = written(confirm_pairs(nearest, texts, words, percent))
    groups = connected_components(sure)
    of = {c: groups.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in "ab"}
    apart = likely.join(nearest, ["a", "b"], "left_anti").join(of["a"], "a", "left").join(of["b"], "b", "left")
    apart = apart.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")
    more = confirm_pairs(apart, texts, words, percent)

    # A document that occurs with several texts links the groups of all of them.
    own = members.where("doc_id <> _first").select(F.col("doc_id").alias("a"), F.col("_first").alias("b"))
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(more).unionByName(own))

    mixed = written(mixed_texts(crowded, components, least_bands(percent / 100, miss)))
    rest = written(pairs_between_groups(source.join(mixed, "doc_id"), words, percent))
    if not rest.isEmpty():
        texts = written(source.join(members_of(rest), "doc_id", "left_semi"))
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(confirm_pairs(rest, texts, words, percent)))
    labelled = members.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each group of near-duplicates, the one with the smallest doc_id, and all columns."""
    extra = near_duplicates(docs, words, percent).where("not kept and doc_id is not null").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, F.col("doc_id") == F.col("_extra"), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words, and which document of each to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
