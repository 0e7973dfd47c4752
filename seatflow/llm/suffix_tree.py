"""Score texts with a probabilistic suffix tree.

The tree predicts a text letter by letter (byte by byte), from the letters
before, also those of earlier words. How many it looks back is learned: a longer
context is a state of the tree only if the letters after it differ enough from
those after the context one letter shorter. A letter's probability is that in
its longest state, smoothed with that of the next shorter one.

No task holds the tree. A context and all that end in the same two letters form
a branch, which is learned on its own and gives the letters of the corpus their
probabilities. These are then joined to the texts that need them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import id_remainder, read_table, word_hashes, written

#: Letters that a context may have. With the next one they leave TEXT_BITS of a 64-bit number for the text that they are in.
DEPTH, TEXT_BITS = 5, 16

#: Gain in log-likelihood for every next letter that a context must bring over the next shorter one.
EVIDENCE = 2.0

#: What each next letter of a context gives up to the next shorter context's prediction.
DISCOUNT = 0.5

#: What stands before and after each text; no word holds it.
EDGE = b"\n"

#: What a block's rows hold, in the order in which they are read.
WORDS, LETTERS, TEXTS = 0, 1, 2

TEXT_MASK = np.uint64((1 << TEXT_BITS) - 1)

#: Texts are counted and scored in blocks of about so many bytes.
BLOCK_BYTES = 32 << 20

#: Bytes of text that are spelled at once.
SPELLED_BYTES = 1 << 20

#: A task that counts holds about so many words and grams, and sends on so many at a time.
HELD_KEYS, SENT_ROWS = 10_000_000, 1 << 16


def spell(texts: list[str | None]) -> np.ndarray:
    """Every letter of the texts with the DEPTH before it as one number, followed by the number of its text.

    Texts are words with one blank between them, A-Z as a-z, and an end.
    """
    parts = [EDGE * DEPTH + b" ".join((t or "").encode("utf-8", "replace").lower().split()) + EDGE for t in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    grams = np.repeat(np.arange(len(parts), dtype=np.uint64), sizes)
    for k in range(DEPTH + 1):
        grams[k:] |= raw[: len(raw) - k].astype(np.uint64) << np.uint64(8 * k + TEXT_BITS)
    said = np.ones(len(raw), bool)
    said[(np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)] = False
    return grams[said]


def predict(n: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of next letters that follow their context n times; shorter are those by the next shorter one.

    A context that fails the divergence test is no state: it predicts as the
    next shorter one does.
    """
    total = np.bincount(context, n)
    kinds = np.bincount(context, n > 0)
    seen = n > 0
    gain = np.bincount(context[seen], n[seen] * np.log(n[seen] / total[context[seen]] / shorter[seen]), len(total))
    state = (gain > EVIDENCE * kinds)[context]
    smooth = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds[context] * shorter) / np.maximum(total, 1)[context]
    return np.where(state, smooth, shorter)


def predict_from_one(pairs: np.ndarray) -> np.ndarray:
    """Probabilities of each letter after each other one, from how often pairs[before, next] occur."""
    following = pairs.sum(0)
    alone = predict(following, np.zeros(256, np.int64), np.full(256, 1 / 256))
    before = np.repeat(np.arange(256), 256)
    return predict(pairs.ravel(), before, np.tile(alone, 256)).reshape(256, 256)


def learn_branch(grams: np.ndarray, n: np.ndarray, from_one: np.ndarray) -> np.ndarray:
    """log10 probability of the last letter of each of the grams, which are distinct and occur n times in training.

    grams must hold all that end in the same three letters as any of them.
    """
    chance = from_one[(grams >> np.uint64(8) & np.uint64(255)).astype(np.int64), (grams & np.uint64(255)).astype(np.int64)]
    for length in range(2, DEPTH + 1):
        ends, first, which = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_index=True, return_inverse=True)
        context = np.unique(ends >> np.uint64(8), return_inverse=True)[1]
        chance = predict(np.bincount(which, n), context, chance[first])[which]
    return np.log10(chance)


def in_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """docs as doc_id, learn, text and block: neighbouring ids share one, of about BLOCK_BYTES.

    Ranges of ids that hold much more text than others are split further.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    low, high, total = docs.agg(F.min("doc_id"), F.max("doc_id"), F.sum(size)).first()
    ranges = 1 + (total or 0) // BLOCK_BYTES
    width = ((high or 0) - (low or 0)) // ranges + 1
    place = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(ranges))).otherwise(F.expr(f"(doc_id - {low or 0}L) div {width}L"))
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text", place.alias("range"))
    full = texts.groupBy("range").agg(F.sum(size).alias("bytes")).where(F.col("bytes") > 2 * BLOCK_BYTES)
    full = written(full.select("range", F.ceil(F.col("bytes") / BLOCK_BYTES).alias("parts")))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.coalesce("parts", F.lit(1)))
    return texts.join(full, "range", "left").select("doc_id", "learn", "text", F.shiftrightunsigned(F.xxhash64("range", part), 4).alias("block"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of n for each, from parts (keys, n) that are in order themselves."""
    keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    if len(parts) == 1 or not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def count_parts(texts: DataFrame) -> DataFrame:
    """The words and grams of each block of texts, as 64-bit keys, with n, how often they occur where learn is true.

    word tells words, by their hash, from grams (see spell). A block's keys may
    come in several rows: from each task that reads it, and whenever a task
    holds HELD_KEYS.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[str, bool]]] = {}
        counts: dict[tuple[int, bool], list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0
        for batch in batches:
            for block, learn, text in zip(*(batch.column(c) for c in ("block", "learn", "text")), strict=True):
                text = text.as_py() or ""
                waiting.setdefault(block.as_py(), []).append((text, learn.as_py()))
                held += len(text) + 64
                if held >= SPELLED_BYTES:
                    absorb(waiting, counts)
                    held = 0
            if sum(len(keys) for found in counts.values() for keys, _ in found) > HELD_KEYS:
                yield from emptied(counts)
        absorb(waiting, counts)
        yield from emptied(counts)

    def absorb(waiting: dict[int, list[tuple[str, bool]]], counts: dict[tuple[int, bool], list[tuple[np.ndarray, np.ndarray]]]) -> None:
        while waiting:
            block, rows = waiting.popitem()
            for part in slices((text, learn, word_hashes(text)) for text, learn in rows):
                letters, learn = spell([r[0] for r in part]), np.array([r[1] for r in part])
                learned = learn[(letters & TEXT_MASK).astype(np.int64)]
                letters >>= np.uint64(TEXT_BITS)
                for n, chosen in ((1, True), (0, False)):
                    said = np.concatenate([letters[:0], *(r[2] for r in part if r[1] == chosen)])
                    for is_word, keys in ((True, said), (False, letters[learned == chosen])):
                        distinct, times = np.unique(keys, return_counts=True)
                        counts.setdefault((block, is_word), []).append((distinct, n * times))
            for is_word in (True, False):
                found = counts[block, is_word]
                if len(found) >= 8:
                    counts[block, is_word] = [_summed(found)]

    def emptied(counts: dict[tuple[int, bool], list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        while counts:
            (block, is_word), found = counts.popitem()
            keys, n = _summed(found)
            for at in range(0, len(keys), SENT_ROWS):
                some = keys[at : at + SENT_ROWS].view(np.int64)
                yield pa.RecordBatch.from_pydict({"block": np.full(len(some), block), "word": np.full(len(some), is_word), "key": some, "n": n[at : at + SENT_ROWS]})

    return texts.select("block", "learn", "text").mapInArrow(run, "block bigint, word boolean, key bigint, n bigint")


def slices(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows in order, so many at a time that their texts, which come first, have about SPELLED_BYTES."""
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[0] or "") + 64
        if held >= SPELLED_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part


def learn_tree(grams: DataFrame) -> DataFrame:
    """Every distinct gram of grams (key, n) with value, the log10 probability of its last letter after the others."""
    counts = written(grams.groupBy("key").agg(F.sum("n").alias("n")))
    pairs = np.zeros(1 << 16)
    for row in counts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n
    from_one = predict_from_one(pairs.reshape(256, 256))

    def branch(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        value = learn_branch(keys.view(np.uint64), table.column("n").to_numpy(), from_one)
        return pa.table({"key": keys, "value": value})

    # A branch's contexts end in the same two letters, which stand before the last byte.
    last_two = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return counts.groupBy(last_two).applyInArrow(branch, "key bigint, value double")


def score_texts(docs: DataFrame, learn: Column, smoothing: float = 0.1) -> DataFrame:
    """Score docs (doc_id, text) with a suffix tree and word counts learned from the rows where learn is true.

    Tokens are words and one end for each text. Returns for every row of docs:
    doc_id, held_out (not learned from), n_tokens, n_known (tokens that training
    has), train_tokens, base_score (log10 probability by smoothed frequencies of
    tokens) and score (log10 probability of the text, letter by letter, by the
    longest states of the tree). A null text has its end only. Repeated rows
    count and score as often as they occur. Words are told apart by 64-bit hashes.

    Texts are scored in blocks of neighbouring ids. A block reads the counts and
    probabilities of its own words and letters first and then text by text, so
    no task holds all of them, or all texts of a block.
    """
    texts = in_blocks(docs, learn)
    parts = written(count_parts(texts))
    words, grams = parts.where("word").drop("word"), parts.where("not word").drop("word")
    all_words = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    distinct = words.where("n > 0").select("key").distinct().count()
    ends = texts.where("learn").count()
    all_tokens, distinct = all_words + ends, distinct + (ends > 0)
    norm = all_tokens + smoothing * (distinct + 1)
    end_base = np.log10((ends + smoothing) / norm)

    # A word has a row for each block and task that holds it, so even the most frequent ones have few.
    counts = words.select("block", F.lit(WORDS).alias("kind"), "key", F.sum("n").over(Window.partitionBy("key")).cast("double").alias("value"))
    letters = grams.select("block", F.lit(LETTERS).alias("kind"), "key").join(learn_tree(grams), "key").select("block", "kind", "key", F.col("value").cast("float").cast("double").alias("value"))
    asking = texts.select("block", F.lit(TEXTS).alias("kind"), F.struct("doc_id", "learn", "text").alias("doc"))
    rows = counts.unionByName(letters).unionByName(asking, allowMissingColumns=True)
    rows = rows.select("block", (F.col("block") * 4 + F.col("kind")).alias("place"), "key", "value", "doc")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found, known = None, {}, None
        for batch in batches:
            place = batch.column("place").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for start, end in pairwise(edges if len(place) else []):
                if place[start] // 4 != block:
                    block, found, known = place[start] // 4, {WORDS: [], LETTERS: []}, None
                part, kind = batch.slice(start, end - start), place[start] % 4
                if kind != TEXTS:
                    # Copies let go of the batch, which holds more than these columns.
                    found[kind].append((part.column("key").to_numpy().copy(), part.column("value").to_numpy().copy()))
                    continue
                known = known or {k: _sorted(*(np.concatenate(x) for x in zip(*found.pop(k), strict=True))) for k in [*found] if found[k]}
                for docs in slices(zip(*(part.column("doc").field(f).to_pylist() for f in ("text", "doc_id", "learn")), strict=True)):
                    yield scored(docs, known)

    def scored(docs: list[tuple], known: dict[int, tuple]) -> pa.RecordBatch:
        # In order, neighbours are looked up together, which is much faster.
        spelled = np.sort(spell([d[0] for d in docs]))
        chances = _looked_up(known[LETTERS], spelled >> np.uint64(TEXT_BITS))
        scores = np.bincount((spelled & TEXT_MASK).astype(np.int64), chances, len(docs))
        hashes = [word_hashes(d[0] or "") for d in docs]
        sizes = np.fromiter(map(len, hashes), np.int64, len(docs))
        n = _looked_up(known[WORDS], np.concatenate(hashes)) if sizes.any() else np.empty(0)
        text = np.repeat(np.arange(len(docs)), sizes)
        base = np.bincount(text, np.log10((n + smoothing) / norm), len(docs)) + end_base
        seen = np.bincount(text[n > 0], minlength=len(docs)) + int(ends > 0)
        columns = [[d[1] for d in docs], [not d[2] for d in docs], sizes + 1, seen, np.full(len(docs), all_tokens), base, scores]
        kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return rows.repartition("block").drop("block").sortWithinPartitions("place").mapInArrow(judge, schema)


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _looked_up(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The values of keys, which are all known; known keys are sorted as signed numbers."""
    return known[1][np.searchsorted(known[0], keys.view(np.int64))]


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, by a model of nine tenths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), id_remainder(F.col("doc_id"), 10) != 0)
