"""The text operators on small rows, against plain Python. All texts and secrets here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatflow.llm.common import word_hashes
from seatflow.llm import fingerprints, language, line_dedup, mixing, near_dedup, nearest, packing, secrets, suffix_tree

VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"
DOCS = "doc_id bigint, text string, lang string, source string, _row string, n bigint"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["an", "er", "ti", "on", "sh", "le"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 80)
    near = " ".join([*base.split()[:-2], "other", "end"])
    passage = prose(9, 60)
    texts = [base, base, near, None, "", "  \n ", "é ß 漢字 \u0085x", f"one line\n{passage}\nlast", f"{passage}\nelse", "word", prose(4, 3000)]
    rows = [(i, x, "en" if i % 2 else None, f"s{i % 3}" if i else None, "extra", i) for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_secrets(spark):
    key = "Zx9Qw3Rt7Yp2Lk8Vb4Nm6Cd1"
    texts = {1: f"the password = 'abcdefgh1' and token: short AKIA{'A1B2C3D4' * 2}", 2: "é" * 3 + "0123456789abcdef" * 2, 3: None, 4: f"bearer {key} end", 5: f"bearer {'ordinary' * 3} end"}
    found = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 0)
    assert found[2].base_sha256 == hashlib.sha256(b"hex:3:35").hexdigest() and found[2].spans == "hex:3:35"
    assert found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[4].spans == f"novel:7:{7 + len(key)}" and found[5].spans == ""


def test_secrets_behind_names_and_before_words(spark):
    key = "Zx9Qw3Rt7Yp2Lk8Vb4Nm6Cd1"  # made up for this test
    texts = [f'auth_service_production_value = "{key}"', f'"refresh_token_for_service_accounts": "{key}"', f"{key} is the secret", f"auth_service_production_value={key}", f"{key} is a {'long ' * 9} way from the secret"]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    places = [f"novel:{t.index(key)}:{t.index(key) + len(key)}" for t in texts]
    assert [places[r.doc_id] in r.spans.split(",") for r in sorted(rows, key=lambda r: r.doc_id)] == [True] * 4 + [False]


def test_secrets_in_long_strings(spark):
    key = "Zx9Qw3Rt7Yp2Lk8Vb4Nm6Cd1"  # made up for this test
    words = "secret_of_the_house_" * 20_000
    rows = spark.createDataFrame([(0, words), (1, f"{words}token{key}")], "doc_id bigint, text string")
    start = time.monotonic()
    found = [r.spans for r in secrets.scan_secrets(rows).orderBy("doc_id").collect()]
    assert found == ["", f"novel:{len(words) + 5}:{len(words) + 5 + len(key)}"] and time.monotonic() - start < 30


def test_scores_match_counts(docs):
    rows = suffix_tree.score_texts(docs, F.col("doc_id") != 2).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.collect()]
    counts = Counter(w for i, words in texts if i != 2 for w in [*words, None])
    total, distinct = sum(counts.values()), len(counts)
    want = {i: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words, None]) for i, words in texts}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.train_tokens == total and r.base_score == pytest.approx(want[r.doc_id]) and r.score <= 0 and r.held_out == (r.doc_id == 2)


def test_scores_come_from_longest_states(docs, monkeypatch):
    """Every letter's probability against a tree that is built from dictionaries."""
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 2000)
    depth, texts = suffix_tree.DEPTH, [(r.doc_id, b"\n" * suffix_tree.DEPTH + b" ".join((r.text or "").encode().lower().split()) + b"\n") for r in docs.collect()]
    follow: dict[bytes, Counter] = {}
    for i, text in texts:
        for at in range(depth, len(text)):
            for k in range(depth + 1):
                if i != 2:
                    follow.setdefault(text[at - k : at], Counter())[text[at]] += 1

    @functools.cache
    def chance(context: bytes, letter: int) -> float:
        shorter = {x: chance(context[1:], x) if context else 1 / 256 for x in {letter, *follow.get(context, ())}}
        n = follow.get(context, {})
        total = sum(n.values())
        if sum(c * math.log(c / total / shorter[x]) for x, c in n.items()) <= suffix_tree.EVIDENCE * len(n):
            return shorter[letter]
        return (max(n[letter] - suffix_tree.DISCOUNT, 0) + suffix_tree.DISCOUNT * len(n) * shorter[letter]) / total

    known: dict[bytes, float] = {}
    want = {}
    for i, text in texts:
        grams = [text[at - depth : at + 1] for at in range(depth, len(text))]
        known |= {g: math.log10(chance(g[:-1], g[-1])) for g in grams if g not in known}
        want[i] = sum(known[g] for g in grams)
    for r in suffix_tree.score_texts(docs, F.col("doc_id") != 2).collect():
        assert r.score == pytest.approx(want[r.doc_id])
    assert sum(10 ** math.log10(chance(b"anti "[-depth:], x)) for x in range(256)) == pytest.approx(1)


def test_context_predicts_better_than_word_counts(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(range(300), 2) for w in range(300)}
    texts = []
    for _ in range(800):
        word, said = rng.randrange(300), []
        for _ in range(60):
            said.append(f"{word:03d}")
            word = rng.choice(follows[word])
        texts.append(" ".join(said))
    rows = suffix_tree.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), F.col("doc_id") % 10 != 0).where("held_out")
    score, base = rows.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.5 * base


def test_nothing_to_score_or_learn(spark, docs, empty):
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0
    rows = suffix_tree.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == docs.count() and all(r.held_out and r.n_known == 0 and math.isfinite(r.score) for r in rows)


def test_near_duplicates(docs, empty):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(4)] == [0, 0, 0, 3] and rows[3].n_shingles == 0
    # Texts 7 and 8 share a passage of 60 words and differ in three.
    assert sorted(i for i, r in rows.items() if not r.kept) == [1, 2, 8] and rows[8].component_id == 7
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(empty).count() == 0


def edited_copies(words: list[str], copies: int, changes: int, seed: int) -> list[str]:
    """Copies that differ from words in other places each, so that they resemble the original more than one another."""
    rng = random.Random(seed)
    texts = []
    for i in range(copies):
        text = list(words)
        for at in rng.sample(range(0, len(words), 10), changes):
            text[at] = f"edit{i}x{at}"
        texts.append(" ".join(text))
    return texts


def test_edited_copies_join_their_original(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), *edited_copies(words, 400, 10, 3)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), words=4).collect()
    assert {r.component_id for r in rows} == {0}


def test_groups_in_one_bucket_are_compared_in_full(spark):
    # Ids 0 to 4 agree in all bands, id 5 in four of them; 6 and 7 are in the group of 0.
    bands = [(i, [b if i != 5 or b < 4 else 1000 + b for b in range(near_dedup.BANDS)]) for i in range(8)]
    crowded = spark.createDataFrame(bands, "doc_id bigint, bands array<bigint>")
    groups = spark.createDataFrame([(i, 0) for i in (0, 1, 2, 3, 4, 6, 7)], "node bigint, component bigint")
    mixed = near_dedup.mixed_texts(crowded, groups, 4)
    assert {tuple(r) for r in mixed.collect()} == {(i, 5 if i == 5 else 0) for i in range(8)}
    assert near_dedup.least_bands(0.8, 1e-4) == 4 and 5 not in {r.doc_id for r in near_dedup.mixed_texts(crowded, groups, 5).collect()}
    words = [f"w{i}" for i in range(100)]
    texts = spark.createDataFrame([(i, " ".join(words[: 90 + i])) for i in range(8)], "doc_id bigint, text string")
    pairs = {tuple(r) for r in near_dedup.pairs_between_groups(texts.join(mixed, "doc_id"), 4, 80).collect()}
    assert pairs == {(0, 5), (1, 5), (2, 5), (3, 5), (4, 5), (5, 6), (5, 7)}


def test_pairs_between_groups_hold_all_links_and_few_others(spark):
    words = [f"w{i}" for i in range(200)]
    far = edited_copies(words, 150, 9, 5)  # 0.69 like the original, less like one another
    near = [" ".join([*far[i].split()[: 170 + 3 * i], *(f"end{i}x{k}" for k in range(5))]) for i in range(10)]
    texts = list(enumerate([*far, *near, near[0]]))
    sets = [set(near_dedup.shingle_set(text, 4).tolist()) for _, text in texts]
    links = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame([(i, i, text) for i, text in texts] * 2, "doc_id bigint, own bigint, text string")
    pairs = {tuple(r) for r in near_dedup.pairs_between_groups(rows, 4, 80).collect()}
    assert len(links) > 10 and links <= pairs and len(pairs) < len(texts) * 3


def test_pruning_keeps_expected_matches():
    least = near_dedup.least_matches(0.8, 1e-4)
    assert all(m < 0.8 * n for m, n in zip(least, range(near_dedup.BATCH, 129, near_dedup.BATCH), strict=True)) and least[-1] > 70


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0]), (None, [1.0] * 24), (9005, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for i in range(0, 3000, 50):
        scores = vectors.astype(float) @ vectors[i].astype(float)
        scores[i] = -np.inf
        mine = got[got.query_id == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and np.allclose(mine.score, scores[mine.vec_id])
        hits += len({*np.lexsort([np.arange(3000), -scores])[:20]} & {*mine.vec_id})
    assert hits / (60 * 20) >= 0.9
    assert got[got.query_id == 50].vec_id.tolist().count(50) == 0


def test_nearest_vectors_without_clusters(spark):
    size = 40_000
    vectors = np.random.default_rng(1).normal(size=(size, 64)).astype(np.float32)
    column = pa.ListArray.from_arrays(pa.array(np.arange(0, vectors.size + 1, 64, dtype=np.int32)), pa.array(vectors.ravel()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(size), "embedding": column}))
    got = nearest.nearest_vectors(table, F.col("vec_id") % 400 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    scores = vectors[::400] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, size, 400)] = -np.inf
    true = np.argpartition(-scores, 20, axis=1)[:, :20]
    assert np.mean([len(got[i * 400] & {*near}) / 20 for i, near in enumerate(true)]) >= 0.9


def test_fingerprints(docs):
    unique = docs.dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(unique).collect()}
    texts = [r.text or "" for r in unique.orderBy("doc_id").collect()]
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint != rows[10].fingerprint and rows[0].near_next == 1


def test_fingerprints_merge(spark):
    rows = []
    for i in range(200):
        words = prose(i, 6 + i).split()
        cut = 1 + i % (len(words) - 5)
        rows.append((" ".join(words), " ".join(words[: cut + 4]), " ".join(words[cut:])))
    whole, one, two = (fingerprints.fingerprint(F.col(c)) for c in ("whole", "one", "two"))
    table = spark.createDataFrame([*rows, ("a b", "a b", "")], "whole string, one string, two string")
    assert table.where(fingerprints.merged(one, two) == whole).count() == len(rows) + 1


def test_packing_is_a_round_trip(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    marked = docs.limit(1).withColumn("doc_id", F.lit(99).cast("bigint")).withColumn("text", F.lit("one <|endoftext|>two<|endoftext|>"))
    unique = docs.dropDuplicates(["doc_id"]).unionByName(marked)
    pieces = packing.pack_documents(unique, VOCABULARY).toPandas()
    for r in unique.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        mine = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        assert mine.length.sum() == len(ids) and (mine.doc_tokens == len(ids)).all()
        for p in mine.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 1024


def test_languages(spark, docs, empty):
    words = {"en": "the and of with", "de": "und der die nicht", "fr": "les une est avec"}
    table = spark.createDataFrame([(lang, " ".join(random.Random(i).choices(x.split(), k=9))) for lang, x in words.items() for i in range(20)], "lang string, text string")
    model = language.LanguageModel(language.count_trigrams(table))
    assert model.predict(["the with of", "der und", "une les", "", "12 !"])[0] == ["en", "de", "fr", "und", "und"]
    assert language.LanguageModel(language.count_trigrams(empty)).predict(["a"])[0] == ["und"]
    clashing = docs.select("doc_id", "text", F.lit("old").alias("score"), F.lit("old").alias("lang_pred"))
    assert language.predict_languages(clashing, model).columns == ["doc_id", "lang_pred", "score"]


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    table = spark.createDataFrame([(i, rng.choice(["a", "b", "c", "d", None]), "w " * rng.randint(0, 60)) for i in range(3000)], "doc_id bigint, source string, text string")
    rows = mixing.mix_copies(table).toPandas().merge(table.toPandas(), on="doc_id")
    sizes = rows.groupby(rows.source.fillna("~"))["size"].sum()
    weights, targets = dict(zip(sorted(sizes.index), [5, 2, 1, 5, 2], strict=True)), {}
    while len(targets) < len(sizes):
        left = sizes.sum() - sum(targets.values())
        open_ = [s for s in weights if s not in targets]
        shares = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        targets |= {s: 3.0 * sizes[s] for s in open_ if shares[s] > 3 * sizes[s]} or shares
    taken = (rows.copies * rows["size"]).groupby(rows.source.fillna("~")).sum()
    assert rows.copies.max() <= 3
    for s, target in targets.items():
        assert rows.target[rows.source.fillna("~") == s].iloc[0] == pytest.approx(target) and abs(taken[s] - target) <= 60


def test_line_dedup(docs):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows[8].text == "else" and rows[8].n_removed == 1 and rows[7].text == texts[7]
    assert rows[1].text == "" and all(rows[i].text == texts[i] for i in (0, 2, 3, 4, 5, 6, 9, 10))


def test_passages_of_short_lines(spark):
    passage = [prose(100 + i, 6) for i in range(10)]
    around = [prose(200 + i, 5 + 30 * (i % 2)) for i in range(8)]
    texts = [[*around[:2], *passage, *around[2:4]], [*around[4:6], "", *passage, "", *around[6:]], [around[5][::-1], *passage[:3], "end"]]
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: (r.text.split("\n"), r.n_removed) for r in line_dedup.remove_repeated_chunks(rows).collect()}
    # The last text shares 18 words only.
    assert got == {0: (texts[0], 0), 1: ([*around[4:6], "", "", *around[6:]], 1), 2: (texts[2], 0)}


def test_lines_stay_where_they_are_first(spark):
    rng = random.Random(5)
    lines = [prose(i, rng.choice([0, 2, 5, 40])) for i in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text.split("\n") for r in line_dedup.remove_repeated_chunks(rows).orderBy("doc_id").collect()]
    assert list(dict.fromkeys(x for t in got for x in t if x)) == list(dict.fromkeys(x for t in texts for x in t.split("\n") if x))
    assert all(sum(t.count(x) for t in got) == 1 for x in lines if len(x.split()) >= 25 and any(x in t for t in got))


def test_word_rule_is_ascii_white_space():
    text = "a\u00a0b c\x0bd\u2003e"
    assert len(word_hashes(text)) == len(re.findall(r"[^\x20\x09-\x0D]+", text)) == 3
