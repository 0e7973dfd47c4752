"""Removal of repeated passages against a plain search for them. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seatflow.llm import line_dedup


def line(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}{seed}" for _ in range(words))


def without_repeats(texts: list[str], least: int) -> list[str]:
    """Each text without the lines that lie in a run of enough words which stands earlier."""
    runs: dict[tuple, tuple[int, int]] = {}
    every = []
    for i, text in enumerate(texts):
        lines = [(at, x) for at, x in enumerate(text.split("\n")) if x.split()]
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(lines[b][1].split())
                if words >= least:
                    run = tuple(x for _, x in lines[a : b + 1])
                    runs.setdefault(run, (i, lines[b][0]))
                    every.append((i, lines[a][0], lines[b][0], run))
    gone = [set() for _ in texts]
    for i, start, end, run in every:
        first, last = runs[run]
        if i > first or start > last:
            gone[i].update(range(start, end + 1))
    return ["\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone[i]) for i, text in enumerate(texts)]


def removed(spark, texts: list[str | None]) -> list[str | None]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in line_dedup.remove_repeated_chunks(rows).orderBy("doc_id").collect()]


def test_lines_of_two_passages_stay_together(spark):
    a, b, c = (line(i, 10) for i in range(3))
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}", f"x\n{a}\n{b}\n{c}"]
    assert removed(spark, texts) == [*texts[:3], "x"]


def test_equals_a_plain_search(spark):
    rng = random.Random(8)
    lines = [line(i, rng.choice([0, 1, 3, 8, 12, 24, 25, 40])) for i in range(40)]
    passages = [rng.choices(lines, k=rng.randint(1, 9)) for _ in range(12)]
    texts = ["\n".join(x for _ in range(rng.randint(1, 5)) for x in rng.choice([*passages, [rng.choice(lines)]])) for _ in range(80)]
    want = without_repeats(texts, line_dedup.LEAST_WORDS)
    # Blank lines between two chunks stay, so only the others are compared.
    assert [[x for x in t.split("\n") if x] for t in removed(spark, texts)] == [[x for x in t.split("\n") if x] for t in want]


def test_one_line_over_and_over(spark):
    text = "\n".join(["ha"] * 3000)
    got = removed(spark, [text, None, "", text])
    assert got == ["\n".join(["ha"] * 25), None, "", ""]


def test_lines_with_one_hash_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "line_hash", lambda x: F.length(x).cast("long"))
    one, two, three = line(1, 30), line(2, 30), line(3, 40)
    assert removed(spark, [one, two, three, three]) == [one, two, three, ""]


def test_odd_tables(spark):
    long = line(5, 30)
    schema = "doc_id bigint, text string, `lines` int, `start` int, row string, `a.b` int, _doc int"
    rows = spark.createDataFrame([(1, long, 1, 1, "r", 1, 1), (1, long, 1, 1, "r", 1, 1), (2, long, 1, 1, "r", 1, 1), (None, long, 1, 1, "r", 1, 1)], schema)
    got = line_dedup.remove_repeated_chunks(rows)
    assert got.columns == [*rows.columns, "n_removed"]
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got.collect()) == [(0, long, 0), (1, long, 0), (1, long, 0), (2, "", 1)]
    assert line_dedup.remove_repeated_chunks(rows.limit(0)).count() == 0
