"""Operators against brute-force versions on small frames built here."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatflow.functions.numeric import mean_even, py_round
from seatflow.functions.times import parse_feed_date, parse_feed_time
from seatflow.operators.analytics import exact_quantiles, lag_within_groups, popularity_score
from seatflow.plans import jobs


def test_py_round_matches_python(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 10**6) / 1000 + rng.choice([0, 0.005, 0.0005, 0.125]) for _ in range(3000)]
    values += [0.0005, 0.0015, 2.675, 1.005, 0.125, 0.375, -2.5, -0.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (1, 2, 3):
        got = [r.r for r in df.select(py_round("x", places).alias("r")).collect()]
        assert got == [round(v, places) for v in values]


def test_mean_even_rounds_exact_ties_to_even(spark):
    rng = random.Random(3)
    groups = [[1 / 80], [0.125], [0.375], [0.25, 0.5], [1502.89, 1502.9], [0.5, 0.5005, 0.4995], [-0.0125], [0.0]]
    groups += [[rng.randint(0, n) / n for n in rng.choices(range(1, 60), k=rng.randint(1, 4))] for _ in range(500)]
    groups += [[rng.randint(100, 10**7) / 100 for _ in range(rng.randint(1, 5))] for _ in range(500)]
    df = spark.createDataFrame([(i, x) for i, g in enumerate(groups) for x in [*g, None]], "g int, x double")
    got = {r.g: r for r in df.groupBy("g").agg(mean_even("x", 3).alias("m3"), mean_even("x", 2).alias("m2")).collect()}
    for i, g in enumerate(groups):
        mean = sum(map(Fraction, g)) / len(g)
        assert (got[i].m3, got[i].m2) == (float(round(mean, 3)), float(round(mean, 2))), g
    assert df.where("x is null").agg(mean_even("x", 3)).first()[0] is None


def test_feed_time_parsing(spark):
    cases = {
        "2024-03-01T03:00:00": datetime(2024, 3, 1, 3),
        "2024-03-01T03:00:00.5": datetime(2024, 3, 1, 3, 0, 0, 500000),
        "2024-03-01T03:00:00.123456Z": datetime(2024, 3, 1, 3, 0, 0, 123456),
        "2024-03-01T18:50:00+05:30": datetime(2024, 3, 1, 13, 20),
        "2024-03-01T02:00:00-01:00": datetime(2024, 3, 1, 3, 0),
        "2024-03-01 03:00:00": None,
        "2024-03-01T24:00:00": None,
        "2024-02-30T10:00:00": None,
        "31/03/2024 10:00": None,
        "N/A": None,
        "": None,
        "2024-03-01T03:00:00.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_feed_time("s").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_popularity_examples(spark):
    rows = [(1, 0.8), (1, 0.85), (1, 0.9), (1, 0.82), (1, 0.88), (2, 0.1), (2, 0.9), (2, 0.2), (2, 0.8), (2, 0.3), (3, 0.4)]
    df = spark.createDataFrame(rows, "g int, r double").groupBy("g").agg(
        F.avg("r").alias("m"), F.stddev_samp("r").alias("sd"), F.count("r").alias("n")
    )
    got = {r.g: r.s for r in df.select("g", popularity_score(F.col("m"), F.col("sd"), F.col("n")).alias("s")).collect()}
    assert got == {1: 0.88, 2: 0.51, 3: round(0.7 * 0.4 + 0.3, 2)}
    empty = spark.createDataFrame([(0,)], "n long").select(popularity_score(F.lit(None), F.lit(None), F.col("n")).alias("s"))
    assert empty.collect()[0].s == 0.5


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 5, 10, 37, 400])
        rows += [(g, float(rng.choice([rng.randint(1, 50), 100, 100, 7.5]))) for _ in range(n)]
    rows.append((6, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.q1, r.q3) for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    for g in range(6):
        vals = np.array([v for k, v in rows if k == g])
        want = (len(vals), np.percentile(vals, 25), np.percentile(vals, 75))
        assert got[g][0] == want[0]
        assert abs(got[g][1] - want[1]) < 1e-9 and abs(got[g][2] - want[2]) < 1e-9
    assert 6 not in got


def test_bucketed_lag_equals_plain_window(spark):
    rng = random.Random(11)
    start = datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 is a hot group
        ts = start + timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        rows.append((key, "regular", ts, f"f{rng.randint(0, 9)}", i, rng.randint(0, 50)))
    rows += [(99, "premium", start, "f1", 5000, 1), (99, "premium", start, "f1", 5001, 2)]  # equal times
    df = spark.createDataFrame(rows, "k long, s string, timestamp timestamp, source_file string, record_index int, occ int")
    keys, order = ["k", "s"], ["timestamp", "source_file", "record_index"]
    got = lag_within_groups(df, keys, order, ["occ"], F.date_trunc("hour", "timestamp"))
    got = {(r.source_file, r.record_index): (r._p.record_index if r._p else None) for r in got.collect()}
    plain = df.withColumn("_p", F.lag(F.struct(*order, "occ")).over(Window.partitionBy(*keys).orderBy(*order)))
    want = {(r.source_file, r.record_index): (r._p.record_index if r._p else None) for r in plain.collect()}
    assert got == want


def test_upserts_are_idempotent(spark, sf_dir, tmp_path):
    from seatflow.operators.merge import apply_changes
    from seatflow.plans.stored import materialized_stored
    from seatflow.sources.inputs import read_inputs

    stored = materialized_stored(spark, sf_dir)
    inputs = read_inputs(spark, sf_dir)
    for kind, base, changes in (
        ("routes", stored.routes, inputs.route_changes),
        ("operators", stored.operators, inputs.operator_changes),
    ):
        base.write.parquet(str(tmp_path / kind / "base"))
        first = apply_changes(spark, str(tmp_path / kind / "base"), changes, str(tmp_path / kind / "v1"), kind)
        again = apply_changes(
            spark, str(tmp_path / kind / "v1" / "table"), changes, str(tmp_path / kind / "v2"), kind,
            applied_path=str(tmp_path / kind / "v1" / "applied"),
        )
        assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
        assert first.count() > base.count()


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, jobs.occupancy_stats_by_route(spark, sf_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, jobs.occupancy_stats_by_route(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_snapshot_ids_unique_and_stable(spark, sf_dir):
    a = jobs.ingest_occupancy(spark, sf_dir).select("source_file", "record_index", "id")
    assert a.select("id").distinct().count() == a.count()
    b = jobs._occupancy_ingest(spark, sf_dir).table.select("source_file", "record_index", "id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_paging_arguments_are_checked(spark, sf_dir):
    import pytest

    with pytest.raises(ValueError):
        jobs.active_operators(spark, sf_dir, skip=-1)
    with pytest.raises(ValueError):
        jobs.route_listing(spark, sf_dir, size=1001)
    with pytest.raises(ValueError):
        jobs.schedules_for_route(spark, sf_dir, date="2024-02-30")
    with pytest.raises(ValueError):
        jobs.quality_report(spark, sf_dir, days_back=31)
    assert jobs.route_listing(spark, sf_dir, page=99).count() == 0


def test_stored_and_quarantined_reconcile(spark, data_root):
    import os

    from seatflow.sources.inputs import read_inputs

    for sf in ("sf0.01",):
        d = os.path.join(data_root, sf)
        inputs = read_inputs(spark, d)
        for raw, stored, rejected in (
            (inputs.schedules, jobs.ingest_schedules(spark, d), jobs.quarantine_schedules(spark, d)),
            (inputs.occupancy, jobs.ingest_occupancy(spark, d), jobs.quarantine_occupancy(spark, d)),
        ):
            positions = raw.select("source_file", "record_index").distinct()
            kept = stored.select("source_file", "record_index") if "record_index" in stored.columns else None
            n_kept = stored.count()
            assert n_kept + rejected.count() == positions.count()
            assert rejected.select("source_file", "record_index").distinct().count() == rejected.count()
            if kept is not None:
                assert kept.join(rejected, ["source_file", "record_index"], "inner").count() == 0


def test_number_in_order_is_consecutive(spark):
    from seatflow.operators.numbering import number_in_order

    rng = random.Random(5)
    keys = [f"k{i:05d}" for i in range(2500)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k, 100) for k in keys], "k string, b long").repartition(13)
    got = {r.k: r.n for r in number_in_order(df, ["k"], F.substring("k", 1, 4), "n", F.col("b")).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(101, 2601))


def test_time_with_trailing_newline_is_null(spark):
    row = spark.createDataFrame([("2024-05-01T10:00:00\n", "2024-05-01\n", "2024-05-01T10:00:00")], "a string, b string, c string")
    got = row.select(parse_feed_time("a"), parse_feed_date("b"), parse_feed_time("c")).first()
    assert got[0] is None and got[1] is None and got[2] is not None
