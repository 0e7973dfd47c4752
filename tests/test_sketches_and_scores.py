"""Approximate aggregates against exact values, and quality scores against a
brute-force recomputation."""

import math

import pandas as pd
from pyspark.sql import functions as F

from seatflow.plans import jobs
from seatflow.plans.stored import facts, materialized_stored


def test_approx_distinct_within_bound(spark, sf_dir):
    exact = {
        r.route_id: (r.n, r.s)
        for r in facts(materialized_stored(spark, sf_dir))
        .groupBy("route_id")
        .agg(F.count_distinct("schedule_id").alias("n"), F.count(F.lit(1)).alias("s"))
        .collect()
    }
    got = {r.route_id: (r.approx_schedules, r.snapshots) for r in jobs.approx_distinct_schedules_by_route(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for rid, (approx, snaps) in got.items():
        n, s = exact[rid]
        assert snaps == s
        assert abs(approx - n) <= (5 if n < 100 else 0.05 * n)


def test_approx_quantiles_within_rank_window(spark, sf_dir):
    f = facts(materialized_stored(spark, sf_dir)).select("route_id", "seat_type", "fare").toPandas()
    got = jobs.approx_fare_quantiles(spark, sf_dir).toPandas()
    for row in got.itertuples():
        fares = sorted(f[(f.route_id == row.route_id) & (f.seat_type == row.seat_type)].fare)
        n = len(fares)
        assert row.snapshots == n
        slack = max(1, 0.01 * n)
        for value, p in ((row.median_fare, 0.5), (row.p95_fare, 0.95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(fares) if v == value]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_heavy_hitters(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/occupancy.parquet")
    total = raw.count()
    counts = {r.schedule_id: r.n for r in raw.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n")).collect() if r.schedule_id is not None}
    got = {r.schedule_id: r.approx_rows for r in jobs.heavy_hitter_schedules(spark, sf_dir).collect()}
    assert {k for k, n in counts.items() if n > 0.02 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.005 * total for k, v in got.items())


def test_quality_scores_brute_force(spark, small_dir):
    scores = {r.dimension: r for r in jobs.quality_dimension_scores(spark, small_dir).collect()}
    occ = pd.read_parquet(f"{small_dir}/occupancy.parquet").drop_duplicates(["source_file", "record_index"])
    fare_ok = occ.fare.notna() & (occ.fare > 1) & (occ.fare < 100000)
    seats_ok = (occ.total_seats > 0) & (occ.occupied_seats >= 0) & (occ.occupied_seats <= occ.total_seats)
    assert scores["accuracy"].records_checked == len(occ)
    assert scores["accuracy"].records_passed == int((fare_ok & seats_ok.fillna(False)).sum())
    assert set(scores) == {
        "completeness", "accuracy", "consistency", "timeliness", "fare_outliers", "rate_outliers", "issue_resolution"
    }
    assert all(0.0 <= r.score <= 1.0 for r in scores.values())
