"""Probable duplicates, unpacked feed files and forecasts on small rows that are made up for the tests."""

import itertools
import json
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatflow.operators.forecast import demand_forecast
from seatflow.operators.matching import duplicate_master_data
from seatflow.plans import jobs
from seatflow.plans.stored import Stored, facts
from seatflow.sources.uploads import unpack_feed_files


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(name: str) -> str:
    return re.sub(r"\s+", " ", name.lower()).strip()


@pytest.mark.parametrize("most", [0, 1, 2])
def test_close_names_equal_a_full_comparison(spark, most):
    names = ["Blue Coaches", " blue  coaches ", "Blue Coach", "Blue Coachs", "Blu Coache", "Éclair", "Eclair", "A", "", "AB", "Ünal", "ünal", "Blue Coaches Ltd"]
    operators = spark.createDataFrame([*enumerate(names), (99, None)], "operator_id bigint, name string")
    places = [("Aden", "Bern"), ("Bern", "Aden"), ("aden", "Berne"), ("Adn", "Berne"), ("Ade", "nBern"), ("Aden", None), ("Aden ", "Bern")]
    routes = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "route_id bigint, origin string, destination string")
    got = {tuple(r) for r in duplicate_master_data(operators, routes, most).collect()}
    want = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(names), 2):
        want.add(("operators", i, j, edits(plain(a), plain(b))))
    for (i, a), (j, b) in itertools.combinations(enumerate(places), 2):
        if a[1] and b[1]:
            want.add(("routes", i, j, sum(edits(plain(x), plain(y)) for x, y in zip(a, b, strict=True))))
    assert got == {w for w in want if w[3] <= most}


def test_pairs_of_the_given_tables(spark, small_dir):
    rows = jobs.duplicate_master_data(spark, small_dir).collect()
    names = {r.operator_id: plain(r.name) for r in jobs.upsert_operators(spark, small_dir).collect()}
    want = {(i, j) for i, j in itertools.combinations(sorted(names), 2) if abs(len(names[i]) - len(names[j])) < 2 and edits(names[i], names[j]) <= 1}
    assert want and {(r.first_id, r.second_id) for r in rows if r.table_name == "operators"} == want


def test_unpacked_files_survive_dirt(spark):
    good = {"schedule_id": 7, "seat_type": "Ünal", "total_seats": "45", "occupied_seats": 3, "fare": 1e2, "timestamp": "2024-05-01 00:00", "occupancy_rate": 0.07, "extra": [1]}
    bad = {"schedule_id": "x7", "seat_type": None, "total_seats": {"a": 1}, "occupied_seats": 2.5, "fare": "45 seats", "timestamp": 5}
    info = {"schedule_id": 9, "date": "N/A", "route_info": {"origin": "A", "distance_km": "12.5"}}
    files = {
        "occupancy_20240501_t1.json": json.dumps({"occupancy_records": [good, None, bad, 5]}),
        "occupancy_20240502_t1.json": json.dumps({"occupancy_records": [good]}, ensure_ascii=False, indent=2),
        "schedules_20240501_t1.json": json.dumps({"other": 1, "schedules": [info, {"route_info": "none"}]}),
        "schedules_20240502_t1.json": json.dumps({"schedules": []}),
        "schedules_20240503_t1.json": json.dumps({"schedules": info}),
        "schedules_20240504_t1.json": json.dumps({"payload": {"schedules": [info]}}),
        "schedules_20240505_t1.json": json.dumps({"SCHEDULES": [info]}),
        "schedules_20240506_t1.json": json.dumps({"schedules": [info]})[:-4],
        "schedules_20240507_t1.json": "<html>502</html>",
        "schedules_20240508_t1.json": None,
        "schedules_20240509_t1.json": " \n",
        "schedules_20240510_t1.json": json.dumps([info]),
        "schedules_20240510_t1.json.part": json.dumps({"schedules": [info]}),
        "old_occupancy_20240501_t1.json": json.dumps({"occupancy_records": [good]}),
    }
    table = spark.createDataFrame([(i, n, datetime(2024, 5, 1), c) for i, (n, c) in enumerate(files.items())], "file_id bigint, source_file string, landed_at timestamp, content string")
    rows = {(r.file_id, r.record_index): r for r in unpack_feed_files(table).collect()}
    assert sorted(rows) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (2, 1)]
    fields = ["schedule_id", "seat_type", "total_seats", "occupied_seats", "fare", "timestamp", "occupancy_rate"]
    for key in ((0, 0), (1, 0)):
        assert [rows[key][f] for f in fields] == [7, "Ünal", 45, 3, 100.0, "2024-05-01 00:00", 0.07]
    assert [rows[0, 2][f] for f in fields] == [None, None, None, None, None, "5", None]
    assert all(rows[key][f] is None for key in ((0, 1), (0, 3)) for f in [*fields, "route_info", "date"])
    assert (rows[2, 0].feed, rows[2, 0].date, rows[2, 0].route_info.asDict()) == ("schedules", "N/A", {"origin": "A", "destination": None, "distance_km": 12.5})
    assert rows[2, 1].route_info is None


def test_all_given_files_unpack_like_plain_json(spark, sf_dir):
    want = {}
    for r in spark.read.parquet(f"{sf_dir}/feed_files.parquet").collect():
        kind = re.fullmatch(r"(schedules|occupancy)_.*\.json", r.source_file)
        try:
            records = json.loads(r.content or "").get({"schedules": "schedules", "occupancy": "occupancy_records"}[kind[1]])
        except (ValueError, AttributeError, TypeError):
            continue
        want |= {(r.file_id, i): x or {} for i, x in enumerate(records if isinstance(records, list) else [])}
    got = {(r.file_id, r.record_index): r.asDict(recursive=True) for r in jobs.unpack_feed_files(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for key, record in want.items():
        for name, value in record.items():
            if name in got[key]:
                assert got[key][name] == (int(value) if name == "total_seats" else value)


def test_forecast_beats_route_means(spark, sf_dir):
    rows = jobs.demand_forecast(spark, sf_dir).toPandas()
    stored = Stored(*(getattr(jobs, n)(spark, sf_dir) for n in ("load_routes", "load_operators", "ingest_schedules", "ingest_occupancy")))
    past = facts(stored).filter("timestamp < '2024-05-20'").select("route_id", "occupancy_rate").toPandas()
    guess = rows.route_id.map(past.groupby("route_id").occupancy_rate.mean()).fillna(past.occupancy_rate.mean())
    error = lambda x: np.sqrt(((x - rows.actual_occupancy_rate) ** 2).mean())
    assert len(past) >= 5000 and rows.predicted_occupancy_rate.between(0, 1).all()
    assert error(rows.predicted_occupancy_rate) <= 0.95 * error(guess)


def test_forecast_uses_no_later_counts(spark, small_dir):
    stored = Stored(*(getattr(jobs, n)(spark, small_dir) for n in ("load_routes", "load_operators", "ingest_schedules", "ingest_occupancy")))
    later = F.col("timestamp") >= "2024-05-20"
    changed = stored.occupancy.withColumn("occupancy_rate", F.when(later, F.lit(0.01)).otherwise(F.col("occupancy_rate")))
    changed = changed.withColumn("occupied_seats", F.when(later, F.lit(0)).otherwise(F.col("occupied_seats")))
    columns = ["source_file", "record_index", "predicted_occupancy_rate"]
    before, after = (
        {tuple(r) for r in demand_forecast(Stored(stored.routes, stored.operators, stored.schedules, x)).select(*columns).collect()}
        for x in (stored.occupancy, changed)
    )
    assert before and before == after


def test_forecast_without_earlier_snapshots(spark, small_dir):
    rows = jobs.demand_forecast(spark, small_dir, "2024-01-01").select("predicted_occupancy_rate").distinct().collect()
    assert [r[0] for r in rows] == [0.5]
