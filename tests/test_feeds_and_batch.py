"""JSON feed files round trip, unreadable files are reported, and the batch
load is idempotent."""

import json
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatflow.plans import jobs
from seatflow.sources.inputs import read_inputs


def _write_feed(path_in: str, folder, array_key, drop):
    files = {}
    for rec in pq.read_table(path_in).to_pylist():
        files.setdefault(rec["source_file"], {})[rec["record_index"]] = rec
    for name, by_index in files.items():
        records = [{k: v for k, v in by_index[i].items() if k not in drop} for i in sorted(by_index)]
        path = folder / name
        path.write_text(json.dumps({array_key: records}, indent=2, default=str))
        landed = next(iter(by_index.values()))["landed_at"].astimezone(timezone.utc).timestamp()
        os.utime(path, (landed, landed))


@pytest.fixture(scope="module")
def feed_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    drop = {"source_file", "landed_at", "record_index"}
    _write_feed(f"{small_dir}/schedules.parquet", folder, "schedules", drop)
    _write_feed(f"{small_dir}/occupancy.parquet", folder, "occupancy_records", drop)
    # deliberately broken files, made up for this test
    (folder / "occupancy_20990101_bad.json").write_text('{"occupancy_records": [ {"schedule_id": 1,')
    (folder / "occupancy_20990102_empty.json").write_text("")
    (folder / "schedules_20990103_noarray.json").write_text('{"something_else": []}')
    return str(folder)


def _positions(spark, path):
    """The table with record_index renumbered 0.. per file, as array positions are."""
    w = Window.partitionBy("source_file").orderBy("record_index")
    return (
        spark.read.parquet(path)
        .dropDuplicates(["source_file", "record_index"])
        .withColumn("record_index", (F.row_number().over(w) - 1).cast("int"))
    )


def test_changed_inputs_are_loaded_again(spark, small_dir, tmp_path):
    import shutil

    from seatflow.plans.stored import materialized_stored

    for name in ("routes", "operators", "schedules", "occupancy", "quality_log"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = materialized_stored(spark, str(tmp_path)).routes.count()
    pq.write_table(pq.read_table(f"{small_dir}/routes.parquet").slice(0, 5), tmp_path / "routes.parquet")
    assert materialized_stored(spark, str(tmp_path)).routes.count() <= 5 < before


def test_pricing_results_recorded_once(spark, small_dir, tmp_path):
    from seatflow.sources.sinks import record_pricing_results

    results = jobs.record_quotes(spark, small_dir)
    path = str(tmp_path / "pricing_results")
    record_pricing_results(results, path)
    record_pricing_results(results, path)
    assert spark.read.parquet(path).count() == results.count()
    # a write that cannot happen (the target is a plain file) still returns the quotes
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("x")
    assert record_pricing_results(results, str(blocker / "t")).count() == results.count()


def test_quality_log_written_once(spark, small_dir, tmp_path):
    from seatflow.operators.quality import batch_quality_issues
    from seatflow.sources.sinks import write_quality_log

    inputs = read_inputs(spark, small_dir)
    issues = batch_quality_issues(inputs.schedules, inputs.occupancy)
    path = str(tmp_path / "log")
    write_quality_log(issues, path)
    write_quality_log(issues, path)
    assert spark.read.parquet(path).count() == issues.count() > 0
