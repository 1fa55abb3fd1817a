"""Records routed by their first load, then moved by their latest, against one plain run on each load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dqsieve import jobs
from dqsieve.plans import pipeline
from dqsieve.session import materialize


def test_latest_load_takes_the_place_of_the_first(spark, tmp_path):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.001")
    out = pipeline.Outputs(f"{tmp_path}/passed", f"{tmp_path}/quarantine", f"{tmp_path}/log")
    got = {r.record_id: (r.first_route, r.latest_route)
           for r in jobs.reroute_corrected_records(spark, folder, out).collect()}

    t = jobs.Tables(spark, folder)
    times = {}
    for r in t.source.select("record_id", "loaded_at").collect():
        times.setdefault(r.record_id, []).append(r.loaded_at)
    assert set(got) == {i for i, seen in times.items() if len(set(seen)) > 1} and got
    passed, quarantined = spark.read.parquet(out.passed_table), spark.read.parquet(out.quarantine_table)
    assert passed.columns == t.source.columns == quarantined.columns
    kept = [(r.record_id, r.loaded_at) for f in (passed, quarantined) for r in f.select("record_id", "loaded_at").collect()]
    assert sorted(kept, key=repr) == sorted(((i, max(seen)) for i, seen in times.items() for s in seen if s == max(seen)), key=repr)
    bad = {r.record_id for r in quarantined.select("record_id").collect()}
    assert bad and not bad & {r.record_id for r in passed.select("record_id").collect()}
    assert all((latest == "quarantined") == (i in bad) for i, (_, latest) in got.items())
    log = spark.read.parquet(out.log_table).groupBy("batch_id").agg(F.count("*").alias("n")).collect()
    assert len(log) == 2 and log[0].n == log[1].n


def test_only_reloaded_records_are_copied(spark, tmp_path, monkeypatch):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.001")
    copied = []

    def counted(rows, name):
        out = materialize(rows, name)
        copied.append(out.count())
        return out

    monkeypatch.setattr(jobs, "materialize", counted)
    found = jobs.reroute_corrected_records(spark, folder).count()
    assert copied == [found]
    # With too many reloaded records to send to every task, each load's rows are written once.
    monkeypatch.setattr(pipeline, "BROADCAST_HARD_IDS_BELOW", 0)
    assert jobs.reroute_corrected_records(spark, folder).count() == found and len(copied) == 4
