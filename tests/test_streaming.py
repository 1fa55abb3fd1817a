"""Streaming validation: routing per row, restart without loss or repeats, first arrival."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from helpers import checks_df, rules_df
from pyspark.sql import functions as F

from dqsieve import jobs
from dqsieve.operators.rules import resolve_rules
from dqsieve.streaming import stream

# Rows below are made up for the test.
SCHEMA = "record_id string, v int, code string, loaded_at timestamp_ntz"


def _rows(day: int, items):
    return [(rid, v, code, dt.datetime(2026, 1, day, hour)) for rid, v, code, hour in items]


def _feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def _rules(spark):
    spark.createDataFrame([("A",), ("B",)], "code string").createOrReplaceTempView("codes")
    rules = rules_df(spark, [
        (1, 1, "t", "v", 1, None, None, True),
        (2, 2, "t", "v", 0, None, '{"min": 0, "max": 10}', True),
        (3, 6, "t", "code", 1, None, '{"ref_table": "codes", "ref_column": "code"}', True),
        (4, 5, "t", "record_id", 1, None, None, True),
    ])
    resolved, _ = resolve_rules(rules, checks_df(spark), "unused_view")
    return stream.stream_rules(resolved)


BATCHES = [
    _rows(1, [("a", 1, "A", 1), ("b", None, "A", 2), ("c", 20, "B", 3)]),
    _rows(2, [("a", 5, "Z", 1), ("d", 3, None, 2), ("b", 4, "B", 5)]),
]


def test_unique_check_is_not_applied_to_a_stream(spark):
    applied = _rules(spark)
    assert applied.rule_ids == [1, 2, 3]


def test_routing_is_per_row_and_matches_batch(spark, tmp_path):
    applied = _rules(spark)
    _feed(spark, f"{tmp_path}/feed", BATCHES)
    rows = stream.read_stream(spark, f"{tmp_path}/feed", "*.parquet", schema=spark.createDataFrame(
        [], SCHEMA).schema, max_files_per_trigger=1, recursive=True)
    q = stream.write_files(stream.route_rows(rows, applied), f"{tmp_path}/out", f"{tmp_path}/ckpt",
                           partition_by=["route"])
    q.awaitTermination()
    got = sorted(((r.record_id, r.v, r.route) for r in spark.read.parquet(f"{tmp_path}/out").collect()),
                 key=repr)
    assert got == sorted([("a", 1, "passed"), ("a", 5, "quarantined"), ("b", 4, "passed"),
                          ("b", None, "quarantined"), ("c", 20, "passed"), ("d", 3, "passed")], key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_a_table_is_streamed_whole_as_a_file_or_a_folder(spark, tmp_path, files):
    rows = spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMA)
    rows.repartition(files).write.parquet(f"{tmp_path}/{'written' if files == 1 else 'in/feed.parquet'}")
    if files == 1:
        os.mkdir(f"{tmp_path}/in")
        part, = glob.glob(f"{tmp_path}/written/part-*")
        shutil.copy(part, f"{tmp_path}/in/feed.parquet")
    rows.limit(1).write.parquet(f"{tmp_path}/in/other.parquet")
    arriving = stream.read_stream(spark, f"{tmp_path}/in", "feed.parquet", schema=rows.schema)
    stream.write_files(arriving, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/out").collect())) == sorted(map(str, rows.collect()))


def test_quarantine_sink_survives_restart(spark, tmp_path):
    applied = _rules(spark)
    many = [_rows(d, [(f"r{d}", None if d % 2 else 1, "A", 1), (f"s{d}", 2, "Q", 2)]) for d in range(1, 7)]
    _feed(spark, f"{tmp_path}/feed", many)
    schema = spark.createDataFrame([], SCHEMA).schema

    def start(available_now):
        rows = stream.read_stream(spark, f"{tmp_path}/feed", "*.parquet", schema=schema,
                                  max_files_per_trigger=1, recursive=True)
        routed = stream.route_rows(rows, applied).where(F.col("route") == "quarantined").drop("route")
        return stream.write_files(routed, f"{tmp_path}/q", f"{tmp_path}/ckpt", available_now=available_now)

    first = start(False)
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress or {}).get("batchId", -1) < 1:
        time.sleep(0.1)
    first.stop()
    start(True).awaitTermination()
    got = sorted(r.record_id for r in spark.read.parquet(f"{tmp_path}/q").collect())
    assert got == sorted(["r1", "r3", "r5"] + [f"s{d}" for d in range(1, 7)])


def test_first_arrival_keeps_earliest_row_per_id(spark, tmp_path):
    _feed(spark, f"{tmp_path}/feed", [
        _rows(1, [("a", 1, "A", 5), ("a", 2, "A", 3), (None, 7, "A", 4), (None, 8, "A", 6)]),
        _rows(2, [("a", 9, "A", 1), ("b", 3, "B", 1), (None, 9, "A", 1)]),
    ])
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = stream.read_stream(spark, f"{tmp_path}/feed", "*.parquet", schema=schema,
                              max_files_per_trigger=1, recursive=True)
    q = stream.write_first_arrivals(rows, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    q.awaitTermination()
    got = sorted((r.record_id or "", r.v) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [("", 7), ("a", 2), ("b", 3)]
    # A stream that starts over repeats its micro-batches; each replaces what it wrote.
    stream.write_first_arrivals(rows, f"{tmp_path}/out", f"{tmp_path}/ckpt-again").awaitTermination()
    assert got == sorted((r.record_id or "", r.v) for r in spark.read.parquet(f"{tmp_path}/out").collect())


def test_hourly_counts_include_zero_rows(spark):
    applied = _rules(spark)
    batch = spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMA)
    wide = stream.hourly_rule_counts(batch, applied)
    longf = stream.long_rule_counts(wide, applied.rule_ids)
    got = {(r.rule_id, r.window_start.day, r.window_start.hour): (r.rows, r.failed_rows)
           for r in longf.collect()}
    assert got[(1, 1, 2)] == (1, 1)
    assert got[(2, 1, 1)] == (1, 0)
    assert got[(3, 2, 1)] == (1, 1)
    assert len(got) == 3 * 6
    one_key = stream.long_rule_counts(stream.hourly_rule_counts(batch, applied, salts=1), applied.rule_ids)
    assert sorted(one_key.collect()) == sorted(longf.collect())


def test_watermarked_hours_are_appended_once_final(spark, tmp_path):
    applied = _rules(spark)
    _feed(spark, f"{tmp_path}/feed", [
        _rows(1, [("a", 1, "A", 1), ("b", None, "A", 1), ("c", 2, "A", 2)]),
        _rows(3, [("d", 3, "A", 1)]),
    ])
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = stream.read_stream(spark, f"{tmp_path}/feed", "*.parquet", schema=schema,
                              max_files_per_trigger=1, recursive=True)
    counts = stream.hourly_rule_counts(rows, applied, watermark_delay="1 hour")
    q = stream.write_files(counts, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    q.awaitTermination()
    got = stream.long_rule_counts(spark.read.parquet(f"{tmp_path}/out"), applied.rule_ids).collect()
    final = {(r.rule_id, r.window_start.day, r.window_start.hour): (r.rows, r.failed_rows) for r in got}
    # Day-1 hours are final once day-3 rows move the watermark; day 3 is still open.
    assert final[(1, 1, 1)] == (2, 1) and final[(1, 1, 2)] == (1, 0)
    assert not any(day == 3 for _, day, _ in final)


def test_first_arrivals_across_restarts(spark, tmp_path):
    """Each file is a micro-batch; the query stops and starts between them and never reads what it wrote."""
    schema = "record_id string, v int, loaded_at timestamp_ntz"
    days = [[("a", 1, 5), ("a", 2, 3), (None, 3, 4)], [("a", 4, 1), ("b", 5, 9), ("b", 6, 8)], [(None, 7, 1), ("b", 8, 1)], [("c", 9, 1)]]
    for day, rows in enumerate(days):
        spark.createDataFrame([(i, v, f"2026-01-{at:02d}") for i, v, at in rows], "record_id string, v int, loaded_at string").withColumn(
            "loaded_at", F.col("loaded_at").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{tmp_path}/in/day={day}")
        stream_rows = spark.readStream.schema(schema).parquet(f"{tmp_path}/in").select("record_id", "v", "loaded_at")
        query = stream.write_first_arrivals(stream_rows, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        assert "StateStoreSave" in plan and f"{tmp_path}/out" not in plan
    found = spark.read.parquet(f"{tmp_path}/out").orderBy("v").collect()
    assert [(r.record_id, r.v, r.arrival_batch) for r in found] == [("a", 2, 0), (None, 3, 0), ("b", 6, 1), ("c", 9, 3)]


def _with_source_folder(spark, tables, folder):
    """The same tables, with the source as a folder of three files."""
    os.mkdir(folder)
    for name in os.listdir(tables):
        if name != "dq_source.parquet":
            os.symlink(f"{tables}/{name}", f"{folder}/{name}")
    spark.read.parquet(f"{tables}/dq_source.parquet").repartition(3).write.parquet(f"{folder}/dq_source.parquet")
    return folder


def test_rule_counts_of_a_source_folder(spark, sf_small, tmp_path):
    counts = jobs.stream_rule_counts(spark, _with_source_folder(spark, sf_small, f"{tmp_path}/tables"))
    totals = {r.rule_id: r.n for r in counts.groupBy("rule_id").agg(F.sum("rows").alias("n")).collect()}
    assert totals and set(totals.values()) == {spark.read.parquet(f"{sf_small}/dq_source.parquet").count()}


def test_routes_of_a_source_folder(spark, sf_small, tmp_path):
    routed = jobs.stream_validate_route(spark, _with_source_folder(spark, sf_small, f"{tmp_path}/tables"))
    tables = jobs.Tables(spark, sf_small)
    wanted = stream.route_rows(tables.source, stream.stream_rules(tables.resolved())).select(*routed.columns)
    assert sorted(map(str, routed.collect())) == sorted(map(str, wanted.collect())) and not wanted.isEmpty()
