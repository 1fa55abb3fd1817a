"""Counts of any range of days, from merged daily summaries, against exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from dqsieve.operators.periods import daily_summaries, period_counts


def test_every_range_is_within_five_percent(spark, tmp_path):
    rows = spark.range(60_000).selectExpr(
        "if(id % 5000 = 0, null, 'r' || (id * 7919) % 25000) record_id", "timestamp_ntz'2026-01-01' + make_dt_interval(int(id % 12)) loaded_at")
    rows = rows.union(rows.where("record_id like '%7'"))  # repeated rows change nothing
    failures = rows.where("record_id like '%3' or record_id is null").selectExpr("1 rule_id", "1 criticality", "record_id").distinct() \
        .union(spark.sql("select 2, 0, 'r5'"))
    daily_summaries(rows, failures).write.parquet(f"{tmp_path}/days")
    found = {(r.first_day, r.last_day): (r.ids, r.quarantined_ids)
             for r in period_counts(spark.read.parquet(f"{tmp_path}/days")).collect()}
    hard = F.col("record_id").isNull() | F.col("record_id").endswith("3")
    by_day: dict = {}
    for r in rows.select(F.to_date("loaded_at").alias("day"), "record_id", hard.alias("hard")).distinct().collect():
        by_day.setdefault(r.day, set()).add((r.record_id, r.hard))
    days = sorted(by_day)
    assert len(found) == 78
    for (first, last), counts in found.items():
        there = set().union(*(by_day[d] for d in days if first <= d <= last))
        for got, exact in zip(counts, (len(there), sum(h for _, h in there)), strict=True):
            assert abs(got - exact) <= 0.05 * exact


def test_no_quarantined_record_gives_zero(spark):
    rows = spark.sql("select 'a' record_id, timestamp_ntz'2026-01-01' loaded_at")
    failures = spark.createDataFrame([], "rule_id int, criticality int, record_id string")
    assert tuple(period_counts(daily_summaries(rows, failures)).first())[2:] == (1.0, 0.0)
