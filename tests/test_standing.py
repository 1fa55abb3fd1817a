"""Failures kept by signed row changes equal those of a full run after every batch."""

from __future__ import annotations

import random

import pytest
from helpers import checks_df, rules_df
from pyspark.sql import functions as F

from dqsieve.operators import checks
from dqsieve.operators.rules import RuleError
from dqsieve.plans import pipeline
from dqsieve.plans.standing import CHANGE, StandingFailures

SCHEMA = "record_id string, email string, amount double, country string"
CATALOG = [(1, "not_null", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", None),
           (5, "unique", checks.UNIQUE_TEMPLATE, None), (6, "referential", checks.REFERENTIAL_TEMPLATE, None),
           (11, "duplicate_row", checks.DUPLICATE_ROW_TEMPLATE, None),
           (12, "above_mean", "SELECT record_id FROM {table_name} WHERE amount > (SELECT avg(amount) FROM {table_name})", None)]
RULES = [(1, 1, "t", "email", 1, 5.0, None, True), (2, 5, "t", "email", 0, 0.0, None, True), (3, 5, "t", "record_id", 1, 0.0, None, True),
         (4, 11, "t", None, 0, 0.0, '{"columns": "record_id, amount"}', True),
         (5, 6, "t", "country", 1, 0.0, '{"ref_table": "standing_codes", "ref_column": "code"}', True)]


def _row(draw):
    return (draw.choice([None, *(f"id{n}" for n in range(25))]), draw.choice([None, *(f"m{n}@example.com" for n in range(30))]),
            draw.choice([None, 0.0, -0.0, 1.5]), draw.choice(["DE", "FR", "XX", None]))


def test_equal_to_a_full_run_after_random_changes(spark, tmp_path):
    spark.createDataFrame([("DE",), ("FR",)], "code string").createOrReplaceTempView("standing_codes")
    draw, rules, catalog = random.Random(7), rules_df(spark, RULES), checks_df(spark, CATALOG)
    rows = [_row(draw) for _ in range(40)]
    source = spark.createDataFrame(rows, SCHEMA)
    standing = StandingFailures(spark, f"{tmp_path}/store", rules, catalog, source.schema)
    changes = [(*r, 1) for r in rows]
    for batch in range(5):
        frame = spark.createDataFrame(changes, f"{SCHEMA}, {CHANGE} int")
        standing.apply(batch, frame)
        if batch == 2:
            standing.apply(batch, frame)  # repeated after a stop
        source = spark.createDataFrame(rows, SCHEMA)
        full = pipeline.validate(spark, source, rules, catalog, batch_id=1)
        kept = standing.validation(source, batch_id=1)
        assert sorted(map(str, kept.failures.collect())) == sorted(map(str, full.failures.collect()))
        assert kept.total_rows == full.total_rows and kept.summary().collect() == full.summary().collect()
        gone = [rows.pop(draw.randrange(len(rows))) for _ in range(8)]
        new = [_row(draw) for _ in range(6)] + [(r[0], "new@example.com", *r[2:]) for r in gone[:2]]
        rows += new
        changes = [(*r, -1) for r in gone] + [(*r, 1) for r in new]
    # Few hard ids go to every task, so that whole rows are not shuffled.
    assert kept.hard_key_bytes == full.hard_key_bytes and "rightHint=(strategy=broadcast)" in kept.flagged_rows()._jdf.queryExecution().toString()
    outputs = pipeline.Outputs(*(f"{tmp_path}/{n}" for n in ("passed", "quarantine", "log")))
    pipeline.write_outputs(kept, outputs)
    assert spark.read.parquet(outputs.quarantine_table).count() == full.quarantined_rows().count()
    assert spark.read.parquet(outputs.log_table).where(F.col("failed_rows") > 0).count() > 2


def test_a_rule_that_cannot_be_followed_is_refused(spark, tmp_path):
    with pytest.raises(RuleError, match="9"):
        StandingFailures(spark, f"{tmp_path}/store", rules_df(spark, [(9, 12, "t", None, 1, None, None, True)]),
                         checks_df(spark, CATALOG), spark.createDataFrame([], SCHEMA).schema)


def test_other_rules_need_a_new_store(spark, tmp_path):
    source = spark.createDataFrame([("a", None, 1.0, "DE")], SCHEMA)
    first = StandingFailures(spark, f"{tmp_path}/store", rules_df(spark, RULES[:1]), checks_df(spark, CATALOG), source.schema)
    first.apply(0, source.withColumn(CHANGE, F.lit(1)))
    other = StandingFailures(spark, f"{tmp_path}/store", rules_df(spark, RULES[:2]), checks_df(spark, CATALOG), source.schema)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        other.apply(1, source.withColumn(CHANGE, F.lit(-1)))
