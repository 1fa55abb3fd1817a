"""The next release of rules and checks: what it changes, on small rows made up for the test."""

from __future__ import annotations

import os

import duckdb
import pytest

from dqsieve import jobs
from dqsieve.operators import reports, rules

FAILURES = "rule_id int, criticality int, record_id string"


def test_changes_replace_all_rows_of_their_key_or_add(spark):
    schema = "check_id int, check_name string"
    current = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], schema)
    changes = spark.createDataFrame([(2, "new"), (9, "added")], schema)
    got = sorted(tuple(r) for r in rules.with_changes(current, changes, "check_id").collect())
    assert got == [(1, "a"), (2, "new"), (3, "d"), (9, "added")]


def test_only_records_that_change_their_route_are_previewed(spark):
    now = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 0, "c"), (3, 1, "b"), (1, 1, None)], FAILURES)
    after = spark.createDataFrame([(4, 1, "a"), (2, 1, "c"), (5, 1, "c"), (6, 2, "b"), (6, 2, "d")], FAILURES)
    got = {r.record_id: (r.route_now, r.route_next, r.rule_ids) for r in reports.changed_routes(now, after).collect()}
    assert got == {"b": ("quarantined", "passed", [1, 3]), None: ("quarantined", "passed", [1]),
                   "c": ("passed", "quarantined", [2, 5])}


def test_names_shared_by_checks_and_checks_with_two_names(spark):
    named = spark.createDataFrame([("x", 1, 1), ("x", 2, 2), ("y", 2, 2), ("idle", 3, 3)],
                                  "check_name string, check_id int, rule_id int")
    failures = spark.createDataFrame([(1, 0, "a"), (2, 1, "a"), (1, 0, None), (2, 1, "b")], FAILURES)
    got = {tuple(r) for r in reports.failures_by_check_name(failures, named).collect()}
    assert got == {("x", 2, 2, 3, 2), ("y", 1, 1, 2, 2), ("idle", 1, 1, 0, 0)}


def test_blank_text_rules_of_the_release(spark):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.001")
    table = lambda name: f"read_parquet('{folder}/{name}.parquet')"
    wanted = set()
    released = duckdb.sql(f"""
        SELECT rule_id, target_column FROM (
          SELECT rule_id, check_id, target_column, active FROM {table('dq_rule_changes')} UNION ALL
          SELECT rule_id, check_id, target_column, active FROM {table('dq_rules')}
          WHERE rule_id NOT IN (SELECT rule_id FROM {table('dq_rule_changes')}))
        WHERE active IS TRUE AND check_id = 12""").fetchall()
    for rule_id, column in released:
        found = duckdb.sql(f"SELECT DISTINCT record_id FROM {table('dq_source')} WHERE trim({column}, ' ') = ''").fetchall()
        wanted |= {(rule_id, r[0]) for r in found}
    got = [tuple(r) for r in jobs.failures_blank_text(spark, folder).collect()]
    assert wanted and len(got) == len(set(got)) and set(got) == wanted


def test_preview_agrees_with_the_classes_of_both_runs(spark):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.001")
    hard = [{r.record_id for r in t.failures().where("criticality = 1").select("record_id").collect()}
            for t in (jobs.Tables(spark, folder), jobs._next_release(spark, folder))]
    got = {r.record_id: r.route_next for r in jobs.preview_rule_release(spark, folder).collect()}
    assert got == {i: "quarantined" if i in hard[1] else "passed" for i in hard[0] ^ hard[1]}
    assert jobs.rule_failures_by_check_name(spark, folder).count() > 1
