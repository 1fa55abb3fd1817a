"""Edge cases of a run: scoring, errors that write nothing, NULL ids, reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import checks_df, golden, rules_df
from pyspark.sql import functions as F

from dqsieve.operators.rules import RuleError
from dqsieve.plans import pipeline

TS = dt.datetime(2026, 3, 4, 5, 6, 7)


def _outputs(base: str) -> pipeline.Outputs:
    return pipeline.Outputs(f"{base}/passed", f"{base}/quarantine", f"{base}/log")


def _source(spark, rows, schema="record_id string, v int"):
    return spark.createDataFrame(rows, schema)


def test_seven_of_a_hundred_against_seven_fails(spark):
    source = _source(spark, [(f"id{i:03d}", -1 if i < 7 else 1) for i in range(100)])
    rules = rules_df(spark, [(1, 2, "t", "v", 0, 7.0, '{"min": 0, "max": 10}', True)])
    result = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    row = result.rule_verdicts().first()
    assert row.fail_pct == 7.000000000000001 and row.status == "FAIL"


def test_rule_labelled_with_another_table_runs_on_the_source(spark):
    source = _source(spark, [("a", None), ("b", 1)])
    rules = rules_df(spark, [(1, 1, "some_other_table", "v", 1, None, None, True)])
    result = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    assert [r.record_id for r in result.quarantined_rows().collect()] == ["a"]


def test_only_unknown_checks_pass_everything_and_log_nothing(spark, scratch):
    source = _source(spark, [("a", None), ("b", 1)])
    rules = rules_df(spark, [(1, 99, "t", "v", 1, None, None, True)])
    out = _outputs(scratch)
    summary = pipeline.run(spark, source, rules, checks_df(spark), out, batch_id=1, run_timestamp=TS).first()
    assert (summary.passed, summary.quarantined) == (2, 0)
    assert not os.path.exists(out.log_table)
    assert spark.read.parquet(out.passed_table).count() == 2


def test_conflicting_templates_are_an_error(spark):
    checks = checks_df(spark, [(1, "a", "SELECT record_id FROM {table_name}", None),
                               (1, "a", "SELECT record_id FROM {table_name} ", None)])
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    with pytest.raises(RuleError, match="conflicting"):
        pipeline.validate(spark, _source(spark, [("a", 1)]), rules, checks, batch_id=1, run_timestamp=TS)


def test_null_ids_count_once_and_all_rows_are_routed(spark):
    source = _source(spark, [(None, None), (None, 5), ("x", 1)])
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    result = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    assert result.total_rows == 2
    assert result.quarantined_rows().count() == 2
    assert result.passed_rows().count() == 1
    assert result.summary().first().quarantined == 1


def test_every_id_hard_empties_an_earlier_passed_table(spark, scratch):
    source = _source(spark, [("a", None), ("b", None)])
    out = _outputs(scratch)
    source.write.parquet(out.passed_table)
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    pipeline.run(spark, source, rules, checks_df(spark), out, batch_id=1, run_timestamp=TS)
    assert spark.read.parquet(out.passed_table).count() == 0
    assert spark.read.parquet(out.quarantine_table).count() == 2


def test_template_ids_outside_the_source_are_ignored(spark):
    spark.createDataFrame([("ghost",), ("a",)], "record_id string").createOrReplaceTempView("other_ids")
    checks = checks_df(spark, [(50, "other", "SELECT record_id FROM other_ids", None)])
    rules = rules_df(spark, [(1, 50, "t", None, 1, None, None, True)])
    result = pipeline.validate(spark, _source(spark, [("a", 1), ("b", 2)]), rules, checks,
                               batch_id=1, run_timestamp=TS)
    counts = result.rule_counts().first()
    assert (counts.failed_rows, counts.passed_rows) == (1, 1)


@pytest.mark.parametrize("params,match", [
    (None, "min"),
    ("{bad", "bad_params"),
    ("[1]", "bad_params"),
])
def test_binding_errors_stop_the_run_before_any_write(spark, scratch, params, match):
    out = _outputs(scratch)
    rules = rules_df(spark, [(1, 2, "t", "v", 1, None, params, True)])
    with pytest.raises(RuleError, match=match):
        pipeline.run(spark, _source(spark, [("a", 1)]), rules, checks_df(spark), out,
                     batch_id=1, run_timestamp=TS)
    assert not any(os.path.exists(p) for p in (out.passed_table, out.quarantine_table, out.log_table))


def test_template_without_record_id_is_an_error(spark, scratch):
    checks = checks_df(spark, [(60, "bad", "SELECT v FROM {table_name}", None)])
    rules = rules_df(spark, [(1, 60, "t", None, 1, None, None, True)])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, _source(spark, [("a", 1)]), rules, checks, _outputs(scratch),
                     batch_id=1, run_timestamp=TS)
    assert not os.path.exists(f"{scratch}/log")


def test_no_active_rule_or_empty_source_is_an_error(spark, scratch):
    inactive = rules_df(spark, [(1, 1, "t", "v", 1, None, None, False)])
    with pytest.raises(RuleError):
        pipeline.validate(spark, _source(spark, [("a", 1)]), inactive, checks_df(spark))
    active = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    with pytest.raises(RuleError):
        pipeline.validate(spark, _source(spark, []), active, checks_df(spark))


def test_same_run_twice_replaces_outputs_and_extends_the_log(spark, scratch):
    source, rules, checks = golden(spark)
    out = _outputs(scratch)
    pipeline.run(spark, source, rules, checks, out, batch_id=1, run_timestamp=TS)
    pipeline.run(spark, source, rules, checks, out, batch_id=2, run_timestamp=TS)
    assert spark.read.parquet(out.passed_table).count() == 6
    assert spark.read.parquet(out.quarantine_table).count() == 5
    log = spark.read.parquet(out.log_table)
    assert sorted(r.batch_id for r in log.select("batch_id").distinct().collect()) == [1, 2]
    assert log.count() == 12


def test_column_order_is_kept_when_record_id_is_not_first(spark):
    source = spark.createDataFrame([(1, "a"), (None, "b")], "v int, record_id string")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    result = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    assert result.quarantined_rows().columns == ["v", "record_id"]
    assert result.passed_rows().columns == ["v", "record_id"]


def test_optional_columns_may_be_absent(spark):
    # Rule table without rule_id, threshold and check_params; catalog without fail_predicate.
    rules = spark.createDataFrame([(1, "t", "v", 1, True), (1, "t", "v", 1, True), (2, "t", "v", 0, True)],
                                  "check_id int, target_table string, target_column string, "
                                  "criticality int, active boolean")
    checks = spark.createDataFrame([(1, "not_null", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL"),
                                    (2, "odd", "SELECT record_id FROM {table_name} WHERE v % 2 = 1")],
                                   "check_id int, check_name string, query_template string")
    source = _source(spark, [("a", None), ("b", 1), ("c", 2)])
    result = pipeline.validate(spark, source, rules, checks, batch_id=1, run_timestamp=TS)
    counts = sorted((r.rule_id, r.check_id, r.failed_rows, r.threshold) for r in result.rule_counts().collect())
    assert counts == [(1, 1, 1, None), (2, 1, 1, None), (3, 2, 1, None)]
    assert [r.status for r in result.rule_verdicts().collect()] == ["FAIL"] * 3
    assert sorted(r.record_id for r in result.quarantined_rows().collect()) == ["a"]


def test_unresolvable_rules_are_found_without_running_checks(spark):
    from dqsieve.operators import checks

    source = _source(spark, [("a", 1)])
    view = checks.register_source(source)
    catalog = checks_df(spark, [
        (1, "not_null", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", None),
        (2, "bad_table", "SELECT record_id FROM no_such_table", None),
        (3, "bad_syntax", "SELEC record_id FROM {table_name}", None),
        (4, "no_key", "SELECT v FROM {table_name}", None),
        (5, "conflict", "SELECT record_id FROM {table_name}", None),
        (5, "conflict", "SELECT record_id FROM {table_name} WHERE true", None),
    ])
    rules = rules_df(spark, [(i, i, "t", c, 1, None, None, True)
                             for i, c in [(1, "v"), (2, "v"), (3, "v"), (4, "v"), (5, "v")]]
                     + [(6, 1, "t", "missing_col", 1, None, None, True)])
    got = {r.rule_id: r.error for r in checks.unresolvable_rules(spark, rules, catalog, view).collect()}
    assert set(got) == {2, 3, 4, 6}
    assert got[2] == "unknown_table" and got[3] == "syntax_error" and got[6] == "unknown_column"


def test_load_window_run_sees_only_window_rows(spark):
    # Made-up rows over two load days; "a" repeats across the days.
    rows = [("a", 1, dt.datetime(2026, 1, 1, 1)), ("b", None, dt.datetime(2026, 1, 1, 2)),
            ("a", 1, dt.datetime(2026, 1, 2, 1)), ("c", 3, dt.datetime(2026, 1, 2, 5))]
    source = spark.createDataFrame(rows, "record_id string, v int, loaded_at timestamp_ntz")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True), (2, 5, "t", "record_id", 0, 0.0, None, True)])
    day2 = pipeline.loaded_between(source, dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3))
    result = pipeline.validate(spark, day2, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    counts = {r.rule_id: (r.total_rows, r.failed_rows) for r in result.rule_counts().collect()}
    assert counts == {1: (2, 0), 2: (2, 0)}
    whole = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=TS)
    assert {r.rule_id: r.failed_rows for r in whole.rule_counts().collect()} == {1: 1, 2: 1}
    empty = pipeline.loaded_between(source, dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2))
    with pytest.raises(RuleError):
        pipeline.validate(spark, empty, rules, checks_df(spark), batch_id=1, run_timestamp=TS)


def test_target_table_label_selects_rules_exactly(spark):
    source = _source(spark, [("a", None), ("b", 1)])
    rules = rules_df(spark, [(1, 1, "feed_a", "v", 1, None, None, True),
                             (2, 1, "feed_b", "v", 0, None, None, True),
                             (3, 1, None, "v", 1, None, None, True),
                             (4, 1, "Feed_A", "v", 1, None, None, True)])
    picked = pipeline.rules_for_target(rules, "feed_a")
    assert [r.rule_id for r in picked.collect()] == [1]
    result = pipeline.validate(spark, source, picked, checks_df(spark), batch_id=1, run_timestamp=TS)
    assert [r.rule_id for r in result.rules] == [1] and result.hard_count() == 1
    with pytest.raises(RuleError):
        pipeline.validate(spark, source, pipeline.rules_for_target(rules, "none"), checks_df(spark))


def test_outputs_are_the_same_with_and_without_broadcast(spark, scratch):
    from collections import Counter

    source, rules, checks = golden(spark)
    wide = _outputs(f"{scratch}/wide")
    narrow = _outputs(f"{scratch}/narrow")
    pipeline.run(spark, source, rules, checks, wide, batch_id=1, run_timestamp=TS)
    pipeline.run(spark, source, rules, checks, narrow, batch_id=1, run_timestamp=TS, broadcast_limit=-1)
    for table in ("passed_table", "quarantine_table"):
        a = spark.read.parquet(getattr(wide, table))
        b = spark.read.parquet(getattr(narrow, table))
        assert a.columns == b.columns == source.columns
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    nulls = _source(spark, [(None, None), (None, 5), ("x", 1), ("y", None)])
    out = _outputs(f"{scratch}/nulls")
    one = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    pipeline.run(spark, nulls, one, checks_df(spark), out, batch_id=2, run_timestamp=TS, broadcast_limit=-1)
    assert spark.read.parquet(out.quarantine_table).count() == 3
    assert [r.record_id for r in spark.read.parquet(out.passed_table).collect()] == ["x"]


def test_predicate_consistency_reports_disagreements(spark):
    from dqsieve.operators import checks
    from dqsieve.operators.rules import resolve_rules

    # A made-up catalog row whose predicate is stricter than its template.
    catalog = checks_df(spark, [(1, "small", "SELECT record_id FROM {table_name} WHERE {column_name} < 5",
                                 "{column_name} < 3"),
                                (2, "not_null", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL",
                                 "{column_name} IS NULL")])
    source = _source(spark, [("a", 1), ("b", 4), ("c", None), (None, 4)])
    view = checks.register_source(source)
    resolved, _ = resolve_rules(rules_df(spark, [(1, 1, "t", "v", 0, None, None, True),
                                                 (2, 2, "t", "v", 0, None, None, True)]), catalog, view)
    got = sorted((r.rule_id, r.record_id or "", r.in_template)
                 for r in checks.predicate_consistency(source, resolved).collect())
    assert got == [(1, "", True), (1, "b", True)]


def _kept(spark, outputs):
    return [sorted(map(str, spark.read.parquet(p).collect())) for p in (outputs.passed_table, outputs.quarantine_table)]


def test_the_template_decides_not_the_stored_condition(spark):
    """The catalog's condition is stricter here than its template; the run follows the template."""
    source = _source(spark, [("low", 2), ("mid", 4), ("high", 9)])
    catalog = spark.createDataFrame([(1, "c", "SELECT record_id FROM {table_name} WHERE {column_name} < 5;", "{column_name} < 3")],
                                    "check_id int, check_name string, query_template string, fail_predicate string")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    for checks in (catalog, catalog.drop("fail_predicate").withColumn("fail_predicate", F.lit(None).cast("string"))):
        result = pipeline.validate(spark, source, rules, checks)
        assert {r.record_id for r in result.hard_ids().collect()} == {"low", "mid"}
        assert result.rules[0].row_condition == "v < 5"


def test_streams_refuse_rules_that_they_cannot_apply(spark):
    from dqsieve.operators.rules import RuleError, resolve_rules
    from dqsieve.streaming.stream import stream_rules

    catalog = spark.createDataFrame([(1, "c", "SELECT max(record_id) AS record_id FROM {table_name} GROUP BY v", None)],
                                    "check_id int, check_name string, query_template string, fail_predicate string")
    resolved, _ = resolve_rules(rules_df(spark, [(7, 1, "t", "v", 1, None, None, True)]), catalog, "t")
    with pytest.raises(RuleError, match="7"):
        stream_rules(resolved)


def test_audit_time_is_stored_as_given(spark):
    source, rules, checks = golden(spark)
    log = pipeline.validate(spark, source, rules, checks, run_timestamp=TS).audit_log("q", "p")
    assert {str(r[0]) for r in log.selectExpr("cast(run_timestamp as string)").collect()} == {str(TS)}


def test_dedupe_keeps_the_latest_row_and_a_bad_rule_costs_no_copy(spark, monkeypatch):
    source = spark.createDataFrame([("a", None, "2026-01-01"), ("a", 1, "2026-01-02"), ("b", None, "2026-01-01")],
                                   "record_id string, v int, loaded_at string").selectExpr("record_id", "v", "cast(loaded_at as timestamp) loaded_at", "1.0D amount", "'NEW' status")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    result = pipeline.validate(spark, source, rules, checks_df(spark), dedupe=True)
    assert (result.total_rows, [r.record_id for r in result.hard_ids().collect()]) == (2, ["b"])
    assert result.passed_rows().count() == 1
    monkeypatch.setattr(pipeline, "materialize", lambda *a: pytest.fail("a copy was written"))
    with pytest.raises(Exception, match="cannot be bound"):
        pipeline.validate(spark, source, rules_df(spark, [(1, 1, "t", "v", 1, None, "[]", True)]), checks_df(spark), dedupe=True)


@pytest.mark.parametrize("null_value", [None, 1])
def test_routing_reads_the_source_once_if_hard_ids_are_few(spark, tmp_path, null_value):
    _source(spark, [("a", None), ("a", 2), ("b", 1), (None, null_value), (None, 3)]).write.parquet(f"{tmp_path}/source")
    source = spark.read.parquet(f"{tmp_path}/source")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    found = []
    for limit in (pipeline.BROADCAST_HARD_IDS_BELOW, -1):
        flagged = pipeline.validate(spark, source, rules, checks_df(spark), broadcast_limit=limit).flagged_rows()
        found.append(sorted(map(str, flagged.collect())))
        if limit > 0:
            # One relation is the source, the other one the failures.
            assert flagged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert found[0] == found[1] and len(found[0]) == 5
    assert sum("dqsieve_hard=True" in row for row in found[0]) == (4 if null_value is None else 2)
