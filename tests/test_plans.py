"""Physical-plan properties a run relies on at scale."""

from __future__ import annotations

from helpers import checks_df, rules_df

from dqsieve import jobs
from dqsieve.operators import checks, routing
from dqsieve.operators.rules import resolve_rules


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_predicates_share_one_scan_and_prune_columns(spark, sf_mid):
    t = jobs.Tables(spark, sf_mid)
    rules = [r for r in t.resolved() if r.predicate is not None]
    assert len(rules) > 10
    plan = _plan(checks.predicate_failures(t.source, {r.rule_id: r.row_condition for r in rules}))
    assert plan.count("FileScan parquet") == 1
    assert "tags" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_failures_plan_has_no_python_and_no_window(spark, sf_mid):
    t = jobs.Tables(spark, sf_mid)
    plan = _plan(checks.failures(t.source, t.resolved(), jobs.SOURCE))
    assert "EvalPython" not in plan
    assert "Window " not in plan and "Window(" not in plan


def test_routing_joins_are_not_forced_to_broadcast(spark, sf_mid):
    t = jobs.Tables(spark, sf_mid)
    f = checks.failures(t.source, t.resolved(), jobs.SOURCE)
    logical = routing.quarantined_rows(t.source, f)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf_mid):
    t = jobs.Tables(spark, sf_mid)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(routing.dedupe_by_key(t.source))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_filter_on_load_window_reaches_the_scan(spark, sf_mid):
    import datetime as dt

    from dqsieve.plans import pipeline

    t = jobs.Tables(spark, sf_mid)
    window = pipeline.loaded_between(t.source, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in _plan(window)


def test_hard_ids_broadcast_only_under_the_measured_limit(spark):
    import datetime as dt

    from helpers import checks_df, rules_df

    from dqsieve.plans import pipeline

    source = spark.createDataFrame([(f"id{i}", None if i % 3 else i) for i in range(60)],
                                   "record_id string, v int")
    rules = rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)])
    ts = dt.datetime(2026, 1, 1)
    small = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=ts)
    assert small.hard_count() == 40 and small.hard_key_bytes > 0
    assert "broadcast" in small.quarantined_rows()._jdf.queryExecution().logical().toString().lower()
    tight = pipeline.validate(spark, source, rules, checks_df(spark), batch_id=1, run_timestamp=ts,
                              broadcast_limit=10)
    assert "broadcast" not in tight.quarantined_rows()._jdf.queryExecution().logical().toString().lower()
    assert small.quarantined_rows().count() == tight.quarantined_rows().count() == 40
    assert small.passed_rows().count() == tight.passed_rows().count() == 20


def test_shuffle_partitions_are_sized_from_the_source(spark, sf_mid):
    from dqsieve.session import sized_shuffles
    from dqsieve.sources import tables

    source = tables.read_named(spark, sf_mid, "dq_source")
    setting = "spark.sql.shuffle.partitions"
    before = int(spark.conf.get(setting))
    with sized_shuffles(source, target_bytes=1024):
        whole_rows = int(spark.conf.get(setting))
    with sized_shuffles(source.select("record_id"), target_bytes=1024):
        ids = int(spark.conf.get(setting))
    assert whole_rows > ids > before == int(spark.conf.get(setting))
    with sized_shuffles(source, target_bytes=1 << 40):
        assert int(spark.conf.get(setting)) == before


def test_only_repeated_ids_have_their_rows_compared(spark, sf_mid):
    from dqsieve import jobs

    plan = jobs.duplicate_ids(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    # The stored ids are small enough to broadcast: rows of other ids are dropped before any shuffle.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bucketed_source_is_not_shuffled_by_routing(spark, tmp_path):
    import datetime as dt

    from helpers import checks_df, rules_df

    from dqsieve.plans import pipeline

    # Made-up rows with NULL ids, bucketed by the record id.
    rows = [(f"id{i}", None if i % 3 else i) for i in range(300)] + [(None, None), (None, 1)]
    spark.createDataFrame(rows, "record_id string, v int").write.bucketBy(8, "record_id") \
        .option("path", str(tmp_path / "b")).saveAsTable("bucketed_staging")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = pipeline.validate(spark, spark.table("bucketed_staging"),
                                   rules_df(spark, [(1, 1, "t", "v", 1, None, None, True)]), checks_df(spark),
                                   batch_id=1, run_timestamp=dt.datetime(2026, 1, 1), broadcast_limit=0)
        plan = _plan(result.quarantined_rows())
        join_side = plan.split("SortMergeJoin")[1].split("+- *")[0]
        assert "Bucketed: true" in plan and "Exchange" not in join_side
        assert result.quarantined_rows().count() == 202 and result.passed_rows().count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sql("DROP TABLE IF EXISTS bucketed_staging")


def test_cross_row_rules_share_their_shuffles(spark):
    """However many rules there are; results equal the templates', with NULLs, signed zeros, NaN and nested values."""
    nan = float("nan")
    rows = [("a", 1, 0.0, ["x", "y"], None), ("b", 1, -0.0, ["x, y"], None), ("c", None, nan, ["x", "y"], "k"),
            ("d", None, nan, None, "k "), (None, 2, 1.5, None, "k"), ("e", 3, None, [], None), ("e", 3, None, [], None)]
    source = spark.createDataFrame(rows, "record_id string, n int, x double, tags array<string>, t string")
    catalog = checks_df(spark, [(1, "unique", checks.UNIQUE_TEMPLATE, None), (2, "duplicate", checks.DUPLICATE_ROW_TEMPLATE, None)])
    wanted = [(1, "n", None), (1, "x", None), (1, "tags", None), (1, "t", None), (1, "n + 1", None), (2, None, "n, x"),
              (2, None, "x, tags"), (2, None, "t"), (2, None, "record_id, n, x, tags, t")]
    rules = [(i, check, "t", column, 1, None, columns and f'{{"columns": "{columns}"}}', True)
             for i, (check, column, columns) in enumerate(wanted)]
    source.createOrReplaceTempView("cross_row_source")

    def found(rules, **options):
        resolved, _ = resolve_rules(rules_df(spark, rules), catalog, "cross_row_source")
        return checks.failures(source, resolved, "cross_row_source", **options)

    together, windows = found(rules), found(rules, use_set_forms=False)
    assert sorted(map(str, together.collect())) == sorted(map(str, windows.collect()))
    assert {r.rule_id for r in together.collect()} == set(range(len(rules)))
    shuffles = [_plan(found(some)).count("Exchange hashpartitioning") for some in (rules, rules[:2], rules[5:7])]
    assert len(set(shuffles)) == 1, shuffles
