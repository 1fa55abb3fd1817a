"""Reports and id sets checked against brute-force Python over small rows.

The rows are made up for the test: NULL ids, a repeated id whose rows fail
different rules, a hot account, a NULL account and an unknown account.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from dqsieve.operators import reports, routing

SOURCE = [
    ("a", 1, "crm", dt.datetime(2026, 1, 1, 1)),
    ("a", 1, "crm", dt.datetime(2026, 1, 2, 1)),
    ("b", 1, "web", dt.datetime(2026, 1, 1, 2)),
    ("c", 2, "web", dt.datetime(2026, 1, 2, 3)),
    ("d", None, "CRM", dt.datetime(2026, 1, 2, 4)),
    (None, 1, "crm", dt.datetime(2026, 1, 1, 5)),
    (None, 9, "web ", dt.datetime(2026, 1, 3, 6)),
    ("e", 1, "crm", dt.datetime(2026, 1, 3, 7)),
]
SOURCE_SCHEMA = "record_id string, account_id bigint, source_system string, loaded_at timestamp_ntz"
# (rule_id, criticality, record_id)
FAILURES = [(1, 1, "a"), (2, 0, "a"), (2, 0, "b"), (3, 2, "c"), (1, 1, None), (3, 2, None), (4, 1, "d"),
            (2, 0, "d"), (4, 1, "a")]
FAILURE_SCHEMA = "rule_id int, criticality int, record_id string"


@pytest.fixture()
def frames(spark):
    source = spark.createDataFrame(SOURCE, SOURCE_SCHEMA)
    failures = spark.createDataFrame(FAILURES, FAILURE_SCHEMA)
    accounts = spark.createDataFrame([(1,), (2,)], "account_id bigint")
    return source, failures, accounts


def _hard():
    return {r for _, c, r in FAILURES if c == 1}


def test_summary_and_id_sets(frames):
    source, failures, _ = frames
    ids = {r[0] for r in SOURCE}
    hard = _hard()
    s = reports.summary(source, failures, 5).first()
    assert (s.batch_id, s.passed, s.quarantined) == (5, len(ids - hard), len(hard & ids))
    failed = {(r.record_id, r.is_hard) for r in routing.failed_ids(failures).collect()}
    assert failed == {(i, i in hard) for _, _, i in FAILURES}
    soft_only = {r.record_id for r in routing.soft_only_ids(failures).collect()}
    assert soft_only == {i for _, _, i in FAILURES} - hard
    clean = {r.record_id for r in routing.clean_ids(source, failures).collect()}
    assert clean == ids - {i for _, _, i in FAILURES}
    passed = {r.record_id for r in routing.passed_ids(source, failures).collect()}
    assert passed == ids - hard


def test_record_classes(frames):
    source, failures, _ = frames
    got = {r.record_id: (r["class"], r.route, r.rows) for r in routing.record_classes(source, failures).collect()}
    hard = _hard()
    failing = {i for _, _, i in FAILURES}
    for rid in {r[0] for r in SOURCE}:
        rows = sum(1 for r in SOURCE if r[0] == rid)
        cls = "hard" if rid in hard else "soft" if rid in failing else "clean"
        assert got[rid] == (cls, "quarantined" if cls == "hard" else "passed", rows)


def test_quarantine_with_reasons(frames):
    source, failures, _ = frames
    got = sorted(((r.record_id or "", r.hard_rule_ids) for r in
                  reports.quarantine_with_reasons(source, failures).collect()))
    want = sorted((r[0] or "", sorted({rid for rid, c, i in FAILURES if c == 1 and i == r[0]}))
                  for r in SOURCE if r[0] in _hard())
    assert got == want


def test_record_failure_reasons(frames):
    _, failures, _ = frames
    got = {r.record_id: (r.rule_ids, r.hard_rules, r.soft_rules)
           for r in reports.record_failure_reasons(failures).collect()}
    for rid in {i for _, _, i in FAILURES}:
        rules = sorted({r for r, _, i in FAILURES if i == rid})
        hard = sum(1 for r, c, i in FAILURES if i == rid and c == 1)
        assert got[rid] == (rules, hard, len(rules) - hard)


def test_failures_by_account(frames):
    source, failures, accounts = frames
    got = {r.account_id: (r.known, r.rows, r.ids, r.quarantined_ids, r.quarantine_rate)
           for r in reports.failures_by_account(source, failures, accounts).collect()}
    hard = _hard()
    for acct in {r[1] for r in SOURCE}:
        rows = [r for r in SOURCE if r[1] == acct]
        ids = {r[0] for r in rows}
        q = len(ids & hard)
        known = None if acct is None else acct in (1, 2)
        assert got[acct] == (known, len(rows), len(ids), q, q / len(ids))


def test_quarantine_by_source_system(frames):
    source, failures, _ = frames
    got = {r.source_system: (r.rows, r.passed_rows, r.quarantined_rows)
           for r in reports.quarantine_by_source_system(source, failures).collect()}
    for system in {r[2] for r in SOURCE}:
        rows = [r for r in SOURCE if r[2] == system]
        q = sum(1 for r in rows if r[0] in _hard())
        assert got[system] == (len(rows), len(rows) - q, q)


def test_failure_rate_by_load_day(frames):
    source, failures, _ = frames
    rule_ids = [1, 2, 3, 4, 5]
    got = {(r.rule_id, r.load_date): (r.ids, r.failed_ids, r.fail_pct)
           for r in reports.failure_rate_by_load_day(source, failures, rule_ids).collect()}
    days = {r[3].date() for r in SOURCE}
    assert len(got) == len(days) * len(rule_ids)
    for rule, day in itertools.product(rule_ids, days):
        ids = {r[0] for r in SOURCE if r[3].date() == day}
        failed = ids & {i for rid, _, i in FAILURES if rid == rule}
        assert got[(rule, day)] == (len(ids), len(failed), len(failed) / len(ids) * 100)


def test_rule_overlap(frames):
    _, failures, _ = frames
    got = {(r.rule_a, r.rule_b): (r.both, r.jaccard) for r in reports.rule_overlap(failures).collect()}
    sets = {}
    for rid, _, i in FAILURES:
        sets.setdefault(rid, set()).add(i)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both:
            want[(a, b)] = (both, both / len(sets[a] | sets[b]))
    assert got == want


def test_approximations_are_within_bounds(spark, sf_mid):
    from dqsieve.sources import tables

    source = tables.read_named(spark, sf_mid, "dq_source")
    exact = routing.population(source).first()
    approx = reports.approx_population(source).first()
    assert abs(approx.approx_ids - exact.total_rows) <= 0.05 * exact.total_rows
    assert abs(approx.approx_rows - exact.source_rows) <= 0.05 * exact.source_rows
    profile = {r.column_name: r for r in reports.column_profile(source).collect()}
    for r in reports.approx_column_profile(source).collect():
        want = profile[r.column_name]
        assert r.nulls == want.nulls
        bound = 1 if want.distinct_values < 20 else 0.05 * want.distinct_values
        assert abs(r.approx_distinct - want.distinct_values) <= bound, r.column_name
    amounts = sorted(x.amount for x in source.where("amount IS NOT NULL").select("amount").collect())
    n = len(amounts)
    for q in reports.approx_quantiles(source, "amount").collect():
        assert q.value in set(amounts)
        lo = amounts.index(q.value) + 1
        hi = n - amounts[::-1].index(q.value)
        assert lo - 0.01 * n - 1 <= q.p * n <= hi + 0.01 * n + 1


def test_target_column_skew(spark):
    from dqsieve.operators.rules import ResolvedRule

    # Made-up rows: account 1 is hot, one NULL account, one rule on a missing column.
    rows = [("a", 1), ("b", 1), ("c", 1), ("d", 2), ("e", None), ("f", 3)]
    source = spark.createDataFrame(rows, "record_id string, account_id bigint")

    def rule(rid, column):
        return ResolvedRule(rid, 1, "not_null", "t", column, 1, None, None, "", "", None)

    got = {r.column_name: r for r in reports.target_column_skew(
        source, [rule(1, "account_id"), rule(2, "account_id"), rule(3, "record_id"), rule(4, "nope")],
        hot_share=0.5).collect()}
    assert set(got) == {"account_id", "record_id"}
    acct = got["account_id"]
    assert (acct.rules, acct.top_value, acct.top_rows, acct.rows, acct.hot) == (2, "1", 3, 5, True)
    assert acct.top_share == 3 / 5
    rec = got["record_id"]
    assert (rec.rules, rec.top_rows, rec.rows, rec.hot) == (1, 1, 6, False)


def test_rule_drift_against_brute_force(spark):
    from dqsieve.operators import logs

    # Made-up counts and log rows; rule 2 has a NULL target column, rule 3 no history.
    counts = spark.createDataFrame(
        [(1, 1, "t", "a", 1, 100, 10), (2, 2, "t", None, 0, 100, 1), (3, 3, "t", "c", 1, 100, 50)],
        "rule_id int, check_id int, target_table string, target_column string, criticality int, "
        "total_rows bigint, failed_rows bigint")
    log = spark.createDataFrame(
        [(1, 10, 1, "t", "a", 1, 200, 10, "FAIL"), (2, 10, 1, "t", "a", 1, 200, 10, "FAIL"),
         (3, 11, 1, "t", "a", 1, 100, 4, "PASS"), (4, 12, 2, "t", None, 0, 50, 1, "PASS"),
         (5, 13, 2, "t", "None", 0, 50, 50, "FAIL"), (6, 14, 1, "t", "a", 1, 0, 0, "PASS")],
        "log_id bigint, batch_id bigint, check_id int, target_table string, target_column string, "
        "criticality int, total_rows bigint, failed_rows bigint, status string")
    got = {r.rule_id: r for r in logs.rule_drift(counts, log).collect()}
    assert (got[1].logged_runs, got[1].logged_avg_pct, got[1].logged_max_pct) == (2, 4.5, 5.0)
    assert got[1].fail_pct == 10.0 and got[1].drifted
    assert (got[2].logged_runs, got[2].logged_max_pct, got[2].drifted) == (1, 2.0, False)
    assert (got[3].logged_runs, got[3].logged_max_pct, got[3].drifted) == (0, None, True)


def test_template_placeholders(spark):
    from dqsieve.operators import rules

    catalog = spark.createDataFrame([
        (1, "a", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", None),
        (1, "a", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", None),
        (3, "p", "SELECT record_id FROM {table_name} WHERE NOT regexp_like({column_name}, '^[0-9]{5}\\\\p{L}{6,16}{pattern}$')", None),
        (12, "b", "SELECT record_id FROM {table_name} WHERE {column_name} = ''", None),
        (12, "b", "SELECT record_id FROM {table_name} WHERE trim({column_name}) = '' AND {Extra_1} > 0", None),
    ], "check_id int, check_name string, query_template string, fail_predicate string")
    got = {(r.check_id, r.placeholder): r.uses for r in rules.template_placeholders(catalog).collect()}
    assert got == {(1, "table_name"): 1, (1, "column_name"): 1,
                   (3, "table_name"): 1, (3, "column_name"): 1, (3, "pattern"): 1,
                   (12, "table_name"): 2, (12, "column_name"): 2, (12, "Extra_1"): 1}


def test_failures_by_criticality(frames):
    _, failures, _ = frames
    got = sorted(((r.record_id or "", r.severity) for r in routing.failures_by_criticality(failures).collect()))
    want = sorted({(i or "", "hard" if c == 1 else "soft") for _, c, i in FAILURES})
    assert got == want
