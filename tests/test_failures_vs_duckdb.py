"""Every rule's failing ids, and the routing, checked against DuckDB.

DuckDB runs each rule's bound SQL as written, with two dialect changes:
``regexp_like`` is spelled ``regexp_matches``, and ``try_cast(x AS INT)`` is
replaced by an explicit rule for integer text (DuckDB rounds '3.5' and reads
'1e3', which Spark's conversion rejects).
"""

from __future__ import annotations

import re

import pytest
from test_oracles import duck

from dqsieve import jobs
from dqsieve.operators import checks, routing

_TRY_CAST_INT = re.compile(r"try_cast\((\w+) AS INT\) IS NULL")


def duckdb_sql(sql: str) -> str:
    sql = sql.replace("regexp_like(", "regexp_matches(")
    return _TRY_CAST_INT.sub(
        lambda m: (f"NOT coalesce(regexp_full_match({m[1]}, '\\s*[+-]?[0-9]+\\s*') AND "
                   f"try_cast(trim({m[1]}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)"), sql)


@pytest.fixture(scope="module")
def run(spark, sf_mid):
    t = jobs.Tables(spark, sf_mid)
    resolved = t.resolved()
    failures = checks.failures(t.source, resolved, jobs.SOURCE).collect()
    return t, resolved, failures


def test_each_rule_matches_its_sql_in_duckdb(run, sf_mid):
    t, resolved, failures = run
    con = duck(sf_mid)
    got: dict[int, set] = {}
    for f in failures:
        got.setdefault(f.rule_id, set()).add(f.record_id)
    for rule in resolved:
        want = {r[0] for r in con.execute(duckdb_sql(rule.sql)).fetchall()}
        assert got.get(rule.rule_id, set()) == want, f"rule {rule.rule_id} ({rule.check_name})"


def test_criticality_is_copied_from_the_rule(run):
    _, resolved, failures = run
    crit = {r.rule_id: r.criticality for r in resolved}
    assert all(f.criticality == crit[f.rule_id] for f in failures)


def test_routing_partitions_the_source(spark, run, sf_mid):
    t, resolved, _ = run
    f = checks.failures(t.source, resolved, jobs.SOURCE)
    passed = routing.passed_rows(t.source, f)
    quarantined = routing.quarantined_rows(t.source, f)
    assert passed.columns == t.source.columns == quarantined.columns
    assert passed.count() + quarantined.count() == t.source.count()
    both = passed.select("record_id").intersect(quarantined.select("record_id"))
    assert both.count() == 0
    con = duck(sf_mid)
    hard = set()
    for rule in resolved:
        if rule.criticality == 1:
            hard |= {r[0] for r in con.execute(duckdb_sql(rule.sql)).fetchall()}
    source_ids = [r[0] for r in con.execute("SELECT record_id FROM dq_source").fetchall()]
    want_q = sum(1 for i in source_ids if i in hard)
    assert quarantined.count() == want_q
    summary = jobs.run_summary(spark, sf_mid).first()
    distinct_ids = set(source_ids)
    assert summary.quarantined == len(hard & distinct_ids)
    assert summary.passed == len(distinct_ids - hard)


def test_set_based_forms_match_window_templates(spark, run):
    t, resolved, _ = run
    windowed = [r for r in resolved if r.template in checks.ROW_KEYS]
    assert windowed
    fast = checks.failures(t.source, windowed, jobs.SOURCE).collect()
    slow = checks.failures(t.source, windowed, jobs.SOURCE, use_set_forms=False).collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, slow))
