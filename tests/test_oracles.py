"""Queries compared with their DuckDB reference SQL over the test tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from dqsieve import jobs
from dqsieve.operators import checks, logs, reports, routing, rules
from dqsieve.sources import tables

TABLES = ["dq_rules", "dq_checks", "dq_source", "dq_accounts", "dq_countries", "dq_log"]

CASES = [
    ("failures_not_null", jobs.failures_not_null, checks.FAILURES_NOT_NULL_SQL),
    ("failures_range", jobs.failures_range, checks.FAILURES_RANGE_SQL),
    ("failures_pattern", jobs.failures_pattern, checks.FAILURES_PATTERN_SQL),
    ("failures_allowed_values", jobs.failures_allowed_values, checks.FAILURES_ALLOWED_VALUES_SQL),
    ("failures_unique", jobs.failures_unique, checks.FAILURES_UNIQUE_SQL),
    ("failures_referential", jobs.failures_referential, checks.FAILURES_REFERENTIAL_SQL),
    ("failures_length", jobs.failures_length, checks.FAILURES_LENGTH_SQL),
    ("failures_castable", jobs.failures_castable, checks.FAILURES_CASTABLE_SQL),
    ("failures_late_arrival", jobs.failures_late_arrival, checks.FAILURES_LATE_ARRIVAL_SQL),
    ("failures_duplicate_row", jobs.failures_duplicate_row, checks.FAILURES_DUPLICATE_ROW_SQL),
    ("active_rules", jobs.active_rules, rules.ACTIVE_RULES_SQL),
    ("check_catalog", jobs.check_catalog, rules.CHECK_CATALOG_SQL),
    ("check_catalog_conflicts", jobs.check_catalog_conflicts, rules.CHECK_CATALOG_CONFLICTS_SQL),
    ("skipped_rules", jobs.skipped_rules, rules.SKIPPED_RULES_SQL),
    ("rule_lookup", jobs.rule_lookup, rules.RULE_LOOKUP_SQL),
    ("population", jobs.population, routing.POPULATION_SQL),
    ("dedupe_by_key", jobs.dedupe_by_key, routing.DEDUPE_BY_KEY_SQL),
    ("load_staging_source", jobs.load_staging_source, tables.LOAD_STAGING_SOURCE_SQL),
    ("duplicate_ids", jobs.duplicate_ids, reports.DUPLICATE_IDS_SQL),
    ("column_profile", jobs.column_profile, reports.COLUMN_PROFILE_SQL),
    ("latest_rule_status", jobs.latest_rule_status, logs.LATEST_RULE_STATUS_SQL),
    ("rule_failure_trend", jobs.rule_failure_trend, logs.RULE_FAILURE_TREND_SQL),
    ("log_duplicate_appends", jobs.log_duplicate_appends, logs.LOG_DUPLICATE_APPENDS_SQL),
    ("log_anomalies", jobs.log_anomalies, logs.LOG_ANOMALIES_SQL),
    ("batch_history", jobs.batch_history, logs.BATCH_HISTORY_SQL),
    ("fail_streaks", jobs.fail_streaks, logs.FAIL_STREAKS_SQL),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf_mid, name, query, sql):
    got = query(spark, sf_mid)
    want = duck(sf_mid).execute(sql)
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    assert _rows(got.collect()) == _rows(want.fetchall())
