"""A run over a view of ``orders`` with defects planted by key, against known counts.

The view is built by the test from the orders table; the defects (NULL or
orphan customer keys, bad statuses, negative amounts, lower-case priorities,
non-numeric box counts, repeated rows) are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import STARTER_CHECKS, checks_df, rules_df

from dqsieve.plans import pipeline
from dqsieve.sources import tables

PLANTED = """
WITH base AS (
  SELECT o_orderkey AS record_id,
         CASE WHEN o_orderkey % 97 = 0 THEN NULL
              WHEN o_orderkey % 89 = 0 THEN o_custkey + 1000000
              ELSE o_custkey END AS cust_id,
         CASE WHEN o_orderkey % 53 = 0 THEN 'X' ELSE o_orderstatus END AS order_status,
         CASE WHEN o_orderkey % 41 = 0 THEN -o_totalprice ELSE o_totalprice END AS amount,
         CASE WHEN o_orderkey % 29 = 0 THEN lower(o_orderpriority) ELSE o_orderpriority END AS priority,
         CASE WHEN o_orderkey % 71 = 0 THEN 'n/a' ELSE CAST(o_orderkey % 9 AS STRING) END AS boxes,
         o_orderdate AS order_ts
  FROM orders)
SELECT * FROM base
UNION ALL
SELECT * FROM base WHERE record_id % 200 = 0
"""

RULES = [
    (1, 1, "orders", "cust_id", 1, None, None, True),
    (2, 2, "orders", "amount", 1, 5.0, '{"min": 0, "max": 500000}', True),
    (3, 3, "orders", "priority", 0, 1.0, '{"pattern": "^[1-5]-[A-Z ]+$"}', True),
    (4, 4, "orders", "order_status", 0, 2.0, "{\"allowed\": \"'F','O','P'\"}", True),
    (5, 5, "orders", "record_id", 0, 0.0, None, True),
    (6, 6, "orders", "cust_id", 1, 1.0, '{"ref_table": "customer", "ref_column": "c_custkey"}', True),
    (7, 7, "orders", "priority", 0, 25.0, '{"min_len": 5, "max_len": 8}', True),
    (8, 8, "orders", "boxes", 1, 1.0, '{"type": "INT"}', True),
    (9, 9, "orders", "order_ts", 0, 5.0, "{\"condition\": \"order_ts < DATE '2001-01-01'\"}", True),
    (10, 99, "orders", "amount", 1, 0.0, None, True),
    (11, 1, "orders", "priority", 1, 0.0, None, False),
]

# Expected scores at sf0.01: failed ids and status per rule.
SCORES_SF001 = {1: (155, "FAIL"), 2: (366, "PASS"), 3: (518, "FAIL"), 4: (284, "PASS"), 5: (75, "FAIL"),
                6: (167, "FAIL"), 7: (3020, "PASS"), 8: (212, "FAIL"), 9: (1308, "FAIL")}
# (source rows, total ids, passed ids, quarantined ids, passed rows, quarantined rows) per scale.
TOTALS = {
    "sf0.001": (1508, 1500, 1411, 89, 1418, 90),
    "sf0.01": (15075, 15000, 14118, 882, 14190, 885),
}


@pytest.mark.parametrize("sf", sorted(TOTALS))
def test_orders_run_matches_known_counts(spark, sf):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), sf)
    tables.register_tables(spark, folder, ["orders", "customer"])
    source = spark.sql(PLANTED)
    result = pipeline.validate(spark, source, rules_df(spark, RULES), checks_df(spark, STARTER_CHECKS),
                               batch_id=1, run_timestamp=dt.datetime(2026, 1, 1))
    assert result.skipped == [10]
    rows, total, passed_ids, quarantined_ids, passed_rows, quarantined_rows = TOTALS[sf]
    assert source.count() == rows
    assert result.total_rows == total
    assert (total - result.hard_count(), result.hard_count()) == (passed_ids, quarantined_ids)
    assert (result.passed_rows().count(), result.quarantined_rows().count()) == (passed_rows, quarantined_rows)
    if sf == "sf0.01":
        scores = {r.rule_id: (r.failed_rows, r.status)
                  for r in result.rule_counts().join(result.rule_verdicts(), "rule_id").collect()}
        assert scores == SCORES_SF001
