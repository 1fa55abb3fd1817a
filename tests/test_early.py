"""Early verdicts against exact ones, and the sequential test's rate of errors."""

from __future__ import annotations

import numpy as np
from helpers import checks_df, rules_df

from dqsieve.operators import early
from dqsieve.operators.rules import resolve_rules


def test_wrong_verdicts_stay_under_the_stated_rate():
    rng, total, risk, wrong, open_far = np.random.default_rng(5), 20_000, 0.05, 0, 0
    for trial in range(4000):
        threshold = float(rng.choice([0.5, 2, 10, 40]))
        allowed = early.most_failures_allowed(total, threshold)
        # Half of the made-up rules lie next to their threshold, where errors are likeliest.
        bad = allowed + trial % 2 if trial % 4 < 2 else int(total * min(1, threshold / 100 + 0.03))
        drawn = failed = 0
        status = None
        for share, risk_share in early.LOOKS:
            more = int(share * total) - drawn
            failed += int(rng.hypergeometric(bad - failed, total - drawn - bad + failed, more))
            drawn += more
            status = early.settled(total, allowed, drawn, failed, risk * risk_share)
            if status:
                break
        wrong += status is not None and (status == "FAIL") != (bad > allowed)
        open_far += status is None and trial % 4 >= 2
    assert wrong <= risk * 4000
    assert open_far == 0


def test_most_failures_allowed():
    for total in (1, 7, 300, 9999):
        for threshold in (None, 0.0, 0.1, 7.0, 29.0, 33.3, 99.9):
            exact = max(k for k in range(total + 1) if k / total * 100.0 <= (threshold or 0.0))
            assert early.most_failures_allowed(total, threshold) == exact
    assert early.most_failures_allowed(10, 100.0) == 10 and early.most_failures_allowed(10, -1.0) == -1


def test_chance_bound_is_above_the_exact_tail():
    from math import comb
    for marked, drawn in ((5, 20), (20, 30), (35, 10)):
        for found in range(drawn + 1):
            exact = sum(comb(marked, k) * comb(40 - marked, drawn - k) for k in range(found, drawn + 1)) / comb(40, drawn)
            assert early.chance_of_more(40, marked, drawn, found) >= exact - 1e-12


def test_verdicts_equal_a_full_count(spark):
    # Made-up rows: repeated ids, one null id, values that a few or many rules reject.
    source = spark.range(24_000).selectExpr(
        "if(id = 5, null, 'r' || id % 12000) record_id", "if(id % 12000 % 10 = 0, null, id) v", "id % 12000 w", "int(id % 12000 % 3) one")
    source.createOrReplaceTempView("early_source")
    rules = rules_df(spark, [
        (1, 1, "t", "v", 1, 5.0, None, True), (2, 1, "t", "v", 1, 15.0, None, True), (3, 1, "t", "w", 1, None, None, True),
        (4, 5, "t", "w", 1, 50.0, None, True), (5, 2, "t", "one", 1, 33.0, '{"min": 1, "max": 9}', True), (6, 1, "t", "v", 1, 100.0, None, True)])
    resolved, _ = resolve_rules(rules, checks_df(spark), "early_source")
    found = {r.rule_id: (r.status, r.ids_judged) for r in early.early_verdicts(source, resolved, "early_source").collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "FAIL", 2: "PASS", 3: "PASS", 4: "FAIL", 5: "FAIL", 6: "PASS"}
    # Every rule at least two points from its threshold needs at most half of the 12,001 ids; one on it needs all.
    assert all(found[k][1] <= 6000 for k in (1, 2, 4, 6)) and found[3][1] == 12_001
    assert early.early_verdicts(source.limit(0), [], "early_source").count() == 0
