"""Verdicts of rules from growing random draws of records, before a full run.

Most rules are far from their threshold, and a small share of the records
shows on which side.  Records are drawn by a hash of their id, so each distinct
id is equally likely to be drawn, and each is judged once.  After every draw a
sequential test settles the rules whose counts leave no doubt; rules still open
after half of the ids are judged on all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.operators import checks
from dqsieve.operators.rules import ResolvedRule

# Ids are dealt over so many slots by hash; a draw is a run of slots.
SLOTS = 4096
# Share of the ids seen at each look, and share of the allowed risk that the look may use.
LOOKS = ((1 / 64, 0.05), (1 / 16, 0.05), (1 / 4, 0.05), (1 / 2, 0.8))


def chance_of_more(total: int, marked: int, drawn: int, found: int) -> float:
    """Upper bound of the chance that ``drawn`` of ``total`` ids hold ``found`` or more of the ``marked`` ones.

    The hypergeometric term of ``found``, with the terms after it bounded by a geometric series.
    """
    if found * total <= drawn * marked:
        return 1.0
    if found > min(marked, drawn):
        return 0.0
    ratio = (marked - found) * (drawn - found) / ((found + 1) * (total - marked - drawn + found + 1))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = log_choose(marked, found) + log_choose(total - marked, drawn - found) - log_choose(total, drawn)
    return min(1.0, math.exp(min(first, 0.0)) / (1 - ratio)) if ratio < 1 else 1.0


def most_failures_allowed(total: int, threshold: float | None) -> int:
    """The largest number of failing ids with which a rule passes; -1 if it never does."""
    limit = 0.0 if threshold is None else threshold
    if math.isnan(limit) or limit >= 100:
        return total
    if limit < 0:
        return -1
    most = int(limit / 100 * total) + 1
    while most / total * 100.0 > limit:
        most -= 1
    return most


def settled(total: int, allowed: int, drawn: int, failed: int, risk: float) -> str | None:
    """PASS or FAIL if the other verdict would give such a draw with a chance of at most ``risk``, else None."""
    if allowed < 0 or allowed < total and chance_of_more(total, allowed, drawn, failed) <= risk:
        return "FAIL"
    if allowed >= total or chance_of_more(total, total - allowed - 1, drawn, drawn - failed) <= risk:
        return "PASS"
    return None


def early_verdicts(source: DataFrame, rules: list[ResolvedRule], view_name: str, key: str = "record_id",
                   risk: float = 1e-4, seed: int = 0) -> DataFrame:
    """``rule_id``, ``status`` and ``ids_judged`` of each rule; ``view_name`` as for ``checks.failures``.

    A status differs from that of a full run with a chance of at most ``risk``
    for each rule, over all looks together.  Checks across rows compare drawn
    records with all rows.  Another ``seed`` draws other records.
    """
    def slot(column: str):
        return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(SLOTS))

    ids = [0] * SLOTS
    for row in source.select(key).distinct().groupBy(slot(key).alias("slot")).count().collect():  # at most SLOTS rows
        ids[row["slot"]] = row["count"]
    total = sum(ids)
    allowed = {r.rule_id: most_failures_allowed(total, r.threshold) if total else 0 for r in rules}
    failed, verdicts, at, drawn = dict.fromkeys(allowed, 0), {}, 0, 0
    for share, risk_share in (*LOOKS, (1, 0)):
        open_rules, start = [r for r in rules if r.rule_id not in verdicts], at
        while at < SLOTS and drawn + ids[at] <= share * total:
            drawn, at = drawn + ids[at], at + 1
        if not open_rules or at == start:
            continue
        # The condition on the id reaches the scans below all checks that judge rows by themselves.
        found = checks.failures(source, open_rules, view_name, key).where((slot("record_id") >= start) & (slot("record_id") < at))
        for row in found.groupBy("rule_id").count().collect():  # one row for each rule
            failed[row["rule_id"]] += row["count"]
        for rule_id in [r.rule_id for r in open_rules]:
            if drawn == total:
                status = "FAIL" if failed[rule_id] > allowed[rule_id] else "PASS"
            else:
                status = settled(total, allowed[rule_id], drawn, failed[rule_id], risk * risk_share)
            if status:
                verdicts[rule_id] = status, drawn
    return source.sparkSession.createDataFrame([(k, *v) for k, v in verdicts.items()], "rule_id int, status string, ids_judged bigint")
