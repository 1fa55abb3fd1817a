"""Analytics over the audit log of past runs.

The log has no rule id, so a rule is identified by its *signature*
``(check_id, target_table, target_column, criticality)``; NULL equals NULL in
grouping, and the text ``'None'`` left by an older writer is a different
value.  A retried append repeats a batch's rows under new ``log_id``s, so an
*entry* is a distinct combination of every column except ``log_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNATURE = ["check_id", "target_table", "target_column", "criticality"]


def entries(log: DataFrame) -> DataFrame:
    """Distinct log rows ignoring ``log_id``, with how many copies each has."""
    cols = [c for c in log.columns if c != "log_id"]
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _pct(failed: F.Column, total: F.Column) -> F.Column:
    return failed.cast("double") / total.cast("double") * F.lit(100.0)


def latest_rule_status(log: DataFrame) -> DataFrame:
    """Per signature: time and status of its latest run, and its number of batches.

    ``max(struct(run_timestamp, is_fail))`` picks the latest time and, at that
    time, FAIL over PASS, in one partial aggregate.
    """
    last = F.max(F.struct(F.col("run_timestamp"), (F.col("status") == "FAIL").alias("fail")))
    out = log.groupBy(*SIGNATURE).agg(last.alias("last"), F.count_distinct("batch_id").alias("runs"))
    return out.select(
        *SIGNATURE, F.col("last.run_timestamp").alias("last_run"),
        F.when(F.col("last.fail"), F.lit("FAIL")).otherwise(F.lit("PASS")).alias("last_status"),
        F.col("runs").cast("bigint"))


def rule_failure_trend(log: DataFrame) -> DataFrame:
    """Per signature and run date: batches, mean and largest failure percent, fails."""
    e = entries(log).withColumn("run_date", F.to_date("run_timestamp"))
    pct = F.when(F.col("total_rows") != 0, _pct(F.col("failed_rows"), F.col("total_rows")))
    return e.groupBy(*SIGNATURE, "run_date").agg(
        F.count_distinct("batch_id").cast("bigint").alias("batches"),
        F.avg(pct).alias("avg_fail_pct"),
        F.max(pct).alias("max_fail_pct"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("fails"))


def _per_batch(log: DataFrame) -> DataFrame:
    e = entries(log)
    return e.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.min("run_timestamp").alias("run_timestamp"),
        F.max("total_rows").cast("bigint").alias("total_rows"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failed_rules"),
        F.count_if((F.col("criticality") == 1) & (F.col("failed_rows") > 0)).cast("bigint")
        .alias("hard_rules_with_failures"))


def log_duplicate_appends(log: DataFrame) -> DataFrame:
    """Batches with more log rows than distinct entries."""
    b = _per_batch(log)
    return b.where(F.col("rows") > F.col("entries")).select(
        "batch_id", "rows", "entries", (F.col("rows") - F.col("entries")).alias("extra"))


def batch_history(log: DataFrame) -> DataFrame:
    """One line per batch: start, population, rules logged, failed and hard-failed."""
    b = _per_batch(log)
    return b.select("batch_id", "run_timestamp", "total_rows", F.col("entries").alias("rules"),
                    "failed_rules", "hard_rules_with_failures",
                    (F.col("rows") > F.col("entries")).alias("duplicated"))


def log_anomalies(log: DataFrame) -> DataFrame:
    """(log_id, batch_id, anomaly) for each rule of the log's arithmetic a row breaks."""
    pct = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(_pct(F.col("failed_rows"), F.col("total_rows")))
    should_fail = pct > F.coalesce(F.col("threshold"), F.lit(0.0))
    is_fail = F.col("status") == "FAIL"
    checks = [
        ("negative_passed", F.col("passed_rows") < 0),
        ("count_mismatch", (F.col("passed_rows") + F.col("failed_rows")) != F.col("total_rows")),
        ("status_mismatch", ~is_fail.eqNullSafe(should_fail)),
        ("none_text", F.coalesce(F.col("target_table") == "None", F.lit(False))
         | F.coalesce(F.col("target_column") == "None", F.lit(False))),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in checks]))
    return log.select("log_id", "batch_id", F.explode(flags).alias("anomaly"))


# Summary of a run of batches for streak counting: length, failing batches at
# the start and at the end, longest failing stretch inside.  Two summaries
# combine associatively, so chunks can be summarised in parallel and merged in
# order.
_COMBINE = (
    "aggregate(chunks, named_struct('n', 0L, 'head', 0L, 'tail', 0L, 'best', 0L), "
    "(acc, c) -> named_struct("
    "'n', acc.n + c.n, "
    "'head', IF(acc.head = acc.n, acc.n + c.head, acc.head), "
    "'tail', IF(c.tail = c.n, acc.tail + c.n, c.tail), "
    "'best', greatest(acc.best, c.best, acc.tail + c.head)))")


def fail_streaks(log: DataFrame) -> DataFrame:
    """Per signature: batches, longest and current run of consecutive failing batches.

    Batches are ordered by (run_timestamp, batch_id).  The history of a
    signature is cut into day chunks, each summarised with a window over that
    day only: a running count of passing batches splits the day into groups
    made of one passing batch and the failing batches after it (the first
    group holds the leading failures).  The per-day summaries (one per day,
    bounded by the calendar, not by the data) are then folded in order with an
    associative merge.  No step joins on the signature, whose columns may be
    NULL.
    """
    per_batch = log.groupBy(*SIGNATURE, "batch_id").agg(
        F.min("run_timestamp").alias("ts"),
        F.max((F.col("status") == "FAIL").cast("int")).alias("fail"))
    part = [*SIGNATURE, "day"]
    chunk = per_batch.withColumn("day", F.to_date("ts"))
    order = Window.partitionBy(*part).orderBy("ts", "batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = chunk.withColumn("passes", F.sum(1 - F.col("fail")).over(order))
    groups = ranked.groupBy(*part, "passes").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fail").alias("fails"))
    days = groups.groupBy(*part).agg(
        F.sum("rows").cast("bigint").alias("n"),
        F.coalesce(F.max(F.when(F.col("passes") == 0, F.col("fails"))), F.lit(0)).cast("bigint").alias("head"),
        F.max_by("fails", "passes").cast("bigint").alias("tail"),
        F.max("fails").cast("bigint").alias("best"))
    folded = days.groupBy(*SIGNATURE).agg(
        F.array_sort(F.collect_list(F.struct("day", "n", "head", "tail", "best"))).alias("chunks"))
    total = F.expr(_COMBINE)
    return folded.select(*SIGNATURE, total.alias("t")).select(
        *SIGNATURE, F.col("t.n").alias("batches"), F.col("t.best").alias("longest_streak"),
        F.col("t.tail").alias("current_streak"))


# Reference SQL (DuckDB dialect, tables registered under their names) stating
# the same results; the test suite compares each query with it.
_ENTRY_COLUMNS = ("batch_id, check_id, target_table, target_column, total_rows, passed_rows, failed_rows, "
                  "threshold, status, criticality, run_timestamp, execution_time, quarantine_table, passed_table")
_SIG = "check_id, target_table, target_column, criticality"

LATEST_RULE_STATUS_SQL = f"""
WITH t AS (SELECT *, max(run_timestamp) OVER (PARTITION BY {_SIG}) AS m FROM dq_log)
SELECT {_SIG}, max(run_timestamp) AS last_run,
       CASE WHEN bool_or(status = 'FAIL' AND run_timestamp = m) THEN 'FAIL' ELSE 'PASS' END AS last_status,
       count(DISTINCT batch_id) AS runs
FROM t GROUP BY {_SIG}
"""

RULE_FAILURE_TREND_SQL = f"""
WITH e AS (SELECT DISTINCT {_ENTRY_COLUMNS} FROM dq_log)
SELECT {_SIG}, CAST(run_timestamp AS DATE) AS run_date,
       count(DISTINCT batch_id) AS batches,
       avg(CASE WHEN total_rows <> 0 THEN CAST(failed_rows AS DOUBLE) / total_rows * 100 END) AS avg_fail_pct,
       max(CASE WHEN total_rows <> 0 THEN CAST(failed_rows AS DOUBLE) / total_rows * 100 END) AS max_fail_pct,
       count(*) FILTER (WHERE status = 'FAIL') AS fails
FROM e GROUP BY {_SIG}, CAST(run_timestamp AS DATE)
"""

LOG_DUPLICATE_APPENDS_SQL = f"""
WITH e AS (SELECT batch_id, count(*) AS c FROM dq_log GROUP BY {_ENTRY_COLUMNS})
SELECT batch_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS entries, CAST(sum(c) - count(*) AS BIGINT) AS extra
FROM e GROUP BY batch_id HAVING sum(c) > count(*)
"""

LOG_ANOMALIES_SQL = """
SELECT log_id, batch_id, 'negative_passed' AS anomaly FROM dq_log WHERE passed_rows < 0
UNION ALL
SELECT log_id, batch_id, 'count_mismatch' FROM dq_log WHERE passed_rows + failed_rows <> total_rows
UNION ALL
SELECT log_id, batch_id, 'status_mismatch' FROM dq_log
WHERE (status = 'FAIL') <> ((CASE WHEN total_rows = 0 THEN 0.0
                                  ELSE CAST(failed_rows AS DOUBLE) / total_rows * 100 END) > coalesce(threshold, 0.0))
UNION ALL
SELECT log_id, batch_id, 'none_text' FROM dq_log WHERE target_table = 'None' OR target_column = 'None'
"""

BATCH_HISTORY_SQL = f"""
WITH e AS (SELECT {_ENTRY_COLUMNS}, count(*) AS c FROM dq_log GROUP BY {_ENTRY_COLUMNS})
SELECT batch_id, min(run_timestamp) AS run_timestamp, max(total_rows) AS total_rows, count(*) AS rules,
       count(*) FILTER (WHERE status = 'FAIL') AS failed_rules,
       count(*) FILTER (WHERE criticality = 1 AND failed_rows > 0) AS hard_rules_with_failures,
       sum(c) > count(*) AS duplicated
FROM e GROUP BY batch_id
"""

FAIL_STREAKS_SQL = f"""
WITH b AS (
  SELECT {_SIG}, batch_id, min(run_timestamp) AS ts, max(CASE WHEN status = 'FAIL' THEN 1 ELSE 0 END) AS fail
  FROM dq_log GROUP BY {_SIG}, batch_id),
o AS (
  SELECT *, row_number() OVER w AS rn,
         sum(1 - fail) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp,
         count(*) OVER (PARTITION BY {_SIG}) AS n
  FROM b WINDOW w AS (PARTITION BY {_SIG} ORDER BY ts, batch_id)),
s AS (
  SELECT {_SIG}, grp, count(*) AS len, max(rn) AS last_rn, max(n) AS n
  FROM o WHERE fail = 1 GROUP BY {_SIG}, grp),
g AS (SELECT DISTINCT {_SIG}, n FROM o)
SELECT g.check_id, g.target_table, g.target_column, g.criticality, g.n AS batches,
       coalesce(max(s.len), 0) AS longest_streak,
       coalesce(max(CASE WHEN s.last_rn = s.n THEN s.len END), 0) AS current_streak
FROM g LEFT JOIN s
  ON g.check_id IS NOT DISTINCT FROM s.check_id AND g.target_table IS NOT DISTINCT FROM s.target_table
 AND g.target_column IS NOT DISTINCT FROM s.target_column AND g.criticality IS NOT DISTINCT FROM s.criticality
GROUP BY g.check_id, g.target_table, g.target_column, g.criticality, g.n
"""


def rule_drift(counts: DataFrame, log: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """This run's failure percent per rule against the rule's logged history.

    ``counts`` are a run's per-rule counts (``rule_counts``).  History is the
    log's entries for the same signature (retried appends counted once,
    entries with ``total_rows`` 0 left out): how many runs, their mean and
    largest failure percent.  ``drifted`` is TRUE when this run's percent
    exceeds the largest logged one by more than ``tolerance`` points, or the
    rule has no history.  The history is aggregated per signature before the
    join, and the join matches NULL signature columns to NULL.
    """
    e = entries(log).where(F.col("total_rows") != 0)
    history = e.groupBy(*SIGNATURE).agg(
        F.count(F.lit(1)).cast("bigint").alias("logged_runs"),
        F.avg(_pct(F.col("failed_rows"), F.col("total_rows"))).alias("logged_avg_pct"),
        F.max(_pct(F.col("failed_rows"), F.col("total_rows"))).alias("logged_max_pct"))
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in SIGNATURE],
                       "logged_runs", "logged_avg_pct", "logged_max_pct")
    cond = None
    for c in SIGNATURE:
        part = counts[c].eqNullSafe(h[f"h_{c}"])
        cond = part if cond is None else cond & part
    joined = counts.join(h, cond, "left")
    pct = _pct(F.col("failed_rows"), F.col("total_rows"))
    drifted = F.col("logged_max_pct").isNull() | (pct > F.col("logged_max_pct") + F.lit(tolerance))
    return joined.select(
        "rule_id", *SIGNATURE, pct.alias("fail_pct"),
        F.coalesce(F.col("logged_runs"), F.lit(0)).cast("bigint").alias("logged_runs"),
        "logged_avg_pct", "logged_max_pct",
        (pct - F.col("logged_avg_pct")).alias("delta_from_avg"),
        drifted.alias("drifted"))
