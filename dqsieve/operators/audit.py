"""Scoring and the audit log.

Per executed rule: ``failed_rows`` is its number of distinct failing ids,
``total_rows`` the source's distinct ids (NULL one id), ``passed_rows`` the
difference.  The verdict is ``FAIL`` when ``failed / total * 100`` (double,
that order, no rounding) is strictly above the threshold, a NULL threshold
meaning 0.  The verdict is reported only; it routes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.operators.rules import ResolvedRule

AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("check_id", T.IntegerType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("target_column", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("passed_rows", T.LongType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("criticality", T.IntegerType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("quarantine_table", T.StringType()),
    T.StructField("passed_table", T.StringType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

RULE_SCHEMA = ("rule_id int, check_id int, target_table string, target_column string, "
               "criticality int, threshold double")


def rules_frame(spark: SparkSession, rules: list[ResolvedRule]) -> DataFrame:
    """The executed rules of a run as a small DataFrame."""
    return spark.createDataFrame(
        [(r.rule_id, r.check_id, r.target_table, r.target_column, r.criticality, r.threshold)
         for r in rules], RULE_SCHEMA)


def fail_pct(failed: F.Column, total: F.Column) -> F.Column:
    """failed / total * 100 in double precision, in that order."""
    return failed.cast("double") / total.cast("double") * F.lit(100.0)


def verdict(pct: F.Column, threshold: F.Column) -> F.Column:
    return F.when(pct > F.coalesce(threshold, F.lit(0.0)), F.lit("FAIL")).otherwise(F.lit("PASS"))


def rule_counts(rules: DataFrame, failures: DataFrame, total_rows: int) -> DataFrame:
    """Per executed rule: total, failed and passed distinct ids.

    Rules without failures keep their row with ``failed_rows`` 0.
    """
    per_rule = failures.groupBy("rule_id").agg(F.count(F.lit(1)).alias("failed"))
    joined = rules.join(per_rule, "rule_id", "left")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    total = F.lit(total_rows).cast("bigint")
    return joined.select(
        "rule_id", "check_id", "target_table", "target_column", "criticality", "threshold",
        total.alias("total_rows"), failed.alias("failed_rows"), (total - failed).alias("passed_rows"))


def rule_verdicts(counts: DataFrame) -> DataFrame:
    """Per executed rule: failure percent, threshold (0.0 when NULL) and status."""
    pct = fail_pct(F.col("failed_rows"), F.col("total_rows"))
    return counts.select(
        "rule_id", pct.alias("fail_pct"),
        F.coalesce(F.col("threshold"), F.lit(0.0)).alias("threshold"),
        verdict(pct, F.col("threshold")).alias("status"))


def audit_log(counts: DataFrame, batch_id: int, run_timestamp: dt.datetime,
              quarantine_table: str | None, passed_table: str | None,
              execution_time: float | dict[int, float] = 0.0) -> DataFrame:
    """The fourteen audit columns, one row per executed rule.

    ``execution_time`` is either one number of seconds for every rule or a
    mapping from rule id to seconds.
    """
    if isinstance(execution_time, dict):
        seconds = F.element_at(
            F.create_map(*[x for k, v in execution_time.items() for x in (F.lit(k), F.lit(float(v)))]),
            F.col("rule_id")) if execution_time else F.lit(0.0)
    else:
        seconds = F.lit(float(execution_time))
    pct = fail_pct(F.col("failed_rows"), F.col("total_rows"))
    return counts.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("check_id").cast("int"),
        "target_table", "target_column",
        "total_rows", "passed_rows", "failed_rows",
        F.coalesce(F.col("threshold"), F.lit(0.0)).alias("threshold"),
        verdict(pct, F.col("threshold")).alias("status"),
        F.col("criticality").cast("int"),
        F.lit(run_timestamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_timestamp"),
        F.coalesce(seconds.cast("double"), F.lit(0.0)).alias("execution_time"),
        F.lit(quarantine_table).cast("string").alias("quarantine_table"),
        F.lit(passed_table).cast("string").alias("passed_table"))


def run_summary(spark: SparkSession, batch_id: int, passed: int, quarantined: int) -> DataFrame:
    """One row: batch id and the numbers of passed and quarantined record ids."""
    return spark.createDataFrame([(batch_id, passed, quarantined)],
                                 "batch_id bigint, passed bigint, quarantined bigint")
