"""Ready-made jobs over a folder of tables.

Each job takes a session and the folder holding the run's tables (one
``<name>.parquet`` per table: ``dq_rules``, ``dq_checks``, ``dq_source``,
``dq_accounts``, ``dq_countries``, ``dq_log``) and returns a DataFrame.  Jobs
that write put their tables in a fresh folder under the session's shared
checkpoint folder.

Jobs that score a run use a fixed batch id and start time so their results are
reproducible; ``dqsieve.plans.cli`` draws fresh ones for real runs.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.operators import audit, checks, early, logs, periods, reports, routing
from dqsieve.operators import rules as rule_ops
from dqsieve.plans import pipeline
from dqsieve.plans.standing import CHANGE, StandingFailures
from dqsieve.session import materialize, release, scratch_path
from dqsieve.sources import tables

BATCH_ID = 20260701
RUN_TIMESTAMP = dt.datetime(2026, 7, 1, 0, 0, 0)
SOURCE = "dq_source"

# Check ids of the starter catalog.
NOT_NULL, RANGE, PATTERN, ALLOWED_VALUES, UNIQUE, REFERENTIAL = 1, 2, 3, 4, 5, 6
LENGTH, CASTABLE, CONDITION, LATE_ARRIVAL, DUPLICATE_ROW, BLANK_TEXT = 7, 8, 9, 10, 11, 12


class Tables:
    """The tables of one folder, with the source and references registered."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rules = tables.read_named(spark, folder, "dq_rules")
        self.checks = tables.read_named(spark, folder, "dq_checks")
        frames = tables.register_tables(spark, folder, (SOURCE,) + tables.REFERENCE_TABLES)
        self.source = frames[SOURCE]

    def log(self) -> DataFrame:
        return tables.read_named(self.spark, self.folder, "dq_log")

    def resolved(self, rules: DataFrame | None = None):
        resolved, _ = rule_ops.resolve_rules(
            self.rules if rules is None else rules, self.checks, SOURCE)
        return resolved

    def failures(self, rules: DataFrame | None = None, only_check: int | None = None) -> DataFrame:
        """Failures of the executed rules, or only of the rules on one check.

        With ``only_check``, problems of rules on other checks do not matter.
        """
        rules = self.rules if rules is None else rules
        if only_check is not None:
            rules = rules.where(F.col("check_id") == only_check)
            resolved, _ = rule_ops.resolve_rules(rules, self.checks, SOURCE, require=False)
        else:
            resolved = self.resolved(rules)
        return checks.failures(self.source, resolved, SOURCE)

    def total_rows(self) -> int:
        return int(routing.population(self.source).first()["total_rows"])


# ---- rules and catalog -------------------------------------------------------

def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.active_rules(tables.read_named(spark, folder, "dq_rules"))


def check_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.check_catalog(tables.read_named(spark, folder, "dq_checks"))


def check_catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.check_catalog_conflicts(tables.read_named(spark, folder, "dq_checks"))


def rule_lookup(spark: SparkSession, folder: str) -> DataFrame:
    rules = tables.read_named(spark, folder, "dq_rules")
    catalog = tables.read_named(spark, folder, "dq_checks")
    return rule_ops.rule_lookup(rules, catalog).select(
        "rule_id", "check_id", "check_name", "query_template")


def skipped_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.skipped_rules(tables.read_named(spark, folder, "dq_rules"),
                                  tables.read_named(spark, folder, "dq_checks"))


def bound_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.bound_rules(tables.read_named(spark, folder, "dq_rules"),
                                tables.read_named(spark, folder, "dq_checks"), SOURCE)


def invalid_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.invalid_rules(tables.read_named(spark, folder, "dq_rules"),
                                  tables.read_named(spark, folder, "dq_checks"), SOURCE)


def rule_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.rule_parameters(tables.read_named(spark, folder, "dq_rules"))


def template_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return rule_ops.template_placeholders(tables.read_named(spark, folder, "dq_checks"))


def unresolvable_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.unresolvable_rules(spark, t.rules, t.checks, SOURCE)


def predicate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return checks.predicate_consistency(t.source, t.resolved())


# ---- failures of each check --------------------------------------------------

def _check_failures(spark: SparkSession, folder: str, check_id: int) -> DataFrame:
    return Tables(spark, folder).failures(only_check=check_id).select("rule_id", "record_id")


def failures_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, NOT_NULL)


def failures_range(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, RANGE)


def failures_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, PATTERN)


def failures_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, ALLOWED_VALUES)


def failures_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, UNIQUE)


def failures_referential(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, REFERENTIAL)


def failures_length(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, LENGTH)


def failures_castable(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, CASTABLE)


def failures_condition(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, CONDITION)


def failures_late_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, LATE_ARRIVAL)


def failures_duplicate_row(spark: SparkSession, folder: str) -> DataFrame:
    return _check_failures(spark, folder, DUPLICATE_ROW)


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).failures().select("rule_id", "criticality", "record_id")


# ---- the next release of rules and checks ------------------------------------

def _next_release(spark: SparkSession, folder: str) -> Tables:
    """The folder's tables with ``dq_rule_changes`` and ``dq_check_changes`` applied."""
    t = Tables(spark, folder)
    t.rules = rule_ops.with_changes(
        rule_ops.normalize_rules(t.rules),
        rule_ops.normalize_rules(tables.read_named(spark, folder, "dq_rule_changes")), "rule_id")
    t.checks = rule_ops.with_changes(
        rule_ops.normalize_checks(t.checks),
        rule_ops.normalize_checks(tables.read_named(spark, folder, "dq_check_changes")), "check_id")
    return t


def failures_blank_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose target text is empty or only spaces, by the next release's blank-text rules."""
    failures = _next_release(spark, folder).failures(only_check=BLANK_TEXT)
    return failures.select(F.col("rule_id").cast("bigint"), "record_id")


def rule_failures_by_check_name(spark: SparkSession, folder: str) -> DataFrame:
    """Failing records per check name under the next release."""
    t = _next_release(spark, folder)
    resolved = t.resolved()
    executed = spark.createDataFrame([(r.rule_id, r.check_id) for r in resolved], "rule_id int, check_id int")
    named = t.checks.select("check_id", "check_name").distinct().join(executed, "check_id")
    return reports.failures_by_check_name(checks.failures(t.source, resolved, SOURCE), named)


def preview_rule_release(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the next release would route differently, and the hard rules behind it; writes nothing."""
    now, after = Tables(spark, folder), _next_release(spark, folder)
    if now.source.isEmpty():
        raise rule_ops.RuleError("the source has no rows")
    return reports.changed_routes(now.failures(), after.failures())


# ---- scores and audit --------------------------------------------------------

def population(spark: SparkSession, folder: str) -> DataFrame:
    source = tables.read_named(spark, folder, SOURCE)
    if source.isEmpty():
        raise rule_ops.RuleError("the source has no rows")
    return routing.population(source)


def _counts(t: Tables) -> DataFrame:
    resolved = t.resolved()
    failures = checks.failures(t.source, resolved, SOURCE)
    return audit.rule_counts(audit.rules_frame(t.spark, resolved), failures, t.total_rows())


def rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _counts(Tables(spark, folder)).select("rule_id", "total_rows", "failed_rows", "passed_rows")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rule_verdicts(_counts(Tables(spark, folder)))


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of one run, scored but not written."""
    t = Tables(spark, folder)
    result = pipeline.validate(spark, t.source, t.rules, t.checks,
                               batch_id=BATCH_ID, run_timestamp=RUN_TIMESTAMP)
    return result.audit_log("dq_quarantine", "dq_passed")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.summary(t.source, t.failures(), BATCH_ID)


def failures_by_criticality(spark: SparkSession, folder: str) -> DataFrame:
    return routing.failures_by_criticality(Tables(spark, folder).failures())


def failed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return routing.failed_ids(Tables(spark, folder).failures())


def soft_only_ids(spark: SparkSession, folder: str) -> DataFrame:
    return routing.soft_only_ids(Tables(spark, folder).failures())


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.clean_ids(t.source, t.failures())


def passed_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.passed_ids(t.source, t.failures())


def record_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.record_classes(t.source, t.failures())


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.quarantined_rows(t.source, t.failures())


def passed_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return routing.passed_rows(t.source, t.failures())


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return routing.dedupe_by_key(tables.read_named(spark, folder, SOURCE))


# ---- full runs -----------------------------------------------------------------

def _fresh_outputs(spark: SparkSession, name: str) -> pipeline.Outputs:
    base = scratch_path(spark, name)
    return pipeline.Outputs(passed_table=f"{base}/dq_passed", quarantine_table=f"{base}/dq_quarantine",
                            log_table=f"{base}/dq_log")


def validate_and_route(spark: SparkSession, folder: str) -> DataFrame:
    """Full run into fresh output tables; returns the run summary."""
    t = Tables(spark, folder)
    return pipeline.run(spark, t.source, t.rules, t.checks, _fresh_outputs(spark, "run"),
                        batch_id=BATCH_ID, run_timestamp=RUN_TIMESTAMP)


def dedupe_validate_and_route(spark: SparkSession, folder: str) -> DataFrame:
    """Full run over one row per record id (latest load first)."""
    t = Tables(spark, folder)
    return pipeline.run(spark, t.source, t.rules, t.checks, _fresh_outputs(spark, "dedupe-run"),
                        dedupe=True, batch_id=BATCH_ID, run_timestamp=RUN_TIMESTAMP)


def reroute_corrected_records(spark: SparkSession, folder: str,
                              outputs: pipeline.Outputs | None = None) -> DataFrame:
    """Route each record's first load, then its latest, which takes the first one's place in both outputs.

    Returns the records loaded at more than one time with the route of each
    load, also where it stays the same.  A NULL id is one record.
    """
    t = Tables(spark, folder)
    outputs = outputs or _fresh_outputs(spark, "reroute-run")
    loads = t.source.groupBy(F.col("record_id").alias(routing.KEY_ALIAS)).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("latest_load"))
    # Usually few records; the rows of all others belong to both routings.  The table stays until the caller is done.
    reloaded = materialize(loads.where(F.col("first_load") != F.col("latest_load")), "reloaded-records")
    size = reloaded.agg(F.sum(F.octet_length(routing.KEY_ALIAS) + 16)).first()[0] or 0
    few = size <= pipeline.BROADCAST_HARD_IDS_BELOW
    hard = []
    for batch, load in enumerate(("first_load", "latest_load")):
        other = F.broadcast(reloaded) if few else reloaded
        rows = t.source.where(F.col("loaded_at").isNotNull()).join(
            other, F.col("record_id").eqNullSafe(F.col(routing.KEY_ALIAS)) & (F.col("loaded_at") != F.col(load)), "left_anti")
        if not few:  # written once, as every check reads these rows
            rows = materialize(rows, "dated-rows")
        try:
            result = pipeline.validate(spark, rows, t.rules, t.checks,
                                       batch_id=BATCH_ID + batch, run_timestamp=RUN_TIMESTAMP)
            pipeline.write_outputs(result, outputs)
        finally:
            release(rows)
        hard.append(result.hard_ids())
    # The hard ids are read from the failures tables of both runs, which stay until the caller is done.
    routes = reloaded.select(F.col(routing.KEY_ALIAS).alias("record_id"))
    for name, ids in zip(("first_route", "latest_route"), hard, strict=True):
        ids = ids.select(F.col("record_id").alias("hard_id"), F.lit("quarantined").alias("found"))
        routes = routes.join(ids, F.col("record_id").eqNullSafe(F.col("hard_id")), "left").withColumn(
            name, F.coalesce("found", F.lit("passed"))).drop("hard_id", "found")
    return routes


def validate_target_table(spark: SparkSession, folder: str, label: str = SOURCE) -> DataFrame:
    """Run only the rules labelled ``label`` and route the source by them."""
    t = Tables(spark, folder)
    rules = pipeline.rules_for_target(t.rules, label)
    result = pipeline.validate(spark, t.source, rules, t.checks,
                               batch_id=BATCH_ID, run_timestamp=RUN_TIMESTAMP)
    if not result.rules:
        result.release()
        raise rule_ops.RuleError(f"no executable rule carries target_table {label!r}")
    try:
        pipeline.write_outputs(result, _fresh_outputs(spark, "target-run"))
    finally:
        result.release()
    quarantined = result.hard_count()
    return spark.createDataFrame(
        [(result.batch_id, len(result.rules), result.total_rows - quarantined, quarantined)],
        "batch_id bigint, rules_run int, passed bigint, quarantined bigint")


def latest_load_day(source: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of the calendar day holding the newest load."""
    newest = source.agg(F.max("loaded_at")).first()[0]
    start = dt.datetime(newest.year, newest.month, newest.day)
    return start, start + dt.timedelta(days=1)


def incremental_validate_by_load_window(spark: SparkSession, folder: str,
                                        start: dt.datetime | None = None,
                                        end: dt.datetime | None = None) -> DataFrame:
    """Validate and route the rows loaded in [start, end), by default the newest day."""
    t = Tables(spark, folder)
    if start is None or end is None:
        start, end = latest_load_day(t.source)
    window = pipeline.loaded_between(t.source, start, end)
    result = pipeline.validate(spark, window, t.rules, t.checks,
                               batch_id=BATCH_ID, run_timestamp=RUN_TIMESTAMP)
    pipeline.write_outputs(result, _fresh_outputs(spark, "window-run"))
    # The counts are read from the run's failures table, which stays until the caller is done.
    return result.rule_counts().select(
        "rule_id", "total_rows", "failed_rows", "passed_rows",
        audit.verdict(audit.fail_pct(F.col("failed_rows"), F.col("total_rows")),
                      F.col("threshold")).alias("status"))


def quarantine_changes_of_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records that enter or leave the quarantine when the newest day's loads arrive and the oldest day's leave.

    All earlier loads are judged once; then only what the two days touch is judged
    again, and both outputs are written for the rows that remain.
    """
    t = Tables(spark, folder)
    newest, _ = latest_load_day(t.source)
    oldest = t.source.agg(F.min("loaded_at")).first()[0].date()
    standing = StandingFailures(spark, scratch_path(spark, "standing"), t.rules, t.checks, t.source.schema)
    day = F.to_date("loaded_at")
    standing.apply(0, t.source.where(day < F.lit(newest.date())).withColumn(CHANGE, F.lit(1)))
    change = F.when(day == F.lit(oldest), -1).otherwise(1)
    standing.apply(1, t.source.where(day.isin(oldest, newest.date())).withColumn(CHANGE, change))
    result = standing.validation(t.source.where(day > F.lit(oldest)), BATCH_ID, RUN_TIMESTAMP)
    pipeline.write_outputs(result, _fresh_outputs(spark, "latest-day-run"))
    return reports.changed_routes(standing.failures(1), result.failures)


def run_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line run over ``folder``, into fresh output tables."""
    from dqsieve.plans import cli

    out = _fresh_outputs(spark, "cli-run")
    summary = cli.run_cli([
        "--schema", folder, "--rules", "dq_rules", "--checks", "dq_checks", "--source", SOURCE,
        "--quarantine-table", out.quarantine_table, "--passed-table", out.passed_table,
        "--log-table", out.log_table], spark=spark)
    return summary


def load_staging_source(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_staging_source(spark, tables.table_path(folder, SOURCE))


def rule_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each executed rule takes when run on its own, slowest first.

    Each rule's failing ids are counted in a separate job; a diagnostic to find
    slow checks, not part of a run.
    """
    t = Tables(spark, folder)
    resolved = t.resolved()
    plan = checks.plan_checks(t.source, resolved, SOURCE)
    path = {r.rule_id: "row_predicate" for r in plan.predicate_rules}
    path.update({r.rule_id: "set_based" for r, _ in plan.keyed_rules})
    path.update({r.rule_id: "template" for r in plan.sql_rules + plan.trusted_sql_rules})
    rows = []
    for rule in resolved:
        started = time.perf_counter()
        failed = checks.failures(t.source, [rule], SOURCE).count()
        rows.append((rule.rule_id, rule.check_id, rule.check_name, path[rule.rule_id],
                     float(time.perf_counter() - started), int(failed)))
    return spark.createDataFrame(
        rows, "rule_id int, check_id int, check_name string, evaluated_as string, seconds double, "
              "failed_rows bigint").orderBy(F.col("seconds").desc())


# ---- audit-log analytics -----------------------------------------------------

def latest_rule_status(spark: SparkSession, folder: str) -> DataFrame:
    return logs.latest_rule_status(tables.read_named(spark, folder, "dq_log"))


def rule_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return logs.rule_failure_trend(tables.read_named(spark, folder, "dq_log"))


def log_duplicate_appends(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_duplicate_appends(tables.read_named(spark, folder, "dq_log"))


def log_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_anomalies(tables.read_named(spark, folder, "dq_log"))


def batch_history(spark: SparkSession, folder: str) -> DataFrame:
    return logs.batch_history(tables.read_named(spark, folder, "dq_log"))


def fail_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return logs.fail_streaks(tables.read_named(spark, folder, "dq_log"))


# ---- reports over one run ----------------------------------------------------

def quarantine_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.quarantine_with_reasons(t.source, t.failures())


def record_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_failure_reasons(Tables(spark, folder).failures())


def failures_by_account(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    accounts = tables.read_named(spark, folder, "dq_accounts")
    return reports.failures_by_account(t.source, t.failures(), accounts)


def failure_rate_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    resolved = t.resolved()
    failures = checks.failures(t.source, resolved, SOURCE)
    return reports.failure_rate_by_load_day(t.source, failures, [r.rule_id for r in resolved])


def quarantine_by_source_system(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.quarantine_by_source_system(t.source, t.failures())


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_overlap(Tables(spark, folder).failures())


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_ids(tables.read_named(spark, folder, SOURCE))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.column_profile(tables.read_named(spark, folder, SOURCE))


def any_period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, and quarantined ones, of every range of load days, estimated from stored daily summaries."""
    t = Tables(spark, folder)
    return periods.period_counts(materialize(periods.daily_summaries(t.source, t.failures()), "daily-summaries"))


def approx_population(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_population(tables.read_named(spark, folder, SOURCE))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_column_profile(tables.read_named(spark, folder, SOURCE))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_quantiles(tables.read_named(spark, folder, SOURCE), "amount")


# ---- streaming ---------------------------------------------------------------

def _stream_context(spark: SparkSession, folder: str):
    from dqsieve.streaming import stream

    t = Tables(spark, folder)
    applied = stream.stream_rules(t.resolved())
    rows = stream.read_stream(spark, folder)
    return stream, applied, rows


def stream_validate_route(spark: SparkSession, folder: str) -> DataFrame:
    """Route each arriving source row by its own failures; returns the sink content."""
    stream, applied, rows = _stream_context(spark, folder)
    base = scratch_path(spark, "stream-route")
    query = stream.write_files(stream.route_rows(rows, applied), f"{base}/routed",
                               f"{base}/checkpoint", partition_by=["route"])
    query.awaitTermination()
    routed = spark.read.parquet(f"{base}/routed")
    return routed.select("record_id", "account_id", "loaded_at", "amount", "route")


def stream_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows and failing rows per applied rule over the arriving rows."""
    stream, applied, rows = _stream_context(spark, folder)
    base = scratch_path(spark, "stream-counts")
    rule_ids = applied.rule_ids
    query = stream.write_complete(stream.hourly_rule_counts(rows, applied), f"{base}/counts",
                                  f"{base}/checkpoint",
                                  transform=lambda wide: stream.long_rule_counts(wide, rule_ids))
    query.awaitTermination()
    return spark.read.parquet(f"{base}/counts")


def stream_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """First arriving row of each record id, from a stream of the source."""
    from dqsieve.streaming import stream

    columns = ["record_id", "account_id", "amount", "status", "loaded_at"]
    rows = stream.read_stream(spark, folder).select(*columns)
    base = scratch_path(spark, "stream-first")
    query = stream.write_first_arrivals(rows, f"{base}/first", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/first").select(*columns)


def target_column_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Concentration of each executed rule's target column (hot-key check)."""
    t = Tables(spark, folder)
    return reports.target_column_skew(t.source, t.resolved())


def rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each executed rule's failure percent now against its history in the log."""
    return logs.rule_drift(_counts(Tables(spark, folder)), tables.read_named(spark, folder, "dq_log"))


def early_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each executed rule's verdict from as few randomly drawn records as settle it."""
    t = Tables(spark, folder)
    return early.early_verdicts(t.source, t.resolved(), SOURCE)
