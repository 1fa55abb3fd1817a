"""Validate-and-route runs.

``validate`` evaluates every executed rule once, into a materialised failures
relation, and derives the counts and the hard-id set from it.  ``run`` adds
the writes: passed table, quarantine table and audit rows change in one step,
so a run that is stopped leaves all as before it, or all as it made them.  Any
rule error (bad parameters, unbound placeholder, conflicting catalog, query
error), no active rule or an empty source raises before anything is written.

Plan shape of a run (N rules, of which P are row-local):

* one scan of the source evaluates the P row predicates together;
* each other rule is one Spark SQL plan (set-based form where known);
* the union is made distinct per (rule, id) and written once as Parquet in
  the shared checkpoint folder: one job;
* population and hard-id count: one aggregate job (map-side pre-aggregated);
* routing: the source joined once with the hard ids, which are broadcast when
  their measured key bytes are under a limit, and each row written once, beside
  the table that it belongs to.
"""

from __future__ import annotations

import datetime as dt
import secrets
import time
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqsieve.operators import audit, checks, routing
from dqsieve.operators.rules import ResolvedRule, RuleError, resolve_rules
from dqsieve.session import materialize, release, sized_shuffles
from dqsieve.sources import sinks
from dqsieve.sources.publish import HARD, Publication, folder_of
from dqsieve.sources.tables import is_path


def new_batch_id() -> int:
    """A random non-negative 63-bit batch id."""
    return secrets.randbits(63)


@dataclass
class Validation:
    """Everything a run computes before writing."""

    spark: SparkSession
    source: DataFrame
    key: str
    batch_id: int
    run_timestamp: dt.datetime
    rules: list[ResolvedRule]
    skipped: list[int]
    failures: DataFrame
    total_rows: int
    check_seconds: float
    _hard_count: int | None = field(default=None, repr=False)
    hard_key_bytes: int | None = None
    broadcast_limit: int = 0
    null_id_hard: bool | None = None
    written: list[DataFrame] = field(default_factory=list, repr=False)

    def rules_frame(self) -> DataFrame:
        return audit.rules_frame(self.spark, self.rules)

    def rule_counts(self) -> DataFrame:
        return audit.rule_counts(self.rules_frame(), self.failures, self.total_rows)

    def rule_verdicts(self) -> DataFrame:
        return audit.rule_verdicts(self.rule_counts())

    def audit_log(self, quarantine_table: str | None, passed_table: str | None) -> DataFrame:
        return audit.audit_log(self.rule_counts(), self.batch_id, self.run_timestamp,
                               quarantine_table, passed_table, self.check_seconds)

    def hard_ids(self) -> DataFrame:
        return routing.hard_ids(self.failures)

    def hard_count(self) -> int:
        if self._hard_count is None:
            self._hard_count = self.hard_ids().count()
        return self._hard_count

    def summary(self) -> DataFrame:
        quarantined = self.hard_count()
        return audit.run_summary(self.spark, self.batch_id, self.total_rows - quarantined, quarantined)

    def _hard_side(self) -> DataFrame:
        """Hard ids for the routing joins, broadcast only under a measured size.

        The run counted the hard ids and the bytes of their keys; below
        ``broadcast_limit`` they are sent to every task and the source is not
        shuffled.  Above it, the joins shuffle on the record id and adaptive
        execution splits skewed keys.
        """
        ids = routing.hard_ids(self.failures)
        return F.broadcast(ids) if self._hard_ids_fit() else ids

    def _hard_ids_fit(self) -> bool:
        return self.hard_key_bytes is not None and self.hard_key_bytes <= self.broadcast_limit

    def _split(self, quarantined: bool) -> DataFrame:
        """Rows of one output.  Non-NULL ids join on plain equality, which a
        source bucketed by the key can serve without a shuffle; rows with a
        NULL id follow the run's measured flag for the NULL record."""
        if self.null_id_hard is None:
            join = routing.semi_join if quarantined else routing.anti_join
            return join(self.source, self._hard_side(), self.key)
        key = F.col(self.key)
        hard = self._hard_side()
        hard = hard.where(F.col("record_id").isNotNull()).select(F.col("record_id").alias(routing.KEY_ALIAS))
        rows = self.source.where(key.isNotNull())
        keyed = rows.join(hard, rows[self.key] == hard[routing.KEY_ALIAS],
                          "left_semi" if quarantined else "left_anti")
        # Rows with a NULL id all go to one output: quarantine when the NULL
        # record is hard, passed otherwise.
        null_here = F.lit(self.null_id_hard == quarantined)
        null_rows = self.source.where(key.isNull() & null_here)
        return keyed.unionByName(null_rows)

    def flagged_rows(self) -> DataFrame:
        """Source rows with a ``dqsieve_hard`` flag, from one join on the record id.

        Where the join shuffles, rows with a NULL id are read apart, as they
        would all go to one task; otherwise the source is read once.
        """
        key, null_hard = F.col(self.key), F.lit(bool(self.null_id_hard))
        hard = (self._hard_side().where(F.col("record_id").isNotNull())
                .select(F.col("record_id").alias(routing.KEY_ALIAS), F.lit(True).alias(HARD)))
        rows = self.source if self._hard_ids_fit() else self.source.where(key.isNotNull())
        keyed = rows.join(hard, rows[self.key] == hard[routing.KEY_ALIAS], "left").select(
            *[rows[c] for c in self.source.columns],
            F.when(rows[self.key].isNull(), null_hard).otherwise(F.coalesce(F.col(HARD), F.lit(False))).alias(HARD))
        if self._hard_ids_fit():
            return keyed
        return keyed.unionByName(self.source.where(key.isNull()).withColumn(HARD, null_hard))

    def passed_rows(self) -> DataFrame:
        return self._split(quarantined=False)

    def quarantined_rows(self) -> DataFrame:
        return self._split(quarantined=True)

    def release(self) -> None:
        """Remove the tables this run materialised (failures, de-duplicated source)."""
        for table in self.written:
            release(table)


# Largest total size of hard-id keys (bytes of their text) that routing
# broadcasts; hashed in memory they take a few times this.
BROADCAST_HARD_IDS_BELOW = 64 * 1024 * 1024


def _population_and_hard(source: DataFrame, failures: DataFrame, key: str):
    """Distinct source ids, hard ids, bytes of the hard keys and whether the
    NULL id is hard, in one job."""
    pop = routing.population(source, key).select(
        F.col("total_rows").alias("total"), F.lit(0).cast("bigint").alias("hard"),
        F.lit(0).cast("bigint").alias("hard_bytes"), F.lit(0).cast("bigint").alias("null_hard"))
    hard = routing.hard_ids(failures).agg(
        F.count(F.lit(1)).alias("hard"),
        F.coalesce(F.sum(F.octet_length(F.col("record_id").cast("string"))), F.lit(0)).alias("hard_bytes"),
        F.count_if(F.col("record_id").isNull()).alias("null_hard"))
    row = pop.unionByName(hard.select(F.lit(0).cast("bigint").alias("total"), "hard", "hard_bytes", "null_hard")) \
        .agg(F.sum("total").alias("total"), F.sum("hard").alias("hard"),
             F.sum("hard_bytes").alias("hard_bytes"), F.sum("null_hard").alias("null_hard")).first()
    return (int(row["total"] or 0), int(row["hard"] or 0), int(row["hard_bytes"] or 0),
            bool(row["null_hard"]))


def validate(spark: SparkSession, source: DataFrame, rules: DataFrame, check_catalog: DataFrame,
             key: str = "record_id", dedupe: bool = False, batch_id: int | None = None,
             run_timestamp: dt.datetime | None = None, use_predicates: bool = True,
             use_set_forms: bool = True, require_rules: bool = True,
             broadcast_limit: int = BROADCAST_HARD_IDS_BELOW) -> Validation:
    """Evaluate every executed rule on ``source`` and score it.

    With ``dedupe`` the source is first reduced to one row per key (latest
    load first) and materialised, so every check and both writes see the same
    rows.  Reference tables named by rule parameters must be resolvable in
    the session catalog.
    """
    if batch_id is None:
        batch_id = new_batch_id()
    if run_timestamp is None:
        run_timestamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Rules first: one that cannot run must not cost a copy of the source.
    view = checks.new_view_name()
    resolved, skipped = resolve_rules(rules, check_catalog, view, require=require_rules)
    written = []
    try:
        if dedupe:
            source = materialize(routing.dedupe_by_key(source, key), "deduped-source")
            written.append(source)
        source.createOrReplaceTempView(view)
        started = time.perf_counter()
        # Checks shuffle ids and the columns they compare, not whole rows.
        targets = {r.target_column for r in resolved} & set(source.columns)
        with sized_shuffles(source.select(key, *sorted(targets - {key}))):
            failures = materialize(checks.failures(source, resolved, view, key, use_predicates, use_set_forms),
                                   "failures")
        written.append(failures)
        seconds = time.perf_counter() - started
        # Population, hard-id count and hard-key bytes in one job; an empty source
        # stops here, before anything is written.
        total, hard, hard_bytes, null_hard = _population_and_hard(source, failures, key)
        if total == 0:
            raise RuleError("the source has no rows")
    except BaseException:
        for table in written:
            release(table)
        raise
    finally:
        # The checks have run (or failed); results are read back from the written table.
        spark.catalog.dropTempView(view)
    return Validation(spark, source, key, batch_id, run_timestamp, resolved, skipped,
                      failures, total, seconds, hard, hard_bytes, broadcast_limit, null_hard, written)


@dataclass(frozen=True)
class Outputs:
    """Where a run writes: passed table, quarantine table and audit log."""

    passed_table: str | sinks.JdbcTable
    quarantine_table: str | sinks.JdbcTable
    log_table: str | sinks.JdbcTable
    fmt: str = "parquet"
    log_fmt: str | None = None


def check_outputs(outputs: Outputs, source: DataFrame, source_name: str | None = None) -> None:
    """Refuse outputs that would damage the source, each other, or a log that cannot take the audit rows."""
    targets = (outputs.passed_table, outputs.quarantine_table, outputs.log_table)
    for i, target in enumerate(targets):
        sinks.guard_not_source(target, source, source_name)
        if any(sinks.same_table(target, other) for other in targets[:i]):
            raise sinks.SinkError(f"two outputs are written to {target!r}")
    sinks.check_log_columns(source.sparkSession, audit.AUDIT_COLUMNS, outputs.log_table, outputs.log_fmt or outputs.fmt)


def publication(spark: SparkSession, outputs: Outputs, source: DataFrame | None = None) -> Publication | None:
    """The means to change all outputs together; None for a warehouse, a table format of its own, or several file systems.

    With the ``source``, output tables missing in the catalog are made.
    """
    log_fmt = outputs.log_fmt or outputs.fmt
    passed, quarantine = (folder_of(spark, t, outputs.fmt, source and source.schema)
                          for t in (outputs.passed_table, outputs.quarantine_table))
    log = folder_of(spark, outputs.log_table, log_fmt, source and audit.AUDIT_SCHEMA)
    if not (passed and quarantine and log) or len({urlsplit(path)[:2] for path in (passed, quarantine, log)}) > 1:
        return None
    return Publication(spark, passed, quarantine, log, outputs.fmt, log_fmt)


def recover(spark: SparkSession, outputs: Outputs) -> bool:
    """Put the outputs in order after a run that was stopped: all as before it, or all as it made them.

    Tells whether the stopped run's outputs were put in place.  ``run`` does this first.
    """
    together = publication(spark, outputs)
    found = together is not None and together.recover()
    _refresh(spark, outputs)
    return found


def _refresh(spark: SparkSession, outputs: Outputs) -> None:
    """Let the catalog forget which files its output tables had."""
    for target in (outputs.passed_table, outputs.quarantine_table, outputs.log_table):
        if isinstance(target, str) and not is_path(target) and spark.catalog.tableExists(target):
            spark.catalog.refreshTable(target)


def write_outputs(result: Validation, outputs: Outputs, source_name: str | None = None) -> None:
    """Replace both outputs and append the audit rows, all three in one step.

    Each source row is written once, beside the table that it belongs to.
    Where outputs cannot change together (see ``publication``) they are written
    one after the other, the log last.
    """
    check_outputs(outputs, result.source, source_name)
    log = result.audit_log(str(outputs.quarantine_table), str(outputs.passed_table)) if result.rules else None
    together = publication(result.spark, outputs, result.source)
    if together is None:
        with sized_shuffles(result.source):  # an error in the join leaves both outputs as they were
            flagged = materialize(result.flagged_rows(), "routed-rows")
        try:
            sinks.replace_table(flagged.where(~F.col(HARD)).drop(HARD), outputs.passed_table, outputs.fmt)
            sinks.replace_table(flagged.where(HARD).drop(HARD), outputs.quarantine_table, outputs.fmt)
        finally:
            release(flagged)
        if log is not None:
            sinks.append_by_name(log, outputs.log_table, outputs.log_fmt or outputs.fmt, known_rows=True)
        return
    together.recover()
    with sized_shuffles(result.source):  # hard ids too large to broadcast shuffle whole rows
        together.replace(result.flagged_rows())
    if log is not None:
        together.append(sinks.like_log(log, outputs.log_table, outputs.log_fmt or outputs.fmt))
    together.publish()
    _refresh(result.spark, outputs)


def run(spark: SparkSession, source: DataFrame, rules: DataFrame, check_catalog: DataFrame,
        outputs: Outputs, key: str = "record_id", dedupe: bool = False,
        batch_id: int | None = None, run_timestamp: dt.datetime | None = None,
        source_name: str | None = None, **options) -> DataFrame:
    """Validate, route and log one run; returns the one-row summary."""
    check_outputs(outputs, source, source_name)
    recover(spark, outputs)
    result = validate(spark, source, rules, check_catalog, key=key, dedupe=dedupe,
                      batch_id=batch_id, run_timestamp=run_timestamp, **options)
    try:
        write_outputs(result, outputs, source_name)
        return result.summary()
    finally:
        result.release()


def rules_for_target(rules: DataFrame, target_table: str) -> DataFrame:
    """Rules labelled with ``target_table`` exactly (NULL never matches)."""
    return rules.where(F.col("target_table") == F.lit(target_table))


def loaded_between(source: DataFrame, start: dt.datetime, end: dt.datetime,
                   column: str = "loaded_at") -> DataFrame:
    """Source rows loaded in [start, end); a filter pushed to the scan."""
    dtype = source.schema[column].dataType.simpleString()
    lo = F.lit(start.isoformat(sep=" ")).cast(dtype)
    hi = F.lit(end.isoformat(sep=" ")).cast(dtype)
    return source.where((F.col(column) >= lo) & (F.col(column) < hi))
