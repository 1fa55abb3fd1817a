"""Validation of staging rows as they arrive (Structured Streaming).

A stream can only apply checks that decide on one row at a time:

* row-local checks, through the condition of their template (evaluated
  together in one projection, as in the batch run);
* referential checks, as a stream-static left join against the distinct
  values of the referenced column.

The known checks that compare rows with each other (uniqueness, duplicate rows)
are left out; any other check that a stream cannot apply is an error.  Each row is routed by its own failures: unlike the batch run, rows with
the same record id are not pulled along.

Sinks are Spark's file sinks with a checkpoint, so a restarted query neither
loses nor repeats rows; the routed sink is partitioned by ``route`` and must
be read from its root, where the sink's commit log lives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dqsieve.functions.binding import parse_params
from dqsieve.operators.checks import REFERENTIAL_TEMPLATE, ROW_KEYS
from dqsieve.operators.rules import ResolvedRule, RuleError
from dqsieve.sources.tables import SOURCE_SCHEMA


def read_stream(spark: SparkSession, folder: str, file_name: str = "dq_source.parquet",
                schema: T.StructType = SOURCE_SCHEMA, max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Stream the Parquet tables named ``file_name`` (a glob) in ``folder``, each one file or a folder of files.

    With ``recursive``, stream the files of that name at any depth.  Files are
    taken in arrival order; ``max_files_per_trigger`` bounds the size of a
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", file_name).parquet(folder)
    # In braces the name is a glob in any case; only then may it be a single file.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{file_name}}}")


@dataclass(frozen=True)
class StreamRules:
    """The rules a stream applies, split by how they are evaluated."""

    predicate_rules: list[ResolvedRule]
    referential_rules: list[tuple[ResolvedRule, str, str]]

    @property
    def rule_ids(self) -> list[int]:
        return sorted([r.rule_id for r in self.predicate_rules] +
                      [r.rule_id for r, _, _ in self.referential_rules])

    @property
    def criticality(self) -> dict[int, int]:
        rules = self.predicate_rules + [r for r, _, _ in self.referential_rules]
        return {r.rule_id: r.criticality for r in rules}


def stream_rules(rules: list[ResolvedRule]) -> StreamRules:
    """Keep the rules that decide on one row: row conditions and referential checks.

    Rules on uniqueness and duplicate rows are left out.  Any other rule raises
    ``RuleError``, so that no check is lost unnoticed.
    """
    predicate_rules, referential, unknown = [], [], []
    for rule in rules:
        if rule.row_condition is not None:
            predicate_rules.append(rule)
        elif rule.template == REFERENTIAL_TEMPLATE and rule.target_column is not None:
            params = dict(parse_params(rule.check_params) or [])
            if "ref_table" in params and "ref_column" in params:
                referential.append((rule, str(params["ref_table"]), str(params["ref_column"])))
        elif rule.template not in ROW_KEYS:
            unknown.append(rule.rule_id)
    if unknown:
        raise RuleError(f"a stream cannot apply rules {sorted(unknown)}: their templates look beyond one row")
    return StreamRules(predicate_rules, referential)


def flag_rows(rows: DataFrame, rules: StreamRules, salts: int = 1) -> DataFrame:
    """Add ``failed_rules`` (ids of applied rules the row fails) and ``hard``.

    Works on batch and streaming DataFrames alike.  Each referential rule is a
    left join with the referenced column's distinct values, which are static
    and bounded by the reference table.  With ``salts`` above 1 the rows of one
    value are dealt to that many join keys, and each value is repeated for all of
    them: adaptive execution, which splits hot values elsewhere, is off in
    stateful streams.
    """
    spark = rows.sparkSession
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)) if salts > 1 else F.lit(0)
    flagged = rows.withColumn("dqsieve_val_salt", salt)
    flags = [F.when(F.expr(r.row_condition), F.lit(r.rule_id)) for r in rules.predicate_rules]
    for rule, ref_table, ref_column in rules.referential_rules:
        marker = f"dqsieve_ref_{rule.rule_id}"
        target = f"dqsieve_val_{rule.rule_id}"
        values = spark.table(ref_table).select(F.col(ref_column).alias(marker)).distinct()
        values = values.withColumn(f"{marker}_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        flagged = flagged.withColumn(target, F.expr(rule.target_column))
        flagged = flagged.join(
            values, (flagged[target] == values[marker]) & (F.col("dqsieve_val_salt") == F.col(f"{marker}_salt")), "left")
        flags.append(F.when(F.col(target).isNotNull() & F.col(marker).isNull(), F.lit(rule.rule_id)))
    hard_ids = [rid for rid, crit in rules.criticality.items() if crit == 1]
    failed = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<int>")
    out = flagged.withColumn("failed_rules", failed)
    hard = (F.arrays_overlap(F.col("failed_rules"), F.array(*[F.lit(h) for h in hard_ids]))
            if hard_ids else F.lit(False))
    out = out.withColumn("hard", F.coalesce(hard, F.lit(False)))
    helper = [c for c in out.columns if c.startswith("dqsieve_ref_") or c.startswith("dqsieve_val_")]
    return out.drop(*helper)


def route_rows(rows: DataFrame, rules: StreamRules) -> DataFrame:
    """Source columns plus ``route``: 'quarantined' when the row fails a hard rule."""
    flagged = flag_rows(rows, rules)
    route = F.when(F.col("hard"), F.lit("quarantined")).otherwise(F.lit("passed"))
    return flagged.select(*rows.columns, route.alias("route"))


def write_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with a checkpoint (exactly-once)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_rule_counts(rows: DataFrame, rules: StreamRules, time_column: str = "loaded_at",
                       watermark_delay: str | None = None, salts: int = 32) -> DataFrame:
    """Per one-hour window: rows, and for each applied rule the rows failing it.

    The result is wide (one ``failed_<rule_id>`` column per rule); a window's
    state is one row, bounded by the calendar, not by the data.  With
    ``watermark_delay`` (for example ``"2 hours"``) the stream tolerates rows
    that late, and an append-mode sink receives each hour once it is final,
    after which its state is dropped.  Watermarks need a zoned timestamp, so a
    zone-less time column is read as session-zone time (UTC under ``tune``,
    which keeps the same wall-clock hours).  ``salts`` spreads the rows of a hot
    referenced value, as in ``flag_rows``.
    """
    flagged = flag_rows(rows, rules, salts)
    event = time_column
    if watermark_delay:
        event = "dqsieve_event_time"
        flagged = (flagged.withColumn(event, F.col(time_column).cast("timestamp"))
                   .withWatermark(event, watermark_delay))
    counts = [F.count_if(F.array_contains("failed_rules", rid)).alias(f"failed_{rid}")
              for rid in rules.rule_ids]
    return (flagged.groupBy(F.window(event, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), *counts))


def long_rule_counts(wide: DataFrame, rule_ids: list[int]) -> DataFrame:
    """(rule_id, window_start, rows, failed_rows) from ``hourly_rule_counts``."""
    entries = F.array(*[F.struct(F.lit(rid).alias("rule_id"), F.col(f"failed_{rid}").alias("failed_rows"))
                        for rid in rule_ids])
    return wide.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "rows", F.inline(entries)
    ).select(F.col("rule_id").cast("int"), "window_start", F.col("rows").cast("bigint"),
             F.col("failed_rows").cast("bigint"))


def write_complete(df: DataFrame, path: str, checkpoint: str, transform=None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of a streaming aggregate at ``path``.

    Every micro-batch overwrites the folder with the full result, so a
    re-run batch after a restart leaves the same content.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(path)

    writer = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_first_arrivals(rows: DataFrame, path: str, checkpoint: str, key: str = "record_id",
                         order: str = "loaded_at", available_now: bool = True) -> StreamingQuery:
    """Keep only the first arriving row of each key at ``path`` (NULL keys form one group).

    Within a micro-batch the row with the smallest ``order`` value is the first
    arrival; keys of earlier micro-batches are dropped.  Spark's state store, on
    disk (RocksDB), remembers each key with its first row and when it was first
    and last seen, without time limit.  A micro-batch looks up its own keys only,
    so what it reads does not grow with the history.

    Each micro-batch has its own folder, named by the added column
    ``arrival_batch``, which a batch repeated after a restart replaces.
    """
    # The same time for all rows of a micro-batch, also if it is repeated.
    timed = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("row_key"), F.current_timestamp().alias("at"))
    first = timed.groupBy("row_key").agg(
        F.min_by("row", F.struct("at", F.col("row")[order])).alias("row"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen")).select("row.*")
        new.write.mode("overwrite").parquet(f"{path}/arrival_batch={batch_id}")

    writer = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)
