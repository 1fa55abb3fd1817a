"""Keep the failures of a changing source right, judging only what a change touches.

A store remembers, for every record, how many of its rows fail each rule, and
for rules that compare rows, which keys its rows have.  Rows that arrive count
plus one, rows that leave minus one, and a changed row does both.  A batch of
changes is checked by itself.  If it makes a key repeated, or unique again,
the records that hold the key are found in the store: a row that leaves can
free another record.

Every batch adds one folder of signed counts and never changes another, so a
batch that was stopped is applied again under its number.  Reading adds the
counts up.  Keys are kept as two 64-bit hashes.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.functions.binding import bind
from dqsieve.operators import checks, routing
from dqsieve.operators.rules import RuleError, resolve_rules
from dqsieve.plans.pipeline import BROADCAST_HARD_IDS_BELOW, Validation, new_batch_id
from dqsieve.session import materialize, release
from dqsieve.sources.tables import is_path
from dqsieve.streaming.stream import flag_rows, stream_rules

CHANGE = "row_change"
KEY = ["rule_id", "h1", "h2"]


class StandingFailures:
    """The failures of ``rules`` on a source that changes batch by batch.

    ``store`` is a folder for these rules and this source.  Reference tables
    must stay as they are; other rules, checks or reference tables need a new
    store.  Rules must judge rows by themselves, by a reference table, or by
    the uniqueness and duplicate-row templates; others raise ``RuleError``.
    """

    def __init__(self, spark: SparkSession, store: str, rules: DataFrame, check_catalog: DataFrame, source: T.StructType,
                 key: str = "record_id"):
        if not is_path(store):
            raise ValueError(f"{store!r} is not a folder")
        self.spark, self.key, self.source = spark, key, source
        self.rules, self.skipped = resolve_rules(rules, check_catalog, "source")
        self.by_row = stream_rules(self.rules)
        self.row_keys = {r.rule_id: bind(checks.ROW_KEYS[r.template], None, r.target_column, r.check_params)
                         for r in self.rules if r.template in checks.ROW_KEYS}
        text = repr([(r.rule_id, r.sql) for r in self.rules])
        self.folder = f"{store.rstrip('/')}/rules={zlib.crc32(text.encode())}"
        self.schema = T.StructType([
            T.StructField("rule_id", T.IntegerType()), T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType()),
            T.StructField("record_id", source[key].dataType), T.StructField("n", T.LongType()),
            T.StructField("kind", T.StringType()), T.StructField("batch", T.IntegerType())])

    def _counts(self, kind: str, before: int | None = None) -> DataFrame:
        """Signed counts of one kind: ``failing`` rows or keys, ``keys`` of rows, or rows of ``records``."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        found = reader.parquet(self.folder).where(F.col("kind") == kind)
        return found if before is None else found.where(F.col("batch") < before)

    def apply(self, number: int, changes: DataFrame) -> None:
        """Take in batch ``number`` (from 0): source rows with ``row_change`` 1 where they arrive, -1 where they leave.

        Batches must come in order.  The last one may be applied again, and replaces itself.
        """
        if number:
            self._counts("records").limit(1).collect()  # a store for other rules has no such folder
        record, change = F.col(self.key).alias("record_id"), F.col(CHANGE).cast("long").alias("n")
        records = changes.groupBy(record).agg(F.sum(change).alias("n"))
        failing = flag_rows(changes, self.by_row).select(F.explode("failed_rules").alias("rule_id"), record, change)
        parts = {"records": records}
        if self.row_keys:
            keyed = checks.keyed_rows(changes, self.row_keys, record, change).select(
                "row_key.rule_id", F.xxhash64("row_key").alias("h1"), F.xxhash64(F.lit(1), "row_key").alias("h2"), "record_id", "n")
            keys = materialize(keyed.groupBy(*KEY, "record_id").agg(F.sum("n").alias("n")), "changed-keys")
            parts["keys"] = keys
            failing = failing.unionByName(self._repeated(keys, number))
        parts["failing"] = failing.groupBy("rule_id", "record_id").agg(F.sum("n").alias("n"))
        rows = [part.where("n <> 0").select(*[
            (F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema[:5]],
            F.lit(kind).alias("kind")) for kind, part in parts.items()]
        out = rows[0]
        for more in rows[1:]:
            out = out.unionByName(more)
        out.write.partitionBy("kind").mode("overwrite").parquet(f"{self.folder}/batch={number}")
        if self.row_keys:
            release(parts["keys"])

    def _repeated(self, keys: DataFrame, number: int) -> DataFrame:
        """How many more repeated keys each record has under each rule, after these changes to the keys."""
        touched = keys.groupBy(*KEY).agg(F.sum("n").alias("more"))
        if not number:
            return keys.join(touched.where("more > 1"), KEY, "left_semi").select("rule_id", "record_id", F.lit(1).alias("n"))
        stored = self._counts("keys", number).select(*KEY, "record_id", "n")
        held = stored.join(touched.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(F.sum("n").alias("before"))
        totals = touched.join(held, KEY, "left").select(
            *KEY, (F.coalesce("before", F.lit(0)) > 1).alias("was"), (F.coalesce("before", F.lit(0)) + F.col("more") > 1).alias("now"))
        # Unless a key turns repeated or unique, only the changed records matter, however many hold it.
        changed = keys.select(*KEY, F.col("record_id").alias("changed_id"), F.lit(True).alias("changed"))
        old = stored.join(totals, KEY).join(
            changed, [*[stored[c] == changed[c] for c in KEY], stored["record_id"].eqNullSafe(changed["changed_id"])], "left")
        old = old.where("was <> now or changed").select(*[stored[c] for c in KEY], "record_id", "n", F.lit(0).alias("more"), "was", "now")
        new = keys.join(totals, KEY).select(*KEY, "record_id", F.lit(0).alias("n"), F.col("n").alias("more"), "was", "now")
        members = old.unionByName(new).groupBy(*KEY, "record_id", "was", "now").agg(
            F.sum("n").alias("before"), (F.sum("n") + F.sum("more")).alias("after"))
        return members.select("rule_id", "record_id", (
            (F.col("now") & (F.col("after") > 0)).cast("long") - (F.col("was") & (F.col("before") > 0)).cast("long")).alias("n"))

    def failures(self, batches: int | None = None) -> DataFrame:
        """The failures relation after all batches, or after the first ``batches``: ``rule_id``, ``criticality``, ``record_id``."""
        criticality = self.spark.createDataFrame([(r.rule_id, r.criticality) for r in self.rules], "rule_id int, criticality int")
        found = self._counts("failing", batches).groupBy("rule_id", "record_id").agg(F.sum("n").alias("n")).where("n > 0")
        return found.join(F.broadcast(criticality), "rule_id").select(*checks.FAILURE_COLUMNS)

    def validation(self, source: DataFrame, batch_id: int | None = None, run_timestamp: dt.datetime | None = None) -> Validation:
        """The result of a run over ``source``, which must be the rows that all batches left, without checking them again."""
        failures = self.failures()
        total = self._counts("records").groupBy("record_id").agg(F.sum("n").alias("n")).where("n > 0").count()
        if not total:
            raise RuleError("the source has no rows")
        hard = routing.hard_ids(failures).agg(
            F.count("*").alias("ids"), F.coalesce(F.sum(F.octet_length(F.col("record_id").cast("string"))), F.lit(0)).alias("bytes"),
            F.count_if(F.col("record_id").isNull()).alias("nulls")).first()
        return Validation(self.spark, source, self.key, new_batch_id() if batch_id is None else batch_id,
                          run_timestamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), self.rules, self.skipped,
                          failures, total, 0.0, hard.ids, hard.bytes, BROADCAST_HARD_IDS_BELOW, hard.nulls > 0)
