"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store holds two tables.  Its entries say what each document counts for: a
new document adds its tokens, a deleted one takes back what it had added, a
revised one does both.  Its rollups hold, for each batch of changes, the sums
of that batch's entries by source, language and tokenizer.  Totals add rollups
and never read entries; totals of several stores can be added.

A batch looks up only the entries of its own documents.  ``compact`` keeps one
entry for each document, sorted by id, and one rollup for all batches so far,
so that neither table's reading grows with the number of past changes.

Batches and compactions take effect by one small row in the store's list of
commits, written last.  Applying a batch again does nothing; what an attempt
that broke off has written is never read.  One writer at a time may change a store.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.llm.texts import find_words, slices
from dqsieve.llm.tokens import token_counts, tokenizer_path

KEYS = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
ROLLUPS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "attempt string, batches array<long>"


def counter(tokenizer: str | None = None):
    """A column function from texts to their number of tokens; null and empty texts have none."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf(T.LongType())
    def n_tokens(texts: pa.Array) -> pa.Array:
        parts = [token_counts(find_words(p.column("text")), path) for p in slices([pa.record_batch([texts], ["text"])])]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return n_tokens


def _commits(spark: SparkSession, store: str) -> list:
    """The commits that count: every batch is in exactly one, the one that covers most batches."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return []
    counting, covered = [], set()
    rows = spark.read.schema(COMMITS).parquet(f"{store}/commits").collect()  # one short row for each batch
    for row in sorted(rows, key=lambda r: (-len(r.batches), r.attempt)):
        if covered.isdisjoint(row.batches):
            counting.append(row)
            covered.update(row.batches)
    return counting


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """What the counting commits wrote to one of the store's tables."""
    paths = [f"{store}/{table}/{c.attempt}" for c in _commits(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def entries(spark: SparkSession, store: str) -> DataFrame:
    """Signed entries of all documents; those of one document add up to what it counts for now."""
    return _read(spark, store, "entries", ENTRIES)


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")) \
        .where("documents <> 0 or tokens <> 0")


def _commit(spark: SparkSession, store: str, attempt: str, batches: list[int], rollups: DataFrame) -> None:
    rollups.coalesce(1).write.parquet(f"{store}/rollups/{attempt}")
    spark.createDataFrame([(attempt, batches)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def apply_batch(spark: SparkSession, store: str, batch: int, changes: DataFrame, version: str, tokenizer: str | None = None) -> bool:
    """Apply ``changes`` to the store as batch number ``batch``; False if that batch had been applied before.

    ``changes`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``deleted``
    (null: false).  A row replaces whatever earlier batches said of its
    document, counted by the tokenizer called ``version``.  Of rows with equal
    ids in a batch one counts: a deletion, else the one with the smallest
    hash.  Rows with a null id are ignored, since nothing could revise them.
    """
    if any(batch in c.batches for c in _commits(spark, store)):
        return False
    first = Window.partitionBy("doc_id").orderBy(F.desc("gone"), F.xxhash64("source", "lang", "tokens"))
    counted = changes.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.lit(version).alias("tokenizer"),
        counter(tokenizer)("text").alias("tokens"), F.coalesce("deleted", F.lit(False)).alias("gone"))
    own = counted.withColumn("nth", F.row_number().over(first)).where("nth = 1")
    new = own.where("not gone").select("doc_id", *KEYS, F.lit(1).cast("long").alias("documents"), "tokens")
    ids = changes.select(F.col("doc_id").cast("long").alias("doc_id"))
    # The range of ids lets the scan skip files of other documents.
    low, high = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    near = entries(spark, store).where(F.col("doc_id").between(F.lit(low).cast("long"), F.lit(high).cast("long")))
    held = _sums(near.join(ids, "doc_id", "left_semi"), "doc_id", *KEYS)
    back = held.select("doc_id", *KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
    attempt = uuid.uuid4().hex
    written = f"{store}/entries/{attempt}"
    back.unionByName(new).write.parquet(written)
    _commit(spark, store, attempt, [batch], _sums(spark.read.schema(ENTRIES).parquet(written), *KEYS))
    return True


def compact(spark: SparkSession, store: str) -> None:
    """Put one entry for each present document, and one rollup, in place of those of all batches so far.

    Totals stay as they are, and the batches still count as applied.  Files of
    the replaced entries stay where they are, for readers that began before.
    """
    batches = sorted(b for c in _commits(spark, store) for b in c.batches)
    if len(batches) < 2:
        return
    attempt = uuid.uuid4().hex
    _sums(entries(spark, store), "doc_id", *KEYS).repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .write.parquet(f"{store}/entries/{attempt}")
    _commit(spark, store, attempt, batches, totals(spark, store))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; null is a source or language of its own."""
    return _sums(_read(spark, store, "rollups", ROLLUPS), *KEYS)
