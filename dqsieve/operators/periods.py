"""Distinct records of any range of load days, from small stored daily summaries.

A record loaded on several days counts once for a range, so daily counts cannot
be added.  Each day keeps a sketch of its records instead, and one of those that
are quarantined; sketches of several days merge into that of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqsieve.operators import routing

# A sketch of 2**14 bytes; its standard error is about 0.8 percent, and small counts are nearly exact.
SKETCH_BITS = 14


def daily_summaries(source: DataFrame, failures: DataFrame, key: str = "record_id", time_column: str = "loaded_at") -> DataFrame:
    """One row for each load day: ``load_day``, and sketches of its ``ids`` and ``quarantined_ids`` (NULL is one id)."""
    hard = routing.hard_ids(failures).select(F.col("record_id").alias("hard_id"), F.lit(True).alias("hard"))
    rows = source.select(F.to_date(time_column).alias("load_day"), F.col(key).alias("record_id"))
    marked = rows.join(hard, F.col("record_id").eqNullSafe(F.col("hard_id")), "left").withColumn("hash", F.xxhash64("record_id"))
    return marked.groupBy("load_day").agg(
        F.hll_sketch_agg("hash", SKETCH_BITS).alias("ids"),
        F.hll_sketch_agg(F.when(F.col("hard"), F.col("hash")), SKETCH_BITS).alias("quarantined_ids"))


def period_counts(summaries: DataFrame) -> DataFrame:
    """Estimated ``ids`` and ``quarantined_ids`` of every range from ``first_day`` to ``last_day``, both included."""
    starts = summaries.select(F.col("load_day").alias("first_day"))
    days = summaries.join(F.broadcast(starts), F.col("first_day") <= F.col("load_day"))
    so_far = Window.partitionBy("first_day").orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("first_day", F.col("load_day").alias("last_day"), *[
        F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).cast("double").alias(c) for c in ("ids", "quarantined_ids")])
