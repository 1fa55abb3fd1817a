"""Routing: id sets derived from the failures relation, and the row split.

A record is all source rows sharing a record id; a NULL id is one record.  Ids
that fail any criticality-1 rule are *hard* and all their rows go to the
quarantine output; every other row passes.  Thresholds and statuses never
affect routing.

Every join on the record id is null-safe (``<=>``), which Spark still plans as
an equi-join.  No side is forced to broadcast: one bad batch can fail every
record, so the hard-id set is as large as the source in the worst case, and
adaptive execution picks the join from the measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_ALIAS = "dqsieve_key"

def latest_load_order() -> tuple[Column, ...]:
    """Order that picks the surviving row of a record id when de-duplicating:
    latest load, then largest amount, then smallest status (NULLs last)."""
    return (F.col("loaded_at").desc_nulls_last(),
            F.col("amount").desc_nulls_last(),
            F.col("status").asc_nulls_last())


def dedupe_by_key(source: DataFrame, key: str = "record_id",
                  order: tuple[Column, ...] | None = None) -> DataFrame:
    """Keep one row per key (NULL keys form one group), the first in ``order``.

    By default ``latest_load_order``, then every other column in source order
    (ascending, NULLs last), so the kept row is the same on every run even when
    rows tie on load time, amount and status.  ``row_number() ... = 1`` is
    planned with a window group limit, so each map task keeps only its best row
    per key before the shuffle.
    """
    if order is None:
        ranked = {key, "loaded_at", "amount", "status"}
        order = latest_load_order() + tuple(
            F.col(c).asc_nulls_last() for c in source.columns if c not in ranked)
    w = Window.partitionBy(key).orderBy(*order)
    return (source.withColumn("dqsieve_rank", F.row_number().over(w))
            .where(F.col("dqsieve_rank") == 1)
            .drop("dqsieve_rank"))


def _keys(df: DataFrame, column: str = "record_id") -> DataFrame:
    return df.select(F.col(column).alias(KEY_ALIAS))


def semi_join(rows: DataFrame, ids: DataFrame, key: str = "record_id",
              id_column: str = "record_id") -> DataFrame:
    """Rows whose key occurs in ``ids`` (NULL matches NULL); columns unchanged."""
    right = _keys(ids, id_column)
    return rows.join(right, rows[key].eqNullSafe(right[KEY_ALIAS]), "left_semi")


def anti_join(rows: DataFrame, ids: DataFrame, key: str = "record_id",
              id_column: str = "record_id") -> DataFrame:
    """Rows whose key does not occur in ``ids`` (NULL matches NULL)."""
    right = _keys(ids, id_column)
    return rows.join(right, rows[key].eqNullSafe(right[KEY_ALIAS]), "left_anti")


def source_ids(source: DataFrame, key: str = "record_id") -> DataFrame:
    """Distinct record ids of the source, NULL as one id."""
    return source.select(F.col(key).alias("record_id")).distinct()


def population(source: DataFrame, key: str = "record_id") -> DataFrame:
    """One row: distinct ids (NULL one value) and rows of the source.

    Grouping by the key counts NULL as one group; the per-key counts are
    pre-aggregated in each map task before the shuffle.
    """
    per_key = source.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("source_rows"))


def hard_ids(failures: DataFrame) -> DataFrame:
    """Distinct ids failing any rule with criticality exactly 1."""
    return failures.where(F.col("criticality") == 1).select("record_id").distinct()


def failed_ids(failures: DataFrame) -> DataFrame:
    """Distinct failing ids of any rule, with whether any failure is hard."""
    return failures.groupBy("record_id").agg(
        F.bool_or(F.col("criticality") == 1).alias("is_hard"))


def soft_only_ids(failures: DataFrame) -> DataFrame:
    """Ids failing only rules whose criticality is not 1."""
    return failed_ids(failures).where(~F.col("is_hard")).select("record_id")


def failures_by_criticality(failures: DataFrame) -> DataFrame:
    """Distinct (record_id, severity) with severity 'hard' or 'soft'."""
    severity = F.when(F.col("criticality") == 1, F.lit("hard")).otherwise(F.lit("soft"))
    return failures.select("record_id", severity.alias("severity")).distinct()


def clean_ids(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Source ids that fail no executed rule."""
    return anti_join(source_ids(source, key), failures.select("record_id"))


def passed_ids(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Source ids that fail no hard rule: clean ids plus soft-only ids."""
    return anti_join(source_ids(source, key), hard_ids(failures))


def record_classes(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Every source id as 'hard', 'soft' or 'clean', with its route and row count."""
    per_id = source.groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("rows"))
    flags = failed_ids(failures).select(F.col("record_id").alias(KEY_ALIAS), "is_hard")
    joined = per_id.join(flags, per_id["record_id"].eqNullSafe(flags[KEY_ALIAS]), "left")
    cls = (F.when(F.col("is_hard"), F.lit("hard"))
           .when(F.col("is_hard").isNotNull(), F.lit("soft"))
           .otherwise(F.lit("clean")))
    route = F.when(F.col("is_hard"), F.lit("quarantined")).otherwise(F.lit("passed"))
    return joined.select("record_id", cls.alias("class"), route.alias("route"),
                         F.col("rows").cast("bigint"))


def quarantined_rows(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Source rows whose id is hard, repeats kept, columns and order unchanged."""
    return semi_join(source, hard_ids(failures), key)


def passed_rows(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Source rows whose id is not hard, repeats kept, columns and order unchanged."""
    return anti_join(source, hard_ids(failures), key)


# Reference SQL (DuckDB dialect, tables registered under their names) stating
# the same results; the test suite compares each query with it.
POPULATION_SQL = """
SELECT count(DISTINCT record_id) + max(CASE WHEN record_id IS NULL THEN 1 ELSE 0 END) AS total_rows,
       count(*) AS source_rows
FROM dq_source
"""

DEDUPE_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id
                               ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
                                        status ASC NULLS LAST, account_id ASC NULLS LAST,
                                        customer_name ASC NULLS LAST, email ASC NULLS LAST,
                                        phone ASC NULLS LAST, country_code ASC NULLS LAST,
                                        postal_code ASC NULLS LAST, currency ASC NULLS LAST,
                                        quantity_text ASC NULLS LAST, event_ts ASC NULLS LAST,
                                        source_system ASC NULLS LAST, notes ASC NULLS LAST,
                                        tags ASC NULLS LAST) AS rn
  FROM dq_source) WHERE rn = 1
"""
