"""Small rule sets and tables built by the tests themselves."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A starter catalog of nine checks; 1-4 and 7-9 also carry a row predicate.
STARTER_CHECKS = [
    (1, "not_null", "SELECT record_id FROM {table_name} WHERE {column_name} IS NULL",
     "{column_name} IS NULL"),
    (2, "range", "SELECT record_id FROM {table_name} WHERE {column_name} < {min} OR {column_name} > {max}",
     "{column_name} < {min} OR {column_name} > {max}"),
    (3, "pattern", "SELECT record_id FROM {table_name} WHERE NOT regexp_like({column_name}, '{pattern}')",
     "NOT regexp_like({column_name}, '{pattern}')"),
    (4, "allowed_values", "SELECT record_id FROM {table_name} WHERE {column_name} NOT IN ({allowed})",
     "{column_name} NOT IN ({allowed})"),
    (5, "unique", "SELECT record_id FROM (SELECT record_id, COUNT(*) OVER (PARTITION BY {column_name}) AS n "
                  "FROM {table_name} WHERE {column_name} IS NOT NULL) t WHERE n > 1", None),
    (6, "referential", "SELECT s.record_id FROM {table_name} s WHERE s.{column_name} IS NOT NULL AND NOT EXISTS "
                       "(SELECT 1 FROM {ref_table} r WHERE r.{ref_column} = s.{column_name})", None),
    (7, "length", "SELECT record_id FROM {table_name} WHERE length(trim({column_name})) NOT BETWEEN {min_len} "
                  "AND {max_len}", "length(trim({column_name})) NOT BETWEEN {min_len} AND {max_len}"),
    (8, "castable", "SELECT record_id FROM {table_name} WHERE {column_name} IS NOT NULL AND "
                    "try_cast({column_name} AS {type}) IS NULL",
     "{column_name} IS NOT NULL AND try_cast({column_name} AS {type}) IS NULL"),
    (9, "condition", "SELECT record_id FROM {table_name} WHERE NOT ({condition})", "NOT ({condition})"),
]

CHECKS_SCHEMA = "check_id int, check_name string, query_template string, fail_predicate string"
RULES_SCHEMA = ("rule_id int, check_id int, target_table string, target_column string, criticality int, "
                "threshold double, check_params string, active boolean")

# Eleven hand-checkable rows with ten distinct ids (r07 is stored twice); the
# names and addresses are made up for the test.
GOLDEN_ROWS = [
    ("r01", "Ann", "ann@example.com", 34, "US", 1),
    ("r02", None, "bob@example.com", 41, "DE", 2),
    ("r03", "Cy", "cy.example.com", 29, "US", 1),
    ("r04", "Di", "di@example.com", 150, "FR", 3),
    ("r05", None, "bad", 22, "XX", 2),
    ("r06", "Fay", None, None, None, None),
    ("r07", "Gus", "gus@example.com", 50, "US", 1),
    ("r07", "Gus", "gus@example.com", -1, "US", 1),
    ("r08", "Hal", "ann@example.com", 60, "DE", 3),
    ("r09", "Ivy", "ivy@example.com", 18, "FR", 99),
    ("r10", "Jo", "jo@example.com", 120, "US", 2),
]
GOLDEN_SCHEMA = "record_id string, name string, email string, age int, country string, nation_id int"

GOLDEN_RULES = [
    (1, 1, "t", "name", 1, None, None, True),
    (2, 2, "t", "age", 1, 20.0, '{"min": 0, "max": 120}', True),
    (3, 3, "t", "email", 0, 10.0, '{"pattern": "^[^@]+@[^@]+$"}', True),
    (4, 4, "t", "country", 0, 10.0, "{\"allowed\": \"'US','DE','FR'\"}", True),
    (5, 5, "t", "email", 0, 0.0, None, True),
    (6, 6, "t", "nation_id", 2, 0.0, '{"ref_table": "nation_keys", "ref_column": "n_nationkey"}', True),
    (7, 99, "t", "name", 1, 0.0, None, True),
    (8, 1, "t", "email", 1, 0.0, None, False),
    (9, 1, "t", "age", 1, 0.0, None, None),
]


def checks_df(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows or STARTER_CHECKS, CHECKS_SCHEMA)


def rules_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, RULES_SCHEMA)


def golden(spark: SparkSession):
    """(source, rules, checks) of the hand-checkable run, nation keys registered."""
    spark.createDataFrame([(k,) for k in range(25)], "n_nationkey int").createOrReplaceTempView("nation_keys")
    return (spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA), rules_df(spark, GOLDEN_RULES),
            checks_df(spark))
