"""Rule and check-catalog operators.

The rule table says which checks to run and how (column, parameters,
criticality, threshold).  The check catalog holds one SQL template per check.
Both are small control tables: every operator here is an ordinary DataFrame
query over them, and only ``resolve_rules`` brings the bound rules of a run to
the driver, where ``spark.sql`` needs their text.
"""

from __future__ import annotations

import sys
import logging
import re
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.functions import binding
from dqsieve.functions.binding import PLACEHOLDER_PATTERN, BindError, bind

# Binding runs in Python tasks over the rule table.  Its module needs only the
# standard library, so it is shipped with the task by value and executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[BindError.__module__])

RULE_COLUMNS = [
    ("rule_id", T.IntegerType()),
    ("check_id", T.IntegerType()),
    ("target_table", T.StringType()),
    ("target_column", T.StringType()),
    ("criticality", T.IntegerType()),
    ("threshold", T.DoubleType()),
    ("check_params", T.StringType()),
    ("active", T.BooleanType()),
]

CHECK_COLUMNS = [
    ("check_id", T.IntegerType()),
    ("check_name", T.StringType()),
    ("query_template", T.StringType()),
    ("fail_predicate", T.StringType()),
]


class RuleError(RuntimeError):
    """The rules of a run cannot be executed; nothing may be written."""


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Give a rule table the full column set and types.

    ``threshold`` and ``check_params`` may be absent.  A table without
    ``rule_id`` gets one by numbering the rules in the order of all their
    columns, so identical rules still count separately.
    """
    present = set(rules.columns)
    out = rules
    for name, dtype in RULE_COLUMNS:
        if name == "rule_id":
            continue
        if name not in present:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    if "rule_id" not in present:
        order = [F.col(n).asc_nulls_first() for n, _ in RULE_COLUMNS if n != "rule_id"]
        out = out.withColumn("rule_id", F.row_number().over(Window.orderBy(*order)))
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in RULE_COLUMNS])


def normalize_checks(checks: DataFrame) -> DataFrame:
    """Give a check catalog its columns; ``fail_predicate`` may be absent."""
    out = checks
    if "fail_predicate" not in checks.columns:
        out = out.withColumn("fail_predicate", F.lit(None).cast(T.StringType()))
    if "check_name" not in checks.columns:
        out = out.withColumn("check_name", F.lit(None).cast(T.StringType()))
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in CHECK_COLUMNS])


def with_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """A control table after a release: each changed row replaces all rows with its key, or is added."""
    return current.join(changes.select(key), key, "left_anti").unionByName(changes)


def is_active() -> F.Column:
    """Only a TRUE flag is active; FALSE and NULL are not."""
    return F.col("active").eqNullSafe(F.lit(True))


def active_rules(rules: DataFrame, require: bool = True) -> DataFrame:
    """Rules a run executes: ``active`` exactly TRUE, unknown checks included."""
    out = normalize_rules(rules).where(is_active())
    if require and out.isEmpty():
        raise RuleError("no active rule: a run needs at least one")
    return out


def _catalog_stats(checks: DataFrame) -> DataFrame:
    return normalize_checks(checks).groupBy("check_id").agg(
        F.count_distinct("query_template").alias("templates"),
        F.count(F.lit(1)).alias("rows"),
        F.min("check_name").alias("check_name"),
        F.min("query_template").alias("query_template"),
        F.min("fail_predicate").alias("fail_predicate"),
    )


def check_catalog(checks: DataFrame) -> DataFrame:
    """One row per check id whose catalog rows all carry the same template."""
    return (_catalog_stats(checks).where(F.col("templates") == 1)
            .select("check_id", "check_name", "query_template", "fail_predicate"))


def check_catalog_conflicts(checks: DataFrame) -> DataFrame:
    """Check ids with two or more different templates (exact text)."""
    return (_catalog_stats(checks).where(F.col("templates") >= 2)
            .select("check_id", F.col("templates").cast("bigint"), F.col("rows").cast("bigint")))


def skipped_rules(rules: DataFrame, checks: DataFrame) -> DataFrame:
    """Active rules whose check id is not in the catalog at all."""
    ids = normalize_checks(checks).select("check_id")
    return (active_rules(rules, require=False)
            .join(ids, "check_id", "left_anti")
            .select("rule_id", "check_id", "target_column", "criticality"))


def _raise_on_conflicts(active: DataFrame, checks: DataFrame) -> None:
    hit = active.join(check_catalog_conflicts(checks).select("check_id"), "check_id", "left_semi")
    bad = [r.rule_id for r in hit.select("rule_id").collect()]
    if bad:
        raise RuleError(f"conflicting check templates for active rules {sorted(bad)}")


def rule_lookup(rules: DataFrame, checks: DataFrame, check_conflicts: bool = True) -> DataFrame:
    """Active rules with their check's name, template and row predicate.

    Rules on unknown checks are dropped (see ``skipped_rules``); a rule on a
    check with conflicting templates is an error.
    """
    active = active_rules(rules, require=False)
    if check_conflicts:
        _raise_on_conflicts(active, checks)
    return active.join(check_catalog(checks), "check_id", "inner").select(
        "rule_id", "check_id", "check_name", "query_template", "fail_predicate",
        "target_table", "target_column", "criticality", "threshold", "check_params")


def template_placeholders(checks: DataFrame) -> DataFrame:
    """Placeholders each check's templates need, with how many templates use them."""
    templates = normalize_checks(checks).select("check_id", "query_template").distinct()
    names = F.array_distinct(F.regexp_extract_all("query_template", F.lit(PLACEHOLDER_PATTERN), 1))
    return (templates.select("check_id", F.explode(names).alias("placeholder"))
            .groupBy("check_id", "placeholder")
            .agg(F.count(F.lit(1)).alias("uses")))


_PARAM_TYPE = T.ArrayType(T.StructType([
    T.StructField("param_key", T.StringType()),
    T.StructField("param_value", T.StringType()),
]))


_render_params_udf = F.udf(binding.params_or_none, _PARAM_TYPE, useArrow=True)


def rule_parameters(rules: DataFrame) -> DataFrame:
    """Every rule's parameters as (key, bound text) rows; invalid params give none."""
    rules = normalize_rules(rules)
    return rules.select(
        "rule_id", F.explode(_render_params_udf("check_params")).alias("p")
    ).select("rule_id", "p.param_key", "p.param_value")


_BIND_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("detail", T.StringType()),
])


_bind_udf = F.udf(binding.bind_row, _BIND_TYPE, useArrow=True)


def bound_rules(rules: DataFrame, checks: DataFrame, table_name: str = "dq_source") -> DataFrame:
    """SQL text each active rule with a known check runs; binding errors raise."""
    lookup = rule_lookup(rules, checks)
    bound = lookup.select(
        "rule_id", "check_id",
        _bind_udf("query_template", F.lit(table_name), "target_column", "check_params").alias("b"))
    bad = bound.where(F.col("b.problem").isNotNull()).select("rule_id", "b.problem", "b.detail").collect()
    if bad:
        first = sorted(bad, key=lambda r: r.rule_id)[0]
        raise RuleError(f"rule {first.rule_id} cannot be bound: {first.problem}: {first.detail}")
    return bound.select("rule_id", "check_id", F.col("b.text").alias("bound_sql"))


def invalid_rules(rules: DataFrame, checks: DataFrame, table_name: str = "dq_source") -> DataFrame:
    """Every rule, active or not, that cannot run, with the first reason."""
    rules = normalize_rules(rules)
    stats = _catalog_stats(checks).select("check_id", "templates", "query_template")
    joined = rules.join(stats, "check_id", "left")
    bound = _bind_udf("query_template", F.lit(table_name), "target_column", "check_params")
    with_bind = joined.withColumn("b", F.when(F.col("templates") == 1, bound))
    problem = (F.when(F.col("templates").isNull(), F.lit("unknown_check"))
               .when(F.col("templates") > 1, F.lit("conflicting_check"))
               .otherwise(F.col("b.problem")))
    detail = (F.when(F.col("templates").isNull(),
                     F.concat(F.lit("check_id "), F.col("check_id").cast("string"), F.lit(" is not in the catalog")))
              .when(F.col("templates") > 1,
                    F.concat(F.lit("check_id "), F.col("check_id").cast("string"),
                             F.lit(" has "), F.col("templates").cast("string"), F.lit(" templates")))
              .otherwise(F.col("b.detail")))
    return (with_bind.select("rule_id", "active", problem.alias("problem"), detail.alias("detail"))
            .where(F.col("problem").isNotNull()))


@dataclass(frozen=True)
class ResolvedRule:
    """One executable rule of a run, bound against the run's source view."""

    rule_id: int
    check_id: int
    check_name: str | None
    target_table: str | None
    target_column: str | None
    criticality: int
    threshold: float | None
    check_params: str | None
    template: str
    sql: str
    predicate: str | None
    # The template's own condition, if it looks at one row at a time.
    row_condition: str | None = None


_ROW_TEMPLATE = re.compile(r"\s*SELECT\s+record_id\s+FROM\s+\{table_name\}\s+WHERE\s+(.+?)[\s;]*", re.IGNORECASE | re.DOTALL)


def row_condition(template: str) -> str | None:
    """The condition of a template that only filters the source, row by row; None for any other template."""
    match = _ROW_TEMPLATE.fullmatch(template)
    if match is None or re.search(r"\bselect\b", match[1], re.IGNORECASE):
        return None
    return match[1]


def resolve_rules(rules: DataFrame, checks: DataFrame, table_name: str,
                  require: bool = True) -> tuple[list[ResolvedRule], list[int]]:
    """Bind every active rule with a known check against ``table_name``.

    Returns the executable rules and the ids of skipped rules (unknown check).
    Any binding error, a conflicting check, or no active rule raises
    ``RuleError`` before anything runs.  One query joins the active rules to
    the catalog statistics; its rows (one per active rule) are the only data
    a run brings to the driver, because ``spark.sql`` needs the bound text.
    """
    plan_rows = (active_rules(rules, require=False)
                 .join(_catalog_stats(checks), "check_id", "left")
                 .orderBy("rule_id").collect())
    if require and not plan_rows:
        raise RuleError("no active rule: a run needs at least one")
    conflicting = [r.rule_id for r in plan_rows if r.templates is not None and r.templates > 1]
    if conflicting:
        raise RuleError(f"conflicting check templates for active rules {conflicting}")
    skipped = [r.rule_id for r in plan_rows if r.templates is None]
    if skipped:
        logging.getLogger(__name__).warning("rules %s are skipped: their checks are not in the catalog", skipped)
    resolved = []
    for row in plan_rows:
        if row.templates is None:
            continue
        try:
            sql = bind(row.query_template, table_name, row.target_column, row.check_params)
        except BindError as err:
            raise RuleError(f"rule {row.rule_id} (check {row.check_id}) cannot be bound: {err}") from err
        predicate = None
        if row.fail_predicate is not None:
            try:
                predicate = bind(row.fail_predicate, table_name, row.target_column, row.check_params)
            except BindError:
                predicate = None
        condition = row_condition(row.query_template)
        resolved.append(ResolvedRule(
            rule_id=row.rule_id, check_id=row.check_id, check_name=row.check_name,
            target_table=row.target_table, target_column=row.target_column,
            criticality=row.criticality, threshold=row.threshold,
            check_params=row.check_params, template=row.query_template,
            sql=sql, predicate=predicate,
            row_condition=condition and bind(condition, table_name, row.target_column, row.check_params)))
    return resolved, skipped


# Reference SQL (DuckDB dialect, tables registered under their names) stating
# the same results; the test suite compares each query with it.
ACTIVE_RULES_SQL = "SELECT * FROM dq_rules WHERE active IS TRUE"

CHECK_CATALOG_SQL = """
SELECT check_id, min(check_name) AS check_name, min(query_template) AS query_template,
       min(fail_predicate) AS fail_predicate
FROM dq_checks GROUP BY check_id HAVING count(DISTINCT query_template) = 1
"""

CHECK_CATALOG_CONFLICTS_SQL = """
SELECT check_id, count(DISTINCT query_template) AS templates, count(*) AS rows
FROM dq_checks GROUP BY check_id HAVING count(DISTINCT query_template) >= 2
"""

SKIPPED_RULES_SQL = """
SELECT rule_id, check_id, target_column, criticality FROM dq_rules r
WHERE active IS TRUE AND NOT EXISTS (SELECT 1 FROM dq_checks c WHERE c.check_id = r.check_id)
"""

RULE_LOOKUP_SQL = """
SELECT r.rule_id, r.check_id, min(c.check_name) AS check_name, min(c.query_template) AS query_template
FROM dq_rules r JOIN dq_checks c ON c.check_id = r.check_id
WHERE r.active IS TRUE GROUP BY r.rule_id, r.check_id
"""
