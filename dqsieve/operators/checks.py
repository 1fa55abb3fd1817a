"""The failures relation: every failing record id of every executed rule.

``failures(rule_id, criticality, record_id)`` is built from three kinds of plan
and everything downstream (counts, verdicts, routing, reports) derives from it:

* **Row predicates.**  A check whose catalog row carries a ``fail_predicate``
  looks at one row only.  All such rules are evaluated in a single scan of the
  source: each row yields the array of rule ids it fails, which is exploded.
  N row-local rules cost one scan instead of N.
* **Cross-row checks together.**  The uniqueness and duplicate-row templates
  count rows with ``COUNT(*) OVER (PARTITION BY ...)``.  A window sends every
  row of a value to one task, so a hot value (one account holding a third of
  the rows) becomes one huge task.  When the catalog template is exactly one of
  those texts, its rule only gives a key for each row.  The keys of all such
  rules are counted in one aggregate, pre-aggregated map-side, and the rows with
  repeated keys found by one semi-join, whose hot keys adaptive execution
  splits: two scans and one set of shuffles, however many rules there are.
* **Templates as written.**  Every other check runs its bound SQL through
  ``spark.sql``.  Its ids are limited to ids present in the source, so a
  template that reads another table cannot invent records.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.functions.binding import BindError, bind
from dqsieve.operators.rules import ResolvedRule

# Starter-catalog templates whose semantics the engine knows.  A catalog row
# whose template equals one of these texts exactly may be run through the
# equivalent plan below; any other text runs as written.
UNIQUE_TEMPLATE = (
    "SELECT record_id FROM (SELECT record_id, COUNT(*) OVER (PARTITION BY {column_name}) AS n "
    "FROM {table_name} WHERE {column_name} IS NOT NULL) t WHERE n > 1")
DUPLICATE_ROW_TEMPLATE = (
    "SELECT record_id FROM (SELECT record_id, COUNT(*) OVER (PARTITION BY {columns}) AS n "
    "FROM {table_name}) t WHERE n > 1")
REFERENTIAL_TEMPLATE = (
    "SELECT s.record_id FROM {table_name} s WHERE s.{column_name} IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM {ref_table} r WHERE r.{ref_column} = s.{column_name})")

# What makes two rows count as equal under the two window templates.  Struct
# equality treats NULL fields as equal, like window partitioning does; a NULL
# key takes no part.
ROW_KEYS = {
    UNIQUE_TEMPLATE: "CASE WHEN {column_name} IS NOT NULL THEN struct({column_name}) END",
    DUPLICATE_ROW_TEMPLATE: "struct({columns})",
}
# Templates known to return only ids read from {table_name} itself.
SOURCE_ONLY_TEMPLATES = {UNIQUE_TEMPLATE, DUPLICATE_ROW_TEMPLATE, REFERENTIAL_TEMPLATE}

FAILURE_COLUMNS = ["rule_id", "criticality", "record_id"]


@dataclass(frozen=True)
class CheckPlan:
    """How each rule of a run is evaluated."""

    predicate_rules: list[ResolvedRule]
    keyed_rules: list[tuple[ResolvedRule, str]]
    sql_rules: list[ResolvedRule]
    trusted_sql_rules: list[ResolvedRule]


def new_view_name(prefix: str = "dqsieve_source") -> str:
    """A view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def register_source(source: DataFrame) -> str:
    """Register the source under a view name unique to this run."""
    name = new_view_name()
    source.createOrReplaceTempView(name)
    return name


def _analyses(source: DataFrame, predicates: list[str]) -> bool:
    try:
        source.select(*[F.expr(p) for p in predicates]).schema
        return True
    except Exception:
        return False


def _working_predicates(source: DataFrame, rules: list[ResolvedRule]) -> set[int]:
    """Rule ids whose row condition analyses against the source (one pass if all do)."""
    candidates = [r for r in rules if r.row_condition is not None]
    if not candidates:
        return set()
    if _analyses(source, [r.row_condition for r in candidates]):
        return {r.rule_id for r in candidates}
    return {r.rule_id for r in candidates if _analyses(source, [r.row_condition])}


def plan_checks(source: DataFrame, rules: list[ResolvedRule], view_name: str,
                use_predicates: bool = True, use_set_forms: bool = True) -> CheckPlan:
    """Choose the evaluation path of every rule (see the module notes)."""
    predicate_rules, keyed_rules, sql_rules, trusted = [], [], [], []
    working = _working_predicates(source, rules) if use_predicates else set()
    for rule in rules:
        if rule.rule_id in working:
            predicate_rules.append(rule)
            continue
        if use_set_forms and rule.template in ROW_KEYS:
            row_key = bind(ROW_KEYS[rule.template], view_name, rule.target_column, rule.check_params)
            if _analyses(source, [row_key]):  # else the template itself will tell what is wrong
                keyed_rules.append((rule, row_key))
                continue
        if rule.template in SOURCE_ONLY_TEMPLATES:
            trusted.append(rule)
        else:
            sql_rules.append(rule)
    return CheckPlan(predicate_rules, keyed_rules, sql_rules, trusted)


def _template_ids(spark: SparkSession, sql: str, key: str, rule: ResolvedRule) -> DataFrame:
    try:
        result = spark.sql(f"SELECT `{key}` FROM ({sql}) AS dqsieve_check")
    except Exception as exc:
        raise RuntimeError(f"rule {rule.rule_id} (check {rule.check_id}) failed: {exc}") from exc
    return result.select(F.lit(rule.rule_id).alias("rule_id"), F.col(key).alias("record_id"))


def predicate_failures(source: DataFrame, conditions: dict[int, str], key: str = "record_id") -> DataFrame:
    """(rule_id, record_id) rows where a rule's condition holds, from one source scan."""
    flags = [F.when(F.expr(condition), F.lit(rule_id)) for rule_id, condition in conditions.items()]
    return source.select(
        F.explode(F.array_compact(F.array(*flags))).alias("rule_id"),
        F.col(key).alias("record_id"))


def keyed_rows(source: DataFrame, row_keys: dict[int, str], *columns: str) -> DataFrame:
    """One row for each source row and rule, with the rule's ``row_key`` and the ``columns``.

    ``row_keys`` has each rule's key as an SQL expression that gives a struct,
    or NULL where the row takes no part.  A ``row_key`` holds the rule's id and
    the key's values; rules whose keys have equal types share a field.
    """
    types = [f.dataType for f in source.select(*[F.expr(k).alias(f"k{i}") for i, k in enumerate(row_keys.values())]).schema]
    shapes = [T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(t.fields)]) for t in types]
    distinct = [s for i, s in enumerate(shapes) if s not in shapes[:i]]
    tagged = []
    for (rule_id, row_key), shape in zip(row_keys.items(), shapes, strict=True):
        own = F.expr(row_key).cast(shape)
        fields = [(own if other == shape else F.lit(None).cast(other)).alias(f"s{i}") for i, other in enumerate(distinct)]
        tagged.append(F.when(own.isNotNull(), F.struct(F.lit(rule_id).alias("rule_id"), *fields)))
    return source.select(F.explode(F.array_compact(F.array(*tagged))).alias("row_key"), *columns)


def repeated_key_failures(source: DataFrame, row_keys: dict[int, str], key: str = "record_id") -> DataFrame:
    """(rule_id, record_id) rows whose key under a rule occurs in more than one row; ``row_keys`` as for ``keyed_rows``."""
    keyed = keyed_rows(source, row_keys, key)
    repeated = keyed.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select(F.col("row_key").alias("repeated"))
    return keyed.join(repeated, F.col("row_key") == F.col("repeated"), "left_semi").select(
        "row_key.rule_id", F.col(key).alias("record_id"))


def restrict_to_source(ids: DataFrame, source: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep rows whose record_id occurs in the source, NULL matching NULL."""
    source_ids = source.select(F.col(key).alias("dqsieve_key"))
    return ids.join(source_ids, ids["record_id"].eqNullSafe(source_ids["dqsieve_key"]), "left_semi")


def failures(source: DataFrame, rules: list[ResolvedRule], view_name: str,
             key: str = "record_id", use_predicates: bool = True,
             use_set_forms: bool = True) -> DataFrame:
    """The distinct (rule_id, criticality, record_id) failures of ``rules``.

    ``view_name`` must be the temp view the rules were bound against, holding
    ``source``.  The result is lazy; a run materialises it once.
    """
    spark = source.sparkSession
    plan = plan_checks(source, rules, view_name, use_predicates, use_set_forms)
    parts = []
    if plan.predicate_rules:
        parts.append(predicate_failures(source, {r.rule_id: r.row_condition for r in plan.predicate_rules}, key))
    if plan.keyed_rules:
        parts.append(repeated_key_failures(source, {r.rule_id: k for r, k in plan.keyed_rules}, key))
    for rule in plan.trusted_sql_rules:
        parts.append(_template_ids(spark, rule.sql, key, rule))
    if plan.sql_rules:
        untrusted = reduce(DataFrame.unionByName,
                           [_template_ids(spark, r.sql, key, r) for r in plan.sql_rules])
        parts.append(restrict_to_source(untrusted, source, key))
    key_type = source.schema[key].dataType
    if not parts:
        empty = spark.createDataFrame([], f"rule_id int, record_id {key_type.simpleString()}")
        parts.append(empty)
    ids = reduce(DataFrame.unionByName, parts).distinct()
    criticality = F.create_map(*[x for r in rules for x in (F.lit(r.rule_id), F.lit(r.criticality))]) \
        if rules else F.create_map().cast("map<int,int>")
    return ids.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.element_at(criticality, F.col("rule_id")).cast("int").alias("criticality"),
        F.col("record_id").cast(key_type).alias("record_id"))


def template_failures(source: DataFrame, rule: ResolvedRule, key: str = "record_id") -> DataFrame:
    """Distinct ids the rule's bound template returns, limited to source ids."""
    spark = source.sparkSession
    ids = _template_ids(spark, rule.sql, key, rule)
    return restrict_to_source(ids, source, key).distinct()


def predicate_consistency(source: DataFrame, rules: list[ResolvedRule],
                          key: str = "record_id") -> DataFrame:
    """(rule_id, record_id, in_template) where predicate and template disagree.

    Both sides are computed from the data: the template through ``spark.sql``
    as written, the predicate as a row filter.  Tagged rows are grouped on
    (rule_id, record_id); an id is reported when exactly one side returns it.
    """
    spark = source.sparkSession
    with_pred = [r for r in rules if r.predicate is not None]
    if not with_pred:
        return spark.createDataFrame([], "rule_id int, record_id string, in_template boolean")
    template_side = reduce(DataFrame.unionByName, [
        _template_ids(spark, r.sql, key, r) for r in with_pred]).select(
        "rule_id", "record_id", F.lit(1).alias("t"), F.lit(0).alias("p"))
    predicate_side = predicate_failures(source, {r.rule_id: r.predicate for r in with_pred}, key).select(
        "rule_id", "record_id", F.lit(0).alias("t"), F.lit(1).alias("p"))
    tagged = template_side.unionByName(predicate_side).groupBy("rule_id", "record_id").agg(
        F.max("t").alias("t"), F.max("p").alias("p"))
    return tagged.where(F.col("t") != F.col("p")).select(
        F.col("rule_id").cast("int"), "record_id", (F.col("t") == 1).alias("in_template"))


def _error_class(exc: Exception) -> str:
    text = str(exc)
    cond = getattr(exc, "getCondition", None)
    condition = cond() if callable(cond) else None
    condition = condition or getattr(exc, "getErrorClass", lambda: None)() or ""
    if "PARSE_SYNTAX_ERROR" in condition or "ParseException" in type(exc).__name__:
        return "syntax_error"
    if "TABLE_OR_VIEW_NOT_FOUND" in condition:
        return "unknown_table"
    if "UNRESOLVED_COLUMN" in condition or "UNRESOLVED_FIELD" in condition:
        return "unknown_column"
    if "UNRESOLVED_ROUTINE" in condition:
        return "unknown_function"
    if "DATATYPE_MISMATCH" in condition or "CAST" in condition:
        return "type_mismatch"
    return (condition or type(exc).__name__ or text[:60]).lower()


def unresolvable_rules(spark: SparkSession, rules: DataFrame, catalog: DataFrame,
                       table_name: str, key: str = "record_id") -> DataFrame:
    """Active, bindable rules whose SQL does not analyse against the tables.

    Each bound template is wrapped as ``SELECT record_id FROM (...)`` and only
    analysed (its schema is requested), so no check runs.  The wrap rejects a
    statement that is not a single query and a result without the key.  Rules
    on unknown or conflicting checks are not analysed (``invalid_rules`` lists
    them).
    """
    from dqsieve.operators.rules import rule_lookup

    lookup = rule_lookup(rules, catalog, check_conflicts=False).collect()
    found = []
    for row in sorted(lookup, key=lambda r: r.rule_id):
        try:
            sql = bind(row.query_template, table_name, row.target_column, row.check_params)
        except BindError:
            continue
        try:
            spark.sql(f"SELECT `{key}` FROM ({sql}) AS dqsieve_check").schema
        except Exception as exc:
            found.append((row.rule_id, _error_class(exc)))
    return spark.createDataFrame(found, "rule_id int, error string")


# Reference SQL (DuckDB dialect, tables registered under their names) for the
# failures of each starter check, driven by the rule table: the staging rows
# are unpivoted to (column, value as text) and joined to the active rules on
# their target column.  The test suite compares each per-check query with it.
_STAGING_COLUMNS = ("record_id", "account_id", "customer_name", "email", "phone", "country_code",
                    "postal_code", "amount", "currency", "quantity_text", "status", "event_ts",
                    "loaded_at", "source_system", "notes", "tags")
_UNPIVOTED_STAGING = (
    "u AS (SELECT * FROM (SELECT row_number() OVER () AS row_no, record_id AS rid, loaded_at AS load_ts, "
    + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _STAGING_COLUMNS)
    + " FROM dq_source) UNPIVOT INCLUDE NULLS (val FOR col IN (" + ", ".join(_STAGING_COLUMNS) + ")))")


def _rules_of(check_id: int) -> str:
    return (f"r AS (SELECT rule_id, target_column, check_params FROM dq_rules "
            f"WHERE active IS TRUE AND check_id = {check_id} AND check_id IN "
            f"(SELECT check_id FROM dq_checks GROUP BY check_id HAVING count(DISTINCT query_template) = 1))")


def _row_check_sql(check_id: int, condition: str) -> str:
    return (f"WITH {_rules_of(check_id)}, {_UNPIVOTED_STAGING}\n"
            f"SELECT DISTINCT r.rule_id, u.rid AS record_id FROM r JOIN u ON u.col = r.target_column\n"
            f"WHERE {condition}")


def _param(name: str, cast: str | None = None) -> str:
    text = f"json_extract_string(r.check_params, '$.{name}')"
    return f"CAST({text} AS {cast})" if cast else text


FAILURES_NOT_NULL_SQL = _row_check_sql(1, "u.val IS NULL")
FAILURES_RANGE_SQL = _row_check_sql(
    2, f"TRY_CAST(u.val AS DOUBLE) < {_param('min', 'DOUBLE')} OR TRY_CAST(u.val AS DOUBLE) > {_param('max', 'DOUBLE')}")
FAILURES_PATTERN_SQL = _row_check_sql(3, f"u.val IS NOT NULL AND NOT regexp_matches(u.val, {_param('pattern')})")
FAILURES_ALLOWED_VALUES_SQL = _row_check_sql(
    4, "u.val IS NOT NULL AND NOT list_contains(CASE WHEN json_type(r.check_params, '$.allowed') = 'ARRAY' "
       "THEN json_extract_string(r.check_params, '$.allowed[*]') "
       f"ELSE list_transform(string_split({_param('allowed')}, ','), lambda x: trim(trim(x), '''')) END, u.val)")
FAILURES_LENGTH_SQL = _row_check_sql(
    7, f"u.val IS NOT NULL AND length(trim(u.val, ' ')) NOT BETWEEN {_param('min_len', 'BIGINT')} "
       f"AND {_param('max_len', 'BIGINT')}")
FAILURES_CASTABLE_SQL = _row_check_sql(
    8, "u.val IS NOT NULL AND upper(" + _param("type") + ") IN ('INT', 'INTEGER') AND NOT coalesce("
       "regexp_full_match(u.val, '\\s*[+-]?[0-9]+\\s*') AND "
       "TRY_CAST(trim(u.val) AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)")
FAILURES_LATE_ARRIVAL_SQL = _row_check_sql(
    10, f"TRY_CAST(u.val AS TIMESTAMP) < u.load_ts - to_hours({_param('max_hours', 'BIGINT')})")
FAILURES_UNIQUE_SQL = (
    f"WITH {_rules_of(5)}, {_UNPIVOTED_STAGING}\n"
    "SELECT DISTINCT rule_id, rid AS record_id FROM (\n"
    "  SELECT r.rule_id, u.rid, count(*) OVER (PARTITION BY r.rule_id, u.val) AS n\n"
    "  FROM r JOIN u ON u.col = r.target_column WHERE u.val IS NOT NULL) t WHERE n > 1")
_REFERENCE_VALUES = (
    "ref AS (\n"
    "  SELECT 'dq_accounts' AS tbl, c, v FROM (SELECT CAST(account_id AS VARCHAR) AS account_id, account_name, "
    "country_code, account_status FROM dq_accounts) UNPIVOT (v FOR c IN (account_id, account_name, country_code, "
    "account_status))\n"
    "  UNION ALL\n"
    "  SELECT 'dq_countries' AS tbl, c, v FROM (SELECT country_code, country_name, region, currency_code "
    "FROM dq_countries) UNPIVOT (v FOR c IN (country_code, country_name, region, currency_code)))")
FAILURES_REFERENTIAL_SQL = (
    f"WITH {_rules_of(6)}, {_UNPIVOTED_STAGING}, {_REFERENCE_VALUES}\n"
    "SELECT DISTINCT r.rule_id, u.rid AS record_id FROM r JOIN u ON u.col = r.target_column\n"
    "WHERE u.val IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ref WHERE ref.tbl = "
    + _param("ref_table") + " AND ref.c = " + _param("ref_column") + " AND ref.v = u.val)")
FAILURES_DUPLICATE_ROW_SQL = (
    f"WITH {_rules_of(11)}, {_UNPIVOTED_STAGING},\n"
    "d AS (SELECT rule_id, trim(unnest(string_split(" + _param("columns") + ", ','))) AS col FROM r),\n"
    "k AS (SELECT d.rule_id, u.row_no, any_value(u.rid) AS rid,\n"
    "      string_agg(coalesce('v' || u.val, 'n'), chr(1) ORDER BY u.col) AS key\n"
    "      FROM d JOIN u ON u.col = d.col GROUP BY d.rule_id, u.row_no)\n"
    "SELECT DISTINCT rule_id, rid AS record_id FROM (\n"
    "  SELECT *, count(*) OVER (PARTITION BY rule_id, key) AS n FROM k) t WHERE n > 1")
