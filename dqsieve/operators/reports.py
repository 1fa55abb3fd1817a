"""Reports derived from a run's failures relation and the source.

All of them are aggregates.  Where a report groups by a column that can be
hot (an account holding a third of the rows, a few source systems), the
grouping is done by ``groupBy`` with map-side partial aggregation, never by a
window or a collected list.  Joins between source rows and id sets are keyed
by the record id, which is not hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqsieve.operators import routing
from dqsieve.operators.routing import KEY_ALIAS
from dqsieve.session import materialize


def summary(source: DataFrame, failures: DataFrame, batch_id: int, key: str = "record_id") -> DataFrame:
    """One row: batch id, passed and quarantined distinct ids.

    The population and the hard-id count are two independent aggregates put in
    one row by a union and a global sum, so no join is needed.  Hard ids are a
    subset of source ids because failures are limited to source ids.
    """
    pop = routing.population(source, key).select(
        F.col("total_rows").alias("total"), F.lit(0).cast("bigint").alias("hard"))
    hard = routing.hard_ids(failures).agg(F.count(F.lit(1)).alias("hard")).select(
        F.lit(0).cast("bigint").alias("total"), F.col("hard").cast("bigint"))
    both = pop.unionByName(hard).agg(F.sum("total").alias("total"), F.sum("hard").alias("hard"))
    return both.select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                       (F.col("total") - F.col("hard")).cast("bigint").alias("passed"),
                       F.col("hard").cast("bigint").alias("quarantined"))


def hard_reasons(failures: DataFrame) -> DataFrame:
    """Per hard id: ascending distinct ids of the criticality-1 rules it fails."""
    return (failures.where(F.col("criticality") == 1).groupBy("record_id")
            .agg(F.array_sort(F.collect_set("rule_id")).alias("hard_rule_ids")))


def quarantine_with_reasons(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Quarantined rows, repeats kept, each with the hard rules of its id."""
    reasons = hard_reasons(failures).select(F.col("record_id").alias(KEY_ALIAS), "hard_rule_ids")
    joined = source.join(reasons, source[key].eqNullSafe(reasons[KEY_ALIAS]), "inner")
    return joined.select(*[source[c] for c in source.columns], "hard_rule_ids")


def record_failure_reasons(failures: DataFrame) -> DataFrame:
    """Per failing id: ascending rule ids it fails, and how many are hard or soft."""
    return failures.groupBy("record_id").agg(
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.count_if(F.col("criticality") == 1).cast("int").alias("hard_rules"),
        F.count_if(~(F.col("criticality") == 1) | F.col("criticality").isNull()).cast("int").alias("soft_rules"))


def failures_by_account(source: DataFrame, failures: DataFrame, accounts: DataFrame,
                        key: str = "record_id", account: str = "account_id") -> DataFrame:
    """Per account value (NULL one group): rows, ids, quarantined ids, rate, known.

    (account, id) pairs are pre-aggregated, flagged by a join on the id, then
    summed per account; the hot account is reduced map-side at both steps.
    """
    pairs = source.groupBy(account, key).agg(F.count(F.lit(1)).alias("n"))
    hard = routing.hard_ids(failures).select(F.col("record_id").alias(KEY_ALIAS), F.lit(True).alias("hard"))
    flagged = pairs.join(hard, pairs[key].eqNullSafe(hard[KEY_ALIAS]), "left")
    per_account = flagged.groupBy(account).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.count_if(F.col("hard").isNotNull()).cast("bigint").alias("quarantined_ids"))
    known_ids = accounts.select(F.col(account).alias("known_id")).distinct()
    joined = per_account.join(known_ids, per_account[account] == known_ids["known_id"], "left")
    known = F.when(F.col(account).isNull(), F.lit(None).cast("boolean")).otherwise(F.col("known_id").isNotNull())
    return joined.select(
        account, known.alias("known"), "rows", "ids", "quarantined_ids",
        (F.col("quarantined_ids").cast("double") / F.col("ids").cast("double")).alias("quarantine_rate"))


def failure_rate_by_load_day(source: DataFrame, failures: DataFrame, rule_ids: list[int],
                             key: str = "record_id", loaded: str = "loaded_at") -> DataFrame:
    """Per executed rule and load date: ids loaded that day, failing ids, percent.

    Every (rule, day) with rows appears, with 0 failures when none; the rule
    list is expanded per day row by a generator, not by a join.
    """
    day_ids = source.select(F.to_date(loaded).alias("load_date"), F.col(key).alias("record_id")).distinct()
    per_day = day_ids.groupBy("load_date").agg(F.count(F.lit(1)).alias("ids"))
    fails = failures.select(F.col("rule_id"), F.col("record_id").alias(KEY_ALIAS))
    failed = (day_ids.join(fails, day_ids["record_id"].eqNullSafe(fails[KEY_ALIAS]), "inner")
              .groupBy("rule_id", "load_date").agg(F.count(F.lit(1)).alias("failed_ids")))
    rule_array = F.array(*[F.lit(r) for r in rule_ids]) if rule_ids else F.array().cast("array<int>")
    grid = per_day.select("load_date", "ids", F.explode(rule_array).alias("rule_id"))
    out = grid.join(failed, ["rule_id", "load_date"], "left")
    n_failed = F.coalesce(F.col("failed_ids"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("rule_id").cast("int"), "load_date", F.col("ids").cast("bigint"), n_failed.alias("failed_ids"),
        (n_failed.cast("double") / F.col("ids").cast("double") * F.lit(100.0)).alias("fail_pct"))


def quarantine_by_source_system(source: DataFrame, failures: DataFrame, key: str = "record_id",
                                system: str = "source_system") -> DataFrame:
    """Rows, passed rows and quarantined rows per feeding system (exact text)."""
    hard = routing.hard_ids(failures).select(F.col("record_id").alias(KEY_ALIAS), F.lit(True).alias("hard"))
    rows = source.select(system, key)
    flagged = rows.join(hard, rows[key].eqNullSafe(hard[KEY_ALIAS]), "left")
    per = flagged.groupBy(system).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("hard").isNotNull()).cast("bigint").alias("quarantined_rows"))
    return per.select(system, "rows", (F.col("rows") - F.col("quarantined_rows")).alias("passed_rows"),
                      "quarantined_rows")


def rule_overlap(failures: DataFrame) -> DataFrame:
    """Per pair of rules sharing failing ids: shared ids and Jaccard index.

    Ids are first collapsed to their failure signature (the sorted rule ids
    they fail, bounded by the number of rules) and counted; pairs and per-rule
    totals are both generated from the distinct signatures, not per record, so
    the failures are read once.
    """
    signatures = (failures.groupBy("record_id").agg(F.array_sort(F.collect_set("rule_id")).alias("s"))
                  .groupBy("s").agg(F.count(F.lit(1)).alias("ids")))
    pairs = F.expr(
        "flatten(transform(sequence(1, size(s)), i -> "
        "transform(slice(s, i + 1, size(s)), b -> named_struct('rule_a', s[i - 1], 'rule_b', b))))")
    both = (signatures.select(F.explode(pairs).alias("p"), "ids")
            .groupBy(F.col("p.rule_a").alias("rule_a"), F.col("p.rule_b").alias("rule_b"))
            .agg(F.sum("ids").cast("bigint").alias("both")))
    per_rule = (signatures.select(F.explode("s").alias("rule_id"), "ids")
                .groupBy("rule_id").agg(F.sum("ids").alias("n")))
    a = per_rule.select(F.col("rule_id").alias("rule_a"), F.col("n").alias("n_a"))
    b = per_rule.select(F.col("rule_id").alias("rule_b"), F.col("n").alias("n_b"))
    out = both.join(a, "rule_a").join(b, "rule_b")
    return out.select(
        F.col("rule_a").cast("int"), F.col("rule_b").cast("int"), "both",
        (F.col("both").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("both")).cast("double"))
        .alias("jaccard"))


def duplicate_ids(source: DataFrame, key: str = "record_id", loaded: str = "loaded_at") -> DataFrame:
    """Ids stored more than once: rows, distinct versions, first and last load.

    Repeated ids are found from the key alone and stored, so that their measured
    size decides how they join.  Only their rows are then compared: exact copies
    collapse by grouping on every column (NULL equal to NULL, lists element by
    element) and are counted per id.
    """
    repeated = materialize(source.groupBy(F.col(key).alias(KEY_ALIAS)).agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > 1).select(KEY_ALIAS), "repeated-ids")
    rows = source.join(repeated, F.col(key).eqNullSafe(F.col(KEY_ALIAS)), "left_semi")
    versions = rows.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy(key).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min(loaded).alias("first_loaded"),
        F.max(loaded).alias("last_loaded"))
    return per_id.select(
        F.col(key).alias("record_id"), "rows", "versions", "first_loaded", "last_loaded")


def record_routes(source: DataFrame, failures: DataFrame, key: str = "record_id") -> DataFrame:
    """Every record id with the rules it fails, ascending (empty if none), and its route."""
    failed = failures.groupBy(F.col("record_id").alias(KEY_ALIAS)).agg(
        F.array_sort(F.collect_set("rule_id")).alias("failed_rules"),
        F.bool_or(F.col("criticality") == 1).alias("hard"))
    ids = source.select(F.col(key).alias("record_id")).distinct()
    return ids.join(failed, F.col("record_id").eqNullSafe(F.col(KEY_ALIAS)), "left").select(
        "record_id", F.coalesce("failed_rules", F.array().cast("array<int>")).alias("failed_rules"),
        F.when(F.col("hard"), "quarantined").otherwise("passed").alias("route"))


def failures_by_check_name(failures: DataFrame, named_rules: DataFrame) -> DataFrame:
    """Per check name: its check ids, executed rules, failing ids and hard-failing ids, 0 when nothing fails.

    ``named_rules`` has one row for each executed rule and name of its check
    (``check_name``, ``check_id``, ``rule_id``).  A name may belong to several
    check ids, and a check id with several names counts under each.
    """
    named = named_rules.groupBy("check_name").agg(
        F.count_distinct("check_id").alias("check_ids"), F.count_distinct("rule_id").alias("rules"))
    per_id = (failures.join(named_rules.select("check_name", "rule_id").distinct(), "rule_id")
              .groupBy("check_name", "record_id").agg(F.bool_or(F.col("criticality") == 1).alias("hard")))
    failed = per_id.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("failed_ids"), F.count_if("hard").alias("hard_failed_ids"))
    return named.join(failed, "check_name", "left").na.fill(0, ["failed_ids", "hard_failed_ids"])


def changed_routes(failures_now: DataFrame, failures_next: DataFrame) -> DataFrame:
    """Records that only one of two rule sets quarantines, with the hard rules that do so.

    The hard failures of both runs are grouped together once per record; a
    record quarantined by both or by neither keeps its route and is left out.
    """
    def hard(failures: DataFrame, is_next: bool) -> DataFrame:
        return failures.where(F.col("criticality") == 1).select("record_id", "rule_id", F.lit(is_next).alias("is_next"))

    per_id = hard(failures_now, False).unionByName(hard(failures_next, True)).groupBy("record_id").agg(
        F.bool_and("is_next").alias("only_next"), F.bool_or("is_next").alias("in_next"),
        F.array_sort(F.collect_set(F.col("rule_id").cast("bigint"))).alias("rule_ids"))

    def route(quarantined) -> F.Column:
        return F.when(quarantined, F.lit("quarantined")).otherwise(F.lit("passed"))

    return per_id.where(F.col("only_next") | ~F.col("in_next")).select(
        "record_id", route(~F.col("in_next")).alias("route_now"), route(F.col("only_next")).alias("route_next"), "rule_ids")


def _column_stats(source: DataFrame, name: str) -> DataFrame:
    col = F.col(name)
    is_text = isinstance(source.schema[name].dataType, T.StringType)
    per_value = source.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    blank = (F.sum(F.when(F.trim(col) == "", F.col("n")).otherwise(F.lit(0))).cast("bigint")
             if is_text else F.lit(None).cast("bigint"))
    stats = per_value.agg(
        F.coalesce(F.sum(F.when(col.isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(col.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(col).cast("bigint").alias("distinct_values"),
        blank.alias("blank"))
    return stats.select(F.lit(name).alias("column_name"), "non_null", "nulls", "distinct_values", "blank")


def column_profile(source: DataFrame) -> DataFrame:
    """Per source column: non-NULL and NULL rows, distinct values, blank text.

    One branch per column, each reading only its column from the columnar
    scan, so the branches together read about one copy of the table.  Distinct
    values are exact: each column is grouped on its own value and type.
    """
    return reduce(DataFrame.unionByName, [_column_stats(source, c) for c in source.columns])


def approx_population(source: DataFrame, key: str = "record_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids (NULL one value) and the row count."""
    return source.agg(
        (F.approx_count_distinct(key, rsd) + F.max(F.col(key).isNull().cast("int"))).cast("double")
        .alias("approx_ids"),
        F.count(F.lit(1)).cast("double").alias("approx_rows"))


def approx_column_profile(source: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column: exact NULL count and a HyperLogLog distinct estimate, one scan.

    Each row yields one (column, 64-bit hash of the value) pair per column,
    NULL hash for a NULL value; a single grouped HyperLogLog per column then
    runs with map-side partial aggregation, which is several times cheaper
    than one wide aggregate per column.  A relative standard deviation of
    0.02 keeps estimates within 5% with wide margin; 0.05 does not.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("h"))
                      for c in source.columns])
    return (source.select(F.inline(pairs))
            .groupBy("column_name")
            .agg(F.count_if(F.col("h").isNull()).cast("bigint").alias("nulls"),
                 F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct")))


QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(source: DataFrame, column: str = "amount",
                     probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``column`` (rank error about 1/accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = F.percentile_approx(column, probs, accuracy)
    agg = source.where(F.col(column).isNotNull()).agg(values.alias("v"))
    return agg.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("v").alias("value")))).select(
        F.col("p").cast("double"), F.col("value").cast("double"))


# Reference SQL (DuckDB dialect, tables registered under their names) stating
# the same results; the test suite compares each query with it.
DUPLICATE_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM dq_source GROUP BY ALL)
SELECT record_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM v GROUP BY record_id HAVING sum(copies) >= 2
"""

_SOURCE_TEXT_COLUMNS = ("record_id", "customer_name", "email", "phone", "country_code", "postal_code",
                        "currency", "quantity_text", "status", "source_system", "notes")
_SOURCE_OTHER_COLUMNS = ("account_id", "amount", "event_ts", "loaded_at", "tags")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
     f"count(DISTINCT {c}) AS distinct_values, count(*) FILTER (WHERE trim({c}, ' ') = '') AS blank "
     f"FROM dq_source" for c in _SOURCE_TEXT_COLUMNS]
    + [f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
       f"count(DISTINCT {c}) AS distinct_values, CAST(NULL AS BIGINT) AS blank FROM dq_source"
       for c in _SOURCE_OTHER_COLUMNS])


def target_column_skew(source: DataFrame, rules, hot_share: float = 0.05) -> DataFrame:
    """How concentrated each rule's target column is, to spot hot keys before a run.

    One row per source column that executed rules target: how many rules use
    it, its most frequent non-NULL value (as text; ties broken by the larger
    value), that value's rows, the non-NULL rows and the share.  ``hot`` is
    TRUE when one value holds at least ``hot_share`` of the rows: a check
    that partitions by such a column meets a straggler task unless it is
    pre-aggregated.  Each column is grouped on its own value in its own branch,
    with map-side partial aggregation.
    """
    counts: dict[str, int] = {}
    for rule in rules:
        if rule.target_column in source.columns:
            counts[rule.target_column] = counts.get(rule.target_column, 0) + 1
    spark = source.sparkSession
    if not counts:
        return spark.createDataFrame(
            [], "column_name string, rules bigint, top_value string, top_rows bigint, rows bigint, "
                "top_share double, hot boolean")
    branches = []
    for name, n_rules in sorted(counts.items()):
        per_value = (source.where(F.col(name).isNotNull()).groupBy(name)
                     .agg(F.count(F.lit(1)).alias("n")))
        top = F.max(F.struct(F.col("n"), F.col(name).cast("string").alias("v")))
        stats = per_value.agg(top.alias("top"), F.sum("n").alias("rows"))
        branches.append(stats.select(
            F.lit(name).alias("column_name"), F.lit(n_rules).cast("bigint").alias("rules"),
            F.col("top.v").alias("top_value"), F.col("top.n").cast("bigint").alias("top_rows"),
            F.col("rows").cast("bigint").alias("rows")))
    out = reduce(DataFrame.unionByName, branches)
    share = F.col("top_rows").cast("double") / F.col("rows").cast("double")
    return out.select("*", share.alias("top_share"), F.coalesce(share >= hot_share, F.lit(False)).alias("hot"))
