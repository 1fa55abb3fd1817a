"""Template binding: parameter rendering, placeholders and binding errors."""

import pytest

from dqsieve.functions import binding
from dqsieve.functions.binding import (
    BindError,
    bind,
    placeholders,
    rendered_params,
    try_bind,
)


def test_param_rendering_of_json_types():
    params = '{"flag": true, "off": false, "x": null, "allowed": ["A", "B"], "n": 250000, "f": 1.50}'
    assert rendered_params(params) == [
        ("flag", "true"), ("off", "false"), ("x", "NULL"), ("allowed", "'A', 'B'"),
        ("n", "250000"), ("f", "1.50")]


def test_nested_object_renders_as_json_text():
    assert rendered_params('{"o": {"a": 1, "b": [1, "x"]}}') == [("o", '{"a":1,"b":[1,"x"]}')]


def test_repeated_key_last_value_wins():
    assert rendered_params('{"a": 1, "b": 2, "a": 3}') == [("a", "3"), ("b", "2")]


def test_list_items_are_escaped():
    assert rendered_params('{"l": ["it\'s"]}') == [("l", "'it\\'s'")]


def test_binding_order_and_unused_keys():
    sql = bind("SELECT record_id FROM {table_name} WHERE {column_name} < {min}",
               "src", "age", '{"min": 0, "column_name": "zzz", "unused": 1}')
    assert sql == "SELECT record_id FROM src WHERE age < 0"


def test_regex_quantifiers_and_unicode_classes_are_not_placeholders():
    assert placeholders(r"'^[0-9]{5}$' {6,16} \p{L} \P{Lu} {name} {_x1}") == ["name", "_x1"]
    sql = bind("SELECT record_id FROM {table_name} WHERE NOT regexp_like({column_name}, '{pattern}')",
               "t", "c", '{"pattern": "^[0-9]{5}$"}')
    assert sql.endswith("'^[0-9]{5}$')")


def test_missing_parameter_names_the_placeholder():
    with pytest.raises(BindError) as err:
        bind("SELECT record_id FROM {table_name} WHERE {column_name} < {min}", "t", "c", None)
    assert err.value.problem == "unbound_placeholder" and "min" in err.value.detail


def test_null_column_leaves_column_name_unbound_even_with_param():
    res = try_bind("SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", "t", None,
                   '{"column_name": "x"}')
    assert res.problem == "unbound_placeholder" and "column_name" in res.detail


@pytest.mark.parametrize("params", ["{bad", "[1]", "3", '"text"'])
def test_params_that_are_not_an_object_are_rejected(params):
    res = try_bind("SELECT record_id FROM {table_name}", "t", "c", params)
    assert res.problem == "bad_params"


@pytest.mark.parametrize("params", [None, "", "{}"])
def test_empty_params_bind_nothing(params):
    assert bind("SELECT record_id FROM {table_name} WHERE {column_name} IS NULL", "t", "c", params) \
        == "SELECT record_id FROM t WHERE c IS NULL"


def test_trailing_semicolon_is_removed():
    assert bind("SELECT record_id FROM {table_name};  ", "t", None, None) == "SELECT record_id FROM t"


def test_rule_queries_over_a_built_rule_table(spark):
    from helpers import checks_df, rules_df

    from dqsieve.operators import rules
    from dqsieve.operators.rules import RuleError

    catalog = checks_df(spark, None).unionByName(spark.createDataFrame(
        [(12, "blank", "SELECT record_id FROM {table_name} WHERE {column_name} = ''", None),
         (12, "blank", "SELECT record_id FROM {table_name} WHERE trim({column_name}) = ''", None)],
        "check_id int, check_name string, query_template string, fail_predicate string"))
    table = rules_df(spark, [
        (1, 2, "t", "v", 1, None, '{"min": 0, "max": 9, "min": 1}', True),
        (2, 99, "t", "v", 1, None, None, True),
        (3, 12, "t", "v", 0, None, None, False),
        (4, 3, "t", "v", 0, None, "{bad", False),
        (5, 1, "t", None, 0, None, None, False),
        (6, 4, "t", "c", 0, None, '{"allowed": ["A", "B"], "extra": {"k": [1, 2]}}', True),
    ])
    problems = {r.rule_id: (r.active, r.problem) for r in rules.invalid_rules(table, catalog).collect()}
    assert problems == {2: (True, "unknown_check"), 3: (False, "conflicting_check"),
                        4: (False, "bad_params"), 5: (False, "unbound_placeholder")}
    params = {(r.rule_id, r.param_key): r.param_value for r in rules.rule_parameters(table).collect()}
    assert params == {(1, "min"): "1", (1, "max"): "9", (6, "allowed"): "'A', 'B'",
                      (6, "extra"): '{"k":[1,2]}'}
    bound = {r.rule_id: r.bound_sql for r in rules.bound_rules(table, catalog, "src").collect()}
    assert bound == {1: "SELECT record_id FROM src WHERE v < 1 OR v > 9",
                     6: "SELECT record_id FROM src WHERE c NOT IN ('A', 'B')"}
    broken = table.unionByName(rules_df(spark, [(7, 2, "t", "v", 1, None, '{"min": 0}', True)]))
    try:
        rules.bound_rules(broken, catalog, "src")
        raise AssertionError("expected a binding error")
    except RuleError as err:
        assert "max" in str(err)


def test_blanks_are_not_a_json_object():
    with pytest.raises(binding.BindError, match="bad_params"):
        binding.parse_params("   ")
